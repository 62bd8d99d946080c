"""Many-to-many joins with hot keys: the same rows as a plain join, made by many tasks."""

from pyspark.sql import functions as F

from railspark.operators.columnar import late_materialized_join
from railspark.operators.hot_keys import join_many_to_many
from railspark.operators.location import join_location_using, preview_location_join


def _side(spark, name, hot_rows):
    """Made-up keys: one holds most rows, a few hold one or two, some are NULL or on this side alone."""
    keys = ["hot"] * hot_rows + ["a", "a", "b", None, None, name]
    return spark.createDataFrame([(i, key) for i, key in enumerate(keys)], f"{name}_id bigint, key string")


def test_hot_key_gives_the_rows_of_a_plain_join_over_many_partitions(spark):
    left, right = _side(spark, "l", 300), _side(spark, "r", 90)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_many_to_many(left, right.hint("merge"), ["key"], "l_id", "r_id", group_rows=10)
        hot = joined.where("key = 'hot'").groupBy(F.spark_partition_id().alias("part")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    plain = left.join(right, "key").select("key", "l_id", "r_id")
    assert joined.columns == ["key", "l_id", "r_id"]
    assert sorted(joined.collect()) == sorted(plain.collect())
    assert len(hot) > 4 and max(row["count"] for row in hot) < 300 * 90 / 2


def test_one_sided_hot_key_and_empty_sides(spark):
    left, right = _side(spark, "l", 500), _side(spark, "r", 1)
    joined = join_many_to_many(left, right, ["key"], "l_id", "r_id", group_rows=10)
    assert sorted(joined.collect()) == sorted(left.join(right, "key").select("key", "l_id", "r_id").collect())
    assert join_many_to_many(left.limit(0), right, ["key"], "l_id", "r_id").count() == 0


def test_late_join_fetches_attributes_once_per_row(spark):
    rows = spark.createDataFrame([(1, 7, "x"), (2, 7, None), (3, None, "z"), (4, 9, "w")], "row_id int, code int, v string")
    columns = {name: rows.select("row_id", F.col(source).alias("value")) for name, source in
               {"code": "code", "name": "v", "address": "v", "faculty": "v"}.items()}
    joined = late_materialized_join(columns, columns)
    pairs = {(r.code, r.r_row_id, r.s_row_id, r.name, r.faculty) for r in joined.collect()}
    assert pairs == {(7, 1, 1, "x", "x"), (7, 1, 2, "x", None), (7, 2, 1, None, "x"), (7, 2, 2, None, None), (9, 4, 4, "w", "w")}


def test_preview_is_the_start_of_the_whole_join(spark):
    cars = spark.createDataFrame(
        [(i, str(i % 3), "1", f"t{i}", "5", "MLDD") for i in range(30)],
        "seq long, lat string, lon string, somattime string, kmh string, trackname string",
    )
    env = cars.where("seq % 4 = 1").select("seq", F.when(F.col("seq") != 1, F.col("lat")).alias("lat"), "lon", "somattime")
    whole = join_location_using(cars, env).select("env_seq", "car_seq").orderBy("env_seq", "car_seq").limit(25).collect()
    assert preview_location_join(env, cars, 25).select("env_seq", "car_seq").collect() == whole
