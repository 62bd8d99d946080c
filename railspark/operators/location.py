"""Joins on position: equal coordinate text, and shared geohash cells.

Coordinates are compared as the text the logger wrote, so "-22.5" and
"-22.50" are different places, and NULL matches nothing.  Time is not part
of the key, so the location join is many-to-many: a place with m
environment rows and n car rows gives m * n rows.  Parked cars and lost fixes
make a few places very hot; their pairs are spread over many tasks, and the
pair count is computed from per-place counts without building the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators.hot_keys import deal_hot_keys, join_many_to_many
from railspark.operators.nearest import broadcast_if_small

# The location join stated in SQL. The groups spread places with very many pairs.
LOCATION_JOIN_SQL = """
SELECT e.seq AS env_seq, c.seq AS car_seq, e.lat AS lat, e.lon AS lon,
       e.somattime AS env_somattime, c.somattime AS car_somattime, c.kmh AS kmh, c.trackname AS trackname
FROM {env} e, {cars} c
WHERE e.lat = c.lat AND e.lon = c.lon
  AND e.left_group = c.left_group AND e.right_group = c.right_group
"""


def join_location_sql(spark: SparkSession, env_view: str, cars_view: str) -> DataFrame:
    """SQL comma join of two registered views on equal ``lat`` and ``lon`` text.

    Clashing names get ``env_`` and ``car_`` prefixes.  Catalyst turns the
    WHERE clause into the equi-join condition.
    """
    env, cars = deal_hot_keys(spark.table(env_view), spark.table(cars_view), ["lat", "lon"], "seq", "seq")
    return spark.sql(LOCATION_JOIN_SQL, env=env, cars=cars)


def join_location_using(cars: DataFrame, env: DataFrame) -> DataFrame:
    """Car and environment records with equal ``lat`` and ``lon`` text, the key named once.

    ``cars`` has ``seq, lat, lon, kmh, trackname``; ``env`` has
    ``seq, lat, lon, somattime``.  Returns ``lat, lon, car_seq, kmh,
    trackname, env_seq, env_somattime``.
    """
    c = cars.select(F.col("seq").alias("car_seq"), "lat", "lon", "kmh", "trackname")
    e = env.select(F.col("seq").alias("env_seq"), "lat", "lon", F.col("somattime").alias("env_somattime"))
    return join_many_to_many(c, e, ["lat", "lon"], "car_seq", "env_seq")


def join_cardinality(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """Rows an inner equi-join on ``keys`` would produce, without producing them.

    Each side is first counted per key (a partial aggregation, so a hot key
    is one row per task), then the counts are joined and ``m * n`` summed.
    One row: ``pairs``, 0 when nothing matches.
    """
    keys = list(keys)
    m = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    n = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    joined = m.join(n, keys, "inner")
    return joined.agg(F.coalesce(F.sum(F.col("_m") * F.col("_n")), F.lit(0)).cast("bigint").alias("pairs"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    if not order_by:
        return df.limit(n)
    return df.orderBy(*order_by).limit(n)


def preview_location_join(env: DataFrame, cars: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the location join by ``env_seq``, then ``car_seq``.

    Every environment row with a partner gives at least one row, so the first ``n`` of
    those hold the answer, and only they are joined.
    Columns are those of :func:`join_location_sql`; ``seq`` is unique on both sides.
    """
    place = ["lat", "lon"]
    first = env.join(cars.select(*place), place, "left_semi").orderBy("seq").limit(n)
    pairs = first.select(F.col("seq").alias("env_seq"), *place, F.col("somattime").alias("env_somattime")).join(
        cars.select(F.col("seq").alias("car_seq"), *place, F.col("somattime").alias("car_somattime"), "kmh", "trackname"),
        place,
    )
    return (
        pairs.orderBy("env_seq", "car_seq")
        .limit(n)
        .select("env_seq", "car_seq", *place, "env_somattime", "car_somattime", "kmh", "trackname")
    )


# Most cars that one task of the merge works on.
CARS_PER_TASK = 1_000_000


def geocode_merge_join(
    cars: DataFrame,
    tracks: DataFrame,
    partitions: int | None = None,
    key: str = "geocode",
    broadcast: bool | None = None,
) -> DataFrame:
    """Merge car documents with track-point documents of the same geohash cell.

    The cars are spread round-robin over ``partitions`` partitions (by
    default the cluster's parallelism) and the track documents are sent whole
    to every partition (after a size check), so the cars never move again.  A partition of more
    than ``CARS_PER_TASK`` cars is shared by several tasks.  One row per (car, track point) pair with
    equal non-NULL cells: the car's columns, ``tracks`` (the track document
    as one struct) and ``partitionID``, the 1-based partition the car was dealt to.
    """
    side = tracks.select(F.col(key).alias("_tkey"), F.struct(*tracks.columns).alias("tracks"))
    if broadcast is None:
        side = broadcast_if_small(side)
    elif broadcast:
        side = F.broadcast(side)
    partitions = partitions or cars.sparkSession.sparkContext.defaultParallelism
    sharing = max(1, -(-cars.count() // (partitions * CARS_PER_TASK)))
    spread = cars.repartition(partitions * sharing)
    # Tagged before the join: a lookup too large to broadcast moves the cars once more.
    spread = spread.withColumn("partitionID", F.spark_partition_id() % partitions + 1)
    joined = spread.join(side, spread[key] == side["_tkey"], "inner")
    return joined.select(*cars.columns, "tracks", "partitionID")
