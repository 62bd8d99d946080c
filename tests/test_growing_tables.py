"""Work on long files and large tables stays spread over many tasks."""

import os
import tempfile
from glob import glob

from pyspark.sql import functions as F

from railspark.operators import location, quality
from railspark.operators.repair import repaired_readings
from railspark.sinks.placements import store_placements
from railspark.sources.files import with_line_position

POINT = "number long, lat string, lon string, track_km string, track_name string"


def _points(spark):
    rows = [(1, "-22.0", "119.0", "1.0", "MLDD"), (2, "-21.0", "118.0", "2.0", "BOLT"), (3, "-20.0", "117.0", "3.0", "SNDR")]
    return spark.createDataFrame(rows, POINT)


def test_repair_looks_back_only_over_rows_seen(spark):
    rows = [("1_A_B_ALLOUT1.CSV", n, None if n == 2 else "-22.0", "119.0", str(n)) for n in range(1, 4)]
    readings = spark.createDataFrame(rows, "source_file string, line_no long, latitude string, longitude string, somat_time string")
    repaired = repaired_readings(readings, _points(spark))
    # Frames up to the end of a group cost the square of its rows.
    assert "unboundedfollowing" not in repaired._jdf.queryExecution().toString().lower()
    assert [(r["line_no"], r["position"], r["lat"]) for r in repaired.orderBy("line_no").collect()] == [
        (1, "good", -22.0), (2, "filled", -22.0), (3, "good", -22.0),
    ]


def test_many_cars_share_a_partition_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(location, "CARS_PER_TASK", 10, raising=False)
    cars = spark.range(100).select("id", F.lit("qq").alias("geocode"))
    tracks = spark.createDataFrame([(1, "qq"), (2, "qq")], "number long, geocode string")
    merged = location.geocode_merge_join(cars, tracks, 3)
    assert merged.rdd.getNumPartitions() == 12
    rows = merged.select("id", "tracks.number", "partitionID").collect()
    assert len({(r["id"], r["number"]) for r in rows}) == len(rows) == 200
    assert {r["partitionID"] for r in rows} == {1, 2, 3}


def test_whole_lines_are_compared_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 20, raising=False)
    lines = spark.range(200).selectExpr("CAST(id % 2 AS STRING) AS source_file", "id div 4 AS line_no", "'x' AS kmh")
    single = quality.dedupe_wide_lines(lines)
    assert single.rdd.getNumPartitions() == 10
    assert single.count() == 100


def test_positions_in_files_of_several_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    for name, count in (("a.txt", 3000), ("b.txt", 10), ("c.txt", 2000)):
        with open(os.path.join(folder, name), "w") as file:
            file.writelines(f"{n}\n" for n in range(1, count + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        read = with_line_position(spark.read.text(folder))
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
        assert read.count() == 5010
        assert read.where("CAST(value AS BIGINT) <> line").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_each_area_of_stored_placements_gets_one_file(spark):
    places = "CASE id % 3 WHEN 0 THEN '-22.0' WHEN 1 THEN '-21.0' ELSE '-20.0' END AS latitude"
    readings = spark.range(0, 600, 1, 6).selectExpr("'f' AS source_file", "id AS line_no", places, "'119.0' AS longitude")
    path = os.path.join(tempfile.mkdtemp(prefix="placements-"), "table")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store_placements(readings, _points(spark), path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    areas = glob(f"{path}/area=*")
    assert len(areas) == 3 and all(len(glob(f"{area}/*.parquet")) == 1 for area in areas)
    assert spark.read.parquet(path).count() == 600
