"""Edges that once gave wrong rows: the date line, part numbers, invalid JSON and partition tags."""

import math
import random

import pytest
from pyspark.sql import functions as F
from railspark.operators.location import geocode_merge_join
from railspark.operators.proximity import grid_index, parsed_points, track_sections
from railspark.sources.files import read_in_file_order


def _metres(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    term = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(term))


@pytest.mark.parametrize("link_m", [10.0, 20.0, 30.0, 100.0])
def test_sections_join_across_the_date_line(spark, link_m):
    rng = random.Random(int(link_m))
    step = math.degrees(link_m / 6371008.8)
    points = []
    for n in range(120):
        lon = 180.0 + rng.uniform(-2, 2) * step
        points.append((n, round(rng.uniform(-4, 4) * step, 7), round(lon - 360 if lon > 180 else lon, 7)))
    root = list(range(len(points)))
    for _ in points:
        for a, la, lo in points:
            for b, lb, lp in points:
                if _metres((la, lo), (lb, lp)) <= link_m * (1 - 1e-6):
                    root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame([(n, str(la), str(lo)) for n, la, lo in points], "number long, lat string, lon string")
    assert {r.number: r.section for r in track_sections(df, link_m).collect()} == dict(enumerate(root))


def test_grid_cells_have_a_bounded_number_of_columns(spark):
    df = spark.createDataFrame([(1, "0.0", "180.0"), (2, "0.0", "-180.0")], "number long, lat string, lon string")
    cells = grid_index(parsed_points(df), 25.0).collect()
    assert all(len(c["_cands"]) == 2 for c in cells)


def test_part_files_are_read_in_order_of_their_number(spark, tmp_path):
    for n in (99999, 100000, 10001):
        (tmp_path / f"part-{n}.txt").write_text(f"{n}\n")
    rows = read_in_file_order(spark.read.text(str(tmp_path))).orderBy("seq").collect()
    assert [r.value for r in rows] == ["10001", "99999", "100000"]


@pytest.mark.parametrize("broadcast", [True, False])
def test_partition_tags_stay_within_the_partition_count(spark, broadcast):
    cars = spark.range(300).select(F.col("id").alias("car"), (F.col("id") % 7).cast("string").alias("geocode"))
    tracks = spark.range(7).select(F.col("id").cast("string").alias("geocode"))
    joined = geocode_merge_join(cars, tracks if broadcast else tracks.hint("merge"), 3, broadcast=broadcast)
    assert {r.partitionID for r in joined.collect()} == {1, 2, 3}
