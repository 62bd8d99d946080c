"""Hand-built rows for the rules that the tables exercise only partly."""

import os
import tempfile

from pyspark.sql import functions as F

from railspark.operators import columnar, layout, location, nearest, ordinal, records
from railspark.sources.files import scan_track_lookup
from railspark.sources.raw import EXPORT_PATTERN_4_DIGITS, RAW_FIELDS, scan_raw_telemetry

LOOKUP = [
    (1, "-22.00002", "119.00005", "10.000", "MLDD"),
    (2, "-22.00008", "119.00015", "10.012", "MLDD"),
    (3, "-22.00008", "119.00015", "99.000", "SPUR"),
    (4, "-22.00002", "119.00035", "10.031", "MLDD"),
]

READINGS = [
    (1, "-22.00002", "119.00006", "qshdggj0", "10.000"),  # one candidate
    (2, "-22.00008", "119.00014", "qshdggj2", "10.012"),  # tie of points 2 and 3: the earlier wins
    (3, "-22.00002", "119.00030", "qshdggj2", "10.031"),  # the last candidate is nearest
    (4, "-23.00000", "120.00000", "qevm4svr", None),  # far from the track
    (5, "-22.00008", "119.00012", "qshdggj0", "10.000"),  # a nearer point is in the next cell
    (6, "-21.99994", "119.00005", "qshdggj1", None),  # empty cell
    (7, None, "119.0", None, None),  # no position
    (7, None, "119.0", None, None),  # a repeated row stays
]


def _lookup(spark):
    return spark.createDataFrame(LOOKUP, "number bigint, lat string, lon string, track_km string, track_name string")


def _readings(spark):
    return spark.createDataFrame(
        READINGS, "id int, latitude string, longitude string, want_cell string, want_km string"
    )


def test_nearest_track_rules(spark):
    out = nearest.join_nearest_track(_readings(spark), _lookup(spark)).collect()
    assert len(out) == len(READINGS)
    for r in out:
        assert r.geocode == r.want_cell, r.id
        assert r.trackkm == r.want_km, r.id


def test_nearest_track_marker_and_bound(spark):
    marked = nearest.join_nearest_track(_readings(spark), _lookup(spark), unmatched="NULL").collect()
    assert {r.id: r.trackname for r in marked}[4] == "NULL"
    tight = nearest.join_nearest_track(_readings(spark), _lookup(spark), max_km=0.001).collect()
    # Reading 3 is about 5 m from its point, more than 1 m.
    assert {r.id: r.trackkm for r in tight}[3] is None


def test_nearest_track_without_broadcast(spark):
    a = nearest.join_nearest_track(_readings(spark), _lookup(spark), broadcast=False).collect()
    b = nearest.join_nearest_track(_readings(spark), _lookup(spark), broadcast=True).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_nearest_plan_broadcasts_and_stays_in_jvm(spark):
    df = nearest.join_nearest_track(_readings(spark), _lookup(spark))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def _members(spark, keys):
    return spark.createDataFrame([(i + 1, k) for i, k in enumerate(keys)], "row_id bigint, code int")


def test_decomposed_joins_with_duplicate_keys(spark):
    left = _members(spark, [5, 5, 6, 9, None]).withColumn("name", F.concat(F.lit("n"), F.col("row_id")))
    left = left.withColumn("address", F.lit("a"))
    right = _members(spark, [5, 5, 5, 6, 7, None]).withColumn("faculty", F.lit("f"))
    lcols = columnar.decompose_columns(left, "row_id", ["code", "name", "address"])
    rcols = columnar.decompose_columns(right, "row_id", ["code", "faculty"])
    late = columnar.late_materialized_join(lcols, rcols)
    early = columnar.early_materialized_join(lcols, rcols)
    inv = columnar.join_inverted_index(left, right)
    plain = left.join(right.select("row_id", "code", "faculty").withColumnRenamed("row_id", "s_row_id"), "code")
    assert late.count() == early.count() == inv.count() == plain.count() == 7
    key = ["code", "r_row_id", "s_row_id", "name", "address", "faculty"]
    assert sorted(late.select(*key).collect()) == sorted(early.select(*key).collect())
    assert sorted(inv.select(*key).collect()) == sorted(early.select(*key).collect())


def test_decomposed_join_golden(spark):
    r_codes = {11: 8, 12: 22, 13: 16, 14: 23, 15: 11, 21: 25, 22: 3, 23: 17, 24: 14, 25: 2,
               31: 6, 32: 20, 33: 1, 34: 5, 35: 19}
    s_codes = {11: 8, 12: 15, 13: 10, 21: 12, 22: 7, 23: 11, 31: 2, 32: 21, 33: 18}
    left = spark.createDataFrame([(k, v, f"name{k}", f"addr{k}") for k, v in r_codes.items()],
                                 "row_id bigint, code int, name string, address string")
    right = spark.createDataFrame([(k, v, f"fac{k}") for k, v in s_codes.items()],
                                  "row_id bigint, code int, faculty string")
    lcols = columnar.decompose_columns(left, "row_id", ["code", "name", "address"])
    rcols = columnar.decompose_columns(right, "row_id", ["code", "faculty"])
    got = sorted((r.code, r.r_row_id, r.s_row_id) for r in columnar.late_materialized_join(lcols, rcols).collect())
    assert got == [(2, 25, 31), (8, 11, 11), (11, 15, 23)]


def test_range_layout_partitions(spark):
    df = _members(spark, [None, 11, 20, 21, 30, 31, 99])
    placed = layout.tag_partition(layout.layout_by_range(df, "code", [21, 31]), 0, "p").collect()
    assert {r.code: r.p for r in placed} == {None: 0, 11: 0, 20: 0, 21: 1, 30: 1, 31: 2, 99: 2}
    counts = layout.partition_counts(layout.layout_by_range(df, "code", [21, 31]), 3).collect()
    assert sorted((r.partition_no, r.row_count) for r in counts) == [(0, 3), (1, 2), (2, 2)]


def test_hash_layout_keeps_equal_keys_together(spark):
    df = _members(spark, [-4, -1, 0, 1, 2, 3, 4, 5, 5, None])
    placed = layout.tag_partition(layout.layout_by_hash(df, "code", 3), 1).collect()
    for r in placed:
        assert r.partition_id == (0 if r.code is None else r.code % 3) + 1


def test_round_robin_balance(spark):
    df = spark.range(10_000).repartition(3)
    counts = [r.row_count for r in layout.partition_counts(layout.layout_round_robin(df, 7), 7).collect()]
    assert sum(counts) == 10_000
    assert max(counts) - min(counts) <= 10


def test_text_keys_do_not_round(spark):
    cars = spark.createDataFrame([(1, "1.0", "2", "5", "A")], "seq long, lat string, lon string, kmh string, trackname string")
    env = spark.createDataFrame([(11, "1.00", "2", "t")], "seq long, lat string, lon string, somattime string")
    assert location.join_location_using(cars, env).count() == 0
    assert location.join_cardinality(env, cars).first().pairs == 0


def test_latacc_and_stream_types(spark):
    raw = spark.createDataFrame(
        [("-0.05", "17", "1.5", "2"), ("1.25", "x", "NaN", "E")], "latacc string, i_segment string, kmh string, eorl string"
    )
    for f in RAW_FIELDS:
        if f not in raw.columns:
            raw = raw.withColumn(f, F.lit(None).cast("string"))
    out = records.stream_record(raw).collect()
    assert [r.LATACC for r in out] == [-5, 125]
    assert [r.iSegment for r in out] == [17, None]
    assert [r.kmh for r in out] == [1.5, None]


def _rows(n, offset=0):
    return [",".join([str(offset + i)] + [""] * 21 + ["-22.0", "119.0"]) for i in range(1, n + 1)]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(",".join(RAW_FIELDS) + "\n")
        fh.write("\n".join(lines) + "\n")


def test_raw_scan_file_patterns(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    for name in ["1_a_b_ALLOUT.CSV", "3_a_b_ALLOUTxCSV", "12345_a_b_ALLOUT.CSV", "2_a_b_ALLOUT.csv", "4_a_b_SUMMARY.CSV"]:
        _write(folder, name, _rows(2))
    names = {r.source_file for r in scan_raw_telemetry(spark, folder).collect()}
    assert names == {"1_a_b_ALLOUT.CSV", "3_a_b_ALLOUTxCSV", "12345_a_b_ALLOUT.CSV"}
    names4 = {r.source_file for r in scan_raw_telemetry(spark, folder, EXPORT_PATTERN_4_DIGITS).collect()}
    assert names4 == {"1_a_b_ALLOUT.CSV", "3_a_b_ALLOUTxCSV"}


def test_short_rows_pad_with_null(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    _write(folder, "1_a_b_ALLOUT1.CSV", ["5,1.0,2.0", ",".join(["7"] + [""] * 23)])
    rows = scan_raw_telemetry(spark, folder).orderBy("i_segment").collect()
    assert rows[0].i_segment == "5" and rows[0].somat_time == "2.0" and rows[0].longitude is None
    assert rows[1].track_km is None


def test_every_eleventh_runs_across_files(spark):
    rows = [("f1", i) for i in range(1, 8)] + [("f2", i) for i in range(1, 17)]
    df = spark.createDataFrame(rows, "source_file string, line_no long")
    picked = ordinal.sample_every_nth(ordinal.number_rows(df), 11).collect()
    assert sorted((r.source_file, r.line_no) for r in picked) == [("f2", 4), ("f2", 15)]


def test_batches(spark):
    for n, keep, want in [(25, True, [10, 10, 5]), (25, False, [10, 10]), (20, True, [10, 10]), (20, False, [10, 10])]:
        df = spark.range(n).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"))
        batched = ordinal.assign_batches(ordinal.number_rows(df), 10, keep)
        sizes = [r["count"] for r in batched.groupBy("batch").count().orderBy("batch").collect()]
        assert sizes == want, (n, keep)


def test_ordinal_does_not_depend_on_split(spark):
    rows = [(f"f{i % 5}", i // 5) for i in range(997)] + [("f1", 3), ("f1", 3), ("f4", 0)]
    base = spark.createDataFrame(rows, "source_file string, line_no long")
    want = sorted(rows)
    for parts in (1, 3, 16):
        got = ordinal.number_rows(base.repartition(parts), partitions=parts + 2).orderBy("seq").collect()
        assert [r.seq for r in got] == list(range(1, len(rows) + 1))
        assert [(r.source_file, r.line_no) for r in got] == want


def test_lookup_csv_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "points.csv")
    with open(path, "w") as fh:
        fh.write("number,lat,lon,trackKM,trackCode,trackName,subTrackCode,subTrackName\n")
        for i in range(500):
            fh.write(f"{1000 - i},{-22 + i / 1e4},119.0,{i}.000,T01,MLDD,,\n")
    got = scan_track_lookup(spark, path).orderBy("seq").collect()
    assert [r.track_km for r in got] == [f"{i}.000" for i in range(500)]
    assert got[0].sub_track_code is None


def test_json_to_parquet_never_overwrites(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from railspark.sinks.collections import json_to_parquet

    folder = tempfile.mkdtemp(prefix="json-")
    src, dst = os.path.join(folder, "docs"), os.path.join(folder, "parquet")
    os.makedirs(src)
    with open(os.path.join(src, "part.json"), "w") as fh:
        fh.write('{"kmh":"1","cfa":{"min":"2","max":"3"}}\n{"kmh":"4"}\n')
    first = json_to_parquet(spark, src, dst).collect()
    assert len(first) == 2
    with pytest.raises(AnalysisException):
        json_to_parquet(spark, src, dst)
    assert len(spark.read.parquet(dst).collect()) == 2


def test_place_in_order_keeps_ranges_in_order(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("x"))
    placed = ordinal.place_in_order(df, "seq", partitions=6)
    rows = placed.select("seq", F.spark_partition_id().alias("p")).collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r.p, []).append(r.seq)
    assert sorted(by_part) == list(range(6))
    flat = [s for p in sorted(by_part) for s in by_part[p]]
    assert flat == list(range(1, 1001))
