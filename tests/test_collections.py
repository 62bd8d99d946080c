"""Collections as Spark data sources: append-only writes read back whole."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from railspark.sinks.collections import append_batches, append_collection, scan_collection, write_files_by_key


def _docs(spark, n=25, size=10):
    rows = [(i, (i - 1) // size + 1, f"T{i % 3}" if i % 7 else None, "Ærø" if i == 5 else "x") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "seq long, batch long, trackname string, note string")


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_append_is_a_multiset_round_trip(spark, fmt):
    path = os.path.join(tempfile.mkdtemp(prefix="coll-"), "c")
    docs = _docs(spark)
    assert append_batches(docs, fmt, {"path": path}) == 25
    assert append_batches(docs, fmt, {"path": path}) == 25
    back = scan_collection(spark, fmt, {"path": path}).select("seq", "batch", "trackname", "note")
    want = docs.unionAll(docs)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_scan_with_schema_drops_and_fills(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="coll-"), "c")
    append_collection(_docs(spark), "json", {"path": path})
    schema = StructType([StructField("seq", LongType()), StructField("missing", StringType())])
    back = scan_collection(spark, "json", {"path": path}, schema)
    assert back.columns == ["seq", "missing"]
    assert back.where(F.col("missing").isNotNull()).count() == 0
    assert back.count() == 25


def test_one_file_per_key_in_order(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="files-"), "out")
    docs = _docs(spark)
    written = write_files_by_key(docs, out, "batch", order=["seq"], file_name=lambda b: f"{b}.json")
    assert sorted(os.path.basename(p) for p in written) == ["1.json", "2.json", "3.json"]
    # The local file system keeps hidden checksum files beside the data files.
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["1.json", "2.json", "3.json"]
    with open(os.path.join(out, "3.json")) as fh:
        seqs = [int(line.split('"seq":')[1].split(",")[0]) for line in fh if line.strip()]
    assert seqs == [21, 22, 23, 24, 25]


def test_one_file_per_key_after_a_join_on_the_key(spark):
    lines = spark.range(4000).selectExpr("id % 5 AS file", "id AS line_no", "concat('line ', id) AS line").repartition(4)
    wanted = spark.range(5).withColumnRenamed("id", "file").repartition(3).distinct()
    # The join is planned as a shuffle join and turns into a broadcast join while it runs.
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in conf}
    out = os.path.join(tempfile.mkdtemp(prefix="coll-"), "files")
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        written = write_files_by_key(
            lines.join(wanted, "file", "left_semi"), out, "file", fmt="text", order=["line_no"], columns=["line"]
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(written) == 5
    with open(os.path.join(out, "3.json")) as file:
        assert file.read().splitlines() == [f"line {i}" for i in range(3, 4000, 5)]
