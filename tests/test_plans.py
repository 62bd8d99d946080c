"""Plans that do each piece of work once. All values are made up for the tests."""

from pyspark.sql import functions as F

from railspark.operators import records
from railspark.operators.quality import quarantine_reason
from railspark.sources.files import read_in_file_order
from railspark.sources.raw import RAW_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stream_records_parse_each_number_once(spark):
    texts = [" 1.5 ", "-0", "1e400", "NaN", "Infinity", "1.5d", "-22.1.3", "", None]
    raw = spark.createDataFrame([("7", None, None, text, *[None] * 20) for text in texts * 2], RAW_SCHEMA)
    out = records.stream_record(raw)
    assert [r.kmh for r in out.collect()] == [1.5, 0.0, *[None] * 7] * 2
    assert _plan(out.select("kmh")).count("RLIKE") == 1


def test_files_are_parsed_once_to_number_their_rows(spark, tmp_path):
    files = {"part-2.txt": [str(n) for n in range(900)], "part-3.txt": [], "part-10.txt": ["same", "", "same"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def value_or_null(line):
        parsed.add(1)
        return line or None

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = spark.read.text(str(tmp_path)).select(value_or_null("value").alias("value"))
        rows = read_in_file_order(read).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.seq, r.value) for r in rows] == list(enumerate([*files["part-2.txt"], "same", None, "same"], 1))
    assert parsed.value == len(rows)


def test_an_empty_folder_has_no_rows_to_number(spark, tmp_path):
    assert read_in_file_order(spark.read.text(str(tmp_path))).count() == 0


def test_positions_are_judged_with_two_parses_of_each_coordinate(spark):
    want = {
        ("90", " -180 "): None, ("0", "5"): None, ("-0.0", "0e5"): "lost_fix",
        ("90.1", "0"): "bad_coordinate", ("0", "1e400"): "bad_coordinate", ("NaN", "1"): "bad_coordinate",
        ("", "1"): "bad_coordinate", (None, "x"): "missing_coordinate", ("x", None): "missing_coordinate",
    }
    positions = spark.createDataFrame([*want, *want], "latitude string, longitude string")
    judged = positions.select("*", quarantine_reason().alias("reason"))
    assert [r.reason for r in judged.collect()] == [*want.values()] * 2
    assert _plan(judged).count("RLIKE") <= 4
