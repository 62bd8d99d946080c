"""Reading files back in file order: the track lookup CSV, numbered batch files,
and stream JSON folders.

Spark reads a file split from start to end, so inside one split the rows
come in line order and ``monotonically_increasing_id()`` grows with it.
A row's position therefore follows from that id and the row counts of the
splits before its own, without moving rows or funnelling them through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from railspark.functions.documents import CORRUPT_COLUMN, JSON_READ_OPTIONS, is_one_document, stream_record_schema
from railspark.session import materialize

# Columns of the surveyed track lookup CSV, in file order.
LOOKUP_COLUMNS = [
    "number", "lat", "lon", "track_km", "track_code", "track_name", "sub_track_code", "sub_track_name",
]


def _with_position(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def _numbered_by_splits(placed: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``_position``: each row's 1-based position when the splits of the files follow one another in ``order``.

    One pass counts the rows of every split; a split's rows then follow those of the splits
    before it, so no row is moved or sorted.
    """
    splits = placed.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1))
    shifts = splits.select("_file", "_block", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    positioned = placed.join(F.broadcast(shifts), ["_file", "_block"])
    return positioned.withColumn("_position", F.col("_pos") + F.col("_shift"))


def read_in_file_order(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """A file-source DataFrame numbered 1, 2, ... in (folder, part number, file name, line) order.

    Part numbers are compared as numbers: past 100,000 parts their texts have
    different lengths.  The files are parsed once, into a Parquet table that the
    count and all later steps read.
    """
    columns = df.columns
    placed = materialize(_with_position(df), "file-order")
    folder = F.regexp_replace("_file", "[^/]*$", "")
    part_no = F.regexp_extract("_file", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    numbered = _numbered_by_splits(placed, Window.orderBy(folder, part_no, "_file", "_block"))
    return numbered.select(F.col("_position").alias(seq_col), *columns)


def with_line_position(df: DataFrame, position_col: str = "line") -> DataFrame:
    """A file-source DataFrame with each row's 1-based position among the rows of its file.

    ``df`` may be filtered by file, not by row.
    """
    columns = df.columns
    positioned = _numbered_by_splits(_with_position(df), Window.partitionBy("_file").orderBy("_block"))
    return positioned.select(*columns, F.col("_position").alias(position_col))


def scan_track_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The surveyed track-point CSV (with a header) as text, keeping file order as ``seq``.

    The first column (the survey number) is ignored, as the lookup's
    consumers use the position in the file; empty fields are NULL and
    unusable coordinates are kept as text.
    """
    schema = StructType([StructField(c, StringType(), True) for c in LOOKUP_COLUMNS])
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return read_in_file_order(df.select(*LOOKUP_COLUMNS[1:]))


def read_lookup_points(spark: SparkSession, path: str) -> DataFrame:
    """The lookup CSV as survey points for placement: ``number`` is the position in the file."""
    return scan_track_lookup(spark, path).withColumnRenamed("seq", "number")


def read_batch_files(spark: SparkSession, folder: str, size: int) -> DataFrame:
    """Stream records of numbered batch files ``<batch>.json`` with ``batch`` and ``seq``.

    ``seq`` is recovered from the file number and the line's position in
    the file: ``(batch - 1) * size + position``.
    """
    schema = stream_record_schema(coordinates_as_text=False)
    df = spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(folder)
    named = df.drop("_corrupt_record").withColumn(
        "batch", F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)\.json$", 1).cast("bigint")
    )
    positioned = with_line_position(named, "_line")
    seq = ((F.col("batch") - 1) * F.lit(size) + F.col("_line")).cast("bigint")
    return positioned.select("batch", seq.alias("seq"), *[c for c in df.columns if c != "_corrupt_record"])


def scan_json_inferred(spark: SparkSession, folder: str, expected: list[str] | None = None) -> DataFrame:
    """JSON lines of a folder as a table whose (nested) schema is inferred from the data.

    Numbers with leading zeros are accepted; a line that is not valid JSON
    keeps its text in ``_corrupt_record``.  Only empty lines are skipped, and
    only a line feed ends a line.  A key that occurs nowhere gives
    no column unless it is named in ``expected``, which adds it as NULL.
    """
    inferred = spark.read.options(**JSON_READ_OPTIONS, lineSep="\n").json(folder).schema
    line = F.col("value")
    fields = [field for field in inferred.fields if field.name != CORRUPT_COLUMN]
    read = spark.read.text(folder, lineSep="\n").where(line != "").select(
        line, is_one_document(line).alias("_valid"), F.from_json(line, StructType(fields), JSON_READ_OPTIONS).alias("_doc")
    )
    df = read.select(
        *[F.when(F.col("_valid"), F.col("_doc")[field.name]).alias(field.name) for field in fields],
        F.when(~F.col("_valid"), line).alias(CORRUPT_COLUMN),
    )
    for name in expected or []:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df
