"""Raw logger telemetry: the 24 text fields of each data line of an export.

Raw exports are CSV files with one header line, commas and no quoting.
Only files whose whole name matches the export pattern are readings;
summaries and lower-case ``.csv`` copies are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Names of the 24 raw fields, in their position order 0..23.
RAW_FIELDS = [
    "i_segment", "track_km", "somat_time", "kmh", "car_orient", "eorl",
    "min_snd", "max_snd", "rock", "bounce", "min_cfa", "max_cfa",
    "acc_r3", "acc_r4", "track_name", "direction", "min_cfb", "max_cfb",
    "latacc", "max_bounce", "pipe_a", "pipe_b", "latitude", "longitude",
]

RAW_SCHEMA = StructType([StructField(name, StringType(), True) for name in RAW_FIELDS])

# File names of logger exports: run number, car, date, ALLOUT and a suffix.
# Matched against the whole name, case-sensitively; the '.' matches any
# character, so "ALLOUTxCSV" is an export too.
EXPORT_PATTERN = "[0-9]{1,5}_(.*?)_(.*?)_ALLOUT(.*?).CSV"

# The stricter form that accepts run numbers of 1 to 4 digits only.
EXPORT_PATTERN_4_DIGITS = "[0-9]{1,4}_(.*?)_(.*?)_ALLOUT(.*?).CSV"


def whole_name_matches(name: str | F.Column, pattern: str = EXPORT_PATTERN) -> F.Column:
    """True where the whole file name matches ``pattern``."""
    c = F.col(name) if isinstance(name, str) else name
    return c.rlike(f"^(?:{pattern})$")


def scan_raw_telemetry(spark: SparkSession, folder: str | list[str], pattern: str = EXPORT_PATTERN) -> DataFrame:
    """Rows of every raw export in ``folder`` (or a list of paths) whose whole name matches ``pattern``.

    The schema is given, never inferred: 24 text fields in position order.
    The header line of each file is skipped, quoting is off, an empty field
    or a missing trailing field reads as NULL, and repeated lines stay.
    ``source_file`` is the file's name.  The name filter is a predicate on
    the file metadata, so files that do not match are never opened.
    """
    df = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", "true")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )
    return df.where(whole_name_matches(F.col("_metadata.file_name"), pattern)).select(
        F.col("_metadata.file_name").alias("source_file"), *RAW_FIELDS
    )


def readings(raw: DataFrame, pattern: str = EXPORT_PATTERN) -> DataFrame:
    """Rows of a raw telemetry table that come from export files, repeats kept."""
    return raw.where(whole_name_matches("source_file", pattern))
