"""A folder of logger exports kept as a typed archive that grows with the folder.

Each run reads the files that the archive does not know yet, drops repeated lines, types
the measures and places every reading on the track. Readings without a usable position go
into the same table, marked and with the reason, so that one write adds a file's readings
as a whole, and a file is known as soon as any of its lines is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.functions.geo import with_finite_numbers
from railspark.operators.nearest import join_nearest_track
from railspark.operators.quality import quarantine_reason
from railspark.sinks.collections import path_exists
from railspark.sources.files import with_line_position
from railspark.sources.raw import EXPORT_PATTERN, RAW_FIELDS, scan_raw_telemetry, whole_name_matches

ARCHIVE_COLUMNS = [
    "source_file", "line", "car", "day", "eorl", "direction", "somat_time", "kmh", "latacc", "max_bounce",
    "latitude", "longitude", "geocode", "trackkm", "trackname",
]
_MEASURES = ["somat_time", "kmh", "latacc", "max_bounce", "latitude", "longitude"]


def _new_exports(spark: SparkSession, folder: str, archive: str, pattern: str) -> list[str]:
    """Paths of exports in ``folder`` that the archive holds no line of.

    Only names are listed, as Spark's own file index does on the driver for any scan.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = listed.select("path", F.col("_metadata.file_name").alias("source_file"))
    files = files.where(whole_name_matches("source_file", pattern))
    if path_exists(spark, archive):
        files = files.join(spark.read.parquet(archive).select("source_file").distinct(), "source_file", "left_anti")
    return [row["path"] for row in files.select("path").collect()]


def _distinct_lines(raw: DataFrame) -> DataFrame:
    """The first of equal lines of each file, with ``line``, its position among all data lines of the file."""
    return with_line_position(raw).groupBy("source_file", *RAW_FIELDS).agg(F.min("line").alias("line"))


def archive_exports(
    spark: SparkSession, folder: str, points: DataFrame, archive: str, pattern: str = EXPORT_PATTERN
) -> int:
    """Add the exports of ``folder`` that are new to the Parquet table ``archive``; returns their number.

    File names identify exports, so they must be unique in the folder and complete when
    they appear; a file without data lines is looked at again each time. ``points`` is the track lookup.
    """
    paths = _new_exports(spark, folder, archive, pattern)
    if not paths:
        return 0
    lines = _distinct_lines(scan_raw_telemetry(spark, paths, pattern)).withColumn("reason", quarantine_reason())
    placed = join_nearest_track(lines, points)
    name = F.col("source_file")
    described = placed.withColumns(
        {
            "car": F.regexp_extract(name, f"^(?:{pattern})$", 1),
            "day": F.regexp_extract(name, f"^(?:{pattern})$", 2),
            "set_aside": F.col("reason").isNotNull(),
            "position_text": F.when(F.col("reason").isNotNull(), F.concat_ws(",", "latitude", "longitude")),
        }
    )
    typed = with_finite_numbers(described, [*_MEASURES, "trackkm"])
    columns = [*ARCHIVE_COLUMNS, "reason", "position_text", "set_aside"]
    typed.select(*columns).write.partitionBy("set_aside").mode("append").parquet(archive)
    return len(paths)


def archived_readings(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's readings with a usable position."""
    return spark.read.parquet(archive).where("set_aside = 'false'").select(*ARCHIVE_COLUMNS)


def readings_set_aside(spark: SparkSession, archive: str) -> DataFrame:
    """Readings without a usable position: file, line, the reason and the position as it was written."""
    return spark.read.parquet(archive).where("set_aside = 'true'").select("source_file", "line", "reason", "position_text")
