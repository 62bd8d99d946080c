"""Validation and cleaning of raw readings and of the surveyed lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.geo import finite_number, parsed_number, usable_latitude, usable_longitude

ROW_KEY = ["source_file", "line_no"]

# Whole raw lines that one task compares, a few hundred MB.
LINES_PER_TASK = 600_000


def dedupe_lines(raw: DataFrame, key: list[str] | None = None, identical_copies: bool = True) -> DataFrame:
    """One row per (file, line), keeping one copy of a repeated line.

    Repeated lines of a raw table are identical rows, so by default the
    whole row is deduplicated: a hash aggregation on all columns, which drops
    copies map-side and spreads one large file over many tasks.  With
    ``identical_copies=False`` any one row per key is kept instead (a
    sort-based aggregation, slower).
    """
    if identical_copies:
        return raw.distinct()
    return raw.dropDuplicates(key or ROW_KEY)


def dedupe_wide_lines(raw: DataFrame) -> DataFrame:
    """:func:`dedupe_lines` for rows with all their columns.

    Few lines are repeated, so looking for copies before the shuffle would only fill memory with
    whole rows.  Lines are dealt by file and line first, at most about ``LINES_PER_TASK`` to a task.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // LINES_PER_TASK))
    return dedupe_lines(raw.repartition(tasks, *ROW_KEY))


def quarantine_reason(lat: str = "latitude", lon: str = "longitude") -> F.Column:
    """Why a reading's position cannot be used, or NULL for a good reading.

    ``missing_coordinate`` when either is NULL; else ``bad_coordinate`` when
    either is not a usable coordinate; else ``lost_fix`` when both read as 0.
    """
    la, lo = parsed_number(lat), parsed_number(lon)
    # Each use of a coordinate parses its text again, so a range is tested without asking for the value too.
    usable = F.coalesce((F.abs(la) <= 90) & (F.abs(lo) <= 180), F.lit(False))
    return (
        F.when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit("missing_coordinate"))
        .when(~usable, F.lit("bad_coordinate"))
        .when((la == 0) & (lo == 0), F.lit("lost_fix"))
    )


def classify_readings(readings: DataFrame) -> DataFrame:
    """Readings with ``reason`` (NULL when good) and ``outcome``: good or quarantined."""
    with_reason = readings.withColumn("reason", quarantine_reason())
    return with_reason.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantined"))
    )


def lookup_problems(points: DataFrame) -> DataFrame:
    """Surveyed points with unusable coordinates or a repeated position.

    One row per problem point: ``number``, ``problem`` and ``first_number``.
    ``bad_coordinate`` when lat or lon is NULL or unusable (first_number
    NULL); ``repeated_position`` when the position, compared as numbers,
    equals that of a point with a smaller number, first_number being the
    smallest such.  Positions are grouped (partial aggregation) and joined
    back, so a crowded position costs one group, not pairs.
    """
    parsed = points.select("number", usable_latitude("lat").alias("plat"), usable_longitude("lon").alias("plon"))
    bad = parsed.where(F.col("plat").isNull() | F.col("plon").isNull()).select(
        "number", F.lit("bad_coordinate").alias("problem"), F.lit(None).cast("bigint").alias("first_number")
    )
    good = parsed.where(F.col("plat").isNotNull() & F.col("plon").isNotNull())
    firsts = good.groupBy("plat", "plon").agg(F.min("number").alias("first_number"))
    repeated = (
        good.join(firsts, ["plat", "plon"], "inner")
        .where(F.col("number") > F.col("first_number"))
        .select("number", F.lit("repeated_position").alias("problem"), "first_number")
    )
    return bad.unionByName(repeated)


def run_summary(readings: DataFrame) -> DataFrame:
    """Per export file: lines, repeated copies, time range, top speed and located lines.

    Measures are used when their text reads as a finite number.  Lines are
    first reduced to one row per (file, line) with its copy count, then
    summed per file; both steps aggregate partially, so a very large file
    never gathers in one task.
    """
    usable = usable_latitude("latitude").isNotNull() & usable_longitude("longitude").isNotNull()
    lines = readings.groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(finite_number("somat_time")).alias("_first"),
        F.max(finite_number("somat_time")).alias("_last"),
        F.max(finite_number("kmh")).alias("_kmh"),
        F.max(usable.cast("int")).alias("_located"),
    )
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.min("_first").alias("first_somat"),
        F.max("_last").alias("last_somat"),
        F.max("_kmh").alias("max_kmh"),
        F.sum("_located").cast("bigint").alias("located"),
    )
