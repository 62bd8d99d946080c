"""Lost GPS positions, filled in from the readings around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.geo import finite_number, usable_latitude, usable_longitude
from railspark.operators.nearest import join_nearest_track
from railspark.operators.quality import dedupe_lines, quarantine_reason

SEGMENT_LINES = 100_000


def repaired_readings(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Every reading, once per file and line, with a usable position where there can be one, on the track.

    Adds ``lat`` and ``lon``: the reading's own good position, or one in proportion to
    time between the nearest readings of its file, by line, that have a good position and
    a time. It is filled in only if the reading's own time lies between theirs.
    ``position`` says ``good``, ``filled`` or ``lost``; ``gap_seconds`` is the time
    between the two readings used. ``geocode``, ``trackkm`` and ``trackname`` follow from ``lat`` and ``lon``.

    Files are read in segments of ``SEGMENT_LINES`` lines, which hand on only their first
    and last good reading.
    """
    good = quarantine_reason().isNull()
    time = finite_number("somat_time")
    place = F.struct("line_no", time.alias("t"), usable_latitude("latitude").alias("lat"), usable_longitude("longitude").alias("lon"))
    segment = F.floor(F.col("line_no") / SEGMENT_LINES).alias("_segment")
    anchor = F.when(good & time.isNotNull(), place).alias("_anchor")

    # Copies of a line change neither the first nor the last good reading.
    # "So far" in either direction: a frame that ends with the group is computed anew for every row.
    earlier = Window.partitionBy("source_file").orderBy("_segment")
    later = Window.partitionBy("source_file").orderBy(F.desc("_segment"))
    edges = (
        readings.select("source_file", segment, anchor)
        .groupBy("source_file", "_segment")
        .agg(F.min("_anchor").alias("_first"), F.max("_anchor").alias("_last"))
        .select(
            "source_file",
            "_segment",
            F.max("_last").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
            F.min("_first").over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("_later"),
        )
    )
    segments = Window.partitionBy("source_file", "_segment")
    onward, backward = (segments.orderBy(line).rowsBetween(Window.unboundedPreceding, 0) for line in (F.asc("line_no"), F.desc("line_no")))
    around = (
        dedupe_lines(readings)
        .select("*", segment, anchor, good.alias("_good"), time.alias("_t"))
        .withColumn("_before", F.max("_anchor").over(onward))
        .withColumn("_after", F.min("_anchor").over(backward))
        .join(edges, ["source_file", "_segment"])
        .withColumn("_before", F.coalesce("_before", "_earlier"))
        .withColumn("_after", F.coalesce("_after", "_later"))
    )
    gap = F.col("_after.t") - F.col("_before.t")
    filled = ~F.col("_good") & (gap > 0) & F.col("_t").between(F.col("_before.t"), F.col("_after.t"))
    share = (F.col("_t") - F.col("_before.t")) / gap

    def coordinate(name: str, own: Column) -> Column:
        between = F.col(f"_before.{name}") + (F.col(f"_after.{name}") - F.col(f"_before.{name}")) * share
        return F.when(F.col("_good"), own).when(filled, between).alias(name)

    repaired = around.select(
        *readings.columns,
        coordinate("lat", usable_latitude("latitude")),
        coordinate("lon", usable_longitude("longitude")),
        F.when(F.col("_good"), "good").when(filled, "filled").otherwise("lost").alias("position"),
        F.when(filled, gap).alias("gap_seconds"),
    )
    return join_nearest_track(repaired, points, "lat", "lon")
