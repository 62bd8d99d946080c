"""Alerts for trains that run faster than allowed, raised as their readings stream in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railspark.operators.maintenance import judging_limits
from railspark.operators.nearest import broadcast_if_small
from railspark.session import materialize
from railspark.streaming.store import replace_batch, stream_to_store


def limits_at_points(points: DataFrame, limits: DataFrame) -> DataFrame:
    """The speed limit at every surveyed km post, computed once for a stream."""
    posts = points.select(F.col("track_name").alias("trackname"), F.col("track_km").alias("trackkm")).distinct()
    return broadcast_if_small(materialize(judging_limits(posts, limits)))


def overspeed_alerts(judged: DataFrame) -> DataFrame:
    """One row per spell of overspeeding: readings of a file above their limit with none within it between.

    ``judged`` has ``file_name``, ``line_no``, ``kmh``, ``trackname``, ``trackkm`` and
    ``limit_kmh``; readings without a speed are passed over. Feed files are bounded.
    """
    by_line = Window.partitionBy("file_name").orderBy("line_no")
    over = F.col("kmh") - F.col("limit_kmh")
    speeds = judged.where("kmh IS NOT NULL").withColumn("_over", over)
    spells = speeds.withColumn("_spell", F.count_if(F.col("_over") <= 0).over(by_line)).where("_over > 0")
    alerts = spells.groupBy("file_name", "_spell").agg(
        F.min(F.struct("line_no", "trackname", "trackkm")).alias("_first"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("readings"),
        F.max("_over").alias("max_over"),
    )
    return alerts.select(
        "file_name", F.col("_first.line_no").alias("first_line"), "last_line", "readings", "_first.trackname", "_first.trackkm", "max_over"
    )


def stream_overspeed_alerts(
    placed: DataFrame,
    limits: DataFrame,
    fmt: str,
    options: Mapping[str, str],
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Store the alerts of each micro-batch as it arrives, once, also if the batch is repeated.

    ``placed`` comes from ``stream_nearest_track`` and ``limits`` from :func:`limits_at_points`.
    A file is read in one micro-batch, so no spell is cut.
    """

    def write(batch: DataFrame, number: int, fmt: str, options: Mapping[str, str]) -> None:
        replace_batch(overspeed_alerts(batch), number, fmt, options, ("file_name", "first_line"))

    judged = placed.select("file_name", "line_no", "kmh", "trackname", "trackkm").join(limits, ["trackname", "trackkm"])
    return stream_to_store(judged, fmt, options, checkpoint, trigger, write)
