"""Checks on the stream feed as delivered: files sent again under a new number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per feed file: line count, first arrival and an order-aware content hash.

    The hash XORs two independent 64-bit and 32-bit hashes of every
    (line number, text) pair, so it is computed by partial aggregation (no
    file is ever gathered in one place) and two files agree only when the
    same lines sit at the same positions.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("arrived_at").alias("arrived_at"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.hash("line_no", "line")).alias("_h2"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats a file that arrived earlier.

    For each such file: ``first_file``, the earliest file with the same
    content (ties by name), its line count and ``delay_hours`` between the
    two arrivals.  Files are grouped by fingerprint, a handful of copies per
    group.
    """
    prints = file_fingerprints(lines)
    key = ["_h1", "_h2", "lines"]
    firsts = prints.groupBy(*key).agg(
        F.min(F.struct("arrived_at", "file_name")).alias("_first")
    )
    joined = prints.join(firsts, key).where(F.col("file_name") != F.col("_first.file_name"))
    delay = (
        F.unix_micros(F.col("arrived_at").cast("timestamp"))
        - F.unix_micros(F.col("_first.arrived_at").cast("timestamp"))
    ) / F.lit(3.6e9)
    return joined.select(
        "file_name", F.col("_first.file_name").alias("first_file"), "lines", delay.alias("delay_hours")
    )
