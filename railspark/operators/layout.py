"""Placing rows into partitions, and looking at where they landed.

Placements are real shuffles (``repartitionById`` / ``repartition``), so a
partition number read back with ``spark_partition_id()`` is where the row
physically is.  These layouts exist for co-located processing of equal keys;
Spark's own joins do not need them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_partition_of(key: str | Column, n: int) -> Column:
    """``key mod n``, non-negative; NULL goes to 0."""
    k = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.pmod(k, F.lit(n)), F.lit(0)).cast("int")


def range_partition_of(key: str | Column, bounds: Sequence[int]) -> Column:
    """The number of ``bounds`` not greater than ``key``; NULL goes to 0."""
    k = F.col(key) if isinstance(key, str) else key
    if list(bounds) != sorted(bounds):
        raise ValueError("bounds must be ascending")
    count = F.lit(0)
    for b in bounds:
        count = count + F.when(k >= F.lit(b), 1).otherwise(0)
    return F.when(k.isNull(), F.lit(0)).otherwise(count).cast("int")


def layout_by_hash(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Rows placed so that equal integer keys share a partition: ``key mod n``."""
    return df.repartitionById(n, hash_partition_of(key, n))


def layout_by_range(df: DataFrame, key: str, bounds: Sequence[int] = (21, 31)) -> DataFrame:
    """Rows placed by explicit ascending split points: ``len(bounds) + 1`` partitions."""
    return df.repartitionById(len(bounds) + 1, range_partition_of(key, bounds))


def layout_round_robin(df: DataFrame, n: int) -> DataFrame:
    """Rows spread evenly over ``n`` partitions, whatever their content."""
    return df.repartition(n)


def tag_partition(df: DataFrame, base: int = 0, name: str = "partition_id") -> DataFrame:
    """Each row labelled with the number of the partition holding it, from ``base``."""
    return df.withColumn(name, (F.spark_partition_id() + F.lit(base)).cast("int"))


def partition_counts(placed: DataFrame, n: int) -> DataFrame:
    """Rows in every partition 0..n-1 of a placed table, empty partitions included.

    The per-partition counts are a partial aggregation; the n partition
    numbers come from ``spark.range`` and are outer-joined, so an empty
    partition shows 0.
    """
    counts = placed.groupBy(F.spark_partition_id().alias("partition_no")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    all_parts = placed.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_no"))
    return all_parts.join(counts, "partition_no", "left").select(
        "partition_no", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
