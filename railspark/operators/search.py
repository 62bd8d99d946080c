"""Exact-match search over a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_exact(docs: DataFrame, field: str, value: str) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly (case, spaces and Unicode matter).

    A plain column predicate, so a columnar source can push it into its scan.
    NULL matches nothing.
    """
    return docs.where(F.col(field) == F.lit(value))


def count_matches(docs: DataFrame, field: str = "trackname", value: str = "MLDD") -> DataFrame:
    """One row: ``value`` and ``matches``, the number of matching documents (0 if none)."""
    matched = filter_exact(docs, field, value).agg(F.count(F.lit(1)).alias("matches"))
    return matched.select(F.lit(value).alias("value"), F.col("matches").cast("bigint"))
