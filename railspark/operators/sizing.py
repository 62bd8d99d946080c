"""Table size and key statistics, computed as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_bytes(fields: Sequence[str]) -> F.Column:
    """UTF-8 length of a row's fields written as compact JSON (NULL fields left out)."""
    return F.octet_length(F.to_json(F.struct(*fields)))


def table_size(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row: ``row_count`` and ``bytes``, the total size of the rows as JSON text."""
    fields = list(fields or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_bytes(fields)), F.lit(0)).cast("bigint").alias("bytes"),
    )


def table_size_sampled(df: DataFrame, key: str, k: int = 10, fields: Sequence[str] | None = None) -> DataFrame:
    """Estimate the JSON size from a fixed sample of exactly ``k`` rows.

    The sample is the ``k`` rows whose key, as decimal text, has the smallest
    MD5 digest: repeatable, and found with a top-k (each task keeps at most
    ``k`` rows).  The sample's bytes are scaled by ``row_count / sampled``.
    The row count and the sample are combined in one aggregate over a union,
    so no join is needed.
    """
    fields = list(fields or df.columns)
    sample = (
        df.select(F.md5(F.col(key).cast("string")).alias("_digest"), row_bytes(fields).alias("_bytes"))
        .orderBy("_digest")
        .limit(k)
    )
    parts = df.select(F.lit(1).alias("_row"), F.lit(0).alias("_sampled"), F.lit(0).alias("_bytes")).unionByName(
        sample.select(F.lit(0).alias("_row"), F.lit(1).alias("_sampled"), F.col("_bytes"))
    )
    totals = parts.agg(
        F.sum("_row").cast("bigint").alias("row_count"),
        F.sum("_sampled").cast("bigint").alias("sampled"),
        F.sum("_bytes").cast("bigint").alias("_sample_bytes"),
    )
    estimate = F.when(
        F.col("sampled") > 0, F.col("_sample_bytes").cast("double") * F.col("row_count") / F.col("sampled")
    ).otherwise(F.lit(0.0))
    return totals.select(
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("sampled"), F.lit(0)).cast("bigint").alias("sampled"),
        estimate.alias("estimate"),
    )


def count_distinct_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL values of each column: ``(table_name, column_name, distinct_values)``.

    All columns of one table are counted in a single pass.
    """
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, distinct_values)"),
    ).select("table_name", "column_name", F.col("distinct_values").cast("bigint"))
