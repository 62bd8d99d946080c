"""A gapless global ordinal, and the row selections built on it.

Raw readings are numbered 1, 2, 3, ... in (file name, line) order, the
counter running on across files.  One export file may hold a large share of
all rows, so numbering must not group by file.  Instead the rows are range
partitioned on the full ordering key (a hot file is split across many
ranges by its line numbers), sorted within each range, and given a position
inside their range.  A tiny table of per-range counts, one row per
partition, is prefix-summed and broadcast back as offsets.  The tagged rows
are written once as a Parquet table in the shared work folder, so the
counting pass and the numbering pass see the same rows with the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.session import materialize

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33

READING_ORDER = ("source_file", "line_no")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str] = READING_ORDER,
    seq_col: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``seq``: the 1-based position of each row in ``order_by`` order.

    Rows equal in all ``order_by`` columns take consecutive numbers.  The
    result does not depend on how the input is split.  Only the columns of
    ``df`` travel through the sort, so select what later steps need first.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = materialize(ranged.sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row"), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")
    )
    # One row per partition: the prefix sum runs over the partition count,
    # never over the data.
    offsets = counts.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    seq = (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).alias(seq_col)
    return numbered.select(seq, *[F.col(c) for c in df.columns])


def number_in_groups(df: DataFrame, group: str, order_by: Sequence[str], position_col: str = "position") -> DataFrame:
    """Add the 1-based position of each row among the rows of equal ``group``, in ``order_by`` order.

    Built on :func:`number_rows`, so a group that holds a large share of all
    rows is still spread over many tasks. Rows without a ``group`` are left out.
    """
    numbered = number_rows(df.where(F.col(group).isNotNull()), [group, *order_by], "_seq")
    firsts = numbered.groupBy(group).agg(F.min("_seq").alias("_first"))
    position = (F.col("_seq") - F.col("_first") + 1).alias(position_col)
    return numbered.join(firsts, group).select(*df.columns, position)


def sample_every_nth(numbered: DataFrame, n: int = 11, seq_col: str = "seq") -> DataFrame:
    """Rows whose ordinal is divisible by ``n``: the n-th, 2n-th, ... rows."""
    if n < 1:
        raise ValueError("n must be positive")
    return numbered.where(F.pmod(F.col(seq_col), F.lit(n)) == 0)


def assign_batches(
    numbered: DataFrame, size: int = 20_000, keep_partial: bool = True, seq_col: str = "seq"
) -> DataFrame:
    """Add ``batch = (seq - 1) div size + 1``: consecutive batches of ``size`` rows.

    With ``keep_partial`` false, rows of a last batch shorter than ``size``
    are dropped; that needs the row count, one counting job.
    """
    if size < 1:
        raise ValueError("size must be positive")
    batched = numbered.withColumn("batch", F.floor((F.col(seq_col) - 1) / F.lit(size)).cast("long") + 1)
    if keep_partial:
        return batched
    full = (numbered.count() // size) * size
    return batched.where(F.col(seq_col) <= F.lit(full))


def place_in_order(
    df: DataFrame,
    key: str,
    partitions: int | None = None,
    rows_per_partition: int = 2_000_000,
) -> DataFrame:
    """Rows placed in ascending ``key`` order across partitions and sorted inside each.

    ``key`` is a dense 1-based ordinal (a reading number or a batch number),
    so even ranges are computed from its maximum instead of sampling the
    data as a range partitioning would; the maximum and the row count come
    from one small aggregate.  Equal keys share a partition, and partition i
    holds smaller keys than i + 1.  By default the partition count follows
    the data: about ``rows_per_partition`` rows each, at least the cluster's
    parallelism and at most one partition per key.
    """
    spark = df.sparkSession
    stats = df.agg(F.max(key).alias("top"), F.count(F.lit(1)).alias("rows")).first()
    top = int(stats["top"] or 1)
    if partitions is None:
        by_size = -(-int(stats["rows"]) // rows_per_partition)
        partitions = min(top, max(spark.sparkContext.defaultParallelism, by_size))
    # Exact integer arithmetic: (key - 1) * partitions div top lies in [0, partitions).
    slot = F.expr(f"CAST(((`{key}` - 1) * {partitions}) DIV {top} AS INT)")
    return df.repartitionById(partitions, slot).sortWithinPartitions(key)
