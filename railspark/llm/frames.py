"""Small helpers shared by the corpus operators: shared intermediate tables and groups in task order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_group(
    df: DataFrame,
    key: str,
    work: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Give each group of equal ``key`` to ``work`` as one Arrow table, many groups to a task.

    Groups must be bounded: callers split large ones into several keys first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = batch.column(key).to_pylist()
            start = 0
            for i, value in enumerate(keys):
                if value != last:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    if held:
                        yield from work(pa.Table.from_batches(held))
                    held, start, last = [], i, value
            if len(keys) > start:
                held.append(batch.slice(start))
        if held:
            yield from work(pa.Table.from_batches(held))

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, schema)


def same(left: Column, right: Column) -> Column:
    """Equality that also holds between two nulls."""
    return left.eqNullSafe(right)
