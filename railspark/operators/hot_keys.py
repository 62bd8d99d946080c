"""Many-to-many joins whose hot keys are spread by the pairs they make.

A key on m left and n right rows makes m * n pairs. Ten thousand rows on each side are
a few hundred kilobytes of input but a hundred million pairs, which adaptive skew
splitting does not see, as it looks at input bytes. Here the rows of such a key are dealt
into groups of about ``GROUP_ROWS`` on either side, and every pair of groups is a join
key of its own, so that no task has to make more than about ``GROUP_ROWS`` squared pairs
of one key at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import materialize

GROUP_ROWS = 2048
GROUPS = ("left_group", "right_group")


def hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Keys that make more than ``group_rows`` squared pairs, with the number of groups on each side.

    Returns the key columns, ``_left_groups`` and ``_right_groups``. Both sides are
    counted per key before they meet, so a hot key is one row per task.
    """
    left_rows = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    right_rows = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    groups = [
        F.ceil(F.col(rows) / F.lit(group_rows)).alias(name)
        for rows, name in (("_m", "_left_groups"), ("_n", "_right_groups"))
    ]
    return left_rows.join(right_rows, list(keys)).where(F.col("_m") > F.lit(group_rows**2) / F.col("_n")).select(*keys, *groups)


def deal_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    group_rows: int = GROUP_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Both sides with the columns ``GROUPS``: joined on ``keys`` and these, they give the join on ``keys``.

    ``left_id`` and ``right_id`` name a column that tells the rows of a side apart; rows are
    dealt into groups by its hash, so a repeated task deals them alike. Each row of a hot key is copied once
    per group of the other side; all other rows stay single.
    """
    hot = materialize(hot_keys(left, right, keys, group_rows), "hot-keys")
    if hot.isEmpty():
        none = {name: F.lit(0).cast("long") for name in GROUPS}
        return left.withColumns(none), right.withColumns(none)

    def dealt(side: DataFrame, row_id: str, own: int) -> DataFrame:
        counts = [F.coalesce(F.col(name), F.lit(1).cast("long")) for name in ("_left_groups", "_right_groups")]
        copies = F.sequence(F.lit(0).cast("long"), counts[1 - own] - 1)
        return (
            side.join(hot, list(keys), "left")
            .withColumn(GROUPS[own], F.pmod(F.xxhash64(row_id), counts[own]))
            .withColumn(GROUPS[1 - own], F.explode(copies))
            .drop("_left_groups", "_right_groups")
        )

    return dealt(left, left_id, 0), dealt(right, right_id, 1)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """The inner join of ``left`` and ``right`` on ``keys``, hot keys spread over many tasks.

    See :func:`deal_hot_keys` for the parameters. Keys that are NULL match nothing. Apart
    from ``keys`` the sides must not share column names. Returns the keys once, then the
    left and the right columns.
    """
    columns = [*keys, *[c for c in left.columns if c not in keys], *[c for c in right.columns if c not in keys]]
    lefts, rights = deal_hot_keys(left, right, keys, left_id, right_id, group_rows)
    return lefts.join(rights, [*keys, *GROUPS]).select(*columns)
