"""Joins over column-decomposed tables.

A decomposed table keeps every attribute as its own ``(row_id, value)``
table, as a column store does.  Two join strategies are offered:

* late materialization joins the key columns alone into a join index
  ``(code, left_id, right_id)`` and fetches the other attributes only for
  the row ids that matched;
* early materialization rebuilds whole rows from their columns first and
  then runs one ordinary equi-join.

Both equal the plain inner join on the key: a code on m left rows and n
right rows gives m * n rows; NULL codes match nothing.  Inverted indexes
(value -> sorted row ids) give a third route.  Hot codes are spread over many
tasks by the pairs they make (:mod:`railspark.operators.hot_keys`); every
grouping is partially aggregated before it shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.hot_keys import join_many_to_many


def decompose_columns(df: DataFrame, row_id: str, columns: Sequence[str]) -> dict[str, DataFrame]:
    """One ``(row_id, value)`` table per attribute; NULL values are kept as rows."""
    return {c: df.select(F.col(row_id).alias("row_id"), F.col(c).alias("value")) for c in columns}


def join_index(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Pairs of row ids with equal codes, from two ``(row_id, value)`` key columns.

    Returns ``(code, left_id, right_id)``, one row per matching pair.
    """
    left = left_keys.select(F.col("value").alias("code"), F.col("row_id").alias("left_id"))
    right = right_keys.select(F.col("value").alias("code"), F.col("row_id").alias("right_id"))
    return join_many_to_many(left, right, ["code"], "left_id", "right_id")


def matched_row_ids(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose code occurs in ``other_keys``: a semi-join reduction.

    Both are ``(row_id, value)`` key columns.  Returns ``(row_id, code)``,
    each row id once however many partners it has.  The other side is
    reduced to its distinct codes first, so a hot code costs one row.
    """
    codes = other_keys.select(F.col("value").alias("code")).where(F.col("code").isNotNull()).distinct()
    mine = keys.select("row_id", F.col("value").alias("code"))
    return mine.join(codes, "code", "left_semi").select("row_id", "code")


def reconstruct_tuples(ids: DataFrame, columns: Mapping[str, DataFrame], id_col: str = "row_id") -> DataFrame:
    """Rebuild rows for the given row ids by fetching each attribute from its column.

    ``columns`` maps an output name to its ``(row_id, value)`` table.  A
    column without an entry for an id gives NULL.  All fetches join on the
    row id, so after the first one the rows stay partitioned by it and each
    further column is the only side that moves.
    """
    rows = ids
    for name, column in columns.items():
        fetched = column.select(F.col("row_id").alias(id_col), F.col("value").alias(name))
        rows = rows.join(fetched, id_col, "left")
    return rows


def late_materialized_join(
    left: Mapping[str, DataFrame],
    right: Mapping[str, DataFrame],
    key: str = "code",
    left_fields: Sequence[str] = ("name", "address"),
    right_fields: Sequence[str] = ("faculty",),
) -> DataFrame:
    """Join two decomposed tables by joining their key columns first.

    ``left`` and ``right`` map attribute names to ``(row_id, value)`` tables.
    The join index is built once, from the key columns alone. Semi-joins of the same
    columns give the row ids that have a partner; the attributes are fetched for those
    and attached to each index entry through its own row id, so every pair appears exactly once.
    Returns ``(code, r_row_id, s_row_id, *left_fields, *right_fields)``.
    """
    index = join_index(left[key], right[key]).select(
        "code", F.col("left_id").alias("r_row_id"), F.col("right_id").alias("s_row_id")
    )
    left_ids = matched_row_ids(left[key], right[key]).select("row_id")
    right_ids = matched_row_ids(right[key], left[key]).select("row_id")
    left_rows = reconstruct_tuples(left_ids, {f: left[f] for f in left_fields}).withColumnRenamed("row_id", "r_row_id")
    right_rows = reconstruct_tuples(right_ids, {f: right[f] for f in right_fields}).withColumnRenamed("row_id", "s_row_id")
    joined = index.join(left_rows, "r_row_id").join(right_rows, "s_row_id")
    return joined.select("code", "r_row_id", "s_row_id", *left_fields, *right_fields)


def early_materialized_join(
    left: Mapping[str, DataFrame],
    right: Mapping[str, DataFrame],
    key: str = "code",
    left_fields: Sequence[str] = ("name", "address"),
    right_fields: Sequence[str] = ("faculty",),
) -> DataFrame:
    """Rebuild whole rows from both sides' columns, then join them on the key.

    Rows are rebuilt for every row id of the key column, matched or not.
    """
    left_rows = reconstruct_tuples(
        left[key].select("row_id"), {key: left[key], **{f: left[f] for f in left_fields}}
    ).withColumnRenamed("row_id", "r_row_id")
    right_rows = reconstruct_tuples(
        right[key].select("row_id"), {key: right[key], **{f: right[f] for f in right_fields}}
    ).withColumnRenamed("row_id", "s_row_id")
    joined = join_many_to_many(left_rows, right_rows, [key], "r_row_id", "s_row_id")
    return joined.select(F.col(key).alias("code"), "r_row_id", "s_row_id", *left_fields, *right_fields)


def inverted_index(df: DataFrame, value_col: str = "code", id_col: str = "row_id") -> DataFrame:
    """For each non-NULL value, the ascending distinct ids of the rows holding it.

    Repeated (value, id) pairs are removed by a shuffle on both columns, so
    a hot value is spread over many tasks until its final list is built.
    """
    pairs = df.select(F.col(value_col).alias(value_col), F.col(id_col).alias("_id")).where(
        F.col(value_col).isNotNull()
    )
    pairs = pairs.dropDuplicates([value_col, "_id"])
    return pairs.groupBy(value_col).agg(F.sort_array(F.collect_list("_id")).alias("row_ids"))


def join_posting_lists(left_index: DataFrame, right_index: DataFrame, value_col: str = "code") -> DataFrame:
    """Codes present in both inverted indexes, with each side's id list."""
    left = left_index.select(value_col, F.col("row_ids").alias("left_ids"))
    right = right_index.select(value_col, F.col("row_ids").alias("right_ids"))
    return left.join(right, value_col, "inner")


def join_inverted_index(
    left: DataFrame,
    right: DataFrame,
    key: str = "code",
    left_id: str = "row_id",
    right_id: str = "row_id",
) -> DataFrame:
    """Join two tables through their inverted indexes.

    Each index is cut to the codes that both hold and read out as (code, id) postings,
    whose rows are fetched by id. The postings of a code then meet in groups of bounded
    size, so its lists are never copied whole and its pairs are made by many tasks.
    """
    left_index, right_index = inverted_index(left, key, left_id), inverted_index(right, key, right_id)
    shared = left_index.select(key).join(right_index.select(key), key)
    left_ids = left_index.join(shared, key, "left_semi").select(key, F.explode("row_ids").alias("r_row_id"))
    right_ids = right_index.join(shared, key, "left_semi").select(key, F.explode("row_ids").alias("s_row_id"))
    left_rows = left.select(*[F.col(c).alias("r_row_id" if c == left_id else c) for c in left.columns if c != key])
    right_rows = right.select(
        *[F.col(c).alias("s_row_id" if c == right_id else c) for c in right.columns if c != key]
    )
    return join_many_to_many(
        left_ids.join(left_rows, "r_row_id"), right_ids.join(right_rows, "s_row_id"), [key], "r_row_id", "s_row_id"
    )
