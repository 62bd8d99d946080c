"""Near-duplicate documents by a locality-sensitive hashing forest.

Every document becomes its set of distinct five-word shingles. Documents with
equal sets are one entry from there on, so thousands of copies cost one. Each
entry gets labels: sequences of minimum hashes, one sequence per tree.
In a tree sorted by label, neighbours that share the first ``DEPTH`` hashes are
candidates; linking each run of them to its smallest member gives families, the
regions in which links can lie. There are as many trees as it takes for two sets
at the link threshold to share that prefix in one of them but for 1 in 100,000.

A family is checked on full sets. Small ones are checked in one task. A dense
region is divided once more, into blocks of bounded size, and each pair of its
blocks is checked, so that memory is bounded and no link is lost. Only links that join two parts are written, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.frames import by_group, same
from railspark.llm.hashing import mix, set_key, shingle_hashes, text_blocks, word_hashes
from railspark.operators.proximity import connected_roots
from railspark.session import materialize

DEPTH = 5
MISSED = 1e-5
LINK_PERCENT = 85
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 20
_PLACES = mix(np.arange(101, 101 + DEPTH, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for first, end, data, offsets in text_blocks(texts):
        shingles, at = shingle_hashes(*word_hashes(data, offsets))
        for i in range(end - first):
            yield np.unique(shingles[at[i] : at[i + 1]])


def tree_count(percent: int) -> int:
    """Trees needed so that sets overlapping by ``percent`` are candidates but for a share of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 99) / 100) ** DEPTH))


def tree_labels(shingles: np.ndarray, trees: int) -> np.ndarray:
    """One number per tree for the first ``DEPTH`` minimum hashes of its label."""
    multipliers = mix(np.arange(1, trees * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(trees * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        least = np.minimum(least, (multipliers[:, None] * part).min(axis=1))
    labels = (mix(least).reshape(trees, DEPTH) * _PLACES).sum(axis=1, dtype=np.uint64)
    return mix(labels + np.arange(trees, dtype=np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, labels = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            keys.append(set_key(shingles) if len(shingles) else None)
            labels.append(tree_labels(shingles, trees) if len(shingles) else None)
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(labels, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_key", "labels"],
        )


def _families(entries: DataFrame) -> DataFrame:
    """``(set_key, family)`` of every entry that shares a label prefix with another."""
    leaves = entries.select("set_key", F.explode("labels").alias("label"))
    regions = leaves.groupBy("label").agg(F.min("set_key").alias("lo"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = leaves.join(regions, "label").where("set_key > lo").select(F.col("set_key").alias("hi"), "lo")
    roots = materialize(connected_roots(links).select(F.col("node").alias("set_key"), F.col("root").alias("family")))
    return roots.unionByName(roots.select(F.col("family").alias("set_key"), "family").distinct())


def _meetings(entries: DataFrame) -> DataFrame:
    """Where each entry is compared: one place for a small family, one per pair of blocks for a large one."""
    members = materialize(entries.drop("labels").join(_families(entries), "set_key"))
    blocks = members.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_SETS)), F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))
        ).alias("blocks")
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pair = F.struct(F.least("block", "other"), F.greatest("block", "other"))
    return (
        members.join(blocks, "family")
        .select("first_id", "set_key", "family", block.alias("block"), other.alias("other"), "blocks")
        .where("blocks = 1 or block != other")
        .select("first_id", "set_key", F.xxhash64("family", pair).alias("place"))
        .groupBy("first_id", "set_key")
        .agg(F.collect_list("place").alias("places"))
    )


def _sets_at_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, names, sets = [], [], []
        rows = zip(batch.column("set_key"), batch.column("places"), shingle_sets(batch.column("text")), strict=True)
        for wanted, at, shingles in rows:
            name = wanted.as_py()
            if set_key(shingles) != name:
                continue  # another row of the same doc_id
            for place in at.as_py():
                places.append(place)
                names.append(name)
                sets.append(shingles.tobytes())
        yield pa.record_batch(
            [pa.array(places, pa.int64()), pa.array(names, pa.binary()), pa.array(sets, pa.binary())],
            ["place", "set_key", "shingles"],
        )


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set it is connected to by links; exact on full sets."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, (1 << 22) // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        held = np.zeros((n, width), np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        common += held @ held.T
    both = common.astype(np.int64)
    near = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    root = np.arange(n)
    while True:
        least = np.where(near, root[None, :], n).min(axis=1)
        least = np.minimum(least, root)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _links(group: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    rows = dict(zip(group["set_key"].to_pylist(), group["shingles"].to_pylist(), strict=True))
    names = sorted(rows)
    if len(names) < 2:
        return
    root = linked([np.frombuffer(rows[name], np.uint64) for name in names], percent)
    moved = np.flatnonzero(root != np.arange(len(names)))
    yield pa.record_batch(
        [pa.array([names[i] for i in moved], pa.binary()), pa.array([names[root[i]] for i in moved], pa.binary())],
        ["hi", "lo"],
    )


def near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` percent or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept``, true for the row that stands for
    its component. A null, empty or blank text has no shingles and is linked with
    nothing. Repeated rows are copies of each other; if they also share their
    ``doc_id``, all of them carry the same ``kept``. Rows with a null ``doc_id`` join
    components but never name one, unless nothing else is in it: then
    ``component_id`` is null and ``kept`` true.
    """
    described = materialize(docs.select("doc_id", "text").mapInArrow(
        partial(_describe, trees=tree_count(percent)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key binary, labels array<long>"
    ))
    entries = materialize(
        described.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("labels").alias("labels"))
    )
    meetings = _meetings(entries)
    # Always by shuffle: the entries to compare grow with the documents.
    texts = docs.select("doc_id", "text").join(meetings.hint("merge"), same(F.col("doc_id"), F.col("first_id")))
    sets = texts.select("text", "set_key", "places").mapInArrow(
        _sets_at_places, "place long, set_key binary, shingles binary"
    )
    links = by_group(sets, "place", partial(_links, percent=percent), "hi binary, lo binary")
    roots = connected_roots(links).select(F.col("node").alias("set_key"), "root")
    whole = entries.select("set_key", "first_id").join(roots, "set_key", "left")
    whole = whole.select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"))
    smallest = whole.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = whole.join(smallest, "root").select("set_key", "component_id")
    joined = described.drop("labels").join(components, "set_key", "left")
    alone = F.col("set_key").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), same(F.col("doc_id"), component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one row left of each group that ``near_duplicates`` finds at ``percent``.

    The one with the smallest ``doc_id`` stays, with all its columns; one without a
    ``doc_id`` stays only if no other row of the group has one. Rows are told apart by
    their place, so different texts under one ``doc_id``, or under none, all stay. Of rows
    without words that repeat a ``doc_id`` one stays.
    """
    # Written first, so that every later step sees the same row numbers.
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    name = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    judged = materialize(near_duplicates(rows.select(name.alias("doc_id"), F.col("doc.text").alias("text")), percent))
    empty = judged.where("n_shingles = 0 and not doc_id.unnamed").select("doc_id.id", "doc_id.row")
    first = empty.groupBy("id").agg(F.min("row").alias("first"))
    repeated = empty.join(first, "id").where("row > first").select("row")
    removed = judged.where("not kept").select("doc_id.row").unionByName(repeated)
    return rows.join(removed, "row", "left_anti").select("doc.*")
