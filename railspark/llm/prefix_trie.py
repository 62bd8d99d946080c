"""The prefix trie of many conversations, with totals for every subtree.

Conversations that start alike share their first turns. A node stands for one sequence
of first turns; it is named by its depth and the smallest ``conv_id`` that starts so.

Subtree totals are rolled up in bands of ``BAND`` depths. Each node first adds its
figures to its ancestors within its own band only. The nodes at the top of the bands form
a trie ``BAND`` times as shallow, which is totalled in the same way; each completed
total then goes to the ancestors within the band above. So a node makes at most ``BAND``
rows, and a trie of any depth needs only a few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.operators.ordinal import number_in_groups
from railspark.session import materialize

BAND = 8
_SEGMENT = 4096
_LISTED = 50_000
_NODE = ["conv_id", "depth"]


def _with_prefix_keys(steps: DataFrame) -> DataFrame:
    """Name the turns up to each one by ``key``, and those before it by ``earlier``.

    A key is the exclusive or of a 128-bit hash of every turn with its place. Long
    conversations are cut into segments whose keys are then put together.
    """
    keyed = steps.withColumn("segment", F.floor((F.col("depth") - 1) / _SEGMENT)).select(
        "conv_id", "segment", "depth", "n_bytes", *[F.xxhash64("depth", part).alias(part) for part in ("a", "b")]
    )
    inside = Window.partitionBy("conv_id", "segment").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    whole = keyed.groupBy("conv_id", "segment").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    edges = whole.select(
        "conv_id", "segment", *[F.coalesce(F.bit_xor(part).over(before), F.lit(0)).alias(f"{part}0") for part in ("a", "b")]
    )
    upto = [F.bit_xor(part).over(inside).bitwiseXOR(F.col(f"{part}0")).alias(f"{part}1") for part in ("a", "b")]
    return keyed.join(edges, ["conv_id", "segment"]).select("conv_id", "depth", "n_bytes", *upto)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation the nodes it passes, from the root (depth 0) to its last turn.

    Returns ``conv_id``, ``depth``, ``node`` (the smallest conversation through the same
    node), ``n_convs`` (how many pass it) and ``n_bytes`` (UTF-8 length of the node's last text).
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digests = [F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in enumerate("ab")]
    spoken = turns.select("conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("n_bytes"), *digests)
    steps = _with_prefix_keys(number_in_groups(spoken, "conv_id", ["turn", "role", "a", "b"], "depth"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    nothing = F.lit(0).cast("long")
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", *[nothing.alias(name) for name in ("depth", "n_bytes", "a1", "b1")]
    )
    passed = materialize(steps.unionByName(roots), "paths")
    shared = passed.groupBy("depth", "a1", "b1").agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"))
    # From a written table the join can split nodes that very many conversations pass.
    shared = materialize(shared, "shared")
    return materialize(passed.join(shared, ["depth", "a1", "b1"]).drop("a1", "b1"), "paths")


def subtree_sums(paths: DataFrame, own: DataFrame, deepest: int, band: int = BAND) -> DataFrame:
    """For each node the sum of ``own`` over its subtree.

    ``own`` has ``conv_id`` and ``depth`` of a node or of any place on a path, and
    figures to add up. The result has the same columns, a row for each node that any of
    them reaches.
    """
    figures = [name for name in own.columns if name not in _NODE]
    line = Window.partitionBy("conv_id", F.floor(F.col("depth") / band)).orderBy("depth")
    above = paths.select("conv_id", "depth", F.collect_list(F.struct(F.col("node").alias("conv_id"), "depth")).over(line).alias("above"))

    def to_ancestors(own: DataFrame) -> DataFrame:
        spread = own.join(above, _NODE).select(F.explode("above").alias("to"), *figures)
        return spread.groupBy("to").agg(*[F.sum(name).alias(name) for name in figures]).select("to.*", *figures)

    if deepest < band:
        return to_ancestors(own)
    level = F.floor(F.col("depth") / band)
    tops = F.col("depth") % band == 0
    partial = materialize(to_ancestors(own).where(tops).withColumn("depth", level), "bands")
    complete = subtree_sums(paths.where(tops).withColumn("depth", level), partial, deepest // band, band)
    carried = complete.where("depth > 0").withColumn("depth", F.col("depth") * band - 1)
    return to_ancestors(own.unionByName(carried))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of conversations that end at one node into one text each."""
    node, first, ids = None, None, []

    def run() -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([x], pa.int64()) for x in (*node, first)] + [pa.array([",".join(map(str, ids))])],
            ["node", "depth", "first", "ids"],
        )

    for batch in batches:
        for *here, conv_id in zip(*(batch.column(name).to_pylist() for name in ("node", "depth", "conv_id")), strict=True):
            if here != node or len(ids) == _LISTED:
                if ids:
                    yield run()
                node, first, ids = here, conv_id, []
            ids.append(conv_id)
    if ids:
        yield run()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the texts of each node one after the other, so that none is held whole."""
    node, digest = None, None

    def result() -> pa.RecordBatch:
        columns = [pa.array([x], pa.int64()) for x in node] + [pa.array([digest.hexdigest()])]
        return pa.record_batch(columns, ["conv_id", "depth", "ends_sha256"])

    for batch in batches:
        for *here, ids in zip(*(batch.column(name).to_pylist() for name in ("node", "depth", "ids")), strict=True):
            if here == node:
                digest.update(b",")
            else:
                if node:
                    yield result()
                node, digest = here, hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield result()


def ends_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas."""
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("end.*", "conv_id")
    order = ["node", "depth", "conv_id"]
    listed = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _listed, "node long, depth long, first long, ids string"
    )
    grouped = listed.repartition("node", "depth").sortWithinPartitions("node", "depth", "first")
    return grouped.mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) may name further ones without a turn. Turns are
    ordered by ``turn``, a missing one first; equal ones by role, then by a hash of the
    text, and repeated rows are turns of their own. A null role or text counts as empty.
    Rows without ``conv_id`` (a whole number) are left out, and further columns are ignored. Without any
    conversation there is no node.

    Returns per node: ``conv_id``, its smallest conversation; ``depth``, the turns up to
    it; ``parent_conv_id``; ``n_convs``, the conversations through it; ``n_children``;
    ``n_leaves``, the childless nodes in its subtree; ``saved_tokens``, the bytes of text
    in its subtree that need not be processed again when shared turns are processed
    once; ``ends_sha256``, a digest of the ids of the conversations that end there.
    """
    paths = conversation_paths(turns, conversations)
    parents = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = paths.where("conv_id = node").drop("node").join(parents, _NODE, "left")
    children = (
        nodes.where("depth > 0")
        .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    nodes = materialize(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "nodes")
    own = nodes.select(
        *_NODE,
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    totals = subtree_sums(paths, own, deepest)
    nowhere: Column = F.lit(hashlib.sha256().hexdigest())
    return (
        nodes.join(totals, _NODE)
        .join(ends_digests(paths), _NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", nowhere).alias("ends_sha256"),
        )
    )
