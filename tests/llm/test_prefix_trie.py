"""The conversation trie against one built in memory, on conversations made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from railspark.llm import prefix_trie
from railspark.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(turns, ids=()):
    """Nodes by (smallest member, depth), from turns as tuples."""
    spoken = defaultdict(list, {c: [] for c in ids})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            spoken[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, said in sorted(spoken.items()):
        path = tuple(turn[2:] for turn in sorted(said))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = own + sum(saved[p] for p in children[path])
    return {
        (found[0], len(path)): (
            members[path[:-1]][0] if path else None, len(found), len(children[path]), leaves[path], saved[path],
            hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest(),
        )
        for path, found in members.items()
    }


def nodes_of(trie):
    rows = trie.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def _talks():
    rng = random.Random(4)
    talks = {c: [(rng.choice("ua"), rng.choice(["hi", "é", "no", None])) for _ in range(rng.randint(0, 14))] for c in range(-3, 60)}
    long = [("u", str(n % 7)) for n in range(150)]
    talks |= {100: long, 101: long[:80], 102: long[:80] + [("u", "x")] * 30, 103: long, 104: long[:16]}
    return [(c, turn if turn else None, role, text) for c, said in talks.items() for turn, (role, text) in enumerate(said)]


@pytest.mark.parametrize(("band", "segment", "listed"), [(8, 4096, 50_000), (2, 16, 2)])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, band, segment, listed):
    monkeypatch.setattr(prefix_trie, "_SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "_LISTED", listed)
    monkeypatch.setattr(prefix_trie.subtree_sums, "__defaults__", (band,))
    turns = _talks()
    odd = [*turns, *turns[5:9], (None, 1, "u", "lost"), (200, None, None, None)]
    frame = spark.createDataFrame([(*turn, "x") for turn in odd], f"{SCHEMA}, depth string")
    silent = spark.createDataFrame([(c,) for c in (300, 301, 5, None)], "conv_id long")
    assert nodes_of(conversation_trie(frame, silent)) == plain_trie(odd, (300, 301, 5))


def test_without_conversations_there_is_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = conversation_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,)], "conv_id long"))
    assert nodes_of(alone) == plain_trie([], (3,))
