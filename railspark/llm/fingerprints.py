"""Document fingerprints by one-permutation minimum hashing.

Each five-word shingle is hashed once. The top bits of the hash choose one of ``BINS``
bins and the smallest hash of each bin counts, so one pass gives what otherwise takes one
hash function per bin. An empty bin copies a filled one, chosen by an order of its own
that is the same for all documents, which keeps the estimate unbiased also for short texts.
A fingerprint keeps ``BITS`` low-order bits a bin. Two unrelated bins agree by chance once
in ``2 ** BITS``, and the likeness is corrected for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.hashing import mix
from railspark.llm.near_duplicates import shingle_sets
from railspark.session import materialize

BINS = 512
BITS = 4
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_ORDERS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1).astype(np.uint16)
_PLACES = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
_ROWS = 1000


def fingerprint(shingles: np.ndarray) -> bytes:
    """The packed bins of a sorted set of shingle hashes; empty for an empty set."""
    if not len(shingles):
        return b""
    bins = (shingles >> _SHIFT).astype(np.int64)
    least = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[least]
    smallest = np.zeros(BINS, np.uint64)
    smallest[filled] = shingles[least]
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    smallest[empty] = smallest[filled[_ORDERS[empty[:, None], filled].argmin(axis=1)]]
    # Each bin has bits of its own, so that copies of one bin do not all agree by one chance.
    held = (mix(smallest * _PLACES) & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (held[0::2] << BITS | held[1::2]).tobytes()


def likeness(left: bytes, right: bytes) -> float:
    """Estimated overlap of two shingle sets, 0 to 1; two empty sets are alike."""
    if not left or not right:
        return float(left == right)
    differ = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
    agree = (np.count_nonzero(differ >> BITS == 0) + np.count_nonzero(differ & (2**BITS - 1) == 0)) / BINS
    chance = 2.0**-BITS
    return max(0.0, (agree - chance) / (1 - chance))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_FOUND = "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compare(texts: list[str], following: list[str]) -> list[pa.Array]:
    changed = [edited(text, later) for text, later in zip(texts, following, strict=True)]
    own = [fingerprint(s) for s in shingle_sets(pa.array([*texts, *following[-1:]], pa.string()))]
    new = [fingerprint(s) for s in shingle_sets(pa.array(changed, pa.string()))]
    return [
        pa.array([len(text) for text in texts], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed], pa.string()),
        pa.array(own[:-1], pa.binary()),
        pa.array(new, pa.binary()),
        pa.array([likeness(a, b) for a, b in zip(own[:-1], new, strict=True)], pa.float64()),
        pa.array([likeness(a, b) for a, b in zip(own[:-1], own[1:], strict=True)], pa.float64()),
    ]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next; the first and last row of the task also leave with their texts."""
    names = ["doc_id", "text", "edge", *[part.split()[0] for part in _FOUND.split(", ")]]
    ids, texts, kind, first = [], [], None, True

    def edge(place: str, at: int) -> pa.RecordBatch:
        found = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64())]
        return pa.record_batch([pa.array([ids[at]], kind), pa.array([texts[at]]), pa.array([place]), *found], names)

    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            ids += part.column("doc_id").to_pylist()
            texts += [text or "" for text in part.column("text").to_pylist()]
            if first:
                yield edge("first", 0)
                first = False
            if n := len(ids) - 1:
                unset = pa.nulls(n, pa.string())
                yield pa.record_batch([pa.array(ids[:-1], kind), unset, unset, *_compare(texts[:-1], texts[1:])], names)
            ids, texts = ids[-1:], texts[-1:]
    if ids:
        yield edge("last", 0)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", *[part.split()[0] for part in _FOUND.split(", ")]]
    for batch in batches:
        for at in range(batch.num_rows):
            one = batch.slice(at, 1)
            found = _compare(one.column("text").to_pylist(), one.column("following").to_pylist())
            yield pa.record_batch([one.column("doc_id"), *found], names)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` and its edited text, and compare it with both neighbours.

    The edited text has its second half replaced by the start of the next document's text,
    in order of ``doc_id``, the last document being followed by the first. Returns one row
    per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` in hexadecimal, ``near_edited`` and ``near_next``. A null text is
    empty; an empty or blank text has an empty fingerprint. Rows without ``doc_id`` come
    first, and rows of equal ``doc_id`` follow by text.

    Texts are sorted over many tasks. Only the last row of a task lacks its successor; it
    and the next task's first row are kept aside and compared in a second, small step.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()
    placed = docs.select("doc_id", "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
    compared = placed.mapInArrow(_neighbours, f"doc_id {kind}, text string, edge string, {_FOUND}")
    found = materialize(compared.withColumn("task", F.spark_partition_id()))
    # One row for each task that had documents; their texts stay out of the ordering.
    tasks = found.where("edge = 'first'").select("task")
    later = F.lead("task").over(Window.orderBy("task"))
    after = tasks.select("task", later.alias("later")).crossJoin(tasks.agg(F.min("task").alias("start")))
    after = after.select("task", F.coalesce("later", "start").alias("later"))
    heads = found.where("edge = 'first'").select(F.col("task").alias("later"), F.col("text").alias("following"))
    last = found.where("edge = 'last'").select("task", "doc_id", "text").join(after, "task").join(heads, "later")
    rest = last.select("doc_id", "text", "following").mapInArrow(_pairs, f"doc_id {kind}, {_FOUND}")
    whole = found.where("edge is null").drop("text", "edge", "task").unionByName(rest)
    hexadecimal = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return whole.withColumns(hexadecimal)
