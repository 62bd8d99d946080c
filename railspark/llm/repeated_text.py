"""Remove text that occurs more than once anywhere in a corpus, to the byte.

A string of ``LENGTH`` bytes is repeated if it starts at two places. Comparing every start
with every other needs a sorted order of all suffixes; here anchors narrow that down first.
In every such string the piece of ``ANCHOR`` bytes with the smallest hash is its anchor, so
equal strings have equal anchors at equal places. About one byte in fifty is an anchor.

Only anchors that occur twice are looked at again. If one also has the same surroundings
twice, ``SIDE`` bytes either way, every string around it is repeated. Of each surrounding one
place sends its bytes to be compared with the others of that anchor, so a thousand copies of
a text cost no more bytes than one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.hashing import mix, rolling_hashes, text_blocks
from railspark.session import materialize

LENGTH = 200
ANCHOR = 100
SIDE = LENGTH - ANCHOR
COMMON = 50_000
_CHUNK = 4096
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LEFT = mix(np.arange(1001, 1001 + SIDE, dtype=np.uint64)) | np.uint64(1)
_RIGHT = mix(np.arange(2001, 2001 + SIDE, dtype=np.uint64)) | np.uint64(1)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """The best value in every run of ``width`` values."""
    rows = np.concatenate([values, np.full(-len(values) % width, fill, np.uint64)]).reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    back = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and surroundings of a text's anchors: at least one in every ``LENGTH`` bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = rolling_hashes(data, ANCHOR)
    least = _sliding(hashes, SIDE + 1, np.minimum, np.iinfo(np.uint64).max)
    padded = np.concatenate([np.zeros(SIDE, np.uint64), least, np.zeros(SIDE, np.uint64)])
    at = np.flatnonzero(_sliding(padded, SIDE + 1, np.maximum, 0) == hashes)
    return at, hashes[at], surroundings(hashes, at)


def surroundings(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the bytes around each anchor: up to ``SIDE`` on either side, as far as the text goes."""
    before = np.minimum(at, SIDE)
    after = np.minimum(len(hashes) - 1 - at, SIDE)
    sides = mix(mix(hashes[at - before]) + hashes[at + after])
    return mix(sides + (before * LENGTH + after).astype(np.uint64))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for first, end, data, offsets in text_blocks(batch.column("text")):
        for i in range(end - first):
            yield first + i, data[offsets[i] : offsets[i + 1]]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        owners, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        hashes, around = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for i, data in _texts(batch):
            at, found, sides = anchors(data)
            owners.append(np.full(len(at), rows[i]))
            places.append(at)
            hashes.append(found)
            around.append(sides)
        columns = (
            np.concatenate(hashes).view(np.int64),
            np.concatenate(around).view(np.int64),
            np.concatenate(owners),
            np.concatenate(places).astype(np.int32),
        )
        yield pa.record_batch([pa.array(column) for column in columns], ["anchor", "around", "row", "place"])


def _cut_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes on either side of each wanted anchor."""
    names = ["anchor", "row", "place", "left", "right"]
    types = pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()
    for batch in batches:
        wanted, rows = batch.column("anchors"), batch.column("row").to_numpy()
        columns: list[list] = [[], [], [], [], []]
        for i, data in _texts(batch):
            text = data.tobytes()
            for anchor in wanted[i].as_py():
                at = anchor["place"]
                after = at + ANCHOR
                values = anchor["anchor"], rows[i], at, text[max(0, at - SIDE) : at], text[after : after + SIDE]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _padded(column: pa.Array, right_aligned: bool) -> tuple[np.ndarray, np.ndarray]:
    values = column.to_pylist()
    joined = b"".join(v.rjust(SIDE, b"\0") if right_aligned else v.ljust(SIDE, b"\0") for v in values)
    return np.frombuffer(joined, np.uint8).reshape(-1, SIDE), np.array([len(v) for v in values])


def start_hashes(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """For each anchor and each number of bytes before it, a hash of the ``LENGTH`` bytes from there.

    Where the text is too short for that string the hash is 0.
    """
    left, before = _padded(table["left"], True)
    right, after = _padded(table["right"], False)
    zero = np.zeros((len(left), 1), np.uint64)
    lefts = np.concatenate([zero, np.cumsum(_BYTES[left[:, ::-1]] * _LEFT, axis=1, dtype=np.uint64)], axis=1)
    rights = np.concatenate([zero, np.cumsum(_BYTES[right] * _RIGHT, axis=1, dtype=np.uint64)], axis=1)
    own = table["anchor"].to_numpy().view(np.uint64)[:, None]
    steps = np.arange(SIDE + 1, dtype=np.uint64)
    hashes = mix(mix(own + steps) + lefts + mix(rights[:, ::-1] + steps))
    used = np.arange(SIDE + 1)
    hashes[(used > before[:, None]) | (SIDE - used > after[:, None])] = 0
    return hashes


def _runs(rows: np.ndarray, places: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring repeated starts around each anchor."""
    marked = np.pad(repeated[:, ::-1], ((0, 0), (1, 1))).astype(np.int8)
    change = np.diff(marked, axis=1)
    owner, first = np.nonzero(change == 1)
    end = np.nonzero(change == -1)[1]
    start = places[owner].astype(np.int64) - SIDE
    return pa.record_batch([pa.array(rows[owner]), pa.array(start + first), pa.array(start + end)], ["row", "first", "end"])


def _repeated_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of anchor; whole groups are compared, many at a time."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        hashes = start_hashes(table)
        order = np.argsort(hashes, axis=0)
        ordered = np.take_along_axis(hashes, order, 0)
        same = (ordered[1:] == ordered[:-1]) & (ordered[1:] != 0)
        twice = np.zeros(hashes.shape, bool)
        twice[1:] |= same
        twice[:-1] |= same
        repeated = np.zeros(hashes.shape, bool)
        np.put_along_axis(repeated, order, twice, 0)
        return _runs(table["row"].to_numpy(), table["place"].to_numpy(), repeated)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, _CHUNK):
            held.append(batch.slice(at, _CHUNK))
            table = pa.Table.from_batches(held)
            keys = table["anchor"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield compare(table.slice(0, whole).combine_chunks())
                held = table.slice(whole).to_batches()
    if held:
        yield compare(pa.Table.from_batches(held).combine_chunks())


def _each_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _CHUNK):
            part = batch.slice(at, _CHUNK)
            hashes = start_hashes(part)
            owner, before = np.nonzero(hashes)
            columns = hashes[owner, before].view(np.int64), part["row"].to_numpy()[owner], part["place"].to_numpy()[owner] - before
            yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], ["start", "row", "first"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for batch in batches:
        found = []
        runs = batch.column("runs")
        for i, data in _texts(batch):
            if not runs[i].is_valid:
                found.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                continue
            spans = runs[i].values.flatten()
            first = np.maximum(spans[0].to_numpy(), 0)
            end = np.minimum(spans[1].to_numpy(), len(data) - LENGTH + 1)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, first, 1)
            np.add.at(change, end + LENGTH - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            begun = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
            kept = hashlib.sha256(data[~removed].tobytes()).hexdigest()
            found.append((len(data), int(removed.sum()), begun, kept))
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = [pa.int64()] * 3 + [pa.string()]
        yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, types)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` without strings of ``LENGTH`` bytes that occur twice.

    Texts are UTF-8 bytes; a null one is empty. Overlaps count, as do two places in one
    text, and a byte goes if any repeated string covers it. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256``. Repeated rows of ``LENGTH`` bytes or more lose all text. Further columns
    are ignored.

    Anchors with more than ``COMMON`` different surroundings are not gathered in one task:
    there each start is counted by its own hash.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    found = texts.select("row", "text").mapInArrow(_find_anchors, "anchor long, around long, row long, place int")
    counts = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
    counts = materialize(counts.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("varied")))
    repeated = materialize(found.join(counts.hint("merge"), "anchor"))
    alike, varied = repeated.where("not varied"), repeated.where("varied")
    sides = varied.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("at")
    )
    sides = materialize(sides)
    copied = varied.join(sides.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    place = F.col("place").cast("long")
    runs = alike.unionByName(copied).select("row", (place - SIDE).alias("first"), (place + 1).alias("end"))

    many = sides.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where(F.col("different") > COMMON)
    wanted = (
        sides.join(many, "anchor", "left")
        .groupBy("at.row")
        .agg(F.collect_list(F.struct("anchor", "at.place", F.col("different").isNotNull().alias("common"))).alias("anchors"))
    )
    # The same columns as in the last step, so that both use one shuffle of the texts.
    joined = texts.join(wanted.hint("merge"), "row")

    def cut(common: bool) -> DataFrame:
        chosen = F.filter("anchors", lambda anchor: anchor["common"] == F.lit(common))
        return joined.withColumn("anchors", chosen).mapInArrow(
            _cut_sides, "anchor long, row long, place int, left binary, right binary"
        )

    compared = cut(False).repartition("anchor").sortWithinPartitions("anchor")
    runs = runs.unionByName(compared.mapInArrow(_repeated_starts, "row long, first long, end long"))
    if not many.isEmpty():
        starts = cut(True).mapInArrow(_each_start, "start long, row long, first long")
        twice = starts.groupBy("start").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        runs = runs.unionByName(starts.join(twice, "start").select("row", "first", (F.col("first") + 1).alias("end")))
    by_row = runs.groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    whole = texts.join(by_row.hint("merge"), "row", "left").select("doc_id", "text", "runs")
    return whole.mapInArrow(
        _without_repeats, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
