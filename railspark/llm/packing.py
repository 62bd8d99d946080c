"""Pack tokenized documents into training sequences of fixed length.

Documents are tokenized, closed with an end id and cut into full windows; what is left
of each is packed best-fit decreasing: the longest rest first, each into the open window
with the least room that still holds it. Rests of equal length are interchangeable, so
the plan is made from their counts alone, at most ``WINDOW`` numbers however many
documents there are. The plan says which window and offset the n-th rest of a length
takes, and Spark gives every rest its number and looks its place up.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railspark.session import materialize

WINDOW = 1024
END_ID = 0
# How the byte-level tokenizer file cuts a text before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """How tokenizer files write each byte: as itself where it is printable, else as the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte if byte in printable else 256 + others.index(byte)) for byte in range(256)]


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE file of the ``tokenizers`` library for the faster ``tiktoken``; ids are equal.

    Ids follow merge order in that file.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    vocabulary = content["model"]["vocab"].items()
    ranks = {bytes(byte_of[c] for c in token): number for token, number in vocabulary if token not in special}
    return tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def _library_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of ``text`` by the byte-level BPE file ``path``."""
    try:
        return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # Its pattern runs out of memory in some hundred thousand blanks or line breaks on end.
        return np.array(_library_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Rooms:
    """A segment tree over room left: how many kinds of open window have each amount."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.held = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.held[at] += change
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that any open window has."""
        at = length + self.leaves
        if self.held[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.held[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.held[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan_windows(counts: dict[int, int], size: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns ``(length, first, end, each, window, offset)``: pieces number ``first`` to
    ``end`` (excluded) of that length go ``each`` to a window, from ``window`` on, the
    first of them at ``offset``. Windows that were filled alike are handled as one run.
    """
    rooms, open_runs, plan, windows = Rooms(size), {}, [], 0
    for length in sorted(counts, reverse=True):
        placed, count = 0, counts[length]
        while placed < count:
            room = rooms.tightest(length)
            if room is None:
                room = size
                run = windows, -(-(count - placed) // (size // length))
                windows += run[1]
            else:
                run = open_runs[room].pop()
                rooms.add(room, -1)
            first, alike = run
            each = min(room // length, count - placed)
            taken = min(alike, (count - placed) // each)
            plan.append((length, placed, placed + taken * each, each, first, size - room))
            placed += taken * each
            for start, number, left in ((first, taken, room - each * length), (first + taken, alike - taken, room)):
                if number and left:
                    open_runs.setdefault(left, []).append((start, number))
                    rooms.add(left, 1)
    return plan


def _pieces(path: str, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = [0] * (size + 1)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int, int]] = []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(token_ids(path, text.as_py() or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((i, start, len(piece), zlib.crc32(piece), len(ids), numbered[len(piece)]))
                    numbered[len(piece)] += 1
            owner, *columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(owner)), *map(pa.array, columns)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "nth"],
            )

    return cut


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = WINDOW) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` ids.

    ``tokenizer`` is the path of a byte-level BPE file, by default that of
    ``TOKENIZER_DIR``; executors read it too. Returns one row per piece: ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. A null or empty text is its end id alone. Repeated rows and rows
    without ``doc_id`` are packed like any other; further columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = _pieces(tokenizer or default_tokenizer(), size)
    numbers = "start long, length long, ids_crc32 long, doc_tokens long, nth long"
    pieces = materialize(
        docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {numbers}").withColumn("task", F.spark_partition_id())
    )
    held = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_windows(counts, size), "length long, first long, end long, each long, window long, at long"
    )
    plan = plan.groupBy("length").agg(F.collect_list(F.struct("first", "end", "each", "window", "at")).alias("runs"))
    number = F.col("nth") + F.col("earlier")
    run = F.filter("runs", lambda r: (r["first"] <= F.col("number")) & (F.col("number") < r["end"]))[0]
    placed = (
        pieces.join(held, ["task", "length"])
        .withColumn("number", number)
        .join(F.broadcast(plan), "length")
        .withColumn("run", run)
    )
    inside = F.col("number") - F.col("run.first")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("run.window") + F.floor(inside / F.col("run.each"))).alias("sequence_id"),
        (F.col("run.at") + inside % F.col("run.each") * F.col("length")).alias("offset"),
    )
