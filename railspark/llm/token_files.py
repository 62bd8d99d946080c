"""Token ids of a corpus in compact files.

Ids are stored with a canonical Huffman code of limited length, made from the counts of
all ids. A file holds blocks of whole documents that can be read apart from each other,
in any number of tasks. Within a block the place of every ``STEP``-th id is noted, so
that decoding runs at all these places at once: each step looks up the next bits of
every place in one table, which gives the id and the length of its code.

A folder of token files holds two Parquet tables: ``codes`` with the code length of each
id, from which the codes themselves follow, and ``blocks``. The blocks lie in one
sub-folder per range of documents, in ascending order of ``doc_id``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railspark.llm.packing import byte_letters
from railspark.session import materialize

END_ID = 1
BLOCK_IDS = 1 << 18
LONGEST = 18
STEP = 256
_CACHED = 1 << 19
_MARKS = ".,;:!?$%&*#"
_LATIN_END = "\u0250"


def _packed(ids: list[int]) -> bytes:
    return b"".join([n.to_bytes(4, "little") for n in ids])


class WordIds(dict):
    """The ids of each word between ASCII white space, as little-endian 32-bit numbers.

    The tokenizer never joins characters across white space, so a text's ids are those
    of its words; frequent words are encoded once.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        small, stem = text.lower(), text.rstrip(_MARKS)
        if stem != text and (last := stem.lower()[-1:]).isalnum() and last < _LATIN_END:
            # The tokenizer always cuts between a letter or digit and a mark.
            ids = self[stem.encode()] + self[word[len(stem.encode()) :]]
        elif small.isalpha() and max(small) < _LATIN_END:
            # Of a word of Latin letters only the merges are left to do.
            letters = small.encode().decode("latin-1").translate(self.letters)
            ids = _packed([token.id for token in self.merges.tokenize(letters)])
        else:
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(word) < 64 and len(self) < _CACHED:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _blocks(path: str, end_id: int, block_ids: int):
    """Tokenize documents that come in order, and gather them into blocks."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(path), np.array([end_id], "<u4").tobytes()
        before = held = 0
        names, parts, kind = [], [], None

        def block() -> pa.RecordBatch:
            lengths = [len(part) // 4 for part in parts]
            columns = pa.array([before]), pa.array([names], pa.list_(kind)), pa.array([lengths], pa.list_(pa.int64()))
            return pa.record_batch([*columns, pa.array([b"".join(parts)])], ["before", "doc_ids", "lengths", "ids"])

        for batch in batches:
            kind = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                names.append(doc_id)
                parts.append(words.of(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= block_ids:
                    yield block()
                    before, held, names, parts = before + held, 0, [], []
        if parts:
            yield block()

    return gather


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The lengths of the shortest prefix code for ``counts`` with no code over ``longest`` bits.

    Package-merge: in each of ``longest`` rounds the cheapest pairs of the round before
    compete with the single ids; an id's code has one bit for each round that takes it.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes of more than {longest} bits")
    order = np.argsort(counts, kind="stable")
    single = counts[order]
    merged, is_single = single, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        is_single.append(rank < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for singles in reversed(is_single):
        alone = int(singles[:taken].sum())
        lengths[order[:alone]] += 1
        taken = 2 * (taken - alone)
    return lengths


class Codes:
    """The canonical codes that follow from ids and code lengths: shorter ones first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort([ids, lengths])
        ids, lengths = ids[order], lengths[order]
        self.bits = int(lengths[-1]) if len(lengths) else 1
        # A code, filled up with zeros, starts where the table entries of the one before end.
        room = np.int64(1) << (self.bits - lengths)
        starts = np.cumsum(room) - room
        size = int(ids.max()) + 1 if len(ids) else 0
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids], self.length[ids] = starts >> (self.bits - lengths), lengths
        self.table = np.repeat(ids << 5 | lengths, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` one after the other, and the bit at which every ``STEP``-th starts."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        # Codes never share a bit, so those in one 32-bit word add up without a carry.
        placed = self.code[ids] << (64 - at % 32 - lengths).astype(np.uint64)
        words = int(ends[-1]) // 32 + 2
        packed = np.bincount(at // 32, placed >> np.uint64(32), words)
        packed += np.bincount(at // 32 + 1, placed & np.uint64(0xFFFFFFFF), words)
        return packed.astype(">u4").tobytes(), at[::STEP]

    def decode(self, packed: bytes, marks: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids that ``encode`` packed."""
        words = np.frombuffer(packed, ">u4").astype(np.uint64)
        pairs = np.append(words[:-1] << np.uint64(32) | words[1:], np.zeros(1, np.uint64))
        found = np.empty((STEP, len(marks)), np.uint32)
        at, last, rest = marks.astype(np.int64), len(pairs) - 1, np.uint64(64 - self.bits)
        for step in range(STEP):
            entry = self.table.take((pairs.take(np.minimum(at >> 5, last)) << (at & 31).astype(np.uint64)) >> rest, mode="clip")
            found[step] = entry >> 5
            at += entry & 31
        return found.T.reshape(-1)[:n]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write the ids to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer file, by default the word-level one of
    ``TOKENIZER_DIR``; executors read it too. Each document ends with ``end_id``; a null
    or empty text is that id alone. Documents follow each other by ``doc_id``, those
    without one first; rows with equal ``doc_id`` all stay, in an order given by their
    text. Further columns are ignored. A block holds whole documents, as many as make
    ``block_ids`` ids, so only a longer document makes a longer block.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    gather = _blocks(tokenizer or default_tokenizer(), end_id, block_ids)
    plain = materialize(
        ordered.mapInArrow(gather, f"before long, doc_ids array<{kind}>, lengths array<long>, ids binary")
        .withColumn("range", F.spark_partition_id()),
        "token-ids",
    )
    # The driver gets one number per id of the vocabulary.
    counted = plain.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counted.orderBy("id").toPandas()
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    codes = [(int(i), int(length)) for i, length in zip(ids, lengths, strict=True)]
    spark.createDataFrame(codes, "id long, length long").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(Codes(ids, lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, marks = [], []
            for ids in batch.column("ids"):
                bits, at = shared.value.encode(np.frombuffer(ids.as_buffer(), "<u4"))
                packed.append(bits)
                marks.append(at)
            columns = [batch.column(name) for name in ("range", "start", "doc_ids", "lengths")]
            columns += [pa.array(packed, pa.binary()), pa.array(marks, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["range", "start", "doc_ids", "lengths", "packed", "marks"])

    # One row per range of documents, however many documents there are.
    totals = plain.select("range", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    totals = totals.groupBy("range").agg(F.sum("ids").alias("ids"))
    earlier = F.sum("ids").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    firsts = totals.select("range", F.coalesce(earlier, F.lit(0)).alias("first"))
    placed = plain.join(F.broadcast(firsts), "range").withColumn("start", F.col("first") + F.col("before"))
    schema = f"range int, start long, doc_ids array<{kind}>, lengths array<long>, packed binary, marks array<long>"
    encoded = placed.select("range", "start", "doc_ids", "lengths", "ids").mapInArrow(encode, schema)
    encoded.write.partitionBy("range").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The documents in a folder of token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit numbers, with the end id. ``id_type`` is the SQL type of the documents' ``doc_id``.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    shared = spark.sparkContext.broadcast(Codes(codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64)))

    fields = ["start", "doc_ids", "lengths", "packed", "marks"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, lengths, packed, marks = (batch.column(name)[row] for name in fields)
                ends = np.cumsum(lengths.values.to_numpy())
                ids = shared.value.decode(packed.as_py(), marks.values.to_numpy(), int(ends[-1])).astype("<u4")
                offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                starts = pa.array(start.as_py() + np.append(0, ends[:-1]))
                yield pa.record_batch([names.values, starts, texts], ["doc_id", "start", "ids"])

    schema = f"start long, doc_ids array<{id_type}>, lengths array<long>, packed binary, marks array<long>"
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks").select(*fields)
    return blocks.mapInArrow(decode, f"doc_id {id_type}, start long, ids binary")
