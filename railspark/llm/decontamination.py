"""Find benchmark items that leaked into documents, also when they were reworded.

Documents are read as passages of words over the benchmark's vocabulary, weighted by
how rare a word is among all passages (TF-IDF, the rarity squared so that everyday words do
not fill the space). A randomised singular value decomposition of that passage matrix
gives a space of ``RANK`` latent directions: each task sums its passages with random
signs, and only those sums, one short row per vocabulary word, leave it. Windows of every document are compared with the items by
cosine in that space. What comes close is then read word by word: the longest common
subsequence must hold ``LEAST_SHARE`` of the item's words, and ``LEAST_ANSWER`` of those
in its closing part, where a question's answer stands.

Words around a copy can turn its window away from the item. So places are also read where
an item's rare words gather: a copy may lack only so many words, and the others must be
there. That finds every copy on up to ``SPREAD`` times the item's length, whatever stands
beside it.

The benchmark goes to every task, so it is taken in slices of at most ``SLICE_CHARS``;
a larger one costs more passes, never more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from railspark.llm.hashing import mix, text_blocks, word_hashes

RANK = 64
PASSAGE_WORDS = 64
CELL_WORDS = 8
LEAST_COSINE = 0.5
LEAST_SHARE = 0.6
LEAST_ANSWER = 0.5
ANSWER_PART = 4
SPREAD = 1.5
SLICE_CHARS = 4_000_000


@dataclass
class Items:
    """One slice of the benchmark: ids, word hashes of each item, and the sorted distinct words."""

    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Items:
        words = []
        for _, _, data, offsets in text_blocks(pa.array([row.text for row in rows], pa.string())):
            hashes, at = word_hashes(data, offsets)
            words += [hashes[at[i] : at[i + 1]] for i in range(len(offsets) - 1)]
        vocabulary = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        marks = np.zeros(1 << 20, bool)
        marks[vocabulary >> np.uint64(44)] = True
        return cls([row.item_id for row in rows], words, vocabulary, marks)

    def terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that the benchmark uses, and their places in the vocabulary."""
        at = np.flatnonzero(self.marks[words >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.vocabulary, words[at]), len(self.vocabulary) - 1)
        known = self.vocabulary[term] == words[at]
        return at[known], term[known]


def _cells(first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into runs of ``size`` words; return the runs' first words and each text's first run."""
    runs = -(-np.diff(first_word) // size)
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(first_word[:-1] - size * first[:-1], runs) + size * np.arange(first[-1])
    return start, first


@dataclass
class RareWords:
    """For each vocabulary word the items that have it among their rare words, and how many hits each item needs."""

    first: np.ndarray
    items: np.ndarray
    hits: np.ndarray
    reach: np.ndarray
    words: list[frozenset]
    least: np.ndarray

    @classmethod
    def of(cls, items: Items, rarity: np.ndarray) -> RareWords:
        sizes = np.array([len(words) for words in items.words])
        missing = np.floor((1 - LEAST_SHARE) * sizes + 1e-6).astype(np.int64)
        hits = np.maximum((sizes - missing) // 4, 1)
        pairs = []
        for i, words in enumerate(items.words):
            _, term = items.terms(words)
            rare = np.unique(term[np.argsort(-rarity[term], kind="stable")[: missing[i] + hits[i]]])
            pairs.append(rare * len(sizes) + i)
        pairs = np.sort(np.concatenate(pairs))
        first = np.searchsorted(pairs, np.arange(len(items.vocabulary) + 1) * len(sizes))
        words = [frozenset(words.tolist()) for words in items.words]
        least = np.array([len(each) for each in words]) - missing
        return cls(first, pairs % len(sizes), hits, np.ceil(SPREAD * sizes).astype(np.int64), words, least)

    def may_hold(self, item: int, passage: np.ndarray) -> bool:
        """Whether the passage has so many of the item's distinct words that a copy can be in it."""
        return len(self.words[item].intersection(passage.tolist())) >= self.least[item]

    def gathered(self, at: np.ndarray, term: np.ndarray, first_word: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, word) where enough of an item's rare words follow within its reach."""
        n = self.first[term + 1] - self.first[term]
        place = np.repeat(self.first[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
        width = first_word[-1] + 1
        found = np.sort(self.items[place] * width + np.repeat(at, n))
        item, word = found // width, found % width
        last = np.arange(len(found)) + self.hits[item] - 1
        begin = np.flatnonzero(last < len(found))
        begin = begin[found[last[begin]] - found[begin] < self.reach[item[begin]]]
        text = np.searchsorted(first_word, word[begin], "right") - 1
        within = word[last[begin]] < first_word[text + 1]
        yield from zip(text[within].tolist(), item[begin][within].tolist(), word[begin][within].tolist(), strict=True)


def latent_terms(docs: DataFrame, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """For each vocabulary word its rarity, and a row of ``RANK`` numbers: the rarity times its latent directions."""
    size = len(items.vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(items)
    names = [f"y{k}" for k in range(RANK)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        total, seen, passages = np.zeros((size, RANK)), np.zeros(size, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                words, first_word = word_hashes(data, offsets)
                starts, _ = _cells(first_word, PASSAGE_WORDS)
                passages += len(starts)
                at, term = held.terms(words)
                if not len(at):
                    continue
                pairs, count = np.unique((np.searchsorted(starts, at, "right") - 1) * size + term, return_counts=True)
                passage, term = pairs // size, pairs % size
                seen += np.bincount(term, minlength=size)
                # The signs come from the passage itself: a task that runs again draws them again.
                bits = np.unpackbits(mix(np.add.reduceat(words, starts)).view(np.uint8).reshape(-1, 8), axis=1)
                signed = (2.0 * bits - 1).astype(np.float32)[passage] * count[:, None]
                order = np.argsort(term, kind="stable")
                ends = np.flatnonzero(np.diff(term[order], prepend=-1))
                total[term[order][ends]] += np.add.reduceat(signed[order], ends, axis=0)
        columns = [pa.array(np.append(column, 0.0)) for column in total.T]
        terms, counts = pa.array(np.arange(size + 1)), pa.array(np.append(seen, passages))
        yield pa.record_batch([terms, counts, *columns], ["term", "n", *names])

    parts = docs.select("text").mapInArrow(sketch, "term long, n long, " + ", ".join(f"{y} double" for y in names))
    sums = parts.groupBy("term").agg(F.sum("n").alias("n"), *[F.sum(y).alias(y) for y in names]).toPandas()
    if sums.empty:
        return np.zeros(size), np.zeros((size, RANK), np.float32)
    sums = sums.sort_values("term")
    counts = sums["n"].to_numpy()
    rarity = np.log((1.0 + counts[-1]) / (1.0 + counts[:-1]))
    weight = rarity[:, None] ** 2
    directions, _ = np.linalg.qr(weight * sums[names].to_numpy()[:-1])
    latent = np.zeros((size, RANK), np.float32)
    latent[:, : directions.shape[1]] = weight * directions
    return rarity, latent


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one word of ``right`` at a time on a row of bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for word in right.tolist():
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(left) - row.bit_count()


def _window_words(items: Items) -> dict[int, np.ndarray]:
    """The items by the size of window that holds them: the next power of two words."""
    sizes = np.array([len(w) for w in items.words])
    windows = np.where(sizes > 0, 2 ** np.ceil(np.log2(np.maximum(sizes, 2 * CELL_WORDS))), 0).astype(np.int64)
    return {int(size): np.flatnonzero(windows == size) for size in np.unique(windows[windows > 0])}


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def _cosine(items: Items, latent: np.ndarray, item: np.ndarray, passage: np.ndarray) -> float:
    left, right = _unit(np.array([latent[items.terms(words)[1]].sum(axis=0) for words in (item, passage)]))
    return float(left @ right)


def _segment_sums(table: np.ndarray, index: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum the table's rows ``index`` from each edge to the next, for short segments."""
    lengths = np.diff(np.append(edges, len(index)))
    sums = table.take(index[edges], axis=0)
    for k in range(1, lengths.max()):
        longer = np.flatnonzero(lengths > k)
        sums[longer] += table.take(index[edges[longer] + k], axis=0)
    return sums


def _near_items(latent: np.ndarray, targets: dict, known: tuple, first_word: np.ndarray):
    """Yield (text, item, cosine, first word, window) for windows of the texts close to an item."""
    starts, first = _cells(first_word, CELL_WORDS)
    at, term = known
    if not len(at):
        return
    sums = np.zeros((len(starts) + 1, latent.shape[1]), np.float64)
    cell = np.searchsorted(starts, at, "right") - 1
    edge = np.flatnonzero(np.diff(cell, prepend=-1))
    sums[cell[edge] + 1] = _segment_sums(latent, term, edge)
    np.cumsum(sums, axis=0, out=sums)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(starts)) - first[owner]
    for size, (which, directions) in targets.items():
        step = size // CELL_WORDS
        begin = np.flatnonzero(place % (step // 2) == 0)
        end = np.minimum(begin + step, first[owner[begin] + 1])
        cosine = _unit((sums[end] - sums[begin]).astype(np.float32)) @ directions.T
        for window, k in zip(*np.nonzero(cosine >= LEAST_COSINE), strict=True):
            yield owner[begin[window]], which[k], float(cosine[window, k]), starts[begin[window]], size


def _confirmed(item: np.ndarray, passage: np.ndarray) -> float | None:
    share = common_subsequence(item, passage) / len(item)
    answer = item[-max(1, len(item) // ANSWER_PART) :]
    if share >= LEAST_SHARE and common_subsequence(answer, passage) >= LEAST_ANSWER * len(answer):
        return share
    return None


def _with_leaks_of(docs: DataFrame, benchmark: DataFrame, rows: list) -> DataFrame:
    items = Items.of(rows)
    if not len(items.vocabulary):
        return docs
    rarity, latent = latent_terms(docs, items)
    rare = RareWords.of(items, rarity)
    targets = {}
    for size, which in _window_words(items).items():
        vectors = [latent[items.terms(items.words[i])[1]].sum(axis=0) for i in which]
        targets[size] = which, _unit(np.array(vectors, np.float32))
    shared = docs.sparkSession.sparkContext.broadcast((items, latent, targets, rare))
    leak = pa.list_(
        pa.struct(
            [
                ("item_id", to_arrow_type(benchmark.schema["item_id"].dataType)),
                ("similarity", pa.float64()),
                ("shared", pa.float64()),
            ]
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, latent, targets, rare = shared.value
        for batch in batches:
            found: list[dict] = [{} for _ in range(batch.num_rows)]
            for start, _, data, offsets in text_blocks(batch.column("text")):
                words, first_word = word_hashes(data, offsets)
                known = items.terms(words)
                for text, item, cosine, word, size in _near_items(latent, targets, known, first_word):
                    lo = max(first_word[text], word - size // 2)
                    hi = min(first_word[text + 1], word + size + size // 2)
                    share = _confirmed(items.words[item], words[lo:hi])
                    if share and (share, cosine) > found[start + text].get(item, (0, 0)):
                        found[start + text][item] = share, cosine
                for text, item, word in rare.gathered(*known, first_word):
                    if found[start + text].get(item, (0, 0))[0] == 1:
                        continue
                    reach = rare.reach[item]
                    lo, hi = max(first_word[text], word - reach), min(first_word[text + 1], word + reach)
                    share = rare.may_hold(item, words[lo:hi]) and _confirmed(items.words[item], words[lo:hi])
                    if share and share > found[start + text].get(item, (0, 0))[0]:
                        near = words[max(lo, word - len(items.words[item]) // 2) : hi]
                        found[start + text][item] = share, _cosine(items, latent, items.words[item], near)
            earlier = batch.column("leaks").to_pylist()
            leaks = [
                old + [{"item_id": items.ids[i], "similarity": min(c, 1.0), "shared": s} for i, (s, c) in new.items()]
                for old, new in zip(earlier, found, strict=True)
            ]
            names = batch.schema.names
            columns = [pa.array(leaks, leak) if name == "leaks" else batch.column(name) for name in names]
            yield pa.record_batch(columns, names)

    return docs.mapInArrow(search, docs.schema)


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to every row of ``docs``: the benchmark items that its ``text`` contains.

    Each entry holds ``item_id``, ``similarity`` (cosine in the latent space) and ``shared``
    (the part of the item's words found in order). ``benchmark`` needs ``item_id`` and
    ``text``. Rows pass unchanged otherwise; an earlier column ``leaks`` is replaced. A null
    or empty text has no leaks, and an item without words is never found. Items with equal
    texts are all listed, and so are repeated rows.
    """
    kind = StructType(
        [
            StructField("item_id", benchmark.schema["item_id"].dataType),
            StructField("similarity", DoubleType()),
            StructField("shared", DoubleType()),
        ]
    )
    out = docs.withColumn("leaks", F.array().cast(ArrayType(kind)))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-chars // SLICE_CHARS)
    for k in range(slices):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k
        rows = benchmark.where(part & F.col("text").isNotNull()).select("item_id", "text").orderBy("item_id", "text")
        out = _with_leaks_of(out, benchmark, rows.collect())
    return out


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id, item_id, similarity, shared``."""
    found = with_leaks(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.inline("leaks"))
