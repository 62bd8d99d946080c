"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. A letter triple is
the product of its letters' vectors, each rotated by its place, so order matters.
A text, and likewise a language, is the sum of the vectors of its triples. A text
gets the language whose profile has the largest cosine with it.

Both sums are linear, so the product of every possible triple with every profile is
worked out once and a text's cosines are sums of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from railspark.llm.hashing import text_blocks

DIMENSIONS = 2048
LETTERS = 64
UNKNOWN = "und"
_PLAIN = 26
_SEED = 20240


@cache
def _letter_classes() -> np.ndarray:
    """A small number for each code point: 0 if it is no letter, the same for both cases."""
    found = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            low = ord(letter.lower()[0])
            plain = low - 96 if 97 <= low <= 122 else 0
            found[code] = plain or _PLAIN + 1 + low % (LETTERS - _PLAIN - 1)
    return found


@cache
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(_SEED).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8)
    return (2 * signs - 1).astype(np.float32)


def triples(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, triples, first triple of each row) for blocks of texts.

    A triple is three neighbouring characters around a letter; all that is no letter
    counts as one and the same edge.
    """
    for first, end, data, offsets in text_blocks(texts):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        # An edge between texts keeps their letters apart.
        kinds = np.insert(_letter_classes()[points], starts, 0).astype(np.int32)
        at = np.flatnonzero(kinds)
        codes = (kinds[at - 1] * LETTERS + kinds[at]) * LETTERS + kinds[at + 1]
        yield first, end, codes, np.searchsorted(at, starts + np.arange(len(starts)))


def _bundle(counts: np.ndarray) -> np.ndarray:
    """The sum of the vectors of all counted triples."""
    letters, total = _letter_vectors(), np.zeros(DIMENSIONS)
    seen = np.flatnonzero(counts)
    for at in range(0, len(seen), 2048):
        code = seen[at : at + 2048]
        bound = np.roll(letters, 2, 1)[code // LETTERS**2] * np.roll(letters, 1, 1)[code // LETTERS % LETTERS]
        total += counts[code] @ (bound * letters[code % LETTERS])
    return total


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column("lang").to_pylist(), object)
        for first, end, codes, at in triples(batch.column("text")):
            owner = np.repeat(names[first:end], np.diff(at))
            for name in set(names[first:end]):
                one = np.bincount(codes[owner == name], minlength=LETTERS**3)
                counts[name] = counts[name] + one if name in counts else one
    if counts:
        vectors = [_bundle(one.astype(np.float64)) for one in counts.values()]
        yield pa.record_batch([pa.array(list(counts)), pa.array(vectors, pa.list_(pa.float64()))], ["lang", "vector"])


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The bundled vector of each language in ``labelled`` (columns ``text`` and ``lang``).

    What reaches the driver is one vector per language, however many rows there are.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    parts = rows.mapInArrow(_bundles, "lang string, vector array<double>")
    sums = (
        parts.select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector"))
    )
    return {row.lang: np.array([v.value for v in row.vector]) for row in sums.orderBy("lang").collect()}


def _similarities(profiles: dict[str, np.ndarray]) -> np.ndarray:
    """For every possible triple its product with each profile of length one."""
    letters = _letter_vectors()
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    table = np.empty((LETTERS, LETTERS, LETTERS, len(profiles)), np.float32)
    for k, vector in enumerate(profiles.values()):
        unit = (vector / max(np.linalg.norm(vector), 1e-9)).astype(np.float32)
        for a in range(LETTERS):
            table[a, :, :, k] = (second * (first[a] * unit)) @ letters.T
    return table.reshape(-1, len(profiles))


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs`` from its ``text`` alone.

    ``score`` is the best language's share of the similarities above the weakest
    language's, from 0 to 1. A null text, or one without a letter, gets ``und`` and 0,
    as does every text if no language was learned. Other columns pass unchanged;
    earlier columns of the two added names are replaced. Of equal similarities the
    language first in the alphabet wins.
    """
    names = np.array([*profiles, UNKNOWN], object)
    table = docs.sparkSession.sparkContext.broadcast(_similarities(profiles)) if profiles else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            for first, end, codes, at in triples(batch.column("text")) if table else ():
                held = np.flatnonzero(np.diff(at))
                if len(held):
                    sums = np.add.reduceat(table.value[codes].astype(np.float64), at[held], axis=0)
                    above = sums - sums.min(axis=1, keepdims=True)
                    best[first + held] = sums.argmax(axis=1)
                    total = above.sum(axis=1)
                    score[first + held] = np.where(total > 0, above.max(axis=1) / np.where(total > 0, total, 1), 1)
            columns = [batch.column(name) for name in kept]
            yield pa.record_batch([*columns, pa.array(names[best], pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    kept = docs.columns
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no profile learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn profiles from the labelled documents that are not held out and predict all.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Returns one row per input row:
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (see ``with_language``). A row
    without a ``doc_id`` is not held out.
    """
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = with_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
