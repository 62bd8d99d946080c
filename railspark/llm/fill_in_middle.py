"""Fill-in-the-middle training texts: cut a document at two tokens and move its middle to the end.

A token is a run of visible characters with the white space before it, or the white
space at the end. Cuts are drawn in tokens but made in characters, so each text gets an
indexable skip list: its lowest lane has a link per token, every lane above a link for
``FAN`` links below, and each link carries its width in tokens and in characters. Going
down from the top lane, adding up widths, reaches any token in a few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MARKS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 16
_ADDED = StructType([
    StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()), StructField("output", StringType()),
])
_SPACES = np.zeros(128, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


class Lanes:
    """An indexable skip list over the tokens of one text."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        visible = ~_SPACES[np.minimum(points, 127)]
        # A token ends where a visible run does, or with the text.
        last = np.flatnonzero(visible & ~np.append(visible[1:], False))
        ends = last + 1 if len(points) == 0 or visible[-1] else np.append(last + 1, len(points))
        units, chars = np.ones(len(ends), np.int64), np.diff(ends, prepend=0)
        self.lanes = [(units, chars)]
        while len(units) > FAN:
            links = np.arange(0, len(units), FAN)
            units, chars = np.add.reduceat(units, links), np.add.reduceat(chars, links)
            self.lanes.append((units, chars))
        self.tokens = len(ends)

    def chars_before(self, rank: int) -> int:
        """The number of characters in the first ``rank`` tokens."""
        at = passed = total = 0
        for units, chars in reversed(self.lanes):
            at *= FAN
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                total += int(chars[at])
                at += 1
        return total


def rearranged(text: str, draws: tuple[int, int, int, int], fim_percent: int, spm_percent: int) -> tuple:
    """Cut one text by four draws; return tokens, form, prefix and middle length, and the new text."""
    lanes = Lanes(text)
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= fim_percent:
        return lanes.tokens, "plain", None, None, text
    first, second = sorted(draw % (lanes.tokens + 1) for draw in draws[:2])
    a, b = lanes.chars_before(first), lanes.chars_before(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < spm_percent:
        return lanes.tokens, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return lanes.tokens, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row of ``docs``.

    ``n`` counts the tokens of ``text``. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: unchanged, with null lengths, as are
    empty texts and texts that contain a mark. Of the others ``fim_percent`` are
    rearranged, ``spm_percent`` of these as ``spm``. Draws depend on ``seed`` and
    ``doc_id`` alone, so they are the same in every run and on every machine; rows with
    equal ``doc_id`` share them, and a missing one counts as an empty one. A null text
    counts as empty. Repeated rows and further columns stay; earlier columns of the added
    names are replaced. No row leaves its task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                name = "" if doc_id.as_py() is None else doc_id.as_py()
                digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
                draws = tuple(np.frombuffer(digest[:16], ">u4").tolist())
                rows.append(rearranged(text.as_py() or "", draws, fim_percent, spm_percent))
            columns = list(zip(*rows, strict=True)) or [()] * len(_ADDED)
            types = [pa.string() if f.dataType == StringType() else pa.int64() for f in _ADDED]
            yield pa.record_batch([*map(batch.column, kept), *map(pa.array, columns, types)], [*kept, *_ADDED.names])

    docs = docs.drop(*_ADDED.names)
    kept = docs.columns
    return docs.mapInArrow(cut, StructType([*docs.schema, *_ADDED]))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
