"""Hashes of the words and word runs of many texts at once.

Texts arrive as the flat UTF-8 buffer of an Arrow string column and every step
is a numpy pass over bytes or words, so no text becomes a Python string. Work
goes in blocks of whole documents of about ``BLOCK_BYTES``; only a single long
document makes a larger block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_PIECE = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the usual multiply and shift finish)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _PIECE + 1)
_DOWN = _powers(_BASE_INVERSE, _PIECE + 1)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_CODES = mix(_FOLDED.astype(np.uint64) + np.uint64(1))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of runs of whole texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start and end byte of every word of a block, and each text's first word index (one more at the end).

    Words are runs of bytes other than space, tab, line feed, vertical tab, form
    feed and carriage return. They never cross texts.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1 : n + 1])
    edge = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < n)])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.flatnonzero(edge)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block, A-Z as a-z; return the hashes and each text's first word index."""
    n = len(data)
    starts, ends, first_word = word_places(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first_word
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, n, _PIECE):
        stop = min(at + _PIECE, n)
        summed = np.zeros(stop - at + 1, np.uint64)
        np.cumsum(_CODES[data[at:stop]] * _UP[: stop - at], out=summed[1:])
        lo, hi = np.searchsorted(ends, at, "right"), np.searchsorted(starts, stop, "left")
        s, e = np.maximum(starts[lo:hi], at), np.minimum(ends[lo:hi], stop)
        part = (summed[e - at] - summed[s - at]) * _DOWN[s - at]
        if hi > lo and starts[lo] < at:
            part[:1] *= power(_BASE, at - int(starts[lo]))
        hashes[lo:hi] += part
    return mix(hashes + (ends - starts).astype(np.uint64)), first_word


def power(base: np.uint64, n: int) -> np.uint64:
    """``base`` to the power ``n`` modulo 2**64."""
    return np.uint64(pow(int(base), n, 1 << 64))


def set_key(shingles: np.ndarray) -> bytes:
    """A 16-byte name of a set of shingle hashes, the same for the same set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each text; return the hashes and each text's first index.

    A text with fewer words has its whole word sequence as one run; a text
    without words has none.
    """
    counts = np.diff(first_word)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate([[0], np.cumsum(runs)])
    if not first[-1]:
        return np.zeros(0, np.uint64), first
    at = np.repeat(first_word[:-1] - first[:-1], runs) + np.arange(first[-1])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    scale = np.uint64(1)
    left = np.repeat(np.minimum(counts, size), runs)
    for k in range(size):
        term = padded[at + k] * scale
        total += np.where(left > k, term, np.uint64(0)) if (counts < size).any() else term
        scale = np.uint64(int(scale) * int(_SHINGLE_BASE) & 0xFFFFFFFFFFFFFFFF)
    return mix(total + left.astype(np.uint64)), first


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every place of one text on."""
    out = []
    for at in range(0, len(data) - width + 1, _PIECE - width + 1):
        part = data[at : at + _PIECE]
        summed = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _UP[: len(part)], out=summed[1:])
        out.append((summed[width:] - summed[:-width]) * _DOWN[: len(part) - width + 1])
    return mix(np.concatenate(out)) if out else np.zeros(0, np.uint64)
