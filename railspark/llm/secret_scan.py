"""Find secrets in texts: fixed patterns, and a conditional random field for the rest.

Three patterns find what is certain: assigned values, access keys and long hexadecimal
runs. A linear-chain conditional random field tags every word as outside, begin or inside
of a secret, from its shape, the words around it and marks of the whole text. It learns
from a bounded sample in which the patterns' finds are the labels, and so carries what
secrets look like, and what stands next to them, to values that no pattern covers. In half
of the sample the shapes are hidden, so that the words around a secret count by themselves.

The best path through a text is exact and still cheap: a word whose own score for outside
exceeds all that its neighbours could add to another tag is outside on every best path, so
only the runs of words between such words are decoded step by step.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from railspark.llm.hashing import mix, text_blocks, word_hashes, word_places

TRAINING_RUNS = 4000
TRAINING_WORDS = 16
CAUTION = 2.0  # log odds that a learned secret must have beyond even
KINDS = ("assign", "access", "hex")
LEARNED = "learned"
REPLACEMENT = "[secret]"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LIKELY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_FEATURES = 1 << 14
_HIDDEN = _FEATURES  # stands for a feature that is not shown; its weights stay zero
_SHAPES = 5
_WIDTH = 10
_CLASSES = np.full(256, 3, np.uint8)  # punctuation, and below: digits, small letters, capitals, other scripts
for _name, _first, _last in ((0, "0", "9"), (1, "a", "z"), (2, "A", "Z")):
    _CLASSES[ord(_first) : ord(_last) + 1] = _name
_CLASSES[128:] = 4
_HEXADECIMAL = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every pattern's leftmost non-overlapping matches, by start, then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _size_class(n: np.ndarray) -> np.ndarray:
    """Small numbers as they are, larger ones by their power of two."""
    return np.where(n < 4, n, 2 + np.log2(np.maximum(n, 1)).astype(np.int64))


def _counts(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marked) + 1, np.int32)
    np.cumsum(marked, out=total[1:])
    return (total[ends] - total[starts]).astype(np.int64)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's start and end byte and its features (one row each), and each text's first word index.

    The first ``_SHAPES`` features describe the word, the others what stands around it.
    """
    starts, ends, first = word_places(data, offsets)
    names, _ = word_hashes(data, offsets)
    if not len(starts):
        return starts, ends, np.zeros((0, _WIDTH), np.int32), first
    classes = _CLASSES[data]
    turns = np.concatenate([[False], classes[1:] != classes[:-1]])
    size = ends - starts
    held = [_counts(classes == kind, starts, ends) for kind in range(5)]
    present = sum((h > 0).astype(np.int64) << k for k, h in enumerate(held))
    length = _size_class(size)
    changes = _size_class(_counts(turns, starts + 1, ends))
    plain = _counts(_HEXADECIMAL[data], starts, ends) >= np.maximum(size - 4, 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    marks = np.zeros(len(offsets) - 1, np.int64)
    for bit, mark in enumerate(b"={/"):
        marks |= (_counts(data == mark, offsets[:-1], offsets[1:]) > 0).astype(np.int64) << bit
    back = [np.concatenate([np.zeros(k, np.uint64), names[:-k]]) if len(names) > k else np.zeros(len(names), np.uint64) for k in (1, 2)]
    place = np.arange(len(starts)) - first[text]
    back = [np.where(place >= k, b, np.uint64(0)) for k, b in zip((1, 2), back, strict=True)]
    after = np.where(np.arange(len(starts)) + 1 < first[text + 1], np.append(names[1:], np.uint64(0)), np.uint64(0))
    described = [
        length * 32 + present,
        changes * 32 + length,
        present * 32 + changes,
        (held[0] * 8 // size) * 16 + held[2] * 8 // size,
        plain * 64 + length,
        back[0],
        back[1],
        back[0] * np.uint64(3) + back[1],
        after,
        marks[text],
    ]
    mixed = [mix(np.asarray(d).astype(np.uint64) * np.uint64(16) + np.uint64(k)) for k, d in enumerate(described)]
    return starts, ends, (np.stack(mixed, axis=1) % np.uint64(_FEATURES)).astype(np.int32), first


def _tags(places: list[tuple[int, int]], spans: list[tuple[int, int, str]]) -> np.ndarray:
    """What the patterns say of each word; the word where a secret starts begins it."""
    tags = np.zeros(len(places), np.int64)
    begins = [start for start, _ in places]
    for start, end, _ in spans:
        at = max(0, bisect_right(begins, start) - 1)
        tag = _BEGIN
        while at < len(places) and places[at][0] < end:
            if places[at][1] > start:
                tags[at] = tags[at] or tag
                tag = _INSIDE
            at += 1
    return tags


def _code_points(text: bytes, places: np.ndarray) -> np.ndarray:
    """Byte places of one text as places in code points."""
    if text.isascii():
        return places
    leads = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(leads)])[places]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A short run of words of each text, around one of its secrets if it has any."""
    for batch in batches:
        found: list[tuple[int, list[int], list[int]]] = []
        for first, _, data, offsets in text_blocks(batch.column("text")):
            starts, ends, features, word = word_features(data, offsets)
            for i in np.flatnonzero(np.diff(word)):
                raw = data[offsets[i] : offsets[i + 1]].tobytes()
                own = slice(word[i], word[i + 1])
                places = np.stack([_code_points(raw, starts[own] - offsets[i]), _code_points(raw, ends[own] - offsets[i])], axis=1)
                tags = _tags(places.tolist(), pattern_spans(raw.decode()))
                rank = zlib.crc32(raw, first + int(i))
                secret = np.flatnonzero(tags == _BEGIN)
                at = secret[rank % len(secret)] if len(secret) else rank % len(tags)
                run = slice(max(0, at - TRAINING_WORDS // 2), at + TRAINING_WORDS // 2)
                found.append((rank, features[own][run].ravel().tolist(), tags[run].tolist()))
        columns = list(zip(*found, strict=True)) or [()] * 3
        types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        yield pa.record_batch(list(map(pa.array, columns, types)), ["rank", "features", "tags"])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


_ALLOWED = np.zeros((3, 3))
_ALLOWED[_OUTSIDE, _INSIDE] = -1e4  # a secret never starts inside


class ChainField:
    """Weights of a linear-chain conditional random field over three tags."""

    def __init__(self) -> None:
        self.emit = np.zeros((_FEATURES + 1, 3))
        self.follow = np.zeros((3, 3))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The score of every tag for every word, without its neighbours' tags."""
        return sum(self.emit[features[..., k]] for k in range(_WIDTH))

    def learn(self, features: np.ndarray, tags: np.ndarray, rounds: int = 50, rate: float = 0.3, decay: float = 1e-3) -> None:
        """Raise the likelihood of ``tags`` (runs x words, -1 after a run's end) by adaptive gradient steps."""
        n, width = tags.shape
        real = tags >= 0
        gold = np.eye(3)[np.maximum(tags, 0)] * real[..., None]
        pairs = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
        speed_emit, speed_follow = np.full_like(self.emit, 1e-6), np.full_like(self.follow, 1e-6)
        for _ in range(rounds):
            emit, move = self.scores(features), self.follow + _ALLOWED
            emit[:, 0, _INSIDE] -= 1e4
            ahead, back = np.zeros((n, width, 3)), np.zeros((n, width, 3))
            ahead[:, 0] = emit[:, 0]
            for t in range(1, width):
                ahead[:, t] = np.where(real[:, t, None], _log_sum(ahead[:, t - 1, :, None] + move, 1) + emit[:, t], ahead[:, t - 1])
            for t in range(width - 2, -1, -1):
                step = _log_sum(move + (emit[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(real[:, t + 1, None], step, 0)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            chance = np.exp(ahead + back - total) * real[..., None]
            missing = np.repeat((gold - chance).reshape(-1, 3), _WIDTH, axis=0)
            change = np.stack([np.bincount(features.ravel(), missing[:, tag], _FEATURES + 1) for tag in range(3)], axis=1)
            change = change / n - decay * self.emit
            change[_HIDDEN] = 0
            joint = ahead[:, :-1, :, None] + move + (emit + back)[:, 1:, None, :] - total[..., None]
            follow = (pairs - (np.exp(joint) * real[:, 1:, None, None]).sum(axis=(0, 1))) / n - decay * self.follow
            speed_emit += change**2
            speed_follow += follow**2
            self.emit += rate * change / np.sqrt(speed_emit)
            self.follow += rate * follow / np.sqrt(speed_follow)

    def _gains(self) -> tuple[np.ndarray, np.ndarray]:
        """The most that a word's neighbours can add to each tag over outside.

        The second figure is for a next word that is inside, which would have to begin instead.
        """
        move = np.pad(self.follow + _ALLOWED, (0, 1))  # the last row and column stand for a text's ends
        come = (move[:, :3] - move[:, [_OUTSIDE]]).max(axis=0)
        go = move[:3] - move[_OUTSIDE]
        begins = (move[_INSIDE] - move[_BEGIN]).max() - move[_OUTSIDE, _BEGIN]
        return come + np.delete(go, _INSIDE, axis=1).max(axis=1), come + move[:3, _INSIDE] + begins

    def best(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of one text's words (Viterbi), given their scores."""
        n = len(scores)
        move = self.follow + _ALLOWED
        plain, forcing = self._gains()
        forced = np.append(scores[1:, _INSIDE] - scores[1:, _BEGIN], -np.inf)
        open_ = np.zeros(n, bool)
        for tag in (_BEGIN, _INSIDE):
            open_ |= scores[:, _OUTSIDE] - scores[:, tag] <= np.maximum(plain[tag], forcing[tag] + forced)
        tags = np.zeros(n, np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            run = scores[start:end].copy()
            run[0] += move[_OUTSIDE] if start else (0, 0, -1e4)
            if end < n:
                run[-1] += move[:, _OUTSIDE]
            tags[start:end] = _decode(run.tolist(), move.tolist())
        return tags


def _decode(scores: list[list[float]], move: list[list[float]]) -> list[int]:
    """Tags of the best path through one run of words."""
    (oo, ob, _), (bo, bb, bi), (io, ib, ii) = move
    (o, b, i), came = scores[0], []
    for own_o, own_b, own_i in scores[1:]:
        to_o, to_b, to_i = max((o + oo, 0), (b + bo, 1), (i + io, 2)), max((o + ob, 0), (b + bb, 1), (i + ib, 2)), max((b + bi, 1), (i + ii, 2))
        came.append((to_o[1], to_b[1], to_i[1]))
        o, b, i = to_o[0] + own_o, to_b[0] + own_b, to_i[0] + own_i
    tags = [max((o, 0), (b, 1), (i, 2))[1]]
    for source in reversed(came):
        tags.append(source[tags[-1]])
    return tags[::-1]


def learn_field(docs: DataFrame, runs: int = TRAINING_RUNS) -> ChainField:
    """Fit the field on at most ``runs`` short runs of words, labelled by the patterns.

    Texts are chosen by a hash over the whole table: about half of them from those that may
    hold a secret, half from the others.
    """
    field = ChainField()
    texts = docs.select("doc_id", "text").where("text != ''").withColumn("likely", F.col("text").rlike(_LIKELY))
    count = {row.likely: row.n for row in texts.groupBy("likely").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not count.get(True):
        return field
    share = F.when(F.col("likely"), runs / 2 / count[True]).otherwise(runs / 2 / count.get(False, 1))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share * (1 << 30))
    examples = chosen.select("text").mapInArrow(_examples, "rank long, features array<int>, tags array<int>")
    rows = examples.orderBy("rank", "tags", "features").limit(runs).collect()
    width = max(2, *(len(row.tags) for row in rows)) if rows else 0
    features = np.full((len(rows), width, _WIDTH), _HIDDEN, np.int64)
    tags = np.full((len(rows), width), -1)
    for i, row in enumerate(rows):
        tags[i, : len(row.tags)] = row.tags
        features[i, : len(row.tags)] = np.reshape(row.features, (-1, _WIDTH))
    features[::2, :, :_SHAPES] = _HIDDEN
    if len(rows):
        field.learn(features, tags)
    return field


def secret_spans(texts: pa.Array, field: ChainField) -> Iterator[list[tuple[int, int, str]]]:
    """For each text the patterns' spans, and those that only the field finds, by start."""
    for _, _, data, offsets in text_blocks(texts):
        starts, ends, features, word = word_features(data, offsets)
        scores = field.scores(features) - np.array([0, CAUTION, 0])
        for i in range(len(offsets) - 1):
            raw = data[offsets[i] : offsets[i + 1]].tobytes()
            spans = pattern_spans(raw.decode())
            own = slice(word[i], word[i + 1])
            tags = field.best(scores[own]) if field.follow.any() else np.zeros(0, np.int64)
            begin = np.flatnonzero(tags == _BEGIN)
            if len(begin):
                last = [b + 1 + int(np.argmin(np.append(tags[b + 1 :], 0) == _INSIDE)) for b in begin]
                places = np.stack([starts[own][begin], ends[own][np.array(last) - 1]], axis=1) - offsets[i]
                found = _code_points(raw, places).tolist()
                spans += [(s, e, LEARNED) for s, e in found if not any(a < e and b > s for a, b, _ in spans)]
            yield sorted(spans, key=lambda span: (span[0], (*KINDS, LEARNED).index(span[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every ``text`` of ``docs``, one row per input row.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the patterns' counts;
    ``base_sha256``, a digest of their spans; ``spans``, all spans as
    ``kind:start:end``, in code points with the end excluded, those of the field as
    ``learned``. A null text counts as empty, and repeated rows are each scanned alike.
    Further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_field(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in secret_spans(batch.column("text"), shared.value):
                base = [span for span in spans if span[2] != LEARNED]
                counts = [sum(span[2] == kind for span in base) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.record_batch(
                [batch.column("doc_id"), *map(pa.array, columns, types)],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all rows and columns stay.

    Overlapping spans are replaced as one. A null text stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_field(docs))

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), secret_spans(batch.column("text"), shared.value), strict=True):
                text, parts, at = text.as_py(), [], 0
                for start, end, _ in spans:
                    if start >= at:
                        parts += [text[at:start], REPLACEMENT]
                    at = max(at, end)
                texts.append(text if not parts else "".join([*parts, text[at:]]))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    schema = StructType([StructField(f.name, StringType()) if f.name == "text" else f for f in docs.schema])
    return docs.mapInArrow(redact, schema)
