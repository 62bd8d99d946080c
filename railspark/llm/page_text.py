"""The main text of web pages, without what frames it.

A page becomes lines, one per block element. Menus, forms, adverts and reader comments go
by their tags and names. Lines of a marked article stay. Of the others, the frame shows by
comparison: different pages of one host are sorted by URL path, each is aligned with the
more similar of its two neighbours by the longest common subsequence of lines, and lines
that both have are deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.ordinal import number_rows
from railspark.session import materialize

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>?|<[!?][^>]*>?""", re.DOTALL)
_RAW = {name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "noscript")}
_BLOCKS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head"
    " header hr html li main nav ol p pre section table td th tr ul".split()
)
_VOID = frozenset("br hr img input link meta source wbr".split())
_FRAME_TAGS = frozenset("aside button footer form head iframe nav select svg template".split())
_FRAME_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer menu nav navbar"
    " navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
# Words that say only where or how a part stands. "related-posts" is a frame, "related-work" is not.
_PLACE_WORDS = frozenset(
    "area bar block bottom box buttons container content fixed global inner left links list main mobile outer page panel"
    " posts primary right secondary section site slot social sticky top widget wrap wrapper".split()
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _names_frame(name: str) -> bool:
    words = set(re.split(r"[_-]+", name.lower().strip("_-0123456789")))
    return not _FRAME_NAMES.isdisjoint(words) and words <= _FRAME_NAMES | _PLACE_WORDS


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FRAME_TAGS or tag == "header" and not in_article:
        return True
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    return tag not in ("html", "body", "main") and any(map(_names_frame, names.split()))


def page_lines(source: str) -> tuple[list[str], list[bool]]:
    """The lines of a page outside its frame, and for each whether it stands in a marked article."""
    lines: list[str] = []
    in_article: list[bool] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []
    frame = inside = False
    at = 0

    def close_block() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append(line)
            in_article.append(inside)

    while at < len(source):
        found = _TAG.search(source, at)
        if not frame:
            parts.append(source[at : found.start() if found else len(source)])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in _BLOCKS or tag in _FRAME_TAGS:
            close_block()
        if not tag or tag in _VOID:
            continue
        if found[1]:
            if any(name == tag for name, _, _ in stack):
                while stack:
                    name, frame, inside = stack.pop()
                    if name == tag:
                        break
        elif tag in _RAW:
            end = _RAW[tag].search(source, at)
            at = end.end() if end else len(source)
        elif tag in _BLOCKS or tag in _FRAME_TAGS or "class" in found[3] or "id" in found[3]:
            if tag == "p" and stack and stack[-1][0] == "p":
                _, frame, inside = stack.pop()  # a paragraph ends where the next begins
            stack.append((tag, frame, inside))
            frame = frame or _is_frame(tag, found[3], inside)
            inside = inside or not frame and tag in ("article", "main")
    close_block()
    return lines, in_article


def _address(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "").removeprefix("www."), f"{parts.path}?{parts.query}"
    except ValueError:
        return "", url or ""


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_lines(source or "") for source in batch.column("html").to_pylist()]
        addresses = [_address(url) for url in batch.column("url").to_pylist()]
        texts = ["\n".join(lines) if all(marks) else None for lines, marks in pages]
        outside = [[line for line, mark in zip(*page, strict=True) if not mark] for page in pages]
        open_pages = [(*page, rest) if text is None else (None, None, None) for page, text, rest in zip(pages, texts, outside, strict=True)]
        lines, marks, rest = zip(*open_pages, strict=True) if open_pages else ((), (), ())
        yield pa.record_batch(
            [
                batch.column("page_id"),
                batch.column("url"),
                pa.array(texts, pa.string()),
                pa.array(lines, pa.list_(pa.string())),
                pa.array(marks, pa.list_(pa.bool_())),
                pa.array(rest, pa.list_(pa.string())),
                pa.array([host for host, _ in addresses], pa.string()),
                pa.array([path for _, path in addresses], pa.string()),
            ],
            ["page_id", "url", "text", "lines", "marks", "outside", "host", "path"],
        )


def _common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    row = np.zeros(len(b) + 1, np.int64)
    for value in a:
        np.maximum.accumulate(np.maximum(row[1:], np.where(b == value, row[:-1] + 1, 0)), out=row[1:])
    return row


def _aligned(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which items of ``a`` a longest common subsequence with ``b`` takes, in memory linear in both."""
    if len(a) < 2 or not len(b):
        return np.isin(a, b)
    half = len(a) // 2
    cut = int((_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
    return np.concatenate([_aligned(a[:half], b[:cut]), _aligned(a[half:], b[cut:])])


def shared_lines(lines: list[str], other: list[str]) -> np.ndarray:
    """For each line whether it stands in both pages, in the same order."""
    codes: dict[str, int] = {}
    a, b = (np.array([codes.setdefault(line, len(codes)) for line in page], np.int64) for page in (lines, other))
    shared = np.isin(a, b)
    shared[shared] = _aligned(a[shared], b[np.isin(b, a)])
    return shared


def _shared_path(one: str, other: str) -> int:
    return next((n for n, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), min(len(one), len(other)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for row in batch.select(["lines", "marks", "outside", "path", "sides"]).to_pylist():
            nearest = max(row["sides"] or (), key=lambda side: _shared_path(row["path"], side["path"]), default={"outside": []})
            shared = iter(shared_lines(row["outside"], nearest["outside"]))
            texts.append("\n".join(line for line, mark in zip(row["lines"], row["marks"], strict=True) if mark or not next(shared)))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _neighbours(read: DataFrame) -> DataFrame:
    """For each address the different pages before and after it on its host.

    Pages under one address count as one, and so do those with equal lines: a page is
    never compared with a copy of itself, which would share its article too.
    """
    first = F.min(F.struct("page_id", "outside")).alias("first")
    addresses = read.groupBy("host", "path").agg(first).select("host", "path", F.col("first.outside").alias("outside"))
    addresses = materialize(addresses.withColumn("digest", F.sha2(F.to_json("outside"), 256)))
    different = addresses.groupBy("host", "digest").agg(F.min(F.struct("path", "outside")).alias("side")).select("*", "side.path")
    placed = materialize(number_rows(different, ["host", "path"], "place"))
    near = [placed.select("host", (F.col("place") + step).alias("place"), "side") for step in (1, -1)]
    sides = near[0].unionByName(near[1]).groupBy("host", "place").agg(F.collect_list("side").alias("sides"))
    found = placed.join(sides, ["host", "place"]).select("host", "digest", "sides")
    return addresses.select("host", "path", "digest").join(found, ["host", "digest"]).select("host", "path", "sides")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block becomes one space and
    blocks are joined by a line feed. A null or empty page has an empty text. Where all
    pages of a host have the same lines, these stay. Pages without a
    URL are one page of a host of their own. Repeated rows stay, and further columns are ignored.
    """
    ids = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string"
    parts = "text string, lines array<string>, marks array<boolean>, outside array<string>, host string, path string"
    read = materialize(pages.select("page_id", "url", "html").mapInArrow(_read, f"{ids}, {parts}"))
    settled = read.where("text is not null").select("page_id", "url", "text")
    framed = read.where("text is null").drop("text")
    paired = framed.join(_neighbours(framed), ["host", "path"], "left")
    compared = paired.select("page_id", "url", "lines", "marks", "outside", "path", "sides").mapInArrow(_compare, f"{ids}, text string")
    return settled.unionByName(compared).withColumn("n_chars", F.length("text").cast("long"))
