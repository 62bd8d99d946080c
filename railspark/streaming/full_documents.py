"""Stream records kept as documents with all their keys, also those that no schema names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.documents import document_fields
from railspark.streaming.enrichment import stream_nearest_track

PLACEMENT = ["geocode", "trackkm", "trackname"]


def full_documents(parsed: DataFrame, index: DataFrame) -> DataFrame:
    """One document per non-empty line, with its place on the track.

    ``parsed`` comes from ``stream_file_ingest(..., keep_line=True)`` and ``index``
    from ``lookup_index_once``. Returns ``file_name``, ``line_no``, ``document`` and
    ``corrupt``. ``document`` maps each key to ``text`` (a string's content) or
    ``number``; both are NULL for other values. ``geocode``, ``trackkm`` and
    ``trackname`` are in every document and replace keys of these names. A line that
    is not exactly one JSON object has no document and its text in ``corrupt``.
    """
    placed = stream_nearest_track(parsed, index)
    own = F.map_filter(document_fields(F.col("raw_line")), lambda key, _: ~key.isin(PLACEMENT))
    text = [F.struct(F.col(name).alias("text"), F.lit(None).cast("double").alias("number")) for name in PLACEMENT]
    added = F.create_map(*[part for name, value in zip(PLACEMENT, text, strict=True) for part in (F.lit(name), value)])
    return placed.select("file_name", "line_no", F.map_concat(own, added).alias("document"), "corrupt")


def document_rows(documents: DataFrame) -> DataFrame:
    """Documents unfolded to one row per key: ``file_name``, ``line_no``, ``field``, ``text``, ``number``."""
    rows = documents.select("file_name", "line_no", F.explode("document").alias("field", "value"))
    return rows.select("file_name", "line_no", "field", "value.text", "value.number")
