"""Converted outputs of numbered readings: sensor CSV and JSON, and stream batch files.

Each writer takes readings that already carry their ordinal ``seq`` (see
:func:`railspark.operators.ordinal.number_rows`) and writes in reading
order: rows are placed in even ranges of ``seq`` and sorted inside each
partition, so the part files follow one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from railspark.operators import ordinal, records
from railspark.sinks.collections import write_files_by_key

# Headerless CSV, no quoting, NULL as an empty field, text kept as written.
CSV_OPTIONS = {
    "header": "false",
    "quote": "",
    "escape": "",
    "escapeQuotes": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _in_reading_order(df: DataFrame) -> DataFrame:
    return ordinal.place_in_order(df, "seq").drop("seq")


def write_sensor_csv(numbered: DataFrame, car_dir: str, env_dir: str, seed: int = 0, every: int = 11) -> None:
    """Headerless car CSV of every reading and environment CSV of every ``every``-th reading.

    ``numbered`` is read once per output; pass a materialized table (as
    ``number_rows`` returns) so both come from one pass over the raw data.
    """
    _in_reading_order(records.car_flat(numbered, keep=["seq"])).write.options(**CSV_OPTIONS).csv(car_dir)
    env = records.env_flat(ordinal.sample_every_nth(numbered, every), seed)
    _in_reading_order(env).write.options(**CSV_OPTIONS).csv(env_dir)


def write_sensor_json(numbered: DataFrame, car_dir: str, env_dir: str, seed: int = 0, every: int = 11) -> None:
    """JSON-lines car documents (nested force and acceleration) and environment records."""
    _in_reading_order(records.car_nested(numbered, keep=["seq"])).write.json(car_dir)
    env = records.env_flat(ordinal.sample_every_nth(numbered, every), seed)
    _in_reading_order(env).write.json(env_dir)


def write_batch_files(
    numbered: DataFrame, out_dir: str, size: int = 20_000, keep_partial: bool = True
) -> list[str]:
    """Numbered JSON-lines files ``<batch>.json`` of 22-field stream records, ``size`` per file.

    Records go into a file in reading order.  A batch is a bounded group, so
    each is written whole by one task.  Returns the written paths.
    """
    batched = ordinal.assign_batches(numbered, size, keep_partial)
    stream = records.stream_record(batched, keep=["seq", "batch"])
    return write_files_by_key(stream, out_dir, "batch", order=["seq"], file_name=lambda b: f"{b}.json")
