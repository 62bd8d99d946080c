"""Comparing a Spark result with a DuckDB result as multisets of rows.

Values are normalized so the two engines' representations meet: structs
become tuples, lists stay ordered, doubles are rounded (haversine and means
differ in the last bits between engines), and NaN compares equal to NaN.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

TABLES = ("telemetry_raw", "track_points", "speed_limits", "feed_lines", "members", "enrolments")


def normalize(value, places: int = 6):
    if isinstance(value, Row):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalize(value.item(), places)
    return value


def multiset(rows: Iterable, places: int = 6) -> Counter:
    return Counter(normalize(tuple(r), places) for r in rows)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, data_dir: str, sql: str, places: int = 6) -> tuple[bool, str]:
    """Whether ``df`` and ``sql`` hold the same rows (by column name); a short report."""
    cols, expected = duckdb_rows(data_dir, sql)
    if sorted(cols) != sorted(df.columns):
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    got = multiset(df.select(*cols).collect(), places)
    want = multiset(expected, places)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    missing = want - got
    extra = got - want
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())}; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )
