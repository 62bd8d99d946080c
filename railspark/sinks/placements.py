"""Stored placements of readings, kept up to date when the track survey is revised.

The table is partitioned by area, the first letters of a reading's geohash cell. A
revision places the readings of those areas anew that have cells whose surveyed points
changed, and rewrites only the areas in which a reading's track or km really changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.functions.geo import geocode_of_cell
from railspark.operators.nearest import CELL_KEYS, candidate_index
from railspark.operators.profiles import placed_lines
from railspark.session import materialize

AREA_LETTERS = 5
_PLACE = ["trackkm", "trackname"]
_COLUMNS = ["source_file", "line_no", "latitude", "longitude", "geocode", *CELL_KEYS, *_PLACE]


def store_placements(readings: DataFrame, points: DataFrame, path: str) -> None:
    """Place every reading, once per file and line, and write the new table ``path``."""
    placed = placed_lines(readings.select("source_file", "line_no", "latitude", "longitude"), points)
    _by_area(_with_area(placed.select(*_COLUMNS))).write.partitionBy("area").parquet(path)


def _by_area(placed: DataFrame) -> DataFrame:
    """Rows gathered by area, large areas over several tasks, so that each area gets few files."""
    return placed.hint("rebalance", F.col("area"))


def _with_area(placed: DataFrame) -> DataFrame:
    return placed.withColumn("area", F.coalesce(F.substr("geocode", F.lit(1), F.lit(AREA_LETTERS)), F.lit("none")))


def revise_placements(spark: SparkSession, path: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring the table ``path`` from survey ``before`` to survey ``after``; return the readings that changed.

    Returns ``source_file``, ``line_no`` and old and new ``trackkm`` and ``trackname``, NULL
    where a reading is not placed. Each area is replaced in one step from rows written
    beforehand, so a revision that was broken off can be run again; then, as after a
    complete one, it changes only what is left to change.
    """
    stored = spark.read.parquet(path)
    old, new = (candidate_index(points).withColumnRenamed("candidates", name) for points, name in ((before, "old"), (after, "new")))
    cells = old.join(new, CELL_KEYS, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(*CELL_KEYS)
    cells = materialize(_with_area(cells.withColumn("geocode", geocode_of_cell())).drop("geocode"), "changed-cells")
    areas = stored.join(F.broadcast(cells.select("area").distinct()), "area", "left_semi")
    kept = [name for name in _COLUMNS if name not in ("geocode", *CELL_KEYS, *_PLACE)]
    again = placed_lines(areas.select(*kept, "area", *[F.col(name).alias(f"old_{name}") for name in _PLACE]), after, dedupe=False)
    moved = F.lit(False)
    for name in _PLACE:
        moved = moved | ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
    # Written first, as a table cannot be replaced while it is read.
    revised = materialize(
        again.select(*_COLUMNS, "area", *[f"old_{name}" for name in _PLACE], moved.alias("moved")), "revised"
    )
    changes = revised.where("moved")
    replaced = revised.join(F.broadcast(changes.select("area").distinct()), "area", "left_semi").select(*_COLUMNS, "area")
    _by_area(replaced).write.partitionBy("area").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return changes.select(
        "source_file", "line_no",
        *[F.col(f"old_{name}") for name in _PLACE], *[F.col(name).alias(f"new_{name}") for name in _PLACE],
    )
