"""Distance joins against the surveyed points, and connected track sections.

Within-radius search uses a uniform grid in degrees whose cells are as tall
as the radius.  Each surveyed point is copied into every grid cell its
radius box touches (a handful), so a reading only has to look in its own
cell to see every point that could be within the radius.  The box width in
longitude is derived from the haversine formula, so the search is exact:
nothing within the radius is missed, whatever cell edge it lies across.
Points whose box spans very many longitude columns (near a pole) are kept
in one list per latitude row that every reading of the row also checks.

Track sections are connected components of the "within link distance"
relation, found with the large-star / small-star algorithm of Kiveris et
al. (2014) on an edge table written to the shared work folder every round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.geo import EARTH_RADIUS_KM, haversine_km, usable_latitude, usable_longitude
from railspark.operators.nearest import broadcast_if_small
from railspark.session import materialize

WIDE = -1

# A point whose radius box spans more grid columns than this (close to a
# pole) goes to its rows' shared list instead of being copied column by column.
WIDE_AFTER_CELLS = 64


def _grid(radius_m: float) -> tuple[float, int]:
    """Cell height in degrees (the radius as a latitude angle) and the columns around a parallel.

    Columns are at least as wide as cells are high and divide the parallel
    evenly, so the last one and the first meet at 180 degrees like any two.
    """
    size = math.degrees(radius_m / (EARTH_RADIUS_KM * 1000.0))
    return size, max(1, math.floor(360.0 / size))


def _row_of(lat: Column, size: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(size)).cast("long")


def _unwrapped_col_of(lon: Column, around: int) -> Column:
    return F.floor((lon + F.lit(180.0)) / F.lit(360.0 / around)).cast("long")


def _col_of(lon: Column, around: int) -> Column:
    return F.pmod(_unwrapped_col_of(lon, around), F.lit(around))


def parsed_points(points: DataFrame, id_col: str = "number") -> DataFrame:
    """``(id, plat, plon)`` of the points with usable coordinates."""
    return points.select(
        F.col(id_col).alias("id"), usable_latitude("lat").alias("plat"), usable_longitude("lon").alias("plon")
    ).where(F.col("plat").isNotNull() & F.col("plon").isNotNull())


def replicated_points(parsed: DataFrame, radius_m: float) -> DataFrame:
    """Parsed points ``(id, plat, plon)`` copied into every grid cell their radius box touches.

    Returns ``(_row, _col, id, plat, plon)``; ``_col`` is -1 for points
    whose box spans all longitudes.
    """
    size, around = _grid(radius_m)
    margin = 1e-9
    half_lat = size + margin
    # Largest |latitude| in the box, and the longitude half-width that keeps
    # every point within the radius inside the box.
    top = F.least(F.abs(F.col("plat")) + F.lit(half_lat), F.lit(90.0))
    ratio = F.lit(math.sin(radius_m / (2 * EARTH_RADIUS_KM * 1000.0))) / F.cos(F.radians(top))
    half_lon = F.when(ratio < F.lit(1.0), F.degrees(F.lit(2.0) * F.asin(ratio)) + F.lit(margin))
    boxed = parsed.select(
        "*",
        half_lon.alias("_half_lon"),
    ).select(
        "*",
        (F.col("_half_lon").isNull() | (F.col("_half_lon") * 2 > F.lit(WIDE_AFTER_CELLS * size))).alias("_wide"),
    )
    rows = F.sequence(_row_of(F.col("plat") - F.lit(half_lat), size), _row_of(F.col("plat") + F.lit(half_lat), size))
    cols = F.when(
        F.col("_wide"), F.array(F.lit(WIDE).cast("long"))
    ).otherwise(
        F.transform(
            F.sequence(
                _unwrapped_col_of(F.col("plon") - F.col("_half_lon"), around),
                _unwrapped_col_of(F.col("plon") + F.col("_half_lon"), around),
            ),
            lambda c: F.pmod(c, F.lit(around)),
        )
    )
    return (
        boxed.select("id", "plat", "plon", F.explode(rows).alias("_row"), cols.alias("_cols"))
        .select("_row", F.explode(F.array_distinct("_cols")).alias("_col"), "id", "plat", "plon")
    )


def grid_index(parsed: DataFrame, radius_m: float) -> DataFrame:
    """Grid cells with the ascending list of candidate points.

    Each candidate is ``(id, plat, plon, prad, lrad, pcos)``: degrees, then
    radians and the cosine of the latitude, so a distance test costs two
    sines per candidate.
    """
    copies = replicated_points(parsed, radius_m)
    point = F.struct(
        "id",
        "plat",
        "plon",
        F.radians("plat").alias("prad"),
        F.radians("plon").alias("lrad"),
        F.cos(F.radians("plat")).alias("pcos"),
    )
    return copies.groupBy("_row", "_col").agg(F.sort_array(F.collect_list(point)).alias("_cands"))


def _haversine_term(rad_lat: Column, rad_lon: Column, cos_lat: Column, p: Column) -> Column:
    return F.pow(F.sin((p["prad"] - rad_lat) / 2), 2) + cos_lat * p["pcos"] * F.pow(F.sin((p["lrad"] - rad_lon) / 2), 2)


def _term_limit(radius_m: float) -> float:
    """The haversine term of a distance of ``radius_m`` (with a hair of slack)."""
    return math.sin(radius_m / (2 * EARTH_RADIUS_KM * 1000.0)) ** 2 * (1 + 1e-9)


def _within(rad_lat: Column, rad_lon: Column, cos_lat: Column, cands: Column, radius_m: float) -> Column:
    """Candidates whose haversine term is within the radius, as (a, id, plat, plon)."""
    with_a = F.transform(
        F.coalesce(cands, F.array()),
        lambda p: F.struct(
            _haversine_term(rad_lat, rad_lon, cos_lat, p).alias("a"),
            p["id"].alias("id"),
            p["plat"].alias("plat"),
            p["plon"].alias("plon"),
        ),
    )
    return F.filter(with_a, lambda p: p["a"] <= F.lit(_term_limit(radius_m)))


def _metres(a: Column) -> Column:
    return F.lit(EARTH_RADIUS_KM * 2000.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def nearest_within(
    readings: DataFrame,
    points: DataFrame,
    radius_m: float = 25.0,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    id_col: str = "number",
) -> DataFrame:
    """Each reading with usable coordinates and its nearest point within ``radius_m``.

    Adds ``number`` (NULL if none) and ``distance_m``; ties go to the smaller
    number.  The grid index is broadcast after a size check, so readings are
    not shuffled.
    """
    size, around = _grid(radius_m)
    index = grid_index(parsed_points(points, id_col), radius_m)
    cells = broadcast_if_small(index.where(F.col("_col") != WIDE))
    wide = broadcast_if_small(
        index.where(F.col("_col") == WIDE).select("_row", F.col("_cands").alias("_wide_cands"))
    )
    located = readings.select(
        "*", usable_latitude(lat_col).alias("_rlat"), usable_longitude(lon_col).alias("_rlon")
    ).where(F.col("_rlat").isNotNull() & F.col("_rlon").isNotNull())
    located = located.select(
        "*",
        _row_of(F.col("_rlat"), size).alias("_row"),
        _col_of(F.col("_rlon"), around).alias("_col"),
        F.radians("_rlat").alias("_rr"),
        F.radians("_rlon").alias("_lr"),
        F.cos(F.radians("_rlat")).alias("_rc"),
    )
    joined = located.join(cells, ["_row", "_col"], "left").join(wide, ["_row"], "left")
    r, lr, c = F.col("_rr"), F.col("_lr"), F.col("_rc")
    found = F.concat(
        _within(r, lr, c, F.col("_cands"), radius_m), _within(r, lr, c, F.col("_wide_cands"), radius_m)
    )
    picked = joined.select(*readings.columns, "_rlat", "_rlon", F.array_min(found).alias("_best"))
    # The distance is computed for the winner only, from degrees with the
    # haversine formula, and checked against the radius.
    dist = haversine_km(F.col("_rlat"), F.col("_rlon"), F.col("_best.plat"), F.col("_best.plon")) * F.lit(1000.0)
    near = F.col("_best").isNotNull() & (dist <= F.lit(radius_m))
    return picked.select(
        *readings.columns,
        F.when(near, F.col("_best.id")).alias(id_col),
        F.when(near, dist).alias("distance_m"),
    )


def link_edges(points: DataFrame, link_m: float = 20.0, id_col: str = "number") -> DataFrame:
    """Edges ``(hi, lo)``, ``hi > lo``, between points within ``link_m`` of each other.

    These are enough edges to connect what is linked, not all pairs. Points are put into
    squares whose diagonal is below the link distance, so a square's points are linked
    and each gets one edge to the smallest number there, which stands for the square. A
    point then gives at most one edge per square nearby, however crowded that is.
    """
    parsed = parsed_points(points, id_col)
    side = 0.7 * _grid(link_m)[0]
    square = [F.floor((F.col(c) + F.lit(90.0)) / F.lit(side)).alias(name) for c, name in (("plat", "_y"), ("plon", "_x"))]
    squared = parsed.select("*", *square)
    squared = squared.join(squared.groupBy("_y", "_x").agg(F.min("id").alias("rep")), ["_y", "_x"])
    same_place = squared.where(F.col("id") != F.col("rep")).select(F.col("id").alias("hi"), F.col("rep").alias("lo"))
    places = squared.select("rep", "plat", "plon").distinct()
    size, around = _grid(link_m)
    cells = broadcast_if_small(grid_index(places.select(F.col("rep").alias("id"), "plat", "plon"), link_m))
    probes = places.select(
        "rep",
        _row_of(F.col("plat"), size).alias("_row"),
        _col_of(F.col("plon"), around).alias("_col"),
        F.radians("plat").alias("_rr"),
        F.radians("plon").alias("_lr"),
        F.cos(F.radians("plat")).alias("_rc"),
    )
    wide = cells.where(F.col("_col") == WIDE).select("_row", F.col("_cands").alias("_wide_cands"))
    joined = probes.join(cells.where(F.col("_col") != WIDE), ["_row", "_col"], "left").join(wide, ["_row"], "left")
    r, lr, c = F.col("_rr"), F.col("_lr"), F.col("_rc")
    near = F.concat(
        _within(r, lr, c, F.col("_cands"), link_m), _within(r, lr, c, F.col("_wide_cands"), link_m)
    )
    # Keep pairs whose exact arc is within the link distance.
    smaller = F.filter(near, lambda p: (p["id"] < F.col("rep")) & (_metres(p["a"]) <= F.lit(link_m)))
    squares = F.array_distinct(F.transform(smaller, lambda p: p["id"]))
    pairs = joined.select(F.col("rep").alias("hi"), F.explode(squares).alias("lo"))
    return pairs.unionByName(same_place).distinct()


def _min_lower(edges: DataFrame) -> DataFrame:
    return edges.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    m = _min_lower(edges).select(F.col("hi").alias("lo"), "m")
    return edges.join(m, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    m = _min_lower(edges)
    moved = edges.join(m, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(m.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node points to one root, and no root points anywhere."""
    several = edges.groupBy("hi").count().where(F.col("count") > 1).limit(1).count()
    if several:
        return False
    chained = edges.join(edges.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi").limit(1).count()
    return chained == 0


def connected_roots(edges: DataFrame) -> DataFrame:
    """For every node in ``edges`` (``hi > lo``) that is not a root: ``(node, root)``.

    The root is the smallest node of the component.  Each round is a large
    star then a small star step, written out to keep the plan short.
    """
    current = materialize(edges.select("hi", "lo").distinct())
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current)))
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def track_sections(points: DataFrame, link_m: float = 20.0) -> DataFrame:
    """Every usable surveyed point with ``section``, the smallest number of its component."""
    usable = points.select(
        "number", usable_latitude("lat").alias("plat"), usable_longitude("lon").alias("plon")
    ).where(F.col("plat").isNotNull() & F.col("plon").isNotNull())
    roots = connected_roots(link_edges(points, link_m))
    placed = usable.join(roots.withColumnRenamed("node", "number"), "number", "left")
    return placed.select("number", F.coalesce("root", "number").alias("section"))
