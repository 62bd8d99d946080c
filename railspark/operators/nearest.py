"""Placing readings on the track: the nearest surveyed point in the same cell.

The surveyed lookup is grouped by geohash cell once.  Each reading computes
its own cell and is joined to that cell's short list of points, and the
nearest point is picked inside the row with ``array_min`` over a
``transform`` of the candidates.  No grouping of readings is needed, so when
the lookup is small enough to broadcast (its size is measured first) the
readings are never shuffled; otherwise a plain shuffle join on the cell is
used and adaptive execution splits the hot cells.  Cells are joined on
their two integer slice numbers; the geohash text is made for output only.

Rules: only the reading's own cell is searched, so a nearer point across a
cell edge is ignored; the haversine distance decides, and a tie goes to the
point with the smaller survey number; a best point not closer than
``max_km`` leaves the reading unmatched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.geo import EARTH_RADIUS_KM, geocode_of_cell, usable_latitude, usable_longitude, with_cell

# Largest lookup, in serialized bytes, that is sent whole to every executor.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

# Fields of a surveyed point that a placement can return.
POINT_FIELDS = ("number", "lat", "lon", "track_km", "track_name")

CELL_KEYS = ["_gh_x", "_gh_y"]


def serialized_bytes(df: DataFrame) -> int:
    """Total bytes of ``df``'s rows written as JSON text (one aggregate)."""
    value = df.select(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("b")).first()["b"]
    return int(value or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its measured size is within the limit."""
    return F.broadcast(df) if serialized_bytes(df) <= limit_bytes else df


def usable_points(points: DataFrame, precision: int = 8) -> DataFrame:
    """Surveyed points with usable coordinates: parsed ``plat``, ``plon`` and their cell."""
    parsed = points.select("*", usable_latitude("lat").alias("plat"), usable_longitude("lon").alias("plon"))
    parsed = parsed.where(F.col("plat").isNotNull() & F.col("plon").isNotNull())
    return with_cell(parsed, "plat", "plon", precision)


def geocell_index(points: DataFrame, precision: int = 8) -> DataFrame:
    """Surveyed points grouped by geohash cell, each cell's points in survey order.

    Points without two usable coordinates are left out; repeated positions
    are kept.  One row per cell: ``geocode`` and ``points``, an array of
    ``(number, lat, lon, track_km, track_name)`` in ascending ``number``.
    """
    cells = usable_points(points.select(*POINT_FIELDS), precision)
    grouped = cells.groupBy(*CELL_KEYS).agg(F.sort_array(F.collect_list(F.struct(*POINT_FIELDS))).alias("points"))
    return grouped.select(geocode_of_cell(precision).alias("geocode"), "points")


def candidate_index(points: DataFrame, precision: int = 8) -> DataFrame:
    """The cell index with coordinates prepared for distance tests.

    One row per cell: the slice numbers ``_gh_x``, ``_gh_y`` and
    ``candidates``, an array of ``(number, prad, lrad, pcos, track_km,
    track_name)`` in survey order, where ``prad``/``lrad`` are latitude and
    longitude in radians and ``pcos`` the cosine of the latitude, so each
    reading only evaluates two sines per candidate.
    """
    cells = usable_points(points.select(*POINT_FIELDS), precision)
    prepared = cells.select(
        *CELL_KEYS,
        F.struct(
            F.col("number"),
            F.radians("plat").alias("prad"),
            F.radians("plon").alias("lrad"),
            F.cos(F.radians("plat")).alias("pcos"),
            F.col("track_km"),
            F.col("track_name"),
        ).alias("_point"),
    )
    return prepared.groupBy(*CELL_KEYS).agg(F.sort_array(F.collect_list("_point")).alias("candidates"))


def lookup_bytes_bound(points: DataFrame) -> int:
    """An upper bound of the cell index's size, from one scan of the lookup.

    Each candidate holds its text fields plus four 8-byte numbers; 64 bytes
    per point cover those numbers and the row and array overheads.
    """
    text = F.coalesce(F.octet_length("track_km"), F.lit(0)) + F.coalesce(F.octet_length("track_name"), F.lit(0))
    value = points.select(F.sum(text + F.lit(64)).alias("b")).first()["b"]
    return int(value or 0)


def lookup_index(points: DataFrame, precision: int = 8, broadcast: bool | None = None) -> DataFrame:
    """The cell index, marked for broadcast when the lookup's size bound allows.

    ``broadcast=None`` decides from :func:`lookup_bytes_bound`; beyond the
    limit the placement falls back to a shuffle join on the cell.
    """
    index = candidate_index(points, precision)
    if broadcast is None:
        broadcast = lookup_bytes_bound(points) <= BROADCAST_LIMIT_BYTES
    return F.broadcast(index) if broadcast else index


def _best_candidate(rad_lat: Column, rad_lon: Column, cos_lat: Column) -> Column:
    """Nearest candidate as (a, number, track_km, track_name); ties to the smaller number.

    ``a`` is the haversine term ``sin^2(dlat/2) + cos(lat1) cos(lat2)
    sin^2(dlon/2)``; the distance grows with it, so ranking by ``a`` ranks
    by distance and the arc is only computed for the winner.
    """
    return F.array_min(
        F.transform(
            F.col("candidates"),
            lambda p: F.struct(
                (
                    F.pow(F.sin((p["prad"] - rad_lat) / 2), 2)
                    + cos_lat * p["pcos"] * F.pow(F.sin((p["lrad"] - rad_lon) / 2), 2)
                ).alias("a"),
                p["number"].alias("number"),
                p["track_km"].alias("track_km"),
                p["track_name"].alias("track_name"),
            ),
        )
    )


def _arc_km(a: Column) -> Column:
    return F.lit(EARTH_RADIUS_KM * 2) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def place_readings(
    readings: DataFrame,
    index: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    precision: int = 8,
    max_km: float = 1000.0,
    broadcast: bool | None = None,
    keep_cell: bool = False,
    isolate_pick: bool = False,
) -> DataFrame:
    """Add ``geocode`` and ``_best``, the nearest candidate of the reading's cell.

    ``index`` comes from :func:`lookup_index` (or :func:`candidate_index`).
    ``_best`` is a struct ``(d, number, track_km, track_name)``, NULL when no
    candidate is closer than ``max_km``.  ``broadcast=None`` uses the index
    as given; True or False forces the join strategy.  ``keep_cell`` also keeps the integer cell numbers
    ``_gh_x``, ``_gh_y``, which are cheaper to filter and group on than text.
    """
    side = F.broadcast(index) if broadcast else index
    clashing = [c for c in ("geocode", "_best", "_lat", "_lon", *CELL_KEYS) if c in readings.columns]
    base = readings.drop(*clashing)
    located = base.select("*", usable_latitude(lat_col).alias("_lat"), usable_longitude(lon_col).alias("_lon"))
    located = with_cell(located, "_lat", "_lon", precision)
    located = located.select(
        "*",
        F.radians("_lat").alias("_rrad"),
        F.radians("_lon").alias("_lrad"),
        F.cos(F.radians("_lat")).alias("_rcos"),
    )
    joined = located.join(side, CELL_KEYS, "left")
    best = _best_candidate(F.col("_rrad"), F.col("_lrad"), F.col("_rcos"))
    if isolate_pick:
        # The pick comes out of a one-element generator: later filters on the
        # placement (matched readings only, say) then test its result instead
        # of being pushed below it and repeating the candidate scan per test.
        placed = joined.select(*base.columns, *CELL_KEYS, F.inline(F.array(F.struct(best.alias("_pick")))))
    else:
        placed = joined.select(*base.columns, *CELL_KEYS, best.alias("_pick"))
    with_distance = placed.select(
        *base.columns,
        *CELL_KEYS,
        F.when(
            F.col("_pick").isNotNull(),
            F.struct(
                _arc_km(F.col("_pick.a")).alias("d"),
                F.col("_pick.number").alias("number"),
                F.col("_pick.track_km").alias("track_km"),
                F.col("_pick.track_name").alias("track_name"),
            ),
        ).alias("_best"),
    )
    return with_distance.select(
        *base.columns,
        *(CELL_KEYS if keep_cell else []),
        geocode_of_cell(precision).alias("geocode"),
        F.when(F.col("_best.d") < F.lit(max_km), F.col("_best")).alias("_best"),
    )


def join_nearest_track(
    readings: DataFrame,
    points: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    precision: int = 8,
    max_km: float = 1000.0,
    unmatched: str | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Every reading with ``geocode``, ``trackkm`` and ``trackname`` added.

    One output row per input row.  ``trackkm`` and ``trackname`` are the text
    of the nearest surveyed point in the reading's own cell; an unmatched
    reading gets NULL, or the text given as ``unmatched`` (such as "NULL").
    Input columns named like the added ones are replaced.
    """
    index = lookup_index(points, precision, broadcast)
    base = readings.drop(*[c for c in ("trackkm", "trackname") if c in readings.columns])
    placed = place_readings(base, index, lat_col, lon_col, precision, max_km)
    fill = F.lit(unmatched).cast("string")
    found = F.col("_best").isNotNull()
    return placed.select(
        *[c for c in placed.columns if c != "_best"],
        F.when(found, F.col("_best.track_km")).otherwise(fill).alias("trackkm"),
        F.when(found, F.col("_best.track_name")).otherwise(fill).alias("trackname"),
    )
