"""Column expressions for positions: coordinate parsing, geohash cells and
great-circle distance.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Base-32 alphabet of the standard geohash (digits and lower-case letters
# without a, i, l and o), in code order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Mean Earth radius in km used by the haversine distance.
EARTH_RADIUS_KM = 6371.0

# A number as text: optional sign, digits with an optional fraction, and an
# optional exponent, with surrounding blanks allowed.  Anything else (NaN,
# Infinity, "-22.1.3", "n/a", "#N/A", "-") is not a number.
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(text: str | Column) -> Column:
    """Text read as a finite double, else NULL.

    Non-string columns are cast to double and kept only when finite.
    """
    c = _col(text)
    as_text = c.cast("string")
    # The pattern admits no NaN; an overflowing exponent gives infinity.
    value = F.when(as_text.rlike(_NUMBER_TEXT), F.trim(as_text)).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parsed_number(text: str | Column) -> Column:
    """Text read as a double when it is number text; may be infinite."""
    as_text = _col(text).cast("string")
    return F.when(as_text.rlike(_NUMBER_TEXT), F.trim(as_text)).try_cast("double")


def with_finite_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``columns`` replaced by what :func:`finite_number` reads in them.

    The test for infinity uses a value twice. Here it tests a column that the step before
    made, so each text is matched and parsed once.
    """
    parsed = df.withColumns({c: parsed_number(c) for c in columns})
    return parsed.withColumns({c: F.when(F.abs(F.col(c)) < F.lit(float("inf")), F.col(c)) for c in columns})


def usable_latitude(text: str | Column) -> Column:
    """Latitude in degrees when the text is a finite number in [-90, 90]."""
    v = parsed_number(text)
    return F.when(F.abs(v) <= F.lit(90.0), v)


def usable_longitude(text: str | Column) -> Column:
    """Longitude in degrees when the text is a finite number in [-180, 180]."""
    v = parsed_number(text)
    return F.when(F.abs(v) <= F.lit(180.0), v)


def _cell_index(value: Column, low: float, span: float, bits: int) -> Column:
    """Index of the 2**bits equal slices of [low, low + span] holding value.

    The upper edge of a slice belongs to the next slice, as in the bisection
    definition of the geohash; the very top value falls in the last slice.
    """
    scaled = F.floor(((value - F.lit(low)) / F.lit(span)) * F.lit(float(1 << bits)))
    # least() skips NULL; adding scaled * 0 keeps a missing value NULL.
    return F.least(scaled, F.lit((1 << bits) - 1) + scaled * F.lit(0)).cast("long")


def _character_table() -> str:
    """Geohash character for every (a, b): a 3-bit and a 2-bit field.

    A geohash character holds 5 alternating bits: three from one axis (a)
    and two from the other (b), as a2 b1 a1 b0 a0.  Entry ``4a + b`` is the
    alphabet character of that 5-bit value.
    """
    chars = []
    for index in range(32):
        a, b = index >> 2, index & 3
        value = ((a >> 2) & 1) << 4 | ((b >> 1) & 1) << 3 | ((a >> 1) & 1) << 2 | (b & 1) << 1 | (a & 1)
        chars.append(GEOHASH_ALPHABET[value])
    return "".join(chars)


GEOHASH_BY_FIELDS = _character_table()


def geohash_fields(precision: int) -> list[tuple[str, int, str, int]]:
    """For each character: (axis of the 3-bit field, its shift, axis of the 2-bit field, its shift).

    Axis ``x`` is the longitude slice number, ``y`` the latitude one.  Bits
    alternate from the top, longitude first, so characters at even bit
    offsets take three longitude bits and odd ones three latitude bits.
    """
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    fields = []
    for i in range(precision):
        start = 5 * i
        if start % 2 == 0:
            fields.append(("x", lon_bits - 3 - start // 2, "y", lat_bits - 2 - start // 2))
        else:
            fields.append(("y", lat_bits - 3 - (start - 1) // 2, "x", lon_bits - 2 - (start + 1) // 2))
    return fields


def _coordinate(df: DataFrame, c: str | Column, limit: float) -> Column:
    """A usable coordinate from a column: text is parsed, numbers range-checked."""
    if isinstance(c, str) and not isinstance(df.schema[c].dataType, StringType):
        v = F.col(c).cast("double")
        return F.when((F.abs(v) <= F.lit(limit)) & ~F.isnan(v), v)
    v = parsed_number(c)
    return F.when(F.abs(v) <= F.lit(limit), v)


def with_cell(df: DataFrame, lat: str | Column, lon: str | Column, precision: int = 8) -> DataFrame:
    """``df`` with ``_gh_x`` and ``_gh_y``: the geohash slice numbers of (lon, lat).

    Each axis is cut into 2**b equal slices (b from the precision; longitude
    gets the extra bit of an odd count).  Both are NULL unless the
    coordinate is usable.  Equal (x, y) means equal geohash, so joins and
    groupings can use these integers and leave the text for the output.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    cols = [c for c in df.columns if c not in ("_gh_x", "_gh_y")]
    x = _cell_index(_coordinate(df, lon, 180.0), -180.0, 360.0, lon_bits)
    y = _cell_index(_coordinate(df, lat, 90.0), -90.0, 180.0, lat_bits)
    return df.select(*cols, x.alias("_gh_x"), y.alias("_gh_y"))


def geocode_of_cell(precision: int = 8, x: str = "_gh_x", y: str = "_gh_y") -> Column:
    """The geohash text of slice numbers ``x`` and ``y`` (see :func:`with_cell`).

    Each character is looked up from the 3-bit and 2-bit fields of the two
    slice numbers it interleaves.
    """
    axes = {"x": F.col(x), "y": F.col(y)}
    chars = [
        F.substr(
            F.lit(GEOHASH_BY_FIELDS),
            F.shiftright(axes[a], sa).bitwiseAND(F.lit(7)) * F.lit(4)
            + F.shiftright(axes[b], sb).bitwiseAND(F.lit(3))
            + F.lit(1),
            F.lit(1),
        )
        for a, sa, b, sb in geohash_fields(precision)
    ]
    # A NULL slice number makes its characters, and so the whole code, NULL.
    return F.concat(*chars)


def with_geocode(
    df: DataFrame,
    lat: str | Column,
    lon: str | Column,
    precision: int = 8,
    name: str = "geocode",
) -> DataFrame:
    """``df`` with a column ``name``: the standard base-32 geohash of (lat, lon).

    ``lat`` and ``lon`` may be text or numbers; the geohash is NULL unless
    both are usable coordinates.  Longitude takes the first bit, so an odd
    number of bits gives longitude the extra one.
    """
    cols = [c for c in df.columns if c != name]
    celled = with_cell(df.select(*cols), lat, lon, precision)
    return celled.select(*cols, geocode_of_cell(precision).alias(name))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``6371 * 2 * atan2(sqrt(a), sqrt(1 - a))`` with
    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(EARTH_RADIUS_KM * 2) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
