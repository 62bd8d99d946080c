import math
import random

import pytest
from pyspark.sql import functions as F

from railspark.functions.geo import GEOHASH_ALPHABET, finite_number, haversine_km, with_geocode


def bisection_geohash(lat: float, lon: float, precision: int) -> str:
    """Textbook interval-halving geohash, upper half on ties."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                ch, lon_lo = ch * 2 + 1, mid
            else:
                ch, lon_hi = ch * 2, mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                ch, lat_lo = ch * 2 + 1, mid
            else:
                ch, lat_hi = ch * 2, mid
        even = not even
        bits += 1
        if bits == 5:
            out.append(GEOHASH_ALPHABET[ch])
            bits, ch = 0, 0
    return "".join(out)


def test_geohash_examples(spark):
    rows = [
        ("57.64911", "10.40744", "u4pruydq"),
        ("42.6", "-5.6", "ezs42e44"),
        ("0", "0", "s0000000"),
        ("0.000000", "0.000000", "s0000000"),
        ("90", "180", "zzzzzzzz"),
        ("-90", "-180", "00000000"),
        ("-22.00002", "119.00005", "qshdggj0"),
        ("-22.00008", "119.00015", "qshdggj2"),
        ("-23.00000", "120.00000", "qevm4svr"),
        ("-21.99994", "119.00005", "qshdggj1"),
    ]
    df = spark.createDataFrame(rows, "lat string, lon string, want string")
    got = with_geocode(df, "lat", "lon").collect()
    assert [r.geocode for r in got] == [r.want for r in got]


@pytest.mark.parametrize(
    "lat, lon",
    [(None, "1"), ("1", None), ("NaN", "1"), ("91", "1"), ("1", "-180.5"), ("-22.1.3", "1"), ("n/a", "1"),
     ("#", "1"), ("-9999", "1"), ("Infinity", "1"), ("1e999", "1"), ("", "1"), ("-", "1")],
)
def test_geohash_null_for_unusable(spark, lat, lon):
    df = spark.createDataFrame([(lat, lon)], "lat string, lon string")
    assert with_geocode(df, "lat", "lon").first().geocode is None


@pytest.mark.parametrize("precision", [1, 5, 7, 8, 9, 12])
def test_geohash_matches_bisection(spark, precision):
    rng = random.Random(precision)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(400)]
    # Points on slice edges, where the upper half must win.
    pts += [(0.0, 0.0), (45.0, 90.0), (-45.0, -90.0), (22.5, 118.125), (89.999999, 179.999999), (-90.0, 180.0)]
    df = spark.createDataFrame([(a, b) for a, b in pts], "lat double, lon double")
    got = with_geocode(df, "lat", "lon", precision).collect()
    for r in got:
        assert r.geocode == bisection_geohash(r.lat, r.lon, precision), (r.lat, r.lon)


def test_haversine_examples(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0, 111.194927), (0.0, 0.0, 90.0, 0.0, 10007.543398),
         (0.0, 0.0, 0.0, 180.0, 20015.086796), (0.0, 179.5, 0.0, -179.5, 111.194927)],
        "a double, b double, c double, d double, want double",
    )
    out = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km"), "want").collect()
    for r in out:
        assert math.isclose(r.km, r.want, abs_tol=1e-6)


def test_finite_number(spark):
    df = spark.createDataFrame([("1.5",), (" -2 ",), ("1e3",), ("NaN",), ("ERR",), ("#N/A",), (None,)], "t string")
    got = [r.v for r in df.select(finite_number("t").alias("v")).collect()]
    assert got == [1.5, -2.0, 1000.0, None, None, None, None]
