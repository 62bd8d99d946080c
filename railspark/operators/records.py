"""Record shapes derived from raw readings: car, environment and stream records.

Car records keep the raw text of every field, NULL included; environment
records add a repeatable temperature and humidity; stream records carry
typed numbers the way the feed sends them.  All are plain projections, so
they pipeline into whatever reads the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.geo import with_finite_numbers, with_geocode

# Raw fields of the flat car record, by output name, in output order.
CAR_FLAT_FIELDS = [
    ("somattime", "somat_time"),
    ("kmh", "kmh"),
    ("carorient", "car_orient"),
    ("lat", "latitude"),
    ("lon", "longitude"),
    ("min", "min_cfa"),
    ("max", "max_cfa"),
    ("r3", "acc_r3"),
    ("r4", "acc_r4"),
    ("trackname", "track_name"),
    ("direction", "direction"),
    ("trackkm", "track_km"),
]

# The 22 keys of a stream record in the order the feed writes them, with the
# raw field each comes from and its type.
STREAM_FIELDS = [
    ("iSegment", "i_segment", "bigint"),
    ("SomatTime", "somat_time", "double"),
    ("kmh", "kmh", "double"),
    ("CarOrient", "car_orient", "string"),
    ("EorL", "eorl", "string"),
    ("minSND", "min_snd", "double"),
    ("maxSND", "max_snd", "double"),
    ("Rock", "rock", "double"),
    ("Bounce", "bounce", "double"),
    ("minCFA", "min_cfa", "double"),
    ("maxCFA", "max_cfa", "double"),
    ("accR3", "acc_r3", "double"),
    ("accR4", "acc_r4", "double"),
    ("Direction", "direction", "string"),
    ("minCFB", "min_cfb", "double"),
    ("maxCFB", "max_cfb", "double"),
    ("LATACC", "latacc", "bigint"),
    ("maxBounce", "max_bounce", "double"),
    ("PipeA", "pipe_a", "double"),
    ("PipeB", "pipe_b", "double"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
]

ROW_KEYS = ("source_file", "line_no")


def _keys(df: DataFrame, keep: Sequence[str] | None) -> list[str]:
    wanted = ROW_KEYS if keep is None else keep
    return [c for c in wanted if c in df.columns]


def car_flat(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The flat car-sensor record: twelve text fields copied from the raw row.

    ``keep`` names columns carried in front (by default the row's file and
    line when present).
    """
    return raw.select(*_keys(raw, keep), *[F.col(src).alias(name) for name, src in CAR_FLAT_FIELDS])


def _cfa() -> Column:
    return F.struct(F.col("min_cfa").alias("min"), F.col("max_cfa").alias("max")).alias("cfa")


def _acc() -> Column:
    return F.struct(F.col("acc_r3").alias("r3"), F.col("acc_r4").alias("r4")).alias("acc")


def _gps() -> Column:
    return F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("gps")


def car_nested(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Car record with ``cfa{min, max}`` and ``acc{r3, r4}`` structs; lat and lon on top.

    A struct is present even when both of its fields are NULL.
    """
    return raw.select(
        *_keys(raw, keep),
        F.col("somat_time").alias("somattime"),
        "kmh",
        F.col("car_orient").alias("carorient"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        _cfa(),
        _acc(),
        F.col("track_name").alias("trackname"),
        "direction",
        F.col("track_km").alias("trackkm"),
    )


def car_document(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Car document: the nested record with the coordinates in ``gps{lat, lon}`` at the end."""
    return raw.select(
        *_keys(raw, keep),
        F.col("somat_time").alias("somattime"),
        "kmh",
        F.col("car_orient").alias("carorient"),
        _cfa(),
        _acc(),
        F.col("track_name").alias("trackname"),
        "direction",
        F.col("track_km").alias("trackkm"),
        _gps(),
    )


def car_document_geocoded(raw: DataFrame, keep: Sequence[str] | None = None, precision: int = 8) -> DataFrame:
    """Car document plus ``geocode``, the geohash cell of the reading's position.

    The geocode is NULL unless both coordinates are usable; a lost fix at
    0, 0 is a usable position.
    """
    keys = _keys(raw, keep)
    doc = car_document(with_geocode(raw, "latitude", "longitude", precision), keep=[*keys, "geocode"])
    return doc.select(*[c for c in doc.columns if c != "geocode"], "geocode")


def _draw(seed: int, field: str, seq: str) -> Column:
    """A repeatable draw in [0, 2**32) from (seed, field, seq), via MD5."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col(seq).cast("string"))
    return F.conv(F.substr(F.md5(text), F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def temperature(seed: int = 0, seq: str = "seq") -> Column:
    """Integer temperature 40 to 80, drawn repeatably from (seed, seq)."""
    return (F.lit(40) + F.pmod(_draw(seed, "temperature", seq), F.lit(41))).cast("int")


def humidity(seed: int = 0, seq: str = "seq") -> Column:
    """Humidity text "0.00" to "0.99", drawn repeatably from (seed, seq)."""
    hundredths = F.pmod(_draw(seed, "humidity", seq), F.lit(100)).cast("string")
    return F.concat(F.lit("0."), F.lpad(hundredths, 2, "0"))


def env_flat(numbered: DataFrame, seed: int = 0, seq: str = "seq") -> DataFrame:
    """Environment records: time and position of each reading with drawn temperature and humidity.

    ``numbered`` needs the reading ordinal ``seq``; the same seed always
    gives the same values.
    """
    return numbered.select(
        F.col(seq).alias("seq"),
        F.col("somat_time").alias("somattime"),
        temperature(seed, seq).alias("temperature"),
        humidity(seed, seq).alias("humidity"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )


def env_document(numbered: DataFrame, seed: int = 0, seq: str = "seq") -> DataFrame:
    """Environment documents: :func:`env_flat` with the coordinates nested in ``gps``."""
    flat = env_flat(numbered, seed, seq)
    return flat.select(
        "seq", "somattime", "temperature", "humidity", F.struct(F.col("lat"), F.col("lon")).alias("gps")
    )


def stream_record(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The 22-field stream record of each raw reading.

    Track name and km are not carried: the stream enrichment supplies them.
    ``LATACC`` loses every '.' and is read as an integer (-0.05 gives -5).
    Numeric text that is not a finite number gives NULL.
    """
    fields = []
    for name, src, kind in STREAM_FIELDS:
        text = F.replace(F.col(src), F.lit("."), F.lit("")) if name == "LATACC" else F.col(src)
        # Whole numbers only; anything else reads as NULL.
        fields.append((F.trim(text).try_cast("bigint") if kind == "bigint" else text).alias(name))
    record = raw.select(*_keys(raw, keep), *fields)
    return with_finite_numbers(record, [name for name, _, kind in STREAM_FIELDS if kind == "double"])
