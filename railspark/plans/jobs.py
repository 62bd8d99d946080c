"""Ready-to-run jobs over a data folder of Parquet tables.

Each job takes a session and the folder holding ``telemetry_raw``,
``track_points``, ``feed_lines``, ``members`` and ``enrolments`` (one
``<name>.parquet`` each) and returns a DataFrame.  Jobs that write files
(converted outputs, collections, intermediate tables) write under the
session's shared work folder (``spark.checkpoint.dir``), a new sub-folder per
run, and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from railspark.functions.documents import parse_documents, serialize_documents
from railspark.functions.geo import with_geocode
from railspark.operators import (
    columnar,
    environment,
    feed,
    layout,
    location,
    maintenance,
    nearest,
    ordinal,
    profiles,
    proximity,
    quality,
    records,
    repair,
    sizing,
)
from railspark.session import materialize, table, work_path
from railspark.sinks import conversions
from railspark.sinks.collections import append_batches, scan_collection
from railspark.sources.files import read_batch_files, read_in_file_order
from railspark.sources.raw import readings, scan_raw_telemetry
from railspark.sources.tables import describe_columns, scan_parquet

log = logging.getLogger(__name__)

MEMBER_FIELDS = ["row_id", "code", "name", "address"]
ENROLMENT_FIELDS = ["row_id", "code", "faculty"]


# ----------------------------------------------------------------- inputs


def numbered_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a folder of raw CSV exports with ``seq``, their ordinal in (file, line) order.

    The input of the sensor CSV, sensor JSON and batch file writers and of the document load.
    """
    return read_in_file_order(scan_raw_telemetry(spark, folder))


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw telemetry row, repeats kept."""
    return table(spark, data_dir, "telemetry_raw")


def export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows from files named like logger exports, repeats kept."""
    return readings(raw_rows(spark, data_dir))


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "track_points")


def numbered_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Export readings with ``seq``, their 1-based ordinal in (file, line) order."""
    wanted = ["source_file", "line_no", *[c for c in columns if c not in ("source_file", "line_no")]]
    return ordinal.number_rows(export_readings(spark, data_dir).select(*wanted))


def decomposed(spark: SparkSession, data_dir: str, name: str, fields: list[str]) -> dict[str, DataFrame]:
    df = table(spark, data_dir, name)
    return columnar.decompose_columns(df, "row_id", [f for f in fields if f != "row_id"])


# ---------------------------------------------------------- placement


def nearest_track_of_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its geohash-8 cell and the nearest surveyed point of that cell."""
    raw = raw_rows(spark, data_dir).select("source_file", "line_no", "latitude", "longitude")
    placed = nearest.join_nearest_track(raw, track_points(spark, data_dir))
    return placed.select("source_file", "line_no", "geocode", "trackkm", "trackname")


def cell_index_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed points grouped by geohash-8 cell, in survey order."""
    return nearest.geocell_index(track_points(spark, data_dir))


def geocodes_of_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the geohash-8 cell of its position."""
    raw = raw_rows(spark, data_dir).select("source_file", "line_no", "latitude", "longitude")
    return with_geocode(raw, "latitude", "longitude", 8)


def distances_between_survey_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between consecutive surveyed points of each track."""
    return profiles.consecutive_point_distances(track_points(spark, data_dir))


# ----------------------------------------------------------- ordinals


def reading_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gapless ordinal over export readings in (file, line) order."""
    return numbered_readings(spark, data_dir).select("seq", "source_file", "line_no")


def every_eleventh_reading(spark: SparkSession, data_dir: str, n: int = 11) -> DataFrame:
    """Readings whose ordinal is divisible by ``n``."""
    return ordinal.sample_every_nth(reading_ordinals(spark, data_dir), n)


def reading_batches(spark: SparkSession, data_dir: str, size: int = 20_000, keep_partial: bool = True) -> DataFrame:
    """Readings cut into consecutive batches of ``size`` in reading order."""
    batched = ordinal.assign_batches(reading_ordinals(spark, data_dir), size, keep_partial)
    return batched.select("seq", "batch", "source_file", "line_no")


# ------------------------------------------------------------ records


def car_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.car_flat(raw_rows(spark, data_dir))


def car_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.car_nested(raw_rows(spark, data_dir))


def car_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.car_document(raw_rows(spark, data_dir))


def geocoded_car_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.car_document_geocoded(raw_rows(spark, data_dir))


def environment_records(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    numbered = numbered_readings(spark, data_dir, "somat_time", "latitude", "longitude")
    return records.env_flat(numbered, seed)


def environment_documents(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    numbered = numbered_readings(spark, data_dir, "somat_time", "latitude", "longitude")
    return records.env_document(numbered, seed)


STREAM_RECORD_CHECKED = [
    "source_file", "line_no", "iSegment", "SomatTime", "kmh", "CarOrient", "EorL", "Direction",
    "Rock", "LATACC", "PipeB", "latitude", "longitude",
]


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records of every raw row (the checked subset of the 22 fields)."""
    return records.stream_record(raw_rows(spark, data_dir)).select(*STREAM_RECORD_CHECKED)


CAR_DOCUMENT_FIELDS = [
    "somattime", "kmh", "carorient", "cfa", "acc", "trackname", "direction", "trackkm", "gps",
]


def car_documents_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's car document as one compact JSON line."""
    docs = records.car_document(raw_rows(spark, data_dir))
    return serialize_documents(docs, CAR_DOCUMENT_FIELDS, keep=("source_file", "line_no"))


PARSED_CHECKED = [
    "file_name", "line_no", "iSegment", "SomatTime", "kmh", "CarOrient", "EorL", "Direction",
    "LATACC", "PipeA", "latitude", "longitude", "corrupt",
]


def parsed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines parsed into typed records; bad lines keep their text."""
    return parse_documents(table(spark, data_dir, "feed_lines")).select(*PARSED_CHECKED)


# ------------------------------------------------------------ sources


def parquet_columns(spark: SparkSession, data_dir: str, view: str = "telemetry_raw") -> DataFrame:
    """Register the raw table as a SQL view and list its columns (ordinal, name, type)."""
    df = scan_parquet(spark, f"{data_dir.rstrip('/')}/telemetry_raw.parquet", view)
    return describe_columns(df)


# ------------------------------------------------- conversions and loads


def bulk_documents(spark: SparkSession, data_dir: str, size: int = 20_000) -> DataFrame:
    """Geocoded car documents of export readings with ``seq`` and ``batch``."""
    cols = [
        "somat_time", "kmh", "car_orient", "min_cfa", "max_cfa", "acc_r3", "acc_r4",
        "track_name", "direction", "track_km", "latitude", "longitude",
    ]
    numbered = ordinal.assign_batches(numbered_readings(spark, data_dir, *cols), size)
    return records.car_document_geocoded(numbered, keep=["seq", "batch"])


def bulk_load_car_documents(spark: SparkSession, data_dir: str, size: int = 20_000, fmt: str = "parquet") -> DataFrame:
    """Load geocoded car documents batch after batch into a new collection; read it back."""
    path = work_path(spark, "car-collection")
    loaded = append_batches(bulk_documents(spark, data_dir, size), fmt, {"path": path})
    log.info("loaded %d car documents into %s", loaded, path)
    return scan_collection(spark, fmt, {"path": path})


def append_car_documents(spark: SparkSession, data_dir: str, times: int = 2, fmt: str = "parquet") -> DataFrame:
    """Append every batch of car documents ``times`` times to a new collection; read it back.

    ``copy`` numbers the rounds so the copies can be told apart.
    """
    docs = bulk_documents(spark, data_dir)
    path = work_path(spark, "appended-collection")
    for copy in range(1, times + 1):
        round_docs = docs.select(F.lit(copy).cast("int").alias("copy"), *docs.columns)
        append_batches(round_docs, fmt, {"path": path})
    return scan_collection(spark, fmt, {"path": path})


def sensor_csv_outputs(spark: SparkSession, data_dir: str, seed: int = 0) -> tuple[str, str]:
    """Write the car CSV (every reading) and environment CSV (every 11th); return the folders."""
    cols = [src for _, src in records.CAR_FLAT_FIELDS]
    car_dir, env_dir = work_path(spark, "car-csv"), work_path(spark, "env-csv")
    conversions.write_sensor_csv(numbered_readings(spark, data_dir, *cols), car_dir, env_dir, seed)
    return car_dir, env_dir


CAR_FLAT_SCHEMA = StructType([StructField(name, StringType()) for name, _ in records.CAR_FLAT_FIELDS])


def raw_to_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car rows read back from the written CSV, numbered in file order."""
    car_dir, _ = sensor_csv_outputs(spark, data_dir)
    back = read_in_file_order(spark.read.schema(CAR_FLAT_SCHEMA).options(**conversions.CSV_OPTIONS).csv(car_dir))
    return back.select("seq", *CAR_FLAT_SCHEMA.fieldNames())


def sensor_json_outputs(spark: SparkSession, data_dir: str, seed: int = 0) -> tuple[str, str]:
    """Write car documents (every reading) and environment records (every 11th) as JSON lines."""
    cols = [src for _, src in records.CAR_FLAT_FIELDS]
    car_dir, env_dir = work_path(spark, "car-json"), work_path(spark, "env-json")
    conversions.write_sensor_json(numbered_readings(spark, data_dir, *cols), car_dir, env_dir, seed)
    return car_dir, env_dir


CAR_NESTED_SCHEMA = StructType(
    [
        StructField("somattime", StringType()),
        StructField("kmh", StringType()),
        StructField("carorient", StringType()),
        StructField("lat", StringType()),
        StructField("lon", StringType()),
        StructField("cfa", StructType([StructField("min", StringType()), StructField("max", StringType())])),
        StructField("acc", StructType([StructField("r3", StringType()), StructField("r4", StringType())])),
        StructField("trackname", StringType()),
        StructField("direction", StringType()),
        StructField("trackkm", StringType()),
    ]
)


def raw_to_sensor_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car documents read back from the written JSON, numbered in file order."""
    car_dir, _ = sensor_json_outputs(spark, data_dir)
    back = read_in_file_order(spark.read.schema(CAR_NESTED_SCHEMA).json(car_dir))
    return back.select("seq", *CAR_NESTED_SCHEMA.fieldNames())


def stream_batch_files(
    spark: SparkSession, data_dir: str, size: int = 20_000, keep_partial: bool = True
) -> DataFrame:
    """Write numbered JSON-lines files of stream records (``<batch>.json``); read them back."""
    raw_cols = [src for _, src, _ in records.STREAM_FIELDS]
    out_dir = work_path(spark, "stream-batches")
    conversions.write_batch_files(numbered_readings(spark, data_dir, *raw_cols), out_dir, size, keep_partial)
    back = read_batch_files(spark, out_dir, size)
    return back.select(
        "batch", "seq", "iSegment", "SomatTime", "kmh", "CarOrient", "EorL", "Direction", "LATACC",
        "latitude", "longitude",
    )


# ---------------------------------------------------------- location joins


def _car_and_env(spark: SparkSession, data_dir: str, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    numbered = numbered_readings(spark, data_dir, "latitude", "longitude", "somat_time", "kmh", "track_name")
    cars = numbered.select(
        "seq",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("somat_time").alias("somattime"),
        "kmh",
        F.col("track_name").alias("trackname"),
    )
    env = records.env_flat(ordinal.sample_every_nth(numbered, 11), seed)
    return cars, env


def parquet_location_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write car and environment tables as Parquet, register them, and join them in SQL."""
    cars, env = _car_and_env(spark, data_dir)
    car_dir, env_dir = work_path(spark, "cars-parquet"), work_path(spark, "env-parquet")
    cars.write.parquet(car_dir)
    env.write.parquet(env_dir)
    spark.read.parquet(car_dir).createOrReplaceTempView("car_sensors")
    spark.read.parquet(env_dir).createOrReplaceTempView("environment_sensors")
    return location.join_location_sql(spark, "environment_sensors", "car_sensors")


def location_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    cars, env = _car_and_env(spark, data_dir)
    return location.join_location_using(cars, env)


def location_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    cars, env = _car_and_env(spark, data_dir)
    return location.join_cardinality(env, cars)


def location_join_preview(
    spark: SparkSession, data_dir: str, n: int = 20, order_by: Sequence[str] = ("env_seq", "car_seq")
) -> DataFrame:
    """The first pairs of the location join; in reading order the others are never made."""
    if tuple(order_by) != ("env_seq", "car_seq"):
        return location.preview(parquet_location_join(spark, data_dir), n, order_by)
    cars, env = _car_and_env(spark, data_dir)
    return location.preview_location_join(env, cars, n)


def geocode_merge(spark: SparkSession, data_dir: str, partitions: int = 3) -> DataFrame:
    """Merge geocoded car documents with track-point documents of the same cell."""
    cars = bulk_documents(spark, data_dir).drop("batch").withColumnRenamed("seq", "car_seq")
    points = track_points(spark, data_dir)
    tracks = with_geocode(points, "lat", "lon", 8)
    merged = location.geocode_merge_join(cars, tracks, partitions)
    return merged.select(
        "car_seq", F.col("tracks.number").alias("track_number"), *[c for c in cars.columns if c != "car_seq"],
        "tracks", "partitionID",
    )


# ------------------------------------------------------- decomposed joins


def members_columns(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return decomposed(spark, data_dir, "members", MEMBER_FIELDS)


def enrolments_columns(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return decomposed(spark, data_dir, "enrolments", ENROLMENT_FIELDS)


def late_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    return columnar.late_materialized_join(members_columns(spark, data_dir), enrolments_columns(spark, data_dir))


def early_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    return columnar.early_materialized_join(members_columns(spark, data_dir), enrolments_columns(spark, data_dir))


def member_enrolment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return columnar.join_index(members_columns(spark, data_dir)["code"], enrolments_columns(spark, data_dir)["code"])


def matched_members(spark: SparkSession, data_dir: str, side: str = "left") -> DataFrame:
    left, right = members_columns(spark, data_dir)["code"], enrolments_columns(spark, data_dir)["code"]
    return columnar.matched_row_ids(left, right) if side == "left" else columnar.matched_row_ids(right, left)


def rebuilt_matched_members(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = members_columns(spark, data_dir)
    ids = matched_members(spark, data_dir).select("row_id")
    return columnar.reconstruct_tuples(ids, {"code": cols["code"], "name": cols["name"], "address": cols["address"]})


def member_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return columnar.inverted_index(table(spark, data_dir, "members"), "code", "row_id")


def shared_code_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    left = columnar.inverted_index(table(spark, data_dir, "members"), "code", "row_id")
    right = columnar.inverted_index(table(spark, data_dir, "enrolments"), "code", "row_id")
    return columnar.join_posting_lists(left, right).select("code", "left_ids", "right_ids")


def inverted_index_join(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = columnar.join_inverted_index(table(spark, data_dir, "members"), table(spark, data_dir, "enrolments"))
    return joined.select("code", "r_row_id", "s_row_id", "name", "address", "faculty")


def stored_member_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose members into one stored table per attribute; read back their union as text."""
    base = work_path(spark, "member-columns")
    parts = []
    for name, column in members_columns(spark, data_dir).items():
        path = f"{base}/{name}"
        column.write.parquet(path)
        back = spark.read.parquet(path)
        parts.append(back.select(F.lit(name).alias("attribute"), "row_id", F.col("value").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- counts and sizes


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        sizing.count_distinct_values(table(spark, data_dir, "members"), "members", ["code"]),
        sizing.count_distinct_values(table(spark, data_dir, "enrolments"), "enrolments", ["code"]),
        sizing.count_distinct_values(raw_rows(spark, data_dir), "telemetry_raw", ["latitude", "longitude"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, environment records, geocoded and matched readings, from one pass."""
    rows = export_readings(spark, data_dir).select("latitude", "longitude")
    placed = nearest.place_readings(rows, nearest.lookup_index(track_points(spark, data_dir)))
    totals = placed.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("geocode").alias("geocoded"),
        F.count("_best.track_name").alias("matched"),
    )
    return totals.select(
        F.expr(
            "stack(4, 'readings', readings, 'environment', readings div 11, "
            "'geocoded', geocoded, 'matched', matched) AS (metric, value)"
        )
    ).select("metric", F.col("value").cast("bigint"))


def members_by_hash(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    placed = layout.layout_by_hash(table(spark, data_dir, "members").select("row_id", "code"), "code", n)
    return layout.tag_partition(placed, 0, "partition_no")


def members_by_range(spark: SparkSession, data_dir: str, bounds: tuple[int, ...] = (21, 31)) -> DataFrame:
    placed = layout.layout_by_range(table(spark, data_dir, "members").select("row_id", "code"), "code", bounds)
    return layout.tag_partition(placed, 0, "partition_no")


def readings_round_robin(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    placed = layout.layout_round_robin(raw_rows(spark, data_dir).select("source_file", "line_no"), n)
    return layout.tag_partition(placed, 0, "partition_no")


def members_tagged(spark: SparkSession, data_dir: str, base: int = 0) -> DataFrame:
    placed = layout.layout_by_hash(table(spark, data_dir, "members").select("row_id", "code"), "code", 3)
    return layout.tag_partition(placed, base)


def members_partition_counts(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    placed = layout.layout_by_hash(table(spark, data_dir, "members").select("row_id", "code"), "code", n)
    return layout.partition_counts(placed, n)


def members_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizing.table_size(table(spark, data_dir, "members"), MEMBER_FIELDS)


def members_size_sampled(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return sizing.table_size_sampled(table(spark, data_dir, "members"), "row_id", k, MEMBER_FIELDS)


# ------------------------------------------------------------- quality


def deduplicated_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table with one row per (file, line); read it back."""
    path = work_path(spark, "raw-deduplicated")
    quality.dedupe_wide_lines(raw_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def quarantined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify readings in one pass, written as good and quarantined tables; return the quarantined."""
    path = work_path(spark, "readings-checked")
    quality.classify_readings(export_readings(spark, data_dir)).write.partitionBy("outcome").parquet(path)
    bad = spark.read.parquet(path).where(F.col("outcome") == "quarantined")
    return bad.select("source_file", "line_no", "reason")


def lookup_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lookup_problems(track_points(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_summary(export_readings(spark, data_dir))


# ------------------------------------------------------------- profiles


def _placed(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    rows = export_readings(spark, data_dir).select(
        "source_file", "line_no", "latitude", "longitude", "kmh", "latacc"
    )
    return profiles.placed_lines(rows, track_points(spark, data_dir), dedupe)


def reading_profile_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.track_reading_profile(_placed(spark, data_dir))


def speed_profile_by_track_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.track_km_speed_profile(_placed(spark, data_dir))


def unmatched_hotspots(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return profiles.unmatched_cell_hotspots(_placed(spark, data_dir), k)


def coverage_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.track_coverage(_placed(spark, data_dir, dedupe=False), track_points(spark, data_dir))


def approx_cells_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_cells_by_track(_placed(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_speed_quantiles_by_track(_placed(spark, data_dir))


def cell_histogram_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.lookup_cell_histogram(track_points(spark, data_dir))


def nearest_point_within_radius(spark: SparkSession, data_dir: str, radius_m: float = 25.0) -> DataFrame:
    """Each located reading (once per file and line) with its nearest point within ``radius_m``."""
    rows = quality.dedupe_lines(export_readings(spark, data_dir).select("source_file", "line_no", "latitude", "longitude"))
    found = proximity.nearest_within(rows, track_points(spark, data_dir), radius_m)
    return found.select("source_file", "line_no", "number", "distance_m")


def survey_sections(spark: SparkSession, data_dir: str, link_m: float = 20.0) -> DataFrame:
    """Every usable surveyed point with the smallest number of its connected section."""
    return proximity.track_sections(track_points(spark, data_dir), link_m)


def km_drift_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per placed track and km: how far cars' own track km is from the survey's."""
    rows = export_readings(spark, data_dir).select(
        "source_file", "line_no", "latitude", "longitude", "track_km", "track_name"
    )
    return profiles.track_km_drift(profiles.placed_lines(rows, track_points(spark, data_dir)))


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files that repeat an earlier file's content, with the delay between them."""
    return feed.resent_files(table(spark, data_dir, "feed_lines"))


def depot_dwell_by_run(spark: SparkSession, data_dir: str, depot: str = "DPOT") -> DataFrame:
    """Per logger run: readings placed on the depot track and the time spent there."""
    rows = export_readings(spark, data_dir).select("source_file", "line_no", "latitude", "longitude", "somat_time")
    return profiles.depot_dwell(profiles.placed_lines(rows, track_points(spark, data_dir)), depot)


# ---------------------------------------------------------- maintenance


def _placed_with(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    rows = export_readings(spark, data_dir).select("source_file", "line_no", "latitude", "longitude", *columns)
    return profiles.placed_lines(rows, track_points(spark, data_dir))


def compliance_with_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per speed limit of the register: readings over it, and by how much."""
    return maintenance.speed_compliance(_placed_with(spark, data_dir, "kmh"), table(spark, data_dir, "speed_limits"))


def rough_track_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track km: how hard cars bounce, and how hard their speed would let expect."""
    return maintenance.rough_sections(_placed_with(spark, data_dir, "kmh", "max_bounce"))


def passages_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logger run as the list of tracks it passed."""
    return maintenance.track_passages(_placed_with(spark, data_dir, "somat_time"))


def daily_mileage_of_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres per car and day, loaded and empty."""
    rows = export_readings(spark, data_dir).select("source_file", "line_no", "eorl", "kmh", "somat_time")
    return maintenance.daily_mileage(quality.dedupe_lines(rows))


def health_of_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car and measure: missing, unusable and stuck values."""
    rows = export_readings(spark, data_dir).select("source_file", "line_no", *maintenance.MEASURES)
    return maintenance.sensor_health(quality.dedupe_lines(rows))


def cars_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car: how hard it bounces, and how hard other cars do over the same track."""
    return maintenance.rough_riding_cars(_placed_with(spark, data_dir, "max_bounce"))


def readings_with_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the temperature and humidity measured last before it on its run."""
    return environment.environment_at_readings(numbered_readings(spark, data_dir, "somat_time", "kmh"))


def repaired_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all readings with lost positions filled in; return those that had no good position."""
    rows = export_readings(spark, data_dir).select("source_file", "line_no", "latitude", "longitude", "somat_time")
    stored = materialize(repair.repaired_readings(rows, track_points(spark, data_dir)), "repaired-readings")
    return stored.where("position <> 'good'").select(
        "source_file", "line_no", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        "gap_seconds", "geocode", "trackkm", "trackname",
    )
