"""Plain-SQL statements of what the jobs compute, for checking them.

Each constant is one DuckDB query over views named like the tables
(``telemetry_raw``, ``track_points``, ``members``, ``enrolments``,
``feed_lines``).  They state the rules directly and slowly (row numbers,
windows, self-joins), which makes them a good second opinion on the
distributed jobs.  The tests run both and compare the results.
"""

from __future__ import annotations

# Text that reads as a number: sign, digits, fraction, exponent.
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _finite(expr: str) -> str:
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{_NUMBER}') AND isfinite({value}) THEN {value} END)"


def _lat(expr: str) -> str:
    v = _finite(expr)
    return f"(CASE WHEN {v} BETWEEN -90 AND 90 THEN {v} END)"


def _lon(expr: str) -> str:
    v = _finite(expr)
    return f"(CASE WHEN {v} BETWEEN -180 AND 180 THEN {v} END)"


def with_geocode(relation: str, lat: str, lon: str) -> str:
    """``relation`` (a table or subquery) with its rows plus ``geocode`` (8 characters).

    ``lat`` and ``lon`` are numeric expressions over the relation's columns,
    NULL when unusable.  Characters come from the same (3-bit, 2-bit) field
    table as the Spark expression.
    """
    from railspark.functions.geo import GEOHASH_BY_FIELDS, geohash_fields

    chars = " || ".join(
        f"substr('{GEOHASH_BY_FIELDS}', (((_g{a} >> {sa}) & 7) * 4 + ((_g{b} >> {sb}) & 3) + 1)::INTEGER, 1)"
        for a, sa, b, sb in geohash_fields(8)
    )
    return f"""(
  SELECT * EXCLUDE (_gx, _gy),
         CASE WHEN _gx IS NOT NULL AND _gy IS NOT NULL THEN {chars} END AS geocode
  FROM (
    SELECT *,
      CASE WHEN {lon} IS NOT NULL THEN least(floor((({lon} + 180) / 360) * 1048576), 1048575)::BIGINT END AS _gx,
      CASE WHEN {lat} IS NOT NULL THEN least(floor((({lat} + 90) / 180) * 1048576), 1048575)::BIGINT END AS _gy
    FROM {relation}
  )
)"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(6371.0 * 2 * atan2(sqrt({a}), sqrt(1 - {a})))"


_EXPORT = "regexp_full_match(source_file, '[0-9]{1,5}_(.*?)_(.*?)_ALLOUT(.*?).CSV')"

# Readings numbered in (file, line) order, from export files only.
NUMBERED_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, line_no) AS seq, *
FROM telemetry_raw WHERE {_EXPORT}
"""

_POINTS = with_geocode(
    f"(SELECT number, track_km, track_name, {_lat('lat')} AS plat, {_lon('lon')} AS plon FROM track_points)",
    "plat",
    "plon",
)


def _placement(readings: str, key: str) -> str:
    """Nearest point of the reading's own cell for every row of ``readings``.

    ``readings`` must have a unique ``key`` and text ``latitude``, ``longitude``.
    """
    located = with_geocode(
        f"(SELECT *, {_lat('latitude')} AS rlat, {_lon('longitude')} AS rlon FROM {readings})", "rlat", "rlon"
    )
    dist = _haversine("r.rlat", "r.rlon", "p.plat", "p.plon")
    return f"""
WITH r AS (SELECT * FROM {located}),
c AS (
  SELECT r.{key} AS k, p.number, p.track_km, p.track_name, {dist} AS d
  FROM r JOIN {_POINTS} p ON r.geocode = p.geocode
),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY d, number) AS rk FROM c
  ) WHERE rk = 1 AND d < 1000
)
SELECT r.*, b.number AS point_number, b.track_km AS trackkm, b.track_name AS trackname
FROM r LEFT JOIN b ON r.{key} = b.k
"""


# join_nearest_track: every raw row with its cell and nearest point of that cell.
NEAREST_TRACK_SQL = f"""
SELECT source_file, line_no, geocode, trackkm, trackname FROM (
{_placement("(SELECT row_number() OVER () AS _rid, * FROM telemetry_raw)", "_rid")}
)
"""

_READINGS = f"(SELECT * FROM telemetry_raw WHERE {_EXPORT})"
_NUMBERED = f"(SELECT row_number() OVER (ORDER BY source_file, line_no) AS seq, * FROM {_READINGS})"
_DEDUPED = "(SELECT DISTINCT * FROM telemetry_raw)"
_DEDUPED_READINGS = f"(SELECT DISTINCT * FROM {_READINGS})"


def _number_sql(col: str) -> str:
    return _finite(col)


def _md5_draw(field: str) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '0', '{field}', seq::VARCHAR)), 1, 8))::BIGINT"


_TEMPERATURE = f"(40 + {_md5_draw('temperature')} % 41)::INTEGER"
_HUMIDITY = f"('0.' || lpad(({_md5_draw('humidity')} % 100)::VARCHAR, 2, '0'))"

# geocell_index: surveyed points with usable coordinates grouped by cell, in number order.
GEOCELL_INDEX_SQL = f"""
SELECT geocode,
       list(struct_pack(number := number, lat := lat, lon := lon, track_km := track_km, track_name := track_name)
            ORDER BY number) AS points
FROM {with_geocode(f"(SELECT *, {_lat('lat')} AS plat, {_lon('lon')} AS plon FROM track_points)", "plat", "plon")}
WHERE geocode IS NOT NULL
GROUP BY geocode
"""

# geocode_table: every raw row with the geohash of its position.
GEOCODE_TABLE_SQL = f"""
SELECT source_file, line_no, latitude, longitude, geocode
FROM {with_geocode("telemetry_raw", _lat("latitude"), _lon("longitude"))}
"""

# pair_distances: each surveyed point and the next one of the same track.
PAIR_DISTANCES_SQL = f"""
SELECT number, next_number, {_haversine("plat", "plon", "nlat", "nlon")} AS km FROM (
  SELECT number, plat, plon,
         lead(number) OVER w AS next_number, lead(plat) OVER w AS nlat, lead(plon) OVER w AS nlon
  FROM (SELECT number, track_name, {_lat('lat')} AS plat, {_lon('lon')} AS plon
        FROM track_points WHERE track_name IS NOT NULL)
  WINDOW w AS (PARTITION BY track_name ORDER BY number)
) WHERE next_number IS NOT NULL
"""

# number_readings: the 1-based ordinal of export readings in (file, line) order.
NUMBER_READINGS_SQL = f"SELECT seq, source_file, line_no FROM {_NUMBERED}"

# sample_every_nth: readings whose ordinal is divisible by 11.
SAMPLE_EVERY_NTH_SQL = f"SELECT seq, source_file, line_no FROM {_NUMBERED} WHERE seq % 11 = 0"

# assign_batches: batches of 20,000 readings.
ASSIGN_BATCHES_SQL = f"SELECT seq, (seq - 1) // 20000 + 1 AS batch, source_file, line_no FROM {_NUMBERED}"

# car_flat: the twelve text fields of every raw row.
CAR_FLAT_SQL = """
SELECT source_file, line_no, somat_time AS somattime, kmh, car_orient AS carorient, latitude AS lat,
       longitude AS lon, min_cfa AS min, max_cfa AS max, acc_r3 AS r3, acc_r4 AS r4,
       track_name AS trackname, direction, track_km AS trackkm
FROM telemetry_raw
"""

_CFA = "struct_pack(min := min_cfa, max := max_cfa) AS cfa"
_ACC = "struct_pack(r3 := acc_r3, r4 := acc_r4) AS acc"
_GPS = "struct_pack(lat := latitude, lon := longitude) AS gps"

# car_nested: car records with the force and acceleration structs.
CAR_NESTED_SQL = f"""
SELECT source_file, line_no, somat_time AS somattime, kmh, car_orient AS carorient, latitude AS lat,
       longitude AS lon, {_CFA}, {_ACC}, track_name AS trackname, direction, track_km AS trackkm
FROM telemetry_raw
"""

# car_document: car documents with the coordinates in gps.
CAR_DOCUMENT_SQL = f"""
SELECT source_file, line_no, somat_time AS somattime, kmh, car_orient AS carorient, {_CFA}, {_ACC},
       track_name AS trackname, direction, track_km AS trackkm, {_GPS}
FROM telemetry_raw
"""

# car_document_geocoded: car documents plus the geohash of the position.
CAR_DOCUMENT_GEOCODED_SQL = f"""
SELECT source_file, line_no, somat_time AS somattime, kmh, car_orient AS carorient, {_CFA}, {_ACC},
       track_name AS trackname, direction, track_km AS trackkm, {_GPS}, geocode
FROM {with_geocode("telemetry_raw", _lat("latitude"), _lon("longitude"))}
"""

# env_flat: numbered readings with the seed-0 temperature and humidity draws.
ENV_FLAT_SQL = f"""
SELECT seq, somat_time AS somattime, {_TEMPERATURE} AS temperature, {_HUMIDITY} AS humidity,
       latitude AS lat, longitude AS lon
FROM {_NUMBERED}
"""

# env_document: env_flat with the coordinates in gps.
ENV_DOCUMENT_SQL = f"""
SELECT seq, somat_time AS somattime, {_TEMPERATURE} AS temperature, {_HUMIDITY} AS humidity, {_GPS}
FROM {_NUMBERED}
"""

_STREAM_TYPED = f"""
  TRY_CAST(trim(i_segment) AS BIGINT) AS iSegment, {_finite('somat_time')} AS SomatTime, {_finite('kmh')} AS kmh,
  car_orient AS CarOrient, eorl AS EorL, direction AS Direction, {_finite('rock')} AS Rock,
  TRY_CAST(trim(replace(latacc, '.', '')) AS BIGINT) AS LATACC, {_finite('pipe_b')} AS PipeB,
  {_finite('latitude')} AS latitude, {_finite('longitude')} AS longitude"""

# stream_record: typed stream records of every raw row.
STREAM_RECORD_SQL = f"SELECT source_file, line_no, {_STREAM_TYPED} FROM telemetry_raw"

# stream_batch_files: stream records with batch and seq (batches of 20,000).
STREAM_BATCH_FILES_SQL = f"""
SELECT (seq - 1) // 20000 + 1 AS batch, seq, iSegment, SomatTime, kmh, CarOrient, EorL, Direction, LATACC,
       latitude, longitude
FROM (SELECT seq, {_STREAM_TYPED} FROM {_NUMBERED})
"""

_BULK = f"""
SELECT seq, (seq - 1) // 20000 + 1 AS batch, somat_time AS somattime, kmh, car_orient AS carorient, {_CFA}, {_ACC},
       track_name AS trackname, direction, track_km AS trackkm, {_GPS}, geocode
FROM {with_geocode(_NUMBERED, _lat("latitude"), _lon("longitude"))}
"""

# bulk_load_car_documents: the geocoded, batched car documents of export readings.
BULK_LOAD_SQL = _BULK

# scan_collection: the same documents read back from the collection.
SCAN_COLLECTION_SQL = _BULK

# append_collection: every document twice, with the round number.
APPEND_COLLECTION_SQL = f"SELECT 1 AS copy, * FROM ({_BULK}) UNION ALL SELECT 2 AS copy, * FROM ({_BULK})"

# raw_to_sensor_csv: the numbered car rows.
RAW_TO_SENSOR_CSV_SQL = f"""
SELECT seq, somat_time AS somattime, kmh, car_orient AS carorient, latitude AS lat, longitude AS lon,
       min_cfa AS min, max_cfa AS max, acc_r3 AS r3, acc_r4 AS r4, track_name AS trackname, direction,
       track_km AS trackkm
FROM {_NUMBERED}
"""

# raw_to_sensor_json: the numbered nested car documents.
RAW_TO_SENSOR_JSON_SQL = f"""
SELECT seq, somat_time AS somattime, kmh, car_orient AS carorient, latitude AS lat, longitude AS lon,
       {_CFA}, {_ACC}, track_name AS trackname, direction, track_km AS trackkm
FROM {_NUMBERED}
"""

# json_to_parquet: the car documents as converted, one row per raw row.
JSON_TO_PARQUET_SQL = """
SELECT struct_pack(r3 := acc_r3, r4 := acc_r4) AS acc, car_orient AS carorient,
       struct_pack(max := max_cfa, min := min_cfa) AS cfa, direction, kmh, latitude AS lat, longitude AS lon,
       somat_time AS somattime, track_km AS trackkm, track_name AS trackname
FROM telemetry_raw
"""

_CARS = f"(SELECT seq, latitude AS lat, longitude AS lon, somat_time AS somattime, kmh, track_name AS trackname FROM {_NUMBERED})"
_ENV = f"(SELECT seq, latitude AS lat, longitude AS lon, somat_time AS somattime FROM {_NUMBERED} WHERE seq % 11 = 0)"

# parquet_location_join: environment and car rows with equal coordinate text.
PARQUET_LOCATION_JOIN_SQL = f"""
SELECT e.seq AS env_seq, c.seq AS car_seq, e.lat, e.lon, e.somattime AS env_somattime,
       c.somattime AS car_somattime, c.kmh, c.trackname
FROM {_ENV} e JOIN {_CARS} c ON e.lat = c.lat AND e.lon = c.lon
"""

# join_location_using: the same pairs, key columns once.
JOIN_LOCATION_USING_SQL = f"""
SELECT c.lat, c.lon, c.seq AS car_seq, c.kmh, c.trackname, e.seq AS env_seq, e.somattime AS env_somattime
FROM {_CARS} c JOIN {_ENV} e ON e.lat = c.lat AND e.lon = c.lon
"""

# join_cardinality: the number of those pairs.
JOIN_CARDINALITY_SQL = f"SELECT count(*)::BIGINT AS pairs FROM ({PARQUET_LOCATION_JOIN_SQL})"

# preview: the first 20 pairs by (env_seq, car_seq).
PREVIEW_SQL = f"SELECT * FROM ({PARQUET_LOCATION_JOIN_SQL}) ORDER BY env_seq, car_seq LIMIT 20"

_PLAIN_JOIN = """
SELECT m.code, m.row_id AS r_row_id, e.row_id AS s_row_id, m.name, m.address, e.faculty
FROM members m JOIN enrolments e ON m.code = e.code
"""

# late_materialized_join, early_materialized_join, join_inverted_index: the plain inner join on code.
DECOMPOSED_JOIN_SQL = _PLAIN_JOIN

# join_index: pairs of row ids with equal codes.
JOIN_INDEX_SQL = """
SELECT m.code, m.row_id AS left_id, e.row_id AS right_id FROM members m JOIN enrolments e ON m.code = e.code
"""

# matched_row_ids: members whose code occurs in enrolments.
MATCHED_ROW_IDS_SQL = "SELECT row_id, code FROM members WHERE code IN (SELECT code FROM enrolments)"

# reconstruct_tuples: those members' whole rows.
RECONSTRUCT_TUPLES_SQL = (
    "SELECT row_id, code, name, address FROM members WHERE code IN (SELECT code FROM enrolments)"
)

# inverted_index: member ids per code.
INVERTED_INDEX_SQL = """
SELECT code, list(DISTINCT row_id ORDER BY row_id) AS row_ids FROM members WHERE code IS NOT NULL GROUP BY code
"""

# join_posting_lists: codes on both sides with both id lists.
JOIN_POSTING_LISTS_SQL = """
SELECT l.code, l.ids AS left_ids, r.ids AS right_ids FROM
  (SELECT code, list(DISTINCT row_id ORDER BY row_id) AS ids FROM members WHERE code IS NOT NULL GROUP BY code) l
JOIN
  (SELECT code, list(DISTINCT row_id ORDER BY row_id) AS ids FROM enrolments WHERE code IS NOT NULL GROUP BY code) r
ON l.code = r.code
"""

# decompose_columns: one (attribute, row_id, value) row per member and attribute.
DECOMPOSE_COLUMNS_SQL = """
SELECT 'code' AS attribute, row_id, code::VARCHAR AS value FROM members
UNION ALL SELECT 'name', row_id, name FROM members
UNION ALL SELECT 'address', row_id, address FROM members
"""

# count_distinct_keys: exact distinct counts of the join and location columns.
COUNT_DISTINCT_KEYS_SQL = """
SELECT 'members' AS table_name, 'code' AS column_name, count(DISTINCT code)::BIGINT AS distinct_values FROM members
UNION ALL SELECT 'enrolments', 'code', count(DISTINCT code)::BIGINT FROM enrolments
UNION ALL SELECT 'telemetry_raw', 'latitude', count(DISTINCT latitude)::BIGINT FROM telemetry_raw
UNION ALL SELECT 'telemetry_raw', 'longitude', count(DISTINCT longitude)::BIGINT FROM telemetry_raw
"""

_PLACED_READINGS = _placement(f"(SELECT row_number() OVER () AS _rid, * FROM {_READINGS})", "_rid")

# count_records: readings, environment records, geocoded and matched readings.
COUNT_RECORDS_SQL = f"""
WITH p AS ({_PLACED_READINGS})
SELECT 'readings' AS metric, count(*)::BIGINT AS value FROM p
UNION ALL SELECT 'environment', (count(*) // 11)::BIGINT FROM p
UNION ALL SELECT 'geocoded', count(geocode)::BIGINT FROM p
UNION ALL SELECT 'matched', count(trackname)::BIGINT FROM p
"""

# layout_by_hash: code mod 3, NULL to 0.
LAYOUT_BY_HASH_SQL = "SELECT row_id, code, coalesce(((code % 3) + 3) % 3, 0)::INTEGER AS partition_no FROM members"

# layout_by_range: bounds 21 and 31.
LAYOUT_BY_RANGE_SQL = """
SELECT row_id, code,
       (CASE WHEN code IS NULL THEN 0 ELSE (code >= 21)::INTEGER + (code >= 31)::INTEGER END)::INTEGER AS partition_no
FROM members
"""

# tag_partition: the hash placement with base 0.
TAG_PARTITION_SQL = (
    "SELECT row_id, code, coalesce(((code % 3) + 3) % 3, 0)::INTEGER AS partition_id FROM members"
)

# partition_counts: rows per hash partition, empty ones included.
PARTITION_COUNTS_SQL = """
SELECT p.partition_no, count(m.row_id)::BIGINT AS row_count
FROM (SELECT range::INTEGER AS partition_no FROM range(3)) p
LEFT JOIN members m ON coalesce(((m.code % 3) + 3) % 3, 0) = p.partition_no
GROUP BY p.partition_no
"""

# dedupe_raw_lines: one row per (file, line).
DEDUPE_RAW_LINES_SQL = f"SELECT * FROM {_DEDUPED}"

# raw_row_quarantine: readings whose position cannot be used, with the reason.
RAW_ROW_QUARANTINE_SQL = f"""
SELECT source_file, line_no, reason FROM (
  SELECT source_file, line_no,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinate'
         WHEN {_lat('latitude')} IS NULL OR {_lon('longitude')} IS NULL THEN 'bad_coordinate'
         WHEN {_lat('latitude')} = 0 AND {_lon('longitude')} = 0 THEN 'lost_fix' END AS reason
  FROM {_READINGS}
) WHERE reason IS NOT NULL
"""

# lookup_quality_report: unusable points, and points repeating an earlier position.
LOOKUP_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT number, {_lat('lat')} AS plat, {_lon('lon')} AS plon FROM track_points)
SELECT number, 'bad_coordinate' AS problem, NULL::BIGINT AS first_number FROM p WHERE plat IS NULL OR plon IS NULL
UNION ALL
SELECT a.number, 'repeated_position', min(b.number)
FROM p a JOIN p b ON a.plat = b.plat AND a.plon = b.plon AND b.number < a.number
GROUP BY a.number
"""

# run_summary: per export file, lines, repeats, time range, top speed, located lines.
RUN_SUMMARY_SQL = f"""
SELECT source_file, count(DISTINCT line_no)::BIGINT AS lines,
       (count(*) - count(DISTINCT line_no))::BIGINT AS repeated,
       min({_finite('somat_time')}) AS first_somat, max({_finite('somat_time')}) AS last_somat,
       max({_finite('kmh')}) AS max_kmh,
       count(DISTINCT CASE WHEN {_lat('latitude')} IS NOT NULL AND {_lon('longitude')} IS NOT NULL
                           THEN line_no END)::BIGINT AS located
FROM {_READINGS} GROUP BY source_file
"""

PLACED_LINES = _placement(f"(SELECT row_number() OVER () AS _rid, * FROM {_DEDUPED_READINGS})", "_rid")

# track_reading_profile: per track, readings, cells, mean speed, peak |latacc|.
TRACK_READING_PROFILE_SQL = f"""
SELECT trackname, count(*)::BIGINT AS readings, count(DISTINCT geocode)::BIGINT AS cells,
       avg({_finite('kmh')}) AS mean_kmh, max(abs({_finite('latacc')})) AS max_abs_latacc
FROM ({PLACED_LINES}) WHERE trackname IS NOT NULL GROUP BY trackname
"""

# track_km_speed_profile: per track and whole km of the matched point.
TRACK_KM_SPEED_PROFILE_SQL = f"""
SELECT trackname, floor({_finite('trackkm')})::BIGINT AS km, count(*)::BIGINT AS readings,
       avg({_finite('kmh')}) AS mean_kmh, max({_finite('kmh')}) AS max_kmh
FROM ({PLACED_LINES}) WHERE trackname IS NOT NULL GROUP BY 1, 2
"""

# unmatched_cell_hotspots: the 100 cells with most located but unmatched readings.
UNMATCHED_CELL_HOTSPOTS_SQL = f"""
SELECT row_number() OVER (ORDER BY readings DESC, geocode)::INTEGER AS place, geocode, readings FROM (
  SELECT geocode, count(*)::BIGINT AS readings FROM ({PLACED_LINES})
  WHERE geocode IS NOT NULL AND trackname IS NULL GROUP BY geocode
) ORDER BY readings DESC, geocode LIMIT 100
"""

# track_coverage: per lookup track, the share of points chosen at least once.
TRACK_COVERAGE_SQL = f"""
WITH hit AS (SELECT DISTINCT point_number FROM ({_PLACED_READINGS}) WHERE point_number IS NOT NULL),
pts AS (SELECT number, track_name FROM track_points WHERE {_lat('lat')} IS NOT NULL AND {_lon('lon')} IS NOT NULL)
SELECT track_name, count(*)::BIGINT AS points, count(hit.point_number)::BIGINT AS hit,
       count(hit.point_number) / count(*) AS coverage
FROM pts LEFT JOIN hit ON pts.number = hit.point_number GROUP BY track_name
"""

# lookup_cell_histogram: cells holding exactly k usable points.
LOOKUP_CELL_HISTOGRAM_SQL = f"""
SELECT points_in_cell, count(*)::BIGINT AS cells FROM (
  SELECT geocode, count(*)::INTEGER AS points_in_cell
  FROM {_POINTS} WHERE geocode IS NOT NULL GROUP BY geocode
) GROUP BY points_in_cell
"""

# scan_raw_telemetry: the export rows without line_no.
SCAN_RAW_TELEMETRY_SQL = f"SELECT * EXCLUDE (line_no) FROM {_READINGS}"

# scan_track_lookup: the lookup in file (number) order.
SCAN_TRACK_LOOKUP_SQL = """
SELECT row_number() OVER (ORDER BY number) AS seq, lat, lon, track_km, track_code, track_name,
       sub_track_code, sub_track_name
FROM track_points
"""

# track_name_search: car documents whose trackname is exactly MLDD.
TRACK_NAME_SEARCH_SQL = f"SELECT 'MLDD' AS value, count(*)::BIGINT AS matches FROM {_READINGS} WHERE track_name = 'MLDD'"

# true_nearest_track: nearest usable point within 25 m of each located reading, any cell.
TRUE_NEAREST_TRACK_SQL = f"""
WITH r AS (
  SELECT DISTINCT source_file, line_no, rlat, rlon FROM (
    SELECT source_file, line_no, {_lat('latitude')} AS rlat, {_lon('longitude')} AS rlon FROM {_READINGS}
  ) WHERE rlat IS NOT NULL AND rlon IS NOT NULL
),
p AS (SELECT number, {_lat('lat')} AS plat, {_lon('lon')} AS plon FROM track_points),
c AS (
  SELECT r.source_file, r.line_no, p.number, {_haversine("r.rlat", "r.rlon", "p.plat", "p.plon")} * 1000 AS d
  FROM r JOIN p ON p.plat BETWEEN r.rlat - 0.001 AND r.rlat + 0.001
),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY d, number) AS rk FROM c WHERE d <= 25
  ) WHERE rk = 1
)
SELECT r.source_file, r.line_no, b.number, b.d AS distance_m
FROM r LEFT JOIN b ON r.source_file = b.source_file AND r.line_no = b.line_no
"""

# track_km_drift: car km minus placed point km, where the recorded and placed tracks agree.
TRACK_KM_DRIFT_SQL = f"""
SELECT trackname, km, count(*)::BIGINT AS readings, avg(drift) AS mean_drift_km, max(abs(drift)) AS max_abs_drift_km
FROM (
  SELECT trackname, floor({_finite('trackkm')})::BIGINT AS km, {_finite('track_km')} - {_finite('trackkm')} AS drift
  FROM ({PLACED_LINES}) WHERE trackname IS NOT NULL AND track_name = trackname
) WHERE drift IS NOT NULL
GROUP BY trackname, km
"""

# resent_feed_files: files whose ordered lines equal those of an earlier file.
RESENT_FEED_FILES_SQL = """
WITH f AS (
  SELECT file_name, count(*)::BIGINT AS lines, min(arrived_at) AS arrived_at,
         string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM feed_lines GROUP BY file_name
),
firsts AS (
  SELECT content, arg_min(file_name, (arrived_at, file_name)) AS first_file,
         min(arrived_at) AS first_at
  FROM f GROUP BY content
)
SELECT f.file_name, firsts.first_file, f.lines,
       (epoch_us(f.arrived_at) - epoch_us(firsts.first_at)) / 3.6e9 AS delay_hours
FROM f JOIN firsts USING (content) WHERE f.file_name <> firsts.first_file
"""

# depot_dwell: per export file, readings placed on the depot track and the seconds between
# consecutive lines that are both there.
DEPOT_DWELL_SQL = f"""
WITH p AS (
  SELECT source_file, line_no, {_finite('somat_time')} AS t
  FROM ({PLACED_LINES}) WHERE trackname = 'DPOT'
)
SELECT a.source_file, split_part(a.source_file, '_', 2) AS car, count(*)::BIGINT AS depot_readings,
       coalesce(sum(b.t - a.t), 0.0) AS dwell_seconds
FROM p a LEFT JOIN p b ON a.source_file = b.source_file AND b.line_no = a.line_no + 1
GROUP BY a.source_file
"""

_TRACK_DOCS = with_geocode("track_points", _lat("lat"), _lon("lon"))

# geocode_merge_join without its partition number: every (car, track point) pair of one cell.
GEOCODE_MERGE_PAIRS_SQL = f"""
SELECT c.seq AS car_seq, t.number AS track_number, c.somattime, c.kmh, c.carorient, c.cfa, c.acc, c.trackname,
       c.direction, c.trackkm, c.gps, c.geocode,
       struct_pack(number := t.number, lat := t.lat, lon := t.lon, track_km := t.track_km,
                   track_code := t.track_code, track_name := t.track_name,
                   sub_track_code := t.sub_track_code, sub_track_name := t.sub_track_name,
                   geocode := t.geocode) AS tracks
FROM ({_BULK}) c JOIN {_TRACK_DOCS} t ON c.geocode = t.geocode
"""

# speed_compliance: each reading is judged by the lowest limit that covers it.
SPEED_COMPLIANCE_SQL = f"""
WITH p AS (
  SELECT row_number() OVER () AS rid, trackname, {_finite('trackkm')} AS km, {_finite('kmh')} AS v
  FROM ({PLACED_LINES}) WHERE trackname IS NOT NULL
), l AS (
  SELECT limit_no, track_name, {_finite('from_km')} AS a, {_finite('to_km')} AS b, {_finite('max_kmh')} AS top FROM speed_limits
), judged AS (
  SELECT limit_no, v - top AS over FROM p JOIN l ON trackname = track_name AND a <= km AND km < b
  WHERE v IS NOT NULL AND top IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY top, limit_no) = 1
)
SELECT s.limit_no, s.track_name, count(over)::BIGINT AS readings, count(*) FILTER (over > 0)::BIGINT AS over_limit,
       avg(over) FILTER (over > 0) AS mean_over, max(over) FILTER (over > 0) AS max_over
FROM speed_limits s LEFT JOIN judged j ON s.limit_no = j.limit_no GROUP BY 1, 2
"""

# rough_track_sections: bounce per km against the track's line of bounce on speed.
ROUGH_TRACK_SECTIONS_SQL = f"""
WITH p AS (
  SELECT source_file, trackname, {_finite('trackkm')} AS k, {_finite('kmh')} AS x, {_finite('max_bounce')} AS y
  FROM ({PLACED_LINES}) WHERE trackname IS NOT NULL
), used AS (SELECT * FROM p WHERE k IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
lines AS (
  SELECT trackname AS t, avg(y) AS my, avg(x) AS mx,
         CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) ELSE 0 END AS slope
  FROM used GROUP BY trackname
)
SELECT trackname, floor(k)::BIGINT AS km, count(*)::BIGINT AS readings, count(DISTINCT source_file)::BIGINT AS runs,
       avg(y) AS mean_bounce, avg(my + slope * (x - mx)) AS expected_bounce
FROM used JOIN lines ON trackname = t GROUP BY 1, 2
"""

# track_passages: a passage ends where the next placed reading is on another track.
TRACK_PASSAGES_SQL = f"""
WITH p AS (
  SELECT source_file, line_no, trackname, {_finite('trackkm')} AS km, {_finite('somat_time')} AS t,
         row_number() OVER (PARTITION BY source_file ORDER BY line_no)
           - row_number() OVER (PARTITION BY source_file, trackname ORDER BY line_no) AS island
  FROM ({PLACED_LINES}) WHERE trackname IS NOT NULL
), g AS (
  SELECT source_file, trackname, min(line_no) AS a, max(line_no) AS b, count(*)::BIGINT AS readings
  FROM p GROUP BY source_file, trackname, island
)
SELECT g.source_file, row_number() OVER (PARTITION BY g.source_file ORDER BY a)::BIGINT AS passage, g.trackname,
       a AS first_line, b AS last_line, readings, f.km AS from_km, e.km AS to_km, e.t - f.t AS seconds
FROM g JOIN p f ON f.source_file = g.source_file AND f.line_no = a
JOIN p e ON e.source_file = g.source_file AND e.line_no = b
"""

_CAR = "regexp_extract(source_file, '^[0-9]{1,5}_(.*?)_(.*?)_ALLOUT(.*?).CSV$', 1)"
_DAY = "regexp_extract(source_file, '^[0-9]{1,5}_(.*?)_(.*?)_ALLOUT(.*?).CSV$', 2)"

# car_daily_mileage: speed times the seconds since the reading before it.
CAR_DAILY_MILEAGE_SQL = f"""
WITH r AS (SELECT *, {_finite('kmh')} AS v, {_finite('somat_time')} AS t FROM {_DEDUPED_READINGS}),
s AS (
  SELECT source_file, eorl, v * (t - lag(t) OVER w) / 3600 AS km FROM r WHERE v IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY source_file ORDER BY line_no)
  QUALIFY t >= lag(t) OVER w
)
SELECT {_CAR} AS car, {_DAY} AS day, count(DISTINCT source_file)::BIGINT AS files, coalesce(sum(km), 0) AS km,
       coalesce(sum(km) FILTER (eorl = 'L'), 0) AS km_loaded, coalesce(sum(km) FILTER (eorl = 'E'), 0) AS km_empty
FROM (SELECT * FROM s UNION ALL SELECT DISTINCT source_file, NULL, NULL::DOUBLE FROM r) GROUP BY 1, 2
"""

# sensor_health: one row per car and measure; a series is a run of equal numbers.
SENSOR_HEALTH_SQL = f"""
WITH r AS (
  SELECT {_CAR} AS car, source_file, line_no, unnest([
    {{'m': 'kmh', 'v': kmh}}, {{'m': 'min_snd', 'v': min_snd}}, {{'m': 'max_snd', 'v': max_snd}}, {{'m': 'rock', 'v': rock}},
    {{'m': 'bounce', 'v': bounce}}, {{'m': 'min_cfa', 'v': min_cfa}}, {{'m': 'max_cfa', 'v': max_cfa}},
    {{'m': 'acc_r3', 'v': acc_r3}}, {{'m': 'acc_r4', 'v': acc_r4}}, {{'m': 'min_cfb', 'v': min_cfb}},
    {{'m': 'max_cfb', 'v': max_cfb}}, {{'m': 'latacc', 'v': latacc}}, {{'m': 'max_bounce', 'v': max_bounce}},
    {{'m': 'pipe_a', 'v': pipe_a}}, {{'m': 'pipe_b', 'v': pipe_b}}], recursive := true)
  FROM {_DEDUPED_READINGS}
), n AS (
  SELECT *, {_finite('v')} AS x,
         row_number() OVER (PARTITION BY source_file, m ORDER BY line_no)
           - row_number() OVER (PARTITION BY source_file, m, {_finite('v')} ORDER BY line_no) AS island
  FROM r
), series AS (
  SELECT car, m, count(*) AS long FROM n WHERE x IS NOT NULL GROUP BY car, source_file, m, x, island
), longest AS (SELECT car, m, max(long) AS stuck FROM series GROUP BY car, m)
SELECT n.car, n.m AS measure, count(*)::BIGINT AS readings, count(*) FILTER (v IS NULL)::BIGINT AS missing,
       count(*) FILTER (v IS NOT NULL AND x IS NULL)::BIGINT AS unusable, coalesce(any_value(stuck), 0)::BIGINT AS stuck
FROM n LEFT JOIN longest l ON n.car = l.car AND n.m = l.m GROUP BY 1, 2
"""

# rough_riding_cars: each reading against the mean of all other cars on its track and km.
ROUGH_RIDING_CARS_SQL = f"""
WITH used AS (
  SELECT * FROM (
    SELECT {_CAR} AS car, trackname AS t, floor({_finite('trackkm')}) AS km, {_finite('max_bounce')} AS b FROM ({PLACED_LINES})
  ) WHERE km IS NOT NULL AND b IS NOT NULL
), cars AS (SELECT car, t, km, count(*) AS n, sum(b) AS s FROM used GROUP BY ALL),
others AS (
  SELECT a.car, a.t, a.km, sum(o.s) / sum(o.n) AS mean
  FROM cars a JOIN cars o ON a.t IS NOT DISTINCT FROM o.t AND a.km = o.km AND a.car <> o.car GROUP BY ALL
)
SELECT u.car, count(*)::BIGINT AS readings, count(mean)::BIGINT AS compared,
       avg(b) FILTER (mean IS NOT NULL) AS own_bounce, avg(mean) AS others_bounce
FROM used u LEFT JOIN others o ON u.car = o.car AND u.t IS NOT DISTINCT FROM o.t AND u.km = o.km GROUP BY u.car
"""

# environment_at_reading: the record with the greatest (time, seq) up to a reading's time.
ENVIRONMENT_AT_READING_SQL = f"""
WITH r AS (SELECT seq, source_file, somat_time, kmh, {_finite('somat_time')} AS t FROM {_NUMBERED}),
taken AS (
  SELECT r.seq AS reading, max({{'t': e.t, 'seq': e.seq}}) AS e
  FROM r JOIN r e ON e.seq % 11 = 0 AND e.source_file = r.source_file AND e.t <= r.t GROUP BY r.seq
), env AS (SELECT seq, {_TEMPERATURE} AS temperature, {_HUMIDITY} AS humidity FROM r)
SELECT r.seq, r.source_file, r.somat_time AS somattime, r.kmh, e.seq AS env_seq, r.t - e.t AS age_seconds, temperature, humidity
FROM r LEFT JOIN taken ON reading = r.seq LEFT JOIN env ON env.seq = e.seq
"""

# repair_positions: readings without a good position, between the good and timed ones next to them.
_POSITIONS = f"""(
  SELECT *, {_finite('somat_time')} AS t, {_lat('latitude')} AS la, {_lon('longitude')} AS lo,
         coalesce(la IS NOT NULL AND lo IS NOT NULL AND NOT (la = 0 AND lo = 0), false) AS good
  FROM {_DEDUPED_READINGS}
)"""
_FILLED = f"""(
  SELECT source_file, line_no, a.la + (b.la - a.la) * ((t - a.t) / (b.t - a.t)) AS lat2,
         a.lo + (b.lo - a.lo) * ((t - a.t) / (b.t - a.t)) AS lon2, b.t - a.t AS gap_seconds
  FROM (
    SELECT x.source_file, x.line_no, x.t,
           (SELECT max({{'n': y.line_no, 't': y.t, 'la': y.la, 'lo': y.lo}}) FROM {_POSITIONS} y
            WHERE y.source_file = x.source_file AND y.line_no < x.line_no AND y.good AND y.t IS NOT NULL) AS a,
           (SELECT min({{'n': y.line_no, 't': y.t, 'la': y.la, 'lo': y.lo}}) FROM {_POSITIONS} y
            WHERE y.source_file = x.source_file AND y.line_no > x.line_no AND y.good AND y.t IS NOT NULL) AS b
    FROM {_POSITIONS} x WHERE NOT x.good
  ) WHERE a.t < b.t AND t BETWEEN a.t AND b.t
)"""
REPAIR_POSITIONS_SQL = f"""
SELECT p.source_file, p.line_no, f.lat2 AS latitude, f.lon2 AS longitude, f.gap_seconds, q.geocode, q.trackkm, q.trackname
FROM {_POSITIONS} p
LEFT JOIN {_FILLED} f ON p.source_file = f.source_file AND p.line_no = f.line_no
LEFT JOIN ({_placement(f"(SELECT source_file, line_no, row_number() OVER () AS _rid, lat2::VARCHAR AS latitude, lon2::VARCHAR AS longitude FROM {_FILLED})", "_rid")}) q
  ON p.source_file = q.source_file AND p.line_no = q.line_no
WHERE NOT p.good
"""
