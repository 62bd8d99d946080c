"""Every job with a plain-SQL statement gives the same rows as DuckDB.

Run on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from railspark.plans import jobs
from railspark.plans import sql_statements as r
from railspark.testing.compare import compare

PAIRS = [
    (jobs.nearest_track_of_readings, r.NEAREST_TRACK_SQL),
    (jobs.cell_index_of_lookup, r.GEOCELL_INDEX_SQL),
    (jobs.geocodes_of_readings, r.GEOCODE_TABLE_SQL),
    (jobs.distances_between_survey_points, r.PAIR_DISTANCES_SQL),
    (jobs.reading_ordinals, r.NUMBER_READINGS_SQL),
    (jobs.every_eleventh_reading, r.SAMPLE_EVERY_NTH_SQL),
    (jobs.reading_batches, r.ASSIGN_BATCHES_SQL),
    (jobs.car_flat_records, r.CAR_FLAT_SQL),
    (jobs.car_nested_records, r.CAR_NESTED_SQL),
    (jobs.car_documents, r.CAR_DOCUMENT_SQL),
    (jobs.geocoded_car_documents, r.CAR_DOCUMENT_GEOCODED_SQL),
    (jobs.environment_records, r.ENV_FLAT_SQL),
    (jobs.environment_documents, r.ENV_DOCUMENT_SQL),
    (jobs.stream_records, r.STREAM_RECORD_SQL),
    (jobs.stream_batch_files, r.STREAM_BATCH_FILES_SQL),
    (jobs.bulk_load_car_documents, r.BULK_LOAD_SQL),
    (jobs.append_car_documents, r.APPEND_COLLECTION_SQL),
    (jobs.raw_to_sensor_csv, r.RAW_TO_SENSOR_CSV_SQL),
    (jobs.raw_to_sensor_json, r.RAW_TO_SENSOR_JSON_SQL),
    (jobs.parquet_location_join, r.PARQUET_LOCATION_JOIN_SQL),
    (jobs.location_join_using, r.JOIN_LOCATION_USING_SQL),
    (jobs.location_join_cardinality, r.JOIN_CARDINALITY_SQL),
    (jobs.location_join_preview, r.PREVIEW_SQL),
    (jobs.late_materialized, r.DECOMPOSED_JOIN_SQL),
    (jobs.early_materialized, r.DECOMPOSED_JOIN_SQL),
    (jobs.inverted_index_join, r.DECOMPOSED_JOIN_SQL),
    (jobs.member_enrolment_index, r.JOIN_INDEX_SQL),
    (jobs.matched_members, r.MATCHED_ROW_IDS_SQL),
    (jobs.rebuilt_matched_members, r.RECONSTRUCT_TUPLES_SQL),
    (jobs.member_code_index, r.INVERTED_INDEX_SQL),
    (jobs.shared_code_postings, r.JOIN_POSTING_LISTS_SQL),
    (jobs.stored_member_columns, r.DECOMPOSE_COLUMNS_SQL),
    (jobs.distinct_key_counts, r.COUNT_DISTINCT_KEYS_SQL),
    (jobs.stage_counts, r.COUNT_RECORDS_SQL),
    (jobs.members_by_hash, r.LAYOUT_BY_HASH_SQL),
    (jobs.members_by_range, r.LAYOUT_BY_RANGE_SQL),
    (jobs.members_tagged, r.TAG_PARTITION_SQL),
    (jobs.members_partition_counts, r.PARTITION_COUNTS_SQL),
    (jobs.deduplicated_raw_lines, r.DEDUPE_RAW_LINES_SQL),
    (jobs.quarantined_readings, r.RAW_ROW_QUARANTINE_SQL),
    (jobs.lookup_quality, r.LOOKUP_QUALITY_REPORT_SQL),
    (jobs.export_file_summary, r.RUN_SUMMARY_SQL),
    (jobs.reading_profile_by_track, r.TRACK_READING_PROFILE_SQL),
    (jobs.speed_profile_by_track_km, r.TRACK_KM_SPEED_PROFILE_SQL),
    (jobs.unmatched_hotspots, r.UNMATCHED_CELL_HOTSPOTS_SQL),
    (jobs.coverage_by_track, r.TRACK_COVERAGE_SQL),
    (jobs.cell_histogram_of_lookup, r.LOOKUP_CELL_HISTOGRAM_SQL),
    (jobs.nearest_point_within_radius, r.TRUE_NEAREST_TRACK_SQL),
    (jobs.km_drift_by_track, r.TRACK_KM_DRIFT_SQL),
    (jobs.resent_feed_files, r.RESENT_FEED_FILES_SQL),
    (jobs.depot_dwell_by_run, r.DEPOT_DWELL_SQL),
    (jobs.compliance_with_speed_limits, r.SPEED_COMPLIANCE_SQL),
    (jobs.rough_track_sections, r.ROUGH_TRACK_SECTIONS_SQL),
    (jobs.passages_of_runs, r.TRACK_PASSAGES_SQL),
    (jobs.daily_mileage_of_cars, r.CAR_DAILY_MILEAGE_SQL),
    (jobs.health_of_sensors, r.SENSOR_HEALTH_SQL),
    (jobs.cars_by_ride, r.ROUGH_RIDING_CARS_SQL),
    (jobs.readings_with_environment, r.ENVIRONMENT_AT_READING_SQL),
    (jobs.repaired_positions, r.REPAIR_POSITIONS_SQL),
]


@pytest.mark.parametrize("job, sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_sql(spark, job, sql, scale):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    ok, report = compare(job(spark, data_dir), data_dir, sql)
    assert ok, report


@pytest.mark.parametrize("job", [p[0] for p in PAIRS], ids=[p[0].__name__ for p in PAIRS])
def test_plan_has_no_python_evaluation(spark, job):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_flagship_reads_only_needed_columns(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    plan = jobs.nearest_track_of_readings(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,line_no:bigint,latitude:string,longitude:string>" in plan
    assert "BroadcastHashJoin" in plan
    # The readings side is never exchanged: the only exchanges build the lookup index.
    assert plan.count("Exchange hashpartitioning") <= 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_geocode_merge_pairs_and_partition_numbers(spark, scale):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    merged = jobs.geocode_merge(spark, data_dir, partitions=3)
    ids = [r.partitionID for r in merged.select("partitionID").distinct().collect()]
    assert ids and all(1 <= i <= 3 for i in ids)
    ok, report = compare(merged.drop("partitionID"), data_dir, r.GEOCODE_MERGE_PAIRS_SQL)
    assert ok, report


def test_round_robin_layout_of_readings(spark):
    from pyspark.sql import functions as F

    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    placed = jobs.readings_round_robin(spark, data_dir, n=8)
    raw = jobs.raw_rows(spark, data_dir).select("source_file", "line_no")
    assert placed.drop("partition_no").exceptAll(raw).count() == 0
    assert raw.exceptAll(placed.drop("partition_no")).count() == 0
    counts = [r["count"] for r in placed.groupBy("partition_no").count().collect()]
    share = raw.count() / 8
    assert len(counts) == 8 and all(abs(c - share) <= max(0.01 * share, 1000) for c in counts)
    assert placed.agg(F.min("partition_no"), F.max("partition_no")).first() == (0, 7)


def test_parquet_columns_listing(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    listing = jobs.parquet_columns(spark, data_dir, "raw_view").orderBy("ordinal").collect()
    assert listing[0].name == "source_file" and listing[0].data_type == "string"
    assert listing[1].name == "line_no" and listing[1].data_type == "bigint"
    assert [r.ordinal for r in listing] == list(range(1, 27))
    assert spark.sql("SELECT count(*) AS n FROM raw_view").first().n == jobs.raw_rows(spark, data_dir).count()
