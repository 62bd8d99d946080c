"""A logger file that holds most rows is spread over many tasks, with the same results."""

import pytest
from railspark.plans import jobs, sql_statements
from railspark.testing.compare import compare

REPORTS = [
    (jobs.passages_of_runs, sql_statements.TRACK_PASSAGES_SQL),
    (jobs.daily_mileage_of_cars, sql_statements.CAR_DAILY_MILEAGE_SQL),
    (jobs.health_of_sensors, sql_statements.SENSOR_HEALTH_SQL),
]


@pytest.mark.parametrize("rows", [1, 3, 50])
def test_environment_does_not_depend_on_segments(spark, odd_dir, monkeypatch, rows):
    from railspark.operators import environment

    monkeypatch.setattr(environment, "SEGMENT_ROWS", rows)
    ok, report = compare(jobs.readings_with_environment(spark, odd_dir), odd_dir, sql_statements.ENVIRONMENT_AT_READING_SQL)
    assert ok, report


@pytest.mark.parametrize("lines", [1, 5, 60])
def test_repairs_do_not_depend_on_segments(spark, odd_dir, monkeypatch, lines):
    from railspark.operators import repair

    monkeypatch.setattr(repair, "SEGMENT_LINES", lines)
    ok, report = compare(jobs.repaired_positions(spark, odd_dir), odd_dir, sql_statements.REPAIR_POSITIONS_SQL)
    assert ok, report
