"""Conversions that start from a folder of raw CSV exports. All readings are made up for the tests."""

import json
import os
import tempfile

from railspark.plans import jobs
from railspark.sinks.archive import archive_exports, archived_readings, readings_set_aside
from railspark.sinks.conversions import write_batch_files, write_sensor_csv, write_sensor_json
from railspark.sources.raw import RAW_FIELDS


def _line(**values):
    return ",".join(values.get(name, "") for name in RAW_FIELDS)


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w") as file:
        file.write("\n".join([",".join(RAW_FIELDS), *lines]) + "\n")


ON_TRACK = {"latitude": "-22.00002", "longitude": "119.00006"}


def test_archive_grows_by_new_files_only(spark):
    base = tempfile.mkdtemp(prefix="archive-")
    folder, archive = os.path.join(base, "raw"), os.path.join(base, "archive")
    os.makedirs(folder)
    points = spark.createDataFrame(
        [(1, "-22.00002", "119.00005", "10.5", "MLDD")],
        "number bigint, lat string, lon string, track_km string, track_name string",
    )
    same = _line(kmh="40", **ON_TRACK)
    _write(folder, "12_CAR7_20200102_ALLOUT1.CSV", [
        same, same, _line(kmh="x", latitude="1", longitude="2"), _line(latitude="0.0", longitude="0"),
        _line(latitude="91", longitude="1"), _line(kmh="5"),
    ])
    _write(folder, "summary.CSV", [same])
    assert archive_exports(spark, folder, points, archive) == 1
    assert archive_exports(spark, folder, points, archive) == 0
    _write(folder, "13_CAR8_20200103_ALLOUT1.CSV", [same])
    assert archive_exports(spark, folder, points, archive) == 1
    rows = {(r.car, r.day, r.line): r for r in archived_readings(spark, archive).collect()}
    assert sorted(rows) == [("CAR7", "20200102", 1), ("CAR7", "20200102", 3), ("CAR8", "20200103", 1)]
    assert archived_readings(spark, archive).count() == 3
    placed, apart = rows[("CAR7", "20200102", 1)], rows[("CAR7", "20200102", 3)]
    assert (placed.kmh, placed.trackkm, placed.trackname) == (40.0, 10.5, "MLDD")
    assert (apart.kmh, apart.trackname) == (None, None) and apart.geocode
    reasons = {r.line: r.reason for r in readings_set_aside(spark, archive).collect()}
    assert reasons == {4: "lost_fix", 5: "bad_coordinate", 6: "missing_coordinate"}


def test_conversions_from_raw_csv_files(spark):
    base = tempfile.mkdtemp(prefix="exports-")
    folder = os.path.join(base, "raw")
    os.makedirs(folder)
    for run in (1, 2):
        lines = [_line(i_segment=str(100 * run + i), kmh="7", **ON_TRACK) for i in range(15)]
        _write(folder, f"{run}_CAR_DAY_ALLOUT.CSV", lines)
    numbered = jobs.numbered_exports(spark, folder)
    assert [r.i_segment for r in numbered.orderBy("seq").collect()] == [str(100 * run + i) for run in (1, 2) for i in range(15)]
    csv, env, cars, env_json = (os.path.join(base, name) for name in ("csv", "env", "json", "env-json"))
    write_sensor_csv(numbered, csv, env)
    write_sensor_json(numbered, cars, env_json)
    assert [spark.read.text(path).count() for path in (csv, env, cars, env_json)] == [30, 2, 30, 2]
    written = write_batch_files(numbered, os.path.join(base, "batches"), size=20)
    by_name = {os.path.basename(path): spark.read.text(path).collect() for path in written}
    assert {name: len(lines) for name, lines in by_name.items()} == {"1.json": 20, "2.json": 10}
    assert json.loads(by_name["2.json"][0].value)["iSegment"] == 205
