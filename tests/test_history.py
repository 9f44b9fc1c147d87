"""Stored results are brought up to date by late readings, and only where these belong."""

import datetime as dt

from pyspark.sql import functions as F

from sensorflow.plans.history import SENSOR_DAILY_REPORT_SQL, refresh_daily_report, restate_windows, save_windows, sensor_daily_report
from sensorflow.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

DAY = 86_400
# Made-up readings of two days; the last three arrive late, one of them for the first day.
READINGS = [(1, "a", 5, 1.0), (2, "a", 8, None), (3, "b", 11, 2.0), (4, "a", DAY + 5, 30.0), (5, "b", DAY + 7, float("nan")), (5, "b", DAY + 7, float("nan")),
            (6, None, 9, 1.0), (7, "a", None, 2.0), (8, "a", 3, 9.0), (9, "c", DAY + 1, 4.0), (10, "b", DAY + 8, None)]
SCHEMA = "seq long, id string, ts long, temperature double"


def files(folder, day):
    return sorted(p.name for p in (folder / f"day={day}").glob("part-*"))


def test_windows_are_corrected_in_place(spark, tmp_path):
    folder, rows = tmp_path / "windows", spark.createDataFrame(READINGS, SCHEMA)
    at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    streamed = [("a", 2, 1.0, at(10)), ("b", 1, 2.0, at(20)), ("a", 1, 30.0, at(DAY + 10)), ("b", 2, float("nan"), at(DAY + 10)), ("c", 1, 4.0, at(DAY + 10))]
    save_windows(spark.createDataFrame(streamed, "id string, cnt long, avg_temp double, window_end timestamp"), str(folder))
    second_day = files(folder, "1970-01-02")
    found = [tuple(r) for r in restate_windows(rows, str(folder)).collect()]
    assert found == [("a", at(10), 2, 1.0, 3, 5.0)]
    assert files(folder, "1970-01-02") == second_day
    stored = {(r.id, r.window_end): r.cnt for r in spark.read.parquet(str(folder)).collect()}
    assert stored == {("a", at(10)): 3, ("b", at(20)): 1, ("a", at(DAY + 10)): 1, ("b", at(DAY + 10)): 2, ("c", at(DAY + 10)): 1}
    assert restate_windows(rows, str(folder)).count() == 0
    assert spark.read.parquet(str(folder)).count() == 5


def test_only_touched_days_are_reported_again(spark, tmp_path):
    folder, rows = tmp_path / "report", spark.createDataFrame(READINGS, SCHEMA)
    refresh_daily_report(rows.where("seq <= 8"), str(folder))
    first_day, second_day = files(folder, "1970-01-01"), files(folder, "1970-01-02")
    found = sorted(tuple(r) for r in refresh_daily_report(rows, str(folder)).collect())
    one, two = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert found == [("a", one, 3, 1.0, 9.0, 5.0, 0, 1), ("a", two, 1, 30.0, 30.0, 30.0, 1, 0), ("b", one, 1, 2.0, 2.0, 2.0, 0, 0),
                     ("b", two, 2, None, None, None, 0, 0), ("c", two, 1, 4.0, 4.0, 4.0, 0, 0)]
    assert files(folder, "1970-01-01") == first_day and files(folder, "1970-01-02") != second_day
    second_day = files(folder, "1970-01-02")
    assert sorted(tuple(r) for r in refresh_daily_report(rows, str(folder)).collect()) == found
    assert files(folder, "1970-01-02") == second_day


def test_daily_report_of_stored_readings(spark, tmp_path):
    folder = sf_dir("0.001")
    early = tables.readings(spark, folder).where(F.col("seq") % 7 != 0)
    refresh_daily_report(early, str(tmp_path / "report"))
    assert assert_same_rows(sensor_daily_report(spark, folder), folder, SENSOR_DAILY_REPORT_SQL) > 100
    assert assert_same_rows(sensor_daily_report(spark, folder, str(tmp_path / "report")), folder, SENSOR_DAILY_REPORT_SQL) > 100
