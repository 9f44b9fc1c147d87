"""Stored results that late readings make wrong, and how they are brought up to date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import rowtime
from sensorflow.operators import alerts, lateness, windows
from sensorflow.operators.scan import Chunking, cluster_distinct
from sensorflow.plans.alerts import TEMPERATURE_JUMP_ALERT_SQL
from sensorflow.plans.lateness import READING_STATUS_SQL
from sensorflow.plans.windows import TABLE_TUMBLE_AGG_SQL
from sensorflow.session import checkpoint_root, cut_lineage, folder_exists
from sensorflow.sinks.partitions import replace_partitions
from sensorflow.sources import tables
from sensorflow.streaming.tumbling import TUMBLE_AGG_STREAM_SQL

RESTATED_WINDOWS_SQL = f"""
SELECT id, window_end, coalesce(s.cnt, 0) AS streamed_cnt, s.avg_temp AS streamed_avg_temp, c.cnt AS cnt, c.avg_temp AS avg_temp
FROM ({TABLE_TUMBLE_AGG_SQL}) c LEFT JOIN ({TUMBLE_AGG_STREAM_SQL}) s USING (id, window_end)
WHERE c.cnt > coalesce(s.cnt, 0)
"""
_MEASURED = "FILTER (WHERE NOT isnan(temperature))"
SENSOR_DAILY_REPORT_SQL = f"""
SELECT s.id AS id, CAST(make_timestamp(s.ts * 1000000) AS DATE) AS day, count(*) AS readings, min(temperature) {_MEASURED} AS min_temp,
       max(temperature) {_MEASURED} AS max_temp, avg(temperature) {_MEASURED} AS avg_temp, count(j.seq) AS jumps,
       count(*) FILTER (WHERE wm >= ws + 75) AS too_late
FROM ({READING_STATUS_SQL}) s LEFT JOIN ({TEMPERATURE_JUMP_ALERT_SQL}) j ON s.seq = j.seq GROUP BY ALL
"""


def save_windows(windows_: DataFrame, folder: str) -> None:
    """Store ``id, cnt, avg_temp, window_end`` as a table with a partition for each day of ``window_end``."""
    replace_partitions(windows_.withColumn("day", F.to_date("window_end")), folder, "day")


def restate_windows(readings: DataFrame, folder: str, size: str = "10 seconds") -> DataFrame:
    """Correct the window table in ``folder`` (see :func:`save_windows`) by the complete ``readings``.

    Windows that lack readings are replaced, missing ones are added, and all others stay as
    stored; only the days of corrected windows are written.  A stop half-way does no harm:
    the next run compares again.  Returns the corrected windows: ``id, window_end,
    streamed_cnt, streamed_avg_temp, cnt, avg_temp``.
    """
    spark = readings.sparkSession
    known = readings.select("seq", "id", "ts", "temperature").where("id is not null and ts is not null").distinct()
    complete = windows.tumbling_count_mean(known.withColumn("rt", rowtime("ts")), "rt", size)
    stored = spark.read.parquet(folder)
    before = stored.select("id", "window_end", F.col("cnt").alias("streamed_cnt"), F.col("avg_temp").alias("streamed_avg_temp"))
    wrong = complete.join(before, ["id", "window_end"], "left").withColumn("streamed_cnt", F.coalesce("streamed_cnt", F.lit(0).cast("bigint")))
    wrong = cut_lineage(wrong.where("cnt > streamed_cnt").select("id", "window_end", "streamed_cnt", "streamed_avg_temp", "cnt", "avg_temp"))

    right = wrong.select("id", "cnt", "avg_temp", "window_end", F.to_date("window_end").alias("day"))
    same_days = stored.join(right.select("day").distinct(), "day", "left_semi").join(right, ["id", "window_end"], "left_anti")
    replace_partitions(cut_lineage(same_days.select(*right.columns).union(right)), folder, "day")
    return wrong


def refresh_daily_report(readings: DataFrame, folder: str, threshold: float = 10.0) -> DataFrame:
    """Bring the daily report in ``folder`` up to date with ``readings`` and return all of it.

    One row per sensor and day of event time: ``readings``, ``min_temp``, ``max_temp`` and
    ``avg_temp`` of measured values, ``jumps`` (alerts) and ``too_late`` readings.  Alerts and
    lateness follow from the order of arrival, so later readings change no earlier ones; they
    only touch their own days.  Those are the days whose number of readings or latest ``seq``
    differ from the stored ones, also after a run that stopped half-way, and only they are written.
    """
    spark = readings.sparkSession
    ranges = Chunking.plan(readings, "seq")
    rows = readings.select("seq", "id", "ts", "temperature").withColumn("day", F.to_date(rowtime("ts")))
    rows = cut_lineage(cluster_distinct(ranges.apply(rows.where("id is not null")), ["id"], ranges))
    days = rows.where("day is not null").groupBy("day").agg(F.count("*").alias("n"), F.max("seq").alias("last"))
    if folder_exists(spark, folder):
        reported = spark.read.parquet(folder).groupBy("day").agg(F.sum("readings").alias("n"), F.max("last_seq").alias("last"))
        days = days.join(reported, ["day", "n", "last"], "left_anti")
    days = cut_lineage(days.select("day"))

    value = F.nanvl("temperature", F.lit(None).cast("double"))
    status = lateness.with_status(rows.where("ts is not null"), ranges).join(days, "day", "left_semi")
    report = status.groupBy("id", "day").agg(
        F.count("*").alias("readings"), F.min(value).alias("min_temp"), F.max(value).alias("max_temp"), F.avg(value).alias("avg_temp"),
        F.count_if(F.col("status") == lateness.TOO_LATE).alias("too_late"), F.max("seq").alias("last_seq"))
    jumps = alerts.jump_alerts(rows, threshold, chunking=ranges, carry=("day",)).groupBy("id", "day").agg(F.count("*").alias("jumps"))
    report = report.join(jumps, ["id", "day"], "left").withColumn("jumps", F.coalesce("jumps", F.lit(0).cast("bigint")))
    replace_partitions(report, folder, "day")
    return spark.read.parquet(folder).select("id", "day", "readings", "min_temp", "max_temp", "avg_temp", "jumps", "too_late")


def sensor_daily_report(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """The daily report over all readings, kept in the folder ``report`` or in a new one."""
    report = report or f"{checkpoint_root(spark)}/daily-report-{uuid.uuid4().hex}"
    return refresh_daily_report(tables.readings(spark, folder), report)
