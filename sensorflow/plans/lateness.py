"""Watermark, lateness and timer jobs over the sensor_readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import lateness, timers
from sensorflow.operators.scan import Chunking, cluster_distinct
from sensorflow.session import cut_lineage
from sensorflow.sources import tables

_VALID = "(SELECT DISTINCT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL)"

WATERMARK_BOUNDED_SQL = f"""
SELECT seq, 1000 * max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
       AS watermark_before_ms
FROM {_VALID}
"""
WATERMARK_ASCENDING_SQL = WATERMARK_BOUNDED_SQL.replace("- 2000", "- 1")
READING_STATUS_SQL = f"""
SELECT seq, id, ts, temperature, ts // 15 * 15 AS ws,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
FROM {_VALID}
"""
ALLOWED_LATENESS_STATUS_SQL = f"""
SELECT seq, id, to_timestamp(ws) AS window_start,
       CASE WHEN wm IS NULL OR wm < ws + 15 THEN 'on_time' WHEN wm < ws + 75 THEN 'late_ok' ELSE 'too_late' END
         AS status
FROM ({READING_STATUS_SQL})
"""
LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, ts, temperature FROM ({READING_STATUS_SQL}) WHERE wm >= ws + 75
"""
WATERMARK_DELAY_CHOICE_SQL = f"""
WITH m AS (SELECT id, ts // 10 AS w, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - (ts // 10 * 10 + 10) AS behind
           FROM {_VALID}),
d AS (SELECT 0 AS delay_s FROM m UNION SELECT behind + 1 FROM m WHERE behind >= 0),
w AS (SELECT delay_s, id, w, count(*) AS readings, count(*) FILTER (WHERE behind >= delay_s) AS dropped FROM d, m GROUP BY ALL)
SELECT CAST(delay_s AS BIGINT) AS delay_s, CAST(sum(dropped) AS BIGINT) AS dropped_readings, count(*) FILTER (WHERE dropped > 0) AS incomplete_windows,
       count(*) FILTER (WHERE dropped = readings) AS lost_windows
FROM w GROUP BY delay_s
"""
PROCESSING_TIME_TIMER_SQL = """
SELECT DISTINCT id, make_timestamp((epoch_us(arrival) // 1000) * 1000 + 1000000) AS fire_at
FROM sensor_readings WHERE id IS NOT NULL
"""
EVENT_TIME_TIMER_SQL = """
SELECT DISTINCT id, to_timestamp(ts + 10) AS fire_at FROM sensor_readings
WHERE id IS NOT NULL AND ts IS NOT NULL
"""


def _ordered(spark: SparkSession, folder: str, cols: list[str]):
    raw = tables.readings(spark, folder)
    chunking = Chunking.plan(raw, "seq")
    df = raw.select("seq", "id", "ts", *cols).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return cluster_distinct(chunking.apply(df), [], chunking), chunking


def watermark_bounded(spark: SparkSession, folder: str, delay_ms: int = 2000) -> DataFrame:
    """The watermark before each reading: highest earlier event time minus 2 s."""
    df, chunking = _ordered(spark, folder, [])
    return lateness.watermark_before_ms(df, chunking, delay_ms).select("seq", "watermark_before_ms")


def watermark_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark for time-ordered input: highest earlier event time minus 1 ms."""
    return watermark_bounded(spark, folder, delay_ms=1)


def _status(spark: SparkSession, folder: str) -> DataFrame:
    df, chunking = _ordered(spark, folder, ["temperature"])
    return lateness.with_status(df, chunking)


def allowed_lateness_status(spark: SparkSession, folder: str) -> DataFrame:
    """on_time, late_ok or too_late for every reading's 15 s window (60 s lateness)."""
    s = _status(spark, folder)
    return s.select("seq", "id", F.timestamp_seconds("_wstart").alias("window_start"), "status")


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The readings whose window had expired: the late output."""
    s = _status(spark, folder)
    return s.where(F.col("status") == lateness.TOO_LATE).select("seq", "id", "ts", "temperature")


def watermark_delay_choice(spark: SparkSession, folder: str) -> DataFrame:
    """How many readings and 10 s windows the stream loses at every delay of its watermark,
    to choose the shortest delay whose losses are acceptable."""
    return lateness.losses_by_delay(*_ordered(spark, folder, []))


def event_time_min_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest reading per sensor per 15 s window, re-fired for accepted late readings.

    The classified readings feed two branches (window minimums and the
    watermark's progress), so they are checkpointed once to the shared
    checkpoint folder instead of being sorted twice."""
    return lateness.min_with_lateness(cut_lineage(_status(spark, folder)))


def processing_time_timer(spark: SparkSession, folder: str, delay_ms: int = 1000) -> DataFrame:
    """Distinct follow-ups one second of arrival time after each reading."""
    return timers.processing_time_timers(tables.readings(spark, folder), delay_ms=delay_ms)


def event_time_timer(spark: SparkSession, folder: str, delay_s: int = 10) -> DataFrame:
    """Distinct follow-ups ten seconds of event time after each reading."""
    return timers.event_time_timers(tables.readings(spark, folder), delay_s=delay_s)
