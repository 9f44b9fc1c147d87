"""Timers: each row schedules a follow-up for its key; equal (key, time)
timers are one timer.  In batch every timer fires, so the firings are the
distinct (key, time) pairs; the streaming forms fire them by the clock or the
watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def processing_time_timers(df: DataFrame, clock: str = "arrival", delay_ms: int = 1000,
                           key: str = "id") -> DataFrame:
    """``key, fire_at``: clock truncated to milliseconds, plus the delay."""
    fire = F.timestamp_millis(F.unix_millis(F.col(clock)) + F.lit(delay_ms))
    return df.where(F.col(key).isNotNull()).select(key, fire.alias("fire_at")).distinct()


def event_time_timers(df: DataFrame, ts: str = "ts", delay_s: int = 10, key: str = "id") -> DataFrame:
    """``key, fire_at``: event time (epoch seconds) plus the delay."""
    fire = F.timestamp_seconds(F.col(ts) + F.lit(delay_s))
    return (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .select(key, fire.alias("fire_at")).distinct())
