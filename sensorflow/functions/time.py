"""Time attributes: event time from epoch seconds, and processing time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rowtime(ts: str | Column = "ts") -> Column:
    """The instant ``ts`` seconds after 1970-01-01 00:00:00 UTC (null stays null).

    Independent of the session time zone: ``TIMESTAMP`` is an instant."""
    return F.timestamp_seconds(F.col(ts) if isinstance(ts, str) else ts)


def with_rowtime(df: DataFrame, ts: str = "ts", name: str = "rt") -> DataFrame:
    return df.withColumn(name, rowtime(ts))


def with_proctime(df: DataFrame, name: str = "pt") -> DataFrame:
    """Append the wall-clock time at which the rows are handled.

    One value per batch query or micro-batch, so it never decreases from one
    micro-batch to the next."""
    return df.withColumn(name, F.current_timestamp())
