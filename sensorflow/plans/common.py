"""Shared input preparation for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.scan import Chunking, cluster_distinct
from sensorflow.sources import tables


def distinct_readings(spark: SparkSession, folder: str, cols: list[str], sensor: str | None = None) -> DataFrame:
    """One row per reading (rows sharing a seq are copies), projected to ``cols``.
    With ``sensor`` only its readings are scanned; copies agree in their id.

    Copies agree in every column, so whole rows are compared: the shuffle then has no
    skew and needs no sort; grouped aggregates that follow combine map-side.
    """
    raw = tables.readings(spark, folder)
    if sensor is not None:
        raw = raw.where(F.col("id") == sensor)
    return raw.select(*dict.fromkeys(["seq", *cols])).distinct()


def keyed_readings(spark: SparkSession, folder: str, cols: list[str],
                   require: tuple[str, ...] = ("id",), key: str = "id",
                   order: str = "seq") -> tuple[DataFrame, Chunking]:
    """Distinct readings clustered by ``(key, chunk of order)`` for per-key scans.

    Rows with a null in any ``require`` column are dropped first.  Chunks are
    planned from the raw ``order`` column only (one narrow pass).
    """
    raw = tables.readings(spark, folder)
    chunking = Chunking.plan(raw, order)
    df = raw.select(*dict.fromkeys([order, key, *cols]))
    for c in require:
        df = df.where(F.col(c).isNotNull())
    df = cluster_distinct(chunking.apply(df), [key], chunking)
    return df, chunking
