"""Row placement: spread evenly, co-locate by key, or gather on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_task(df: DataFrame, name: str = "task") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def shuffle(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` tasks, regardless of values."""
    return df.repartition(n)


def by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """All rows with equal ``key`` (null included) on the same of ``n`` tasks."""
    return df.repartition(n, key)


def gather(df: DataFrame) -> DataFrame:
    """Every row on one task.  Only for results known to be small."""
    return df.repartition(1)
