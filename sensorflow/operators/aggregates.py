"""Grouped and running aggregates per key, and the retract changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Chunking, keyed_running_sums


def count_and_mean(df: DataFrame, key: str = "id", value: str = "temperature",
                   count_name: str = "count", mean_name: str = "avgTemp") -> DataFrame:
    """Per key: rows (null values included) and the mean of the non-null values
    (NaN if any is NaN, null if none).  Partial aggregates combine map-side, so
    a hot key adds one row per task to the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))


def running_count(df: DataFrame, chunking: Chunking, key: str = "id", order: str = "seq",
                  name: str = "n") -> DataFrame:
    """Per row, the number of rows of its key at or before it in ``order``."""
    out = keyed_running_sums(df, [key], [order], {name: F.lit(1)}, chunking)
    return out.withColumn(name, F.col(name).cast("bigint"))


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def changelog_sums(value: str) -> dict[str, Column]:
    """What the changelog adds up per key: rows, values and their total."""
    v = F.col(value)
    return {"_cnt": F.lit(1), "_nn": F.when(v.isNotNull(), F.lit(1)), "_sum": v}


def retract_changelog(df: DataFrame, chunking: Chunking, key: str = "id", order: str = "seq",
                      value: str = "temperature", start: DataFrame | None = None) -> DataFrame:
    """Changelog of the per-key count and mean, one or two changes per row.

    A key's first row emits ``(change_no 0, is_add true, new result)``; every
    later row emits ``(0, false, old result)`` then ``(1, true, new result)``,
    even when equal.  ``n`` rows over ``k`` keys give ``2n - k`` changes.  ``start`` may
    hold the ``changelog_sums`` of earlier rows, which the changelog then continues.
    """
    both = keyed_running_sums(df, [key], [order], changelog_sums(value), chunking, before="_old", start=start)
    new = F.struct(F.lit(1).alias("change_no"), F.lit(True).alias("is_add"),
                   F.col("_cnt").cast("bigint").alias("cnt"),
                   _mean(F.col("_sum"), F.col("_nn")).alias("avgTemp"))
    first = F.struct(F.lit(0).alias("change_no"), F.lit(True).alias("is_add"),
                     F.col("_cnt").cast("bigint").alias("cnt"),
                     _mean(F.col("_sum"), F.col("_nn")).alias("avgTemp"))
    old = F.struct(F.lit(0).alias("change_no"), F.lit(False).alias("is_add"),
                   F.col("_cnt_old").cast("bigint").alias("cnt"),
                   _mean(F.col("_sum_old"), F.col("_nn_old")).alias("avgTemp"))
    changes = F.when(F.col("_cnt_old") == 0, F.array(first)).otherwise(F.array(old, new))
    out = both.select(order, key, F.inline(changes))
    return out.select(order, "change_no", "is_add", key, "cnt", "avgTemp")
