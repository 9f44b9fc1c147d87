"""Routing: tag readings by a threshold, select tags, merge differently shaped
streams, and send tagged rows to several outputs in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"


def threshold_tag(value: str = "temperature", threshold: float = 30.0,
                  above: str = HIGH, other: str = LOW) -> Column:
    """``above`` when ``value > threshold`` strictly; otherwise (equal, NaN or
    null) ``other``."""
    v = F.col(value)
    return F.when((v > F.lit(threshold)) & ~F.isnan(v), F.lit(above)).otherwise(F.lit(other))


def with_tag(df: DataFrame, threshold: float = 30.0, value: str = "temperature",
             name: str = "tag") -> DataFrame:
    return df.withColumn(name, threshold_tag(value, threshold))


def select_tags(tagged: DataFrame, tags: list[str] | tuple[str, ...], tag: str = "tag") -> DataFrame:
    """Rows carrying any of ``tags``: one scan, one filter."""
    return tagged.where(F.col(tag).isin(list(tags)))


def connect_high_low(tagged: DataFrame, keep: list[str], tag: str = "tag",
                     value: str = "temperature", warning: str = "high temp warning",
                     normal: str = "normal") -> DataFrame:
    """Merge the high rows, mapped to ``(id, temperature, warning)``, with the
    low rows, mapped to ``(id, normal)``, into one schema.  No row is matched
    across the two sides; the low side has a null temperature."""
    high = tagged.where(F.col(tag) == HIGH).select(*keep, F.col(value).alias("temperature"),
                                                   F.lit(warning).alias("status"))
    low = tagged.where(F.col(tag) != HIGH).select(*keep, F.lit(normal).alias("status"))
    return high.unionByName(low, allowMissingColumns=True).select(*keep, "temperature", "status")


def write_routed(df: DataFrame, route: Column, path: str, fmt: str = "parquet") -> None:
    """Write every row to the output its ``route`` names, in one pass: one
    read, one write job, one folder ``output=<name>`` per output."""
    (df.withColumn("output", route).write.mode("overwrite").format(fmt)
     .partitionBy("output").save(path))
