"""Quarantined records that can be read once their line is written the usual way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions import parsing
from sensorflow.functions.text import java_trim
from sensorflow.session import cut_lineage, folder_exists
from sensorflow.sinks.partitions import replace_partitions


def usual_form(line: str | Column) -> Column:
    """``line`` with commas for semicolons if it has no comma, and a time (the second field)
    without blanks around it and without an ending of a point and zeros."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.split(F.when(F.contains(line, F.lit(",")), line).otherwise(F.translate(line, ";", ",")), ",", 3)
    time = F.regexp_replace(java_trim(F.get(fields, 1)), r"\.0+\z", "")
    return F.when(line.isNotNull(), F.concat_ws(",", F.get(fields, 0), time, F.get(fields, 2)))


def recover_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Move records whose :func:`usual_form` is a good line from ``folder/quarantine`` to ``folder/readings``.

    Both are tables of :func:`sensorflow.streaming.topic.writer`.  Nothing else is guessed:
    other records stay as they are, and so do those with bytes that are no UTF-8.  What is
    recovered from batch ``n`` becomes partition ``-1 - n`` of the readings.

    What stays in quarantine is written to ``folder/recovery`` before it replaces the old
    batches there.  A run that stops half-way is completed by the next one.  Returns all
    records recovered so far.
    """
    _replace_batches(spark, folder)
    parsed = F.col(parsing.PARSED)
    bad = parsing.with_parsed(spark.read.parquet(f"{folder}/quarantine").withColumn("line", usual_form("value")), "line")
    good = parsed["reason"].isNull() & (F.col("reason") != parsing.NOT_UTF8)
    found = cut_lineage(bad.where(good).select("topic_partition", "log_offset", "published_at", *[parsed[c].alias(c) for c in ("id", "ts", "temperature")], "batch_id"))
    touched = found.select("batch_id").distinct()
    if not touched.isEmpty():
        replace_partitions(found.withColumn("batch_id", -1 - F.col("batch_id")), f"{folder}/readings", "batch_id")
        # A batch of which nothing stays has one row without a record.
        rest = touched.join(bad.where(~good).drop("line", parsing.PARSED), "batch_id", "left")
        rest.write.mode("overwrite").parquet(f"{folder}/recovery")
        _replace_batches(spark, folder)
    return spark.read.parquet(f"{folder}/readings").where("batch_id < 0").select(
        "topic_partition", "log_offset", "id", "ts", "temperature", "published_at")


def _replace_batches(spark: SparkSession, folder: str) -> None:
    """Put the batches in ``folder/recovery`` in the place of those in quarantine, then empty it."""
    if not folder_exists(spark, f"{folder}/recovery/_SUCCESS"):
        return
    rest = cut_lineage(spark.read.parquet(f"{folder}/recovery"))
    for batch in rest.select("batch_id").distinct().collect():  # only batches since the last recovery
        own = rest.where((F.col("batch_id") == batch.batch_id) & F.col("log_offset").isNotNull())
        own.drop("batch_id").write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch.batch_id}")
    rest.limit(0).write.mode("overwrite").parquet(f"{folder}/recovery")
