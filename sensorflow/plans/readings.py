"""Per-reading jobs over the sensor_readings table: projections, text forms,
time attributes, routing and placement."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.formatting import reading_text
from sensorflow.functions.text import utf16_length
from sensorflow.functions.time import rowtime, with_proctime
from sensorflow.operators import partitioning, routing, user
from sensorflow.plans.common import distinct_readings
from sensorflow.session import checkpoint_root
from sensorflow.sources import tables


def _out(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/outputs/{job}/{uuid.uuid4().hex}"


DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM sensor_readings"

TABLE_SELECT_WHERE_SQL = """
SELECT id, temperature FROM (SELECT DISTINCT * FROM sensor_readings) WHERE id = 'sensor_6'
"""
SQL_SELECT_WHERE_SQL = """
SELECT id, temperature FROM (SELECT DISTINCT * FROM sensor_readings) WHERE id = 'sensor_1'
"""
MAP_ID_LENGTH_SQL = """
SELECT DISTINCT seq, id, CAST(length(id) AS INTEGER) AS id_length FROM sensor_readings
WHERE id IS NOT NULL
"""
STREAM_TO_TABLE_SQL = """
SELECT DISTINCT seq, id, ts, temperature AS temp, to_timestamp(ts) AS rt FROM sensor_readings
"""
ROWTIME_ATTRIBUTE_SQL = "SELECT DISTINCT seq, to_timestamp(ts) AS rt FROM sensor_readings"
SPLIT_BY_THRESHOLD_SQL = """
SELECT DISTINCT seq, id, ts, temperature FROM sensor_readings
WHERE temperature > 30 AND NOT isnan(temperature)
"""
SELECT_TAGS_SQL = """
SELECT DISTINCT seq, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings
"""
CONNECT_COMAP_SQL = """
SELECT DISTINCT seq, id,
  CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN temperature END AS temperature,
  CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high temp warning' ELSE 'normal' END AS status
FROM sensor_readings
"""
SIDE_OUTPUT_LOW_TEMP_SQL = """
SELECT DISTINCT seq, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'main' ELSE 'lowTemp' END AS output
FROM sensor_readings
"""
HIGH_LOW_ROUTING_JOB_SQL = """
WITH r AS (SELECT DISTINCT seq, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS tag
           FROM sensor_readings)
SELECT tag AS output, seq FROM r
UNION ALL SELECT 'all', seq FROM r
UNION ALL SELECT 'connected', seq FROM r
"""


def format_readings_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading as ``SensorReading(id=…, timestamp=…, temperature=…)``."""
    r = distinct_readings(spark, folder, ["id", "ts", "temperature"])
    return r.select("seq", reading_text("id", "ts", "temperature").alias("text"))


def table_select_where(spark: SparkSession, folder: str, sensor: str = "sensor_6") -> DataFrame:
    """id and temperature of one sensor's readings (DataFrame API)."""
    return distinct_readings(spark, folder, ["id", "temperature"], sensor).select("id", "temperature")


def sql_select_where(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """The same projection and filter as SQL over the view ``sensor``."""
    distinct_readings(spark, folder, ["id", "temperature"], sensor).createOrReplaceTempView("sensor")
    return spark.sql("SELECT id, temperature FROM sensor WHERE id = :sensor", args={"sensor": sensor})


def map_id_length(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's id with its length in UTF-16 code units."""
    r = distinct_readings(spark, folder, ["id"]).where(F.col("id").isNotNull())
    return r.select("seq", "id", utf16_length("id").alias("id_length"))


def stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with fields renamed to id, ts, temp and the event time rt."""
    r = distinct_readings(spark, folder, ["id", "ts", "temperature"])
    return r.select("seq", "id", "ts", F.col("temperature").alias("temp"), rowtime("ts").alias("rt"))


def rowtime_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every reading from its epoch seconds."""
    r = distinct_readings(spark, folder, ["ts"])
    return r.select("seq", rowtime("ts").alias("rt"))


def proctime_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """The wall-clock time at which each reading is handled."""
    return with_proctime(distinct_readings(spark, folder, [])).select("seq", "pt")


def _tagged(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    r = distinct_readings(spark, folder, ["id", "ts", "temperature"])
    return routing.with_tag(r, threshold)


def split_by_threshold(spark: SparkSession, folder: str, threshold: float = 30.0,
                       tag: str = routing.HIGH) -> DataFrame:
    """The readings of one tag: high above the threshold, low otherwise."""
    t = routing.select_tags(_tagged(spark, folder, threshold), [tag])
    return t.select("seq", "id", "ts", "temperature")


def select_tags(spark: SparkSession, folder: str,
                tags: tuple[str, ...] = (routing.HIGH, routing.LOW)) -> DataFrame:
    """Readings of several tags at once, with their tag."""
    return routing.select_tags(_tagged(spark, folder), tags).select("seq", "tag")


def connect_comap(spark: SparkSession, folder: str) -> DataFrame:
    """High warnings and low statuses merged into one output."""
    return routing.connect_high_low(_tagged(spark, folder), keep=["seq", "id"])


def side_output_low_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 30 to ``main``, the rest to ``lowTemp``, written in one pass."""
    path = _out(spark, "side_output_low_temp")
    r = distinct_readings(spark, folder, ["id", "ts", "temperature", "arrival"])
    routing.write_routed(r, routing.threshold_tag(above="main", other="lowTemp"), path)
    return spark.read.parquet(path).select("seq", "output")


def high_low_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """One read feeding four outputs: high, low, all, and connected."""
    path = _out(spark, "high_low_routing_job")
    tagged = _tagged(spark, folder)
    connected_status = F.when(F.col("tag") == routing.HIGH, F.lit("high temp warning")).otherwise(
        F.lit("normal"))
    rows = tagged.select(
        "seq", "id", "ts", "temperature",
        connected_status.alias("status"),
        F.explode(F.array(F.col("tag"), F.lit("all"), F.lit("connected"))).alias("output"))
    rows = rows.withColumn("temperature", F.when(
        (F.col("output") != "connected") | (F.col("status") != "normal"), F.col("temperature")))
    rows = rows.withColumn("status", F.when(F.col("output") == "connected", F.col("status")))
    rows.write.mode("overwrite").partitionBy("output").parquet(path)
    return spark.read.parquet(path).select("output", "seq")


def partition_shuffle(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Every row on one of ``n`` tasks, spread evenly."""
    r = tables.readings(spark, folder).select("seq")
    return partitioning.with_task(partitioning.shuffle(r, n)).select("seq", "task")


def partition_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Every row on one of ``n`` tasks, equal ids together."""
    r = tables.readings(spark, folder).select("seq", "id")
    return partitioning.with_task(partitioning.by_key(r, n)).select("seq", "id", "task")


def partition_global(spark: SparkSession, folder: str) -> DataFrame:
    """Every row on one task."""
    r = tables.readings(spark, folder).select("seq")
    return partitioning.with_task(partitioning.gather(r)).select("seq", "task")


def rich_map_task_index(spark: SparkSession, folder: str, n: int = 4, set_up: Callable[[int], Any] | None = None,
                        tear_down: Callable[[Any, int], None] | None = None) -> DataFrame:
    """Each reading with the index of the task that mapped it.

    ``set_up(task)`` runs once before a task's rows; ``tear_down`` gets its result and the
    index once after them, also when the task fails."""
    r = partitioning.shuffle(distinct_readings(spark, folder, ["id"]), n)

    def tag(batch: pd.DataFrame, resource, task: int) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "id": batch["id"], "task": task})

    return user.rich_map(r, tag, "seq bigint, id string, task int", set_up, tear_down)


RECONCILE_SENSOR_TEMP_SQL = """
WITH latest AS (SELECT id, arg_max(temperature, seq) AS latest FROM sensor_readings
                WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY id),
rows AS (SELECT coalesce(l.id, t.id) AS id, l.latest, t.id IS NOT NULL AS stored,
                t.id IS NOT NULL AND (l.latest IS NULL OR t.temp IS NULL OR t.temp != l.latest) AS wrong
         FROM latest l FULL JOIN sensor_temp t ON l.id = t.id)
SELECT id, any_value(latest) AS latest, count(*) FILTER (stored) AS stored_rows, count(*) FILTER (wrong) AS wrong_rows
FROM rows GROUP BY id HAVING NOT (count(*) FILTER (stored) = 1 AND count(*) FILTER (wrong) = 0)
"""


def reconcile_sensor_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose stored temperature is missing, outdated, repeated or without readings."""
    usable = tables.readings(spark, folder).where("id is not null and temperature is not null and not isnan(temperature)")
    latest = usable.groupBy("id").agg(F.max_by("temperature", "seq").alias("latest"))
    stored = tables.sensor_temp(spark, folder).select("id", "temp", F.lit(1).alias("stored"))
    wrong = F.col("stored").isNotNull() & ~F.col("temp").eqNullSafe(F.col("latest")) | (F.col("stored").isNotNull() & F.col("latest").isNull())
    found = latest.join(stored, "id", "full").groupBy("id").agg(
        F.max("latest").alias("latest"), F.count("stored").alias("stored_rows"), F.count_if(wrong).alias("wrong_rows"))
    return found.where("not (stored_rows = 1 and wrong_rows = 0)")
