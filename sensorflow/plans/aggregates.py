"""Aggregate jobs over the sensor_readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import aggregates
from sensorflow.operators.scan import Chunking, cluster_distinct, keyed_running_sums
from sensorflow.plans.common import distinct_readings, keyed_readings
from sensorflow.sources import tables

TABLE_GROUP_AGG_SQL = """
SELECT id, count(*) AS count, avg(temperature) AS avgTemp
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE id IS NOT NULL GROUP BY id
"""
SQL_GROUP_AGG_SQL = """
SELECT id, count(id) AS cnt, avg(temperature) AS avgTemp
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE id IS NOT NULL GROUP BY id
"""
RUNNING_KEYED_COUNT_SQL = """
SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE id IS NOT NULL
"""
RUNNING_SHARD_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS running_count
FROM (SELECT DISTINCT seq FROM sensor_readings)
"""
RETRACT_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT seq, id, temperature FROM sensor_readings WHERE id IS NOT NULL),
s AS (
  SELECT seq, id,
    count(*) OVER w AS cnt, count(temperature) OVER w AS nn, sum(temperature) OVER w AS tot,
    count(*) OVER v AS cnt_old, count(temperature) OVER v AS nn_old, sum(temperature) OVER v AS tot_old
  FROM r
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         v AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, 0 AS change_no, cnt_old = 0 AS is_add, id,
       CASE WHEN cnt_old = 0 THEN cnt ELSE cnt_old END AS cnt,
       CASE WHEN cnt_old = 0 THEN (CASE WHEN nn > 0 THEN tot / nn END)
            ELSE (CASE WHEN nn_old > 0 THEN tot_old / nn_old END) END AS avgTemp
FROM s
UNION ALL
SELECT seq, 1, true, id, cnt, CASE WHEN nn > 0 THEN tot / nn END FROM s WHERE cnt_old > 0
"""


def table_group_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean temperature per sensor (DataFrame API)."""
    r = distinct_readings(spark, folder, ["id", "temperature"]).where(F.col("id").isNotNull())
    return aggregates.count_and_mean(r)


def sql_group_agg(spark: SparkSession, folder: str) -> DataFrame:
    """The same per-sensor count and mean in SQL, as id, cnt, avgTemp."""
    r = distinct_readings(spark, folder, ["id", "temperature"])
    r.createOrReplaceTempView("sensor")
    return spark.sql("SELECT id, count(id) AS cnt, avg(temperature) AS avgTemp "
                     "FROM sensor WHERE id IS NOT NULL GROUP BY id")


def running_keyed_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the number of readings of its sensor so far."""
    df, chunking = keyed_readings(spark, folder, [])
    return aggregates.running_count(df, chunking).select("seq", "id", "n")


def running_shard_count(spark: SparkSession, folder: str, shards: int = 1) -> DataFrame:
    """Running count of readings per shard in seq order (shard = hash of seq)."""
    raw = tables.readings(spark, folder)
    chunking = Chunking.plan(raw, "seq")
    shard = F.pmod(F.xxhash64("seq"), F.lit(shards)).cast("int") if shards > 1 else F.lit(0)
    df = chunking.apply(raw.select("seq")).withColumn("_shard", shard)
    df = cluster_distinct(df, ["_shard"], chunking)
    out = keyed_running_sums(df, ["_shard"], ["seq"], {"running_count": F.lit(1)}, chunking)
    return out.select("seq", F.col("running_count").cast("bigint").alias("running_count"))


def retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of per-sensor count and mean: withdraw old, add new, per reading."""
    df, chunking = keyed_readings(spark, folder, ["temperature"])
    return aggregates.retract_changelog(df, chunking)

