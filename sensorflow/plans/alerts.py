"""Alert jobs over the sensor_readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import alerts
from sensorflow.operators.scan import Chunking, cluster_distinct, keyed_previous
from sensorflow.plans.common import keyed_readings
from sensorflow.session import cut_lineage
from sensorflow.sources import tables

# Reference SQL (DuckDB) for the jump alert over the readings table.
TEMPERATURE_JUMP_ALERT_SQL = """
WITH r AS (
  SELECT DISTINCT seq, id, temperature FROM sensor_readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL
), l AS (
  SELECT seq, id, temperature AS current,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous
  FROM r
)
SELECT seq, id, previous, current FROM l
WHERE previous IS NOT NULL AND NOT isnan(current - previous)
  AND abs(current - previous) >= 10
"""


def temperature_jump_alert(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Consecutive readings of a sensor that differ by ``threshold`` degrees or more."""
    df, chunking = keyed_readings(spark, folder, ["temperature"], require=("id", "temperature"))
    return alerts.jump_alerts(df, threshold=threshold, chunking=chunking)


AUDIT_JUMP_ALERTS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, id, ts, temperature AS current FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL
), s AS (
  SELECT *, lag(current) OVER (PARTITION BY id ORDER BY seq) AS previous_seen FROM r
), t AS (
  SELECT seq, lag(current) OVER (PARTITION BY id ORDER BY ts, seq) AS previous_true FROM r WHERE ts IS NOT NULL
), j AS (
  SELECT *, coalesce(NOT isnan(current - previous_seen) AND abs(current - previous_seen) >= 10, false) AS raised,
         coalesce(NOT isnan(current - previous_true) AND abs(current - previous_true) >= 10, false) AS jumped
  FROM s LEFT JOIN t USING (seq)
)
SELECT seq, id, CASE WHEN raised THEN 'false_alert' ELSE 'missed' END AS verdict, current, previous_seen, previous_true
FROM j WHERE raised <> jumped
"""


def audit_jump_alerts(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """The jump alerts that readings in the wrong order made wrong.

    Alerts compare a reading with the one that arrived before it.  Here it is also compared
    with the one measured before it.  ``false_alert``: only the first comparison shows a jump;
    ``missed``: only the second does.  A reading without a time has no place in the second.
    """
    rows, ranges = keyed_readings(spark, folder, ["ts", "temperature"], require=("id", "temperature"))
    seen = cut_lineage(keyed_previous(rows, ["id"], ["seq"], ["temperature"], ranges).select(
        "seq", "id", "ts", F.col("temperature").alias("current"), F.col("prev_temperature").alias("previous_seen")))
    timed = seen.where("ts is not null")
    ranges = Chunking.plan(timed, "ts")
    timed = keyed_previous(ranges.apply(timed), ["id"], ["ts", "seq"], ["current"], ranges, prefix="true_")
    both = timed.withColumnRenamed("true_current", "previous_true").unionByName(seen.where("ts is null"), allowMissingColumns=True)
    raised, jumped = [alerts.is_jump(F.col("current"), F.col(c), threshold) for c in ("previous_seen", "previous_true")]
    verdict = F.when(raised, "false_alert").otherwise("missed").alias("verdict")
    return both.where(raised != jumped).select("seq", "id", verdict, "current", "previous_seen", "previous_true")


# Reference SQL (DuckDB): the rise alert as a per-sensor recursive state machine.
SUSTAINED_RISE_ALERT_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT seq, id, temperature, arrival FROM sensor_readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL
), n AS (
  SELECT id, epoch_us(arrival) AS c, row_number() OVER w AS rn, temperature AS t,
         coalesce(lag(temperature) OVER w, 4.9e-324) AS prev
  FROM r WINDOW w AS (PARTITION BY id ORDER BY seq)
), k AS (
  SELECT id, rn, c, CASE WHEN isnan(t) OR isnan(prev) THEN 0 WHEN t > prev THEN 1 ELSE -1 END AS kind FROM n
), m(id, rn, due, fired) AS (
  SELECT id, rn, CASE WHEN kind = 1 THEN c + 10000000 END, NULL::BIGINT FROM k WHERE rn = 1
  UNION ALL
  SELECT k.id, k.rn,
    CASE WHEN m.due IS NOT NULL AND m.due <= k.c THEN (CASE WHEN k.kind = 1 THEN k.c + 10000000 END)
         WHEN k.kind = -1 THEN NULL
         WHEN m.due IS NOT NULL THEN m.due
         WHEN k.kind = 1 THEN k.c + 10000000 END,
    CASE WHEN m.due IS NOT NULL AND m.due <= k.c THEN m.due END
  FROM m JOIN k ON k.id = m.id AND k.rn = m.rn + 1
), last AS (SELECT id, max(rn) AS rn FROM k GROUP BY id)
SELECT id, make_timestamp(fired) AS fired_at, '传感器' || id || '温度连续10s上升' AS message
FROM m WHERE fired IS NOT NULL
UNION ALL
SELECT m.id, make_timestamp(m.due), '传感器' || m.id || '温度连续10s上升'
FROM m JOIN last ON m.id = last.id AND m.rn = last.rn WHERE m.due IS NOT NULL
"""


def sustained_rise_alert(spark: SparkSession, folder: str, interval_s: int = 10) -> DataFrame:
    """Sensors whose temperature kept rising for ``interval_s`` seconds of arrival time."""
    df, chunking = keyed_readings(spark, folder, ["temperature", "arrival"], require=("id", "temperature"))
    return alerts.rise_alerts(df, interval_s=interval_s, chunking=chunking)


def sensor_alerts_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Jump and sustained-rise alerts from the raw sensor topic, in one table.

    Readings are the topic's good distinct records, ordered per sensor by
    publish time, then partition and offset; publish time is the clock."""
    from sensorflow.plans.topic import ingest_sensor_topic

    good = ingest_sensor_topic(spark, folder)
    raw = tables.messages(spark, folder)
    chunking = Chunking.plan(raw, "published_at")
    order = ["published_at", "topic_partition", "log_offset"]
    # Parsed once, then read by both alert branches.
    good = cut_lineage(cluster_distinct(chunking.apply(good), ["id"], chunking))
    jumps = alerts.jump_alerts(
        good.withColumn("_o", F.struct(*order)), threshold=10.0, order="_o", chunking=chunking)
    jumps = jumps.select(F.lit("jump").alias("alert_type"), F.col("_o.topic_partition").alias("topic_partition"),
                         F.col("_o.log_offset").alias("log_offset"), "id",
                         F.col("_o.published_at").alias("at"), "previous", "current")
    rises = alerts.rise_alerts(good, interval_s=10, order=tuple(order), clock="published_at",
                               carry=("topic_partition", "log_offset"), chunking=chunking)
    rises = rises.select(F.lit("rise").alias("alert_type"), "topic_partition", "log_offset", "id",
                         F.col("fired_at").alias("at"), F.lit(None).cast("double").alias("previous"),
                         F.lit(None).cast("double").alias("current"))
    return jumps.unionByName(rises)
