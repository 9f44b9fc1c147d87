"""Window jobs over the sensor_readings table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import rowtime
from sensorflow.operators import user, windows
from sensorflow.operators.scan import Chunking, cluster_distinct
from sensorflow.plans.common import distinct_readings, keyed_readings
from sensorflow.sources import tables

_READINGS = "(SELECT DISTINCT * FROM sensor_readings)"

TUMBLING_COUNT_SQL = f"""
SELECT id, time_bucket(INTERVAL 15 SECOND, arrival, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       window_start + INTERVAL 15 SECOND AS window_end, count(*) AS cnt
FROM {_READINGS} WHERE id IS NOT NULL GROUP BY ALL
"""
TUMBLING_APPLY_SQL = f"""
SELECT id, epoch_ms(time_bucket(INTERVAL 15 SECOND, arrival, TIMESTAMPTZ '1970-01-01 00:00:00+00')) + 15000
         AS window_end_ms, count(*) AS cnt
FROM {_READINGS} WHERE id IS NOT NULL GROUP BY ALL
"""
USER_AGGREGATE_SQL = f"""
SELECT id, time_bucket(INTERVAL 15 SECOND, arrival, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS cnt, avg(temperature) AS avg_temp
FROM {_READINGS} WHERE id IS NOT NULL GROUP BY ALL
"""
SLIDING_COUNT_AVG_SQL = f"""
SELECT seq, id, row_no, avg_temp FROM (
  SELECT seq, id, row_number() OVER w AS row_no,
         avg(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM {_READINGS} WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq)
) WHERE row_no % 2 = 0
"""
TUMBLING_MIN_BY_SQL = f"""
SELECT id, to_timestamp(ts // 15 * 15) AS window_start,
       arg_min(seq, (temperature, seq)) AS seq, arg_min(ts, (temperature, seq)) AS ts,
       min(temperature) AS temperature
FROM {_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY id, ts // 15
"""
TABLE_TUMBLE_AGG_SQL = f"""
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp, to_timestamp(ts // 10 * 10 + 10) AS window_end
FROM {_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id, ts // 10
"""
SQL_TUMBLE_AGG_SQL = TABLE_TUMBLE_AGG_SQL.replace("AS avg_temp", "AS avgTemp")
SESSION_COUNT_SQL = f"""
WITH r AS (SELECT id, arrival, seq FROM {_READINGS} WHERE id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(arrival) OVER w IS NULL
                       OR epoch_us(arrival) - epoch_us(lag(arrival) OVER w) > 60000000 THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY id ORDER BY arrival, seq)),
g AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING) AS sess FROM f)
SELECT id, min(arrival) AS session_start, max(arrival) + INTERVAL 60 SECOND AS session_end, count(*) AS cnt
FROM g GROUP BY id, sess
"""
TABLE_OVER_ROWS_SQL = f"""
SELECT seq, id, to_timestamp(ts) AS rt, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM {_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
SQL_OVER_ROWS_SQL = TABLE_OVER_ROWS_SQL.replace("AS avg_temp", "AS avgTemp")


def count_window(rows: pd.DataFrame) -> pd.DataFrame:
    """Window function: the sensor, the window end in ms and the rows it received."""
    return rows.groupby(["id", "window_end_ms"], sort=False).size().reset_index(name="cnt")


def _by_arrival(spark: SparkSession, folder: str):
    r = distinct_readings(spark, folder, ["id", "temperature", "arrival"])
    return r.where(F.col("id").isNotNull())


def tumbling_count(spark: SparkSession, folder: str, size: str = "15 seconds") -> DataFrame:
    """Readings per sensor per tumbling window of arrival time."""
    return windows.tumbling_counts(_by_arrival(spark, folder), "arrival", size)


def tumbling_apply(spark: SparkSession, folder: str, size: str = "15 seconds") -> DataFrame:
    """Each sensor's arrival-time window passed whole to a function, which
    emits the sensor, the window end in milliseconds and the count."""
    r = _by_arrival(spark, folder).withColumn("_w", windows.tumbling("arrival", size))
    r = r.select("id", F.unix_millis(F.col("_w.end")).alias("window_end_ms"), "seq", "temperature")
    return user.apply_windows(r, ["id", "window_end_ms"], count_window, "id string, window_end_ms bigint, cnt bigint")


def user_aggregate(spark: SparkSession, folder: str, size: str = "15 seconds") -> DataFrame:
    """A mergeable user aggregate (count and mean) per sensor and arrival window."""
    r = _by_arrival(spark, folder).select(
        "id", windows.tumbling("arrival", size).start.alias("window_start"), "temperature",
        F.col("temperature").isNull().alias("temperature_is_null"))
    return user.aggregate_groups(r, ["id", "window_start"], user.COUNT_AND_MEAN)


def sliding_count_avg(spark: SparkSession, folder: str, size: int = 10, slide: int = 2) -> DataFrame:
    """On every second reading of a sensor, the mean of its last ten readings."""
    df, chunking = keyed_readings(spark, folder, ["temperature"])
    return windows.sliding_count_mean(df, chunking, size, slide)


def tumbling_min_by(spark: SparkSession, folder: str, size: str = "15 seconds") -> DataFrame:
    """The lowest-temperature reading per sensor per event-time window."""
    r = distinct_readings(spark, folder, ["id", "ts", "temperature"])
    r = r.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    return windows.tumbling_min_by(r.withColumn("rt", rowtime("ts")), "rt", size)


def _rt(spark: SparkSession, folder: str) -> DataFrame:
    r = distinct_readings(spark, folder, ["id", "ts", "temperature"])
    r = r.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return r.withColumn("rt", rowtime("ts"))


def table_tumble_agg(spark: SparkSession, folder: str, size: str = "10 seconds") -> DataFrame:
    """Count, mean and window end per sensor per event-time window (DataFrame API)."""
    return windows.tumbling_count_mean(_rt(spark, folder), "rt", size)


def sql_tumble_agg(spark: SparkSession, folder: str) -> DataFrame:
    """The same 10-second tumbling aggregate in SQL."""
    _rt(spark, folder).withColumnRenamed("temperature", "temp").createOrReplaceTempView("sensor_rt")
    return spark.sql("""
        SELECT id, count(id) AS cnt, avg(temp) AS avgTemp, window.end AS window_end
        FROM sensor_rt GROUP BY id, window(rt, '10 seconds')""")


def session_count(spark: SparkSession, folder: str, gap_seconds: int = 60) -> DataFrame:
    """Readings per sensor session of arrival time, closed by a gap."""
    raw = tables.readings(spark, folder)
    chunking = Chunking.plan(raw, "arrival")
    df = raw.select("seq", "id", "arrival").where(F.col("id").isNotNull())
    df = cluster_distinct(chunking.apply(df), ["id"], chunking)
    return windows.sessions(df, chunking, "arrival", gap_seconds, order=("seq",))


def _over_rows_input(spark: SparkSession, folder: str):
    raw = tables.readings(spark, folder)
    chunking = Chunking.plan(raw, "ts")
    df = raw.select("seq", "id", "ts", "temperature").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return cluster_distinct(chunking.apply(df), ["id"], chunking), chunking


def table_over_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean over each reading and its sensor's two preceding readings
    in event-time order (DataFrame API)."""
    df, chunking = _over_rows_input(spark, folder)
    framed = windows.row_frame(df, chunking, "id", ["ts", "seq"], 2,
                               {"cnt": F.count(F.lit(1)), "avg_temp": F.avg("temperature")})
    return framed.select("seq", "id", rowtime("ts").alias("rt"), "cnt", "avg_temp")


def sql_over_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The same over-window aggregate in SQL with a named window.

    The view numbers each sensor's readings in blocks (``blk``) and repeats the
    two rows a frame needs from the previous block (``ghost``), so the window
    can partition by ``(id, blk)`` and stay parallel on a hot sensor."""
    df, chunking = _over_rows_input(spark, folder)
    view = windows.row_blocks(df, chunking, "id", ["ts", "seq"], 2)
    view.withColumn("rt", rowtime("ts")).withColumnRenamed("temperature", "temp") \
        .createOrReplaceTempView("sensor_rows")
    return spark.sql("""
        SELECT seq, id, rt, cnt, avgTemp FROM (
          SELECT seq, id, rt, ghost, count(id) OVER ow AS cnt, avg(temp) OVER ow AS avgTemp
          FROM sensor_rows
          WINDOW ow AS (PARTITION BY id, blk ORDER BY row_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
        WHERE NOT ghost""")
