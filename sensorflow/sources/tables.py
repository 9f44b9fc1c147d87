"""Typed access to the four sensor tables stored as Parquet in one folder.

``sensor_readings``  seq, id, ts (epoch seconds), temperature, arrival
``sensor_messages``  log_offset, topic_partition, published_at, msg_key, value
``text_lines``       line_id, received_at, line
``sensor_temp``      id, temp
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "sensor_readings"
MESSAGES = "sensor_messages"
TEXT_LINES = "text_lines"
SENSOR_TEMP = "sensor_temp"

READINGS_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, arrival TIMESTAMP"
MESSAGES_SCHEMA = ("log_offset BIGINT, topic_partition INT, published_at TIMESTAMP, "
                   "msg_key STRING, value STRING")
TEXT_LINES_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, line STRING"
SENSOR_TEMP_SCHEMA = "id STRING, temp DOUBLE"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` by name."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_LINES)


def sensor_temp(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SENSOR_TEMP)
