"""Structured Streaming jobs.

The builders take a streaming DataFrame and return the streaming result;
``run`` writes it to a folder with a checkpoint, so a stopped job resumes where
it left off and the file sink commits each micro-batch exactly once.  The
order-sensitive jobs keep their per-key state with ``transformWithStateInPandas``
and give the same rows as their batch forms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions import parsing
from sensorflow.operators.text import tokenize
from sensorflow.session import remove_folder, require_rocksdb_state
from sensorflow.streaming import processors


def run(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append", fmt: str = "parquet",
        available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start writing ``df`` to ``path``.  A checkpoint location is required: it
    holds the source offsets and the operator state."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).option("path", path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_batches(df: DataFrame, handler, checkpoint: str, available_now: bool = True,
                output_mode: str = "append") -> StreamingQuery:
    """Start a ``foreachBatch`` job: ``handler(batch_df, batch_id)`` must be
    idempotent per batch id, since a batch can be replayed after a failure."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = (df.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _restore_nan(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.when(F.col(f"_nan_{c}"), F.lit(float("nan"))).otherwise(F.col(c)).alias(c)
                       if f"_nan_{c}" in df.columns else F.col(c) for c in cols])


def _null_flag(df: DataFrame, value: str = "temperature") -> DataFrame:
    return df.withColumn(f"{value}_is_null", F.col(value).isNull())


def word_totals(lines: DataFrame) -> DataFrame:
    """Running word totals, emitted as update rows (``outputMode("update")``)."""
    return tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rise_alerts(readings: DataFrame, interval_s: int = 10, clock: str = "arrival",
                watermark_delay: str = "1 second") -> DataFrame:
    """Sustained-rise alerts with event-time timers on ``clock``: ``id, fired_at, message``.

    The watermark runs on ``clock`` over every row, so rows that are skipped
    (null id or temperature) still advance time and fire pending timers."""
    require_rocksdb_state(readings.sparkSession)
    w = readings.withWatermark(clock, watermark_delay)
    r = w.where(F.col("id").isNotNull() & F.col("temperature").isNotNull()).select(
        "seq", "id", "temperature", F.unix_micros(F.col(clock)).alias("clock_us"), clock)
    out = r.groupBy("id").transformWithStateInPandas(
        processors.RiseAlert(interval_s), "id string, fired_us bigint, message string", "append", "EventTime")
    return out.select("id", F.timestamp_micros("fired_us").alias("fired_at"), "message")


def over_rows(readings: DataFrame, preceding: int = 2, delay: str = "2 seconds") -> DataFrame:
    """Per reading, count and mean over it and its sensor's ``preceding``
    earlier readings in event-time order, emitted once the watermark on the
    event time passes it: ``seq, id, rt, cnt, avg_temp``.

    One task handles all rows of a sensor; :mod:`sensorflow.streaming.over` spreads them."""
    require_rocksdb_state(readings.sparkSession)
    r = readings.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
    r = _null_flag(r.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
                   .select("seq", "id", "ts", "temperature", "rt"))
    out = r.groupBy("id").transformWithStateInPandas(
        processors.OverRows(preceding),
        "seq bigint, id string, ts bigint, cnt bigint, avg_temp double, _nan_avg_temp boolean",
        "append", "EventTime")
    out = _restore_nan(out, ["seq", "id", "ts", "cnt", "avg_temp"])
    return out.select("seq", "id", F.timestamp_seconds("ts").alias("rt"), "cnt", "avg_temp")


def select_where(readings: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """id and temperature of one sensor's readings, appended as they arrive.  A reading
    delivered again is dropped: by its ``seq``, or as late once that is forgotten."""
    own = readings.where(F.col("id") == F.lit(sensor)).withWatermark("arrival", "1 millisecond")
    return own.dropDuplicates(["seq", "arrival"]).select("id", "temperature")


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with one trailing carriage return removed and parsed; adds ``line``
    and the parse struct ``_parsed`` (see :mod:`sensorflow.functions.parsing`)."""
    line = F.regexp_replace(F.col(value), "\r\\z", "")
    return parsing.with_parsed(lines.select(line.alias("line")), "line")


def ingest_batch_writer(readings_path: str, quarantine_path: str):
    """``foreachBatch`` handler: good lines to ``readings_path``, bad lines with
    their reason to ``quarantine_path``.  Each batch overwrites its own
    ``batch_id=`` partition, so a replayed batch writes the same rows again."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        p = F.col(parsing.PARSED)
        batch = batch.persist()
        good = batch.where(p["reason"].isNull()).select(
            p["id"].alias("id"), p["ts"].alias("ts"), p["temperature"].alias("temperature"))
        bad = batch.where(p["reason"].isNotNull()).select("line", p["reason"].alias("reason"))
        good.write.mode("overwrite").parquet(f"{readings_path}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        batch.unpersist()

    return handle


def last_by_batch(updates: DataFrame, key: str, value: str) -> DataFrame:
    """The latest value per key from update rows tagged with ``batch_id``."""
    return updates.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def updates_writer(path: str):
    """``foreachBatch`` handler that keeps every micro-batch's update rows under
    ``batch_id=``; rewriting a replayed batch leaves the same rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return handle


def forget_versions(spark: SparkSession, saved: set[int], batch_id: int, folders: Callable[[int], list[str]]) -> None:
    """Remove what this run saved two batches ago: only that of the batch before can be needed again."""
    saved.add(batch_id)
    if batch_id - 2 in saved:
        saved.remove(batch_id - 2)
        for folder in folders(batch_id - 2):
            remove_folder(spark, folder)
