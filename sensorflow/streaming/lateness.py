"""Event-time windows over a stream that stay open for late readings and fire again.

Each batch continues where the last one ended: with the highest event time so far, and with
the minimum and the number of firings of every window that late readings may still join.
Results don't depend on how the stream is cut into batches.  Every batch writes to folders
of its own, so one that is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import lateness
from sensorflow.operators.scan import chunked


def min_writer(folder: str, size_s: int = 15, delay_s: int = 2, lateness_s: int = 60) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler over readings in ``seq`` order.

    Writes each window's lowest reading below ``folder/fired`` whenever the window fires, and
    readings that came too late below ``folder/late``.  Readings that are delivered again are
    known by their ``seq``.  :func:`fired_windows` reads the result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        save = lambda rows, name: rows.write.mode("overwrite").parquet(path(name, batch_id))
        top, last = spark.read.parquet(path("clock", batch_id - 1)).first() if batch_id else (None, None)
        rows = batch.select("seq", "id", "ts", "temperature").where("id is not null and ts is not null").distinct()
        own = (rows if last is None else rows.where(F.col("seq") > last)).persist()
        ranged, ranges = chunked(own, "seq")
        before = lateness.with_max_before(ranged, ranges).withColumn("_max_ts_before", F.greatest("_max_ts_before", F.lit(top).cast("long")))
        marked = lateness.classify(before, size_s, delay_s, lateness_s).persist()
        save(marked.where(F.col("status") == lateness.TOO_LATE).select("seq", "id", "ts", "temperature"), "late")

        now = marked.agg(F.greatest(F.max("ts"), F.lit(top).cast("long")).alias("top"), F.greatest(F.max("seq"), F.lit(last).cast("long")).alias("last"))
        highest = now.first()["top"]
        opened = spark.read.parquet(path("open", batch_id - 1)) if batch_id else None
        windows = lateness.window_rows(marked, opened).persist()
        save(lateness.firings(windows, marked, size_s, delay_s).where("fired_after_seq is not null"), "fired")
        save(lateness.windows_left_open(windows, None if highest is None else highest - delay_s, size_s, lateness_s), "open")
        save(now, "clock")
        for kept in (windows, marked, own):
            kept.unpersist()

    return handle


def fired_windows(spark: SparkSession, folder: str, ended: bool = False) -> DataFrame:
    """All firings below ``folder``: ``id, window_start, fire_no, fired_after_seq, seq, ts, temperature``.

    Once the stream has ``ended``, windows that never fired do so, without a ``fired_after_seq``."""
    fired = spark.read.parquet(f"{folder}/fired").drop("batch_id")
    if not ended:
        return fired
    last = spark.read.parquet(f"{folder}/clock").agg(F.max("batch_id")).first()[0]
    rest = spark.read.parquet(f"{folder}/open/batch_id={last}").where("fired = 0").select(
        "id", F.timestamp_seconds("_wstart").alias("window_start"), F.lit(1).alias("fire_no"), F.lit(None).cast("bigint").alias("fired_after_seq"),
        F.col("m.o").alias("seq"), F.col("m.t").alias("ts"), F.col("m.v").alias("temperature"))
    return fired.unionByName(rest)
