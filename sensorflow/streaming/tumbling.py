"""Event-time windows over a stream, with a watermark that moves at every reading.

Each batch finds the highest event time before each of its readings, starting from that
of earlier batches, and drops readings whose window had closed by then.  Open windows
are kept as partial sums from batch to batch, so results don't depend on how the
stream is cut, and a repeated batch writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import chunked, global_running_max


#: The result over the whole table, in DuckDB's SQL.
TUMBLE_AGG_STREAM_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, temperature FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM r)
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp, to_timestamp(ts // 10 * 10 + 10) AS window_end
FROM m WHERE top IS NULL OR ts // 10 * 10 + 10 > top - 2 GROUP BY id, ts // 10
"""


def count_mean_writer(folder: str, size: int = 10, delay: int = 2) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler over readings in ``seq`` order.

    Writes ``id, cnt, avg_temp, window_end`` below ``folder/closed`` once a window of
    ``size`` seconds lies ``delay`` seconds behind the highest event time, and readings
    that came after that below ``folder/late``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        top, last = spark.read.parquet(path("clock", batch_id - 1)).first() if batch_id else (None, None)
        rows = batch.select("seq", "id", "ts", "temperature").where("id is not null and ts is not null").distinct()
        own = (rows if last is None else rows.where(F.col("seq") > last)).persist()  # others were delivered before
        rows, ranges = chunked(own, "seq")
        end = F.col("ts") - F.pmod("ts", F.lit(size)) + size
        marked = (global_running_max(rows, ["seq"], F.col("ts"), "top", ranges)
                  .withColumn("top", F.greatest("top", F.lit(top).cast("long"))).withColumn("end", end).persist())
        late = F.coalesce(F.col("end") <= F.col("top") - delay, F.lit(False))
        marked.where(late).select("seq", "id", "ts", "temperature").write.mode("overwrite").parquet(path("late", batch_id))
        sums = marked.where(~late).groupBy("id", "end").agg(F.count("*").alias("cnt"), F.count("temperature").alias("known"), F.sum("temperature").alias("total"))
        if batch_id:
            sums = sums.union(spark.read.parquet(path("open", batch_id - 1))).groupBy("id", "end").agg(*[F.sum(c).alias(c) for c in ("cnt", "known", "total")])
        now = marked.agg(F.greatest(F.max("ts"), F.lit(top).cast("long")).alias("top"), F.greatest(F.max("seq"), F.lit(last).cast("long")).alias("last"))
        highest = now.first()["top"]
        done = F.col("end") <= F.lit(highest).cast("long") - delay
        sums.where(done).select("id", "cnt", (F.col("total") / F.nullif("known", F.lit(0))).alias("avg_temp"),
                                F.timestamp_seconds("end").alias("window_end")).write.mode("overwrite").parquet(path("closed", batch_id))
        sums.where(~F.coalesce(done, F.lit(False))).write.mode("overwrite").parquet(path("open", batch_id))
        now.write.mode("overwrite").parquet(path("clock", batch_id))
        marked.unpersist()
        own.unpersist()

    return handle
