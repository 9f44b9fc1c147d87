"""Row frames over a stream in event-time order, behind a watermark.

Each batch is framed like a whole table: in ranges of the event time, so that one sensor
may send most readings.  Readings that the watermark has not passed, and the last ones
that later frames need, are kept from batch to batch.  A repeated batch writes the same
rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.time import rowtime
from sensorflow.operators import windows
from sensorflow.operators.scan import chunked
from sensorflow.streaming.jobs import forget_versions


def over_rows_writer(folder: str, preceding: int = 2, delay: int = 2) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: per reading, count and mean over it and its sensor's ``preceding``
    earlier readings in event-time order, as ``seq, id, rt, cnt, avg_temp`` below ``folder/rows``.

    The watermark lies ``delay`` seconds behind the highest event time of all batches so far.  A
    reading is written once it has passed; one that comes after that is dropped."""
    saved: set[int] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        rows = batch.where("id is not null and ts is not null").select("seq", "id", "ts", "temperature", F.lit(False).alias("written"))
        top = None
        if batch_id:
            top = spark.read.parquet(path("clock", batch_id - 1)).first()["top"]
            rows = rows if top is None else rows.where(F.col("ts") > top - delay)
            rows = rows.unionByName(spark.read.parquet(path("kept", batch_id - 1)))
        rows = rows.dropDuplicates(["id", "ts", "seq"]).persist()
        now = rows.agg(F.greatest(F.max("ts"), F.lit(top).cast("long")).alias("top"))
        passed = F.coalesce(F.col("ts") <= F.lit(now.first()["top"]).cast("long") - delay, F.lit(False))
        ranged, ranges = chunked(rows.where(passed), "ts")
        framed = windows.row_frame(ranged, ranges, "id", ["ts", "seq"], preceding,
                                   {"cnt": F.count(F.lit(1)), "avg_temp": F.avg("temperature")}).persist()
        try:
            new = framed.where("not written").select("seq", "id", rowtime("ts").alias("rt"), "cnt", "avg_temp")
            new.write.mode("overwrite").parquet(path("rows", batch_id))
            last = framed.join(framed.groupBy("id").agg(F.max("row_no").alias("last")), "id").where(F.col("row_no") > F.col("last") - preceding)
            kept = last.withColumn("written", F.lit(True)).select(*rows.columns).unionByName(rows.where(~passed))
            kept.write.mode("overwrite").parquet(path("kept", batch_id))
            now.write.mode("overwrite").parquet(path("clock", batch_id))
        finally:
            framed.unpersist()
            rows.unpersist()
        forget_versions(spark, saved, batch_id, lambda nth: [path("kept", nth), path("clock", nth)])

    return handle
