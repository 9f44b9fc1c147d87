"""Running counts and means over a stream that stay parallel when one key holds most rows.

Each batch is counted in ranges of its order column, like a whole table, on top of the
totals saved by the batch before.  A repeated batch writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators import aggregates, windows
from sensorflow.operators.scan import chunked, keyed_running_sums
from sensorflow.streaming.jobs import forget_versions


def running_count_writer(folder: str, key: str, order: list[str], out: str = "n",
                         regroup: Column | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: every row's number among those of its ``key`` so far, below ``folder/counts``.

    The first column of ``order`` grows from batch to batch; rows at or below the highest
    one of earlier batches were delivered before and are dropped.  ``folder/totals`` has a
    row per key.  ``regroup`` makes the key of a saved total anew from its old one; totals
    that then share a key are added up.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        rows, before = batch.where(F.col(key).isNotNull()).select(key, *order).distinct(), None
        if batch_id:
            saved = batch.sparkSession.read.parquet(path("totals", batch_id - 1))
            again = F.col(key) if regroup is None else regroup
            before = saved.groupBy(again.alias(key)).agg(F.sum(out).alias(out), F.max("last").alias("last"))
            last = saved.agg(F.max("last")).first()[0]
            rows = rows if last is None else rows.where(F.col(order[0]) > last)
        rows = rows.persist()
        try:
            ranged, ranges = chunked(rows, order[0])
            counted = keyed_running_sums(ranged, [key], order, {out: F.lit(1)}, ranges, start=before)
            counted.select(key, *order, out).write.mode("overwrite").parquet(path("counts", batch_id))
            totals = rows.groupBy(key).agg(F.count("*").alias(out), F.max(order[0]).alias("last"))
            totals = totals if before is None else totals.unionByName(before).groupBy(key).agg(
                F.sum(out).alias(out), F.max("last").alias("last"))
            totals.write.mode("overwrite").parquet(path("totals", batch_id))
        finally:
            rows.unpersist()

    return handle


def shard_count_writer(folder: str, shards: int = 1) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that counts readings by shard, as ``running_count``.

    A job restored with fewer shards goes on from the sum of the counts that each now covers."""
    count = running_count_writer(folder, "shard", ["seq"], "running_count", F.pmod("shard", F.lit(shards)))
    return lambda batch, batch_id: count(batch.withColumn("shard", F.pmod(F.xxhash64("seq"), F.lit(shards))), batch_id)


def changelog_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler over readings in ``seq`` order: the retract changelog of every
    sensor's count and mean, below ``folder/changes``.

    ``folder/totals`` has a row per sensor.  Readings up to the highest ``seq`` of these were
    delivered before and are dropped."""
    saved: set[int] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        rows, before = batch.where("id is not null").select("seq", "id", "temperature").distinct(), None
        if batch_id:
            before = batch.sparkSession.read.parquet(path("totals", batch_id - 1))
            rows = _after(rows, before)
        rows = rows.persist()
        try:
            ranged, ranges = chunked(rows, "seq")
            aggregates.retract_changelog(ranged, ranges, start=before).write.mode("overwrite").parquet(path("changes", batch_id))
            sums = aggregates.changelog_sums("temperature")
            totals = rows.groupBy("id").agg(*[F.sum(e).alias(n) for n, e in sums.items()], F.max("seq").alias("seq"))
            if before is not None:
                totals = totals.unionByName(before).groupBy("id").agg(*[F.sum(n).alias(n) for n in sums], F.max("seq").alias("seq"))
            totals.write.mode("overwrite").parquet(path("totals", batch_id))
        finally:
            rows.unpersist()
        forget_versions(batch.sparkSession, saved, batch_id, lambda nth: [path("totals", nth)])

    return handle


def sliding_mean_writer(folder: str, size: int = 10, slide: int = 2) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler over readings in ``seq`` order: at every ``slide``-th reading of a
    sensor, the mean of its last ``size``, below ``folder/means``.

    ``folder/last`` keeps the readings of every sensor that later means need.  The first of them
    has its number as ``step``, so that the numbers go on."""
    kept, saved = max(size - 1, 1), set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        rows = batch.where("id is not null").select("seq", "id", "temperature").distinct()
        rows = rows.select("*", F.lit(1).cast("long").alias("step"), F.lit(False).alias("earlier"))
        if batch_id:
            last = batch.sparkSession.read.parquet(path("last", batch_id - 1))
            rows = _after(rows, last).unionByName(last)
        ranged, ranges = chunked(rows.persist(), "seq")
        framed = windows.row_frame(ranged, ranges, "id", ["seq"], size - 1, {"avg_temp": F.avg("temperature")}, step=F.col("step")).persist()
        try:
            means = framed.where((F.col("row_no") % slide == 0) & ~F.col("earlier"))
            means.select("seq", "id", "row_no", "avg_temp").write.mode("overwrite").parquet(path("means", batch_id))
            first = F.greatest(F.max("row_no") - kept + 1, F.min("row_no"))
            newest = framed.join(framed.groupBy("id").agg(first.alias("first")), "id").where("row_no >= first")
            step = F.when(F.col("row_no") == F.col("first"), F.col("row_no")).otherwise(F.lit(1))
            newest.select("seq", "id", "temperature", step.alias("step"), F.lit(True).alias("earlier")).write.mode("overwrite").parquet(path("last", batch_id))
        finally:
            framed.unpersist()
            rows.unpersist()
        forget_versions(batch.sparkSession, saved, batch_id, lambda nth: [path("last", nth)])

    return handle


def _after(rows: DataFrame, handled: DataFrame) -> DataFrame:
    """The rows with a higher ``seq`` than all that have been handled."""
    last = handled.agg(F.max("seq")).first()[0]
    return rows if last is None else rows.where(F.col("seq") > last)
