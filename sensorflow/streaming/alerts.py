"""Alerts over streams in which one sensor may send most readings.

Each batch is cut into ranges of its order, like a whole table, and starts with the few
earlier readings that its alerts depend on.  These are saved from batch to batch.  A batch
that is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import alerts
from sensorflow.operators.scan import Chunking
from sensorflow.streaming import topic
from sensorflow.streaming.jobs import forget_versions

ORDER = ["published_at", "topic_partition", "log_offset"]


def jump_writer(folder: str, threshold: float = 10.0) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler over readings in ``seq`` order: jump alerts below ``folder/alerts``.

    The last reading of every sensor is kept below ``folder/last``.  Readings up to the highest
    ``seq`` of these were delivered before and are dropped."""
    saved: set[int] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        rows = batch.where("id is not null and temperature is not null").select("seq", "id", "temperature", F.lit(False).alias("earlier")).distinct()
        if batch_id:
            last = spark.read.parquet(path("last", batch_id - 1))
            rows = rows.where(F.col("seq") > F.lit(last.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0])).unionByName(last)
        rows = rows.persist()
        try:
            found = alerts.jump_alerts(rows, threshold, carry=("earlier",)).where("not earlier").drop("earlier")
            found.write.mode("overwrite").parquet(path("alerts", batch_id))
            newest = rows.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature"))
            newest.withColumn("earlier", F.lit(True)).write.mode("overwrite").parquet(path("last", batch_id))
        finally:
            rows.unpersist()
        forget_versions(spark, saved, batch_id, lambda nth: [path("last", nth)])

    return handle


def topic_writer(folder: str, partitions: int, threshold: float = 10.0, interval_s: int = 10) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler over the records of a topic with ``partitions`` partitions: jump
    and sustained-rise alerts in one table below ``folder/alerts``.

    Alerts depend on the order of publication over all partitions, so records wait below
    ``folder/waiting`` until every partition has passed their time; within a partition, times
    never fall.  ``folder/state`` holds each sensor's last reading and the one whose timer is
    running.  Bad records go to ``folder/quarantine``.  :func:`topic_alerts` reads the result.
    """
    ingest = topic.writer(folder, {"readings": topic.readings, "quarantine": topic.quarantine})
    saved: set[int] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, lambda name, nth: f"{folder}/{name}/batch_id={nth}"
        save = lambda rows, name: rows.write.mode("overwrite").parquet(path(name, batch_id))
        ingest(batch, batch_id)
        rows = spark.read.parquet(path("readings", batch_id)).select(*ORDER, "id", "temperature")
        if batch_id:
            rows = rows.unionByName(spark.read.parquet(path("waiting", batch_id - 1)))
        known, passed = spark.read.parquet(path("positions", batch_id)).agg(F.count("*"), F.unix_micros(F.min("until"))).first()
        passed = F.lit(passed if known >= partitions else None).cast("bigint")
        ready = F.coalesce(F.unix_micros("published_at") < passed, F.lit(False))
        save(rows.where(~ready), "waiting")

        rows = _with_state(rows.where(ready), spark.read.parquet(path("state", batch_id - 1)) if batch_id else None).persist()
        jumps, rises = _alerts(rows, threshold, interval_s)
        rises = rises.withColumn("pending", F.col("pending") & F.coalesce(F.unix_micros("at") > passed, F.lit(True))).persist()
        try:
            save(_as_table(jumps, rises.where("not pending")), "alerts")
            last = rows.groupBy("id").agg(F.max_by(F.struct(*ORDER, "temperature"), F.struct(*ORDER)).alias("r")).select("id", "r.*", F.lit(False).alias("sets"))
            timers = rises.where("pending").select("id", *ORDER, "temperature", F.lit(True).alias("sets"))
            save(last.union(timers).groupBy("id", *ORDER).agg(F.first("temperature").alias("temperature"), F.max("sets").alias("sets")), "state")
        finally:
            rises.unpersist()
            rows.unpersist()
        forget_versions(spark, saved, batch_id, lambda nth: [path("state", nth), path("waiting", nth)])

    return handle


def topic_alerts(spark: SparkSession, folder: str, ended: bool = False, threshold: float = 10.0, interval_s: int = 10) -> DataFrame:
    """All alerts of :func:`topic_writer`: ``alert_type, topic_partition, log_offset, id, at, previous, current``.

    Once the topic has ``ended``, the waiting records count too, and running timers fire."""
    found = spark.read.parquet(f"{folder}/alerts").drop("batch_id")
    if not ended:
        return found
    last = spark.read.parquet(f"{folder}/positions").agg(F.max("batch_id")).first()[0]
    waiting, state = [spark.read.parquet(f"{folder}/{name}/batch_id={last}") for name in ("waiting", "state")]
    return found.unionByName(_as_table(*_alerts(_with_state(waiting, state), threshold, interval_s)))


def _with_state(rows: DataFrame, state: DataFrame | None) -> DataFrame:
    rows = rows.withColumn("sets", F.lit(None).cast("boolean"))
    return rows if state is None else rows.unionByName(state)


def _alerts(rows: DataFrame, threshold: float, interval_s: int) -> tuple[DataFrame, DataFrame]:
    """Jumps and rises of the rows without a value in ``sets``, which follow those with one."""
    ranges = Chunking.plan(rows, "published_at")
    rows = ranges.apply(rows)
    jumps = alerts.jump_alerts(rows.withColumn("_o", F.struct(*ORDER)), threshold, order="_o", chunking=ranges, carry=("sets",))
    rises = alerts.rise_alerts(rows, interval_s, order=tuple(ORDER), clock="published_at", carry=(*ORDER, "temperature"), chunking=ranges, earlier="sets")
    return jumps.where("sets is null"), rises.withColumnRenamed("fired_at", "at")


def _as_table(jumps: DataFrame, rises: DataFrame) -> DataFrame:
    place, none = ["topic_partition", "log_offset"], F.lit(None).cast("double")
    return jumps.select(F.lit("jump").alias("alert_type"), *[F.col(f"_o.{c}").alias(c) for c in place], "id", F.col("_o.published_at").alias("at"),
                        "previous", "current").union(rises.select(F.lit("rise"), *place, "id", "at", none, none))
