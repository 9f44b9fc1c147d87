"""Contiguous shards of about equal bytes, from prefix sums over the whole table.

Rows keep the table's order.  Partitions report their totals, whose running sum tells
where each partition begins; within it rows add up their own sizes.  A row belongs to
the shard in whose range of bytes its middle lies, so a shard misses its share by half
a row at either end at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.session import cut_lineage


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text and its separator; a null text has only the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_bytes(rows: DataFrame, shards: int, size: str = "size") -> DataFrame:
    """``rows`` with their ``shard`` (0 to ``shards - 1``) and ``slot`` in it (from 0).

    ``size`` holds positive whole numbers; a null counts as 0.  Repeated rows are rows of
    their own; an empty table gives an empty result.  Columns named ``shard`` or ``slot``
    are replaced.  The rows are written once to the checkpoint folder, so that
    their order holds for every later step: pass keys and sizes rather than texts.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    fixed = cut_lineage(rows.select(
        F.struct(*own).alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (fixed.groupBy("part").agg(F.sum("size").alias("bytes"))
              .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"),
                      F.sum("bytes").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy("at")
    middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    placed = (fixed.join(F.broadcast(starts), "part")  # a row for each partition of the table
              .withColumn("shard", F.least(F.floor(middle * shards / F.greatest("total", F.lit(1))), F.lit(shards - 1)).cast("int"))
              .withColumn("nth", F.row_number().over(Window.partitionBy("part", "shard").orderBy("at"))))
    pieces = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(
                  Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    return (placed.join(F.broadcast(pieces), ["shard", "part"])
            .select("row.*", "shard", (F.col("earlier") + F.col("nth") - 1).alias("slot")))


def byte_shards_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its place in one of 16 shards."""
    text = F.col("text")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", byte_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_by_bytes(docs, 16).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
