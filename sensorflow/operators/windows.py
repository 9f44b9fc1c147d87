"""Group windows (tumbling, session, count) and row-frame window functions.

Tumbling windows are ``[start, start + size)``, aligned to the epoch, and emit
nothing when empty.  Row frames over a key's readings (the last N readings)
stay parallel on hot keys: rows are numbered per key with a chunked scan, cut
into blocks of ``block_rows`` consecutive numbers, and the few rows a frame
needs from the previous block are copied into the next one as ghost rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.scan import CHUNK, Chunking, keyed_previous, keyed_running_sums

BLOCK_ROWS = 1_000_000


def tumbling(time_col: str, size: str) -> Column:
    """The epoch-aligned tumbling window struct ``(start, end)`` of ``time_col``."""
    return F.window(time_col, size)


def tumbling_counts(df: DataFrame, time_col: str, size: str = "15 seconds",
                    key: str = "id") -> DataFrame:
    """Rows per key and tumbling window: ``key, window_start, window_end, cnt``."""
    g = df.groupBy(key, tumbling(time_col, size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return g.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def tumbling_count_mean(df: DataFrame, time_col: str, size: str = "10 seconds", key: str = "id",
                        value: str = "temperature") -> DataFrame:
    """Per key and window: ``cnt`` (rows), ``avg_temp`` (mean of non-null
    values, NaN if one is NaN) and ``window_end``."""
    g = df.groupBy(key, tumbling(time_col, size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp"))
    return g.select(key, "cnt", "avg_temp", F.col("w.end").alias("window_end"))


def tumbling_min_by(df: DataFrame, time_col: str, size: str = "15 seconds", key: str = "id",
                    value: str = "temperature", order: str = "seq",
                    carry: tuple[str, ...] = ("ts",)) -> DataFrame:
    """The whole row with the lowest ``value`` per key and window; NaN ranks
    above every number and the lowest ``order`` wins a tie."""
    best = F.min(F.struct(F.col(value).alias("v"), F.col(order).alias("o"),
                          *[F.col(c).alias(c) for c in carry]))
    g = df.groupBy(key, tumbling(time_col, size).alias("w")).agg(best.alias("m"))
    return g.select(key, F.col("w.start").alias("window_start"), F.col("m.o").alias(order),
                    *[F.col(f"m.{c}").alias(c) for c in carry], F.col("m.v").alias(value))


def sessions(df: DataFrame, chunking: Chunking, time_col: str, gap_seconds: int = 60,
             key: str = "id", order: tuple[str, ...] = ()) -> DataFrame:
    """Sessions per key of ``time_col``: consecutive rows at most ``gap_seconds``
    apart (exactly one gap apart still merges).  Returns ``key, session_start,
    session_end`` (last time + gap) and ``cnt``.

    Session starts are found with the previous row's time; numbering them with
    a running count keeps every step a chunked scan, and the final grouping
    combines map-side."""
    orders = [time_col, *order]
    prev = keyed_previous(df, [key], orders, [time_col], chunking, prefix="_prev_")
    gap_us = gap_seconds * 1_000_000
    t_us = F.unix_micros(F.col(time_col))
    starts = (F.col("_prev_" + time_col).isNull()
              | ((t_us - F.unix_micros(F.col("_prev_" + time_col))) > F.lit(gap_us)))
    numbered = keyed_running_sums(prev.withColumn("_start", F.when(starts, F.lit(1))),
                                  [key], orders, {"_session": F.col("_start")}, chunking)
    g = numbered.groupBy(key, "_session").agg(
        F.min(time_col).alias("session_start"), F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("cnt"))
    end = F.timestamp_micros(F.unix_micros(F.col("_last")) + F.lit(gap_us))
    return g.select(key, "session_start", end.alias("session_end"), "cnt")


def row_blocks(df: DataFrame, chunking: Chunking, key: str, order: list[str], preceding: int,
               block_rows: int | None = None, step: Column | None = None) -> DataFrame:
    """Number each key's rows in ``order`` (``row_no`` 1, 2, …) and assign blocks.

    Adds ``row_no``, ``blk`` and ``ghost``.  Blocks hold ``block_rows`` consecutive
    numbers.  The last ``preceding`` rows of each block are repeated in the next one
    as ghosts, so that a window partitioned by ``(key, blk)`` and ordered by
    ``row_no`` sees, for every other row, the ``preceding`` rows before it.

    ``step`` is how far a row's number is from that of the row before it: 1, but for a key's
    first row it may be more, to go on from earlier rows."""
    size = max(block_rows or BLOCK_ROWS, preceding)
    numbered = keyed_running_sums(df, [key], order, {"row_no": F.lit(1) if step is None else step}, chunking)
    numbered = numbered.withColumn("row_no", F.col("row_no").cast("bigint"))
    own = F.floor((F.col("row_no") - 1) / F.lit(size)).cast("bigint")
    repeated = (F.col("row_no") - 1) % size >= size - preceding
    blocks = F.when(repeated, F.array(own, own + 1)).otherwise(F.array(own))
    return numbered.select("*", F.posexplode(blocks).alias("_copy", "blk")).withColumn("ghost", F.col("_copy") == 1).drop("_copy")


def row_frame(df: DataFrame, chunking: Chunking, key: str, order: list[str], preceding: int,
              aggs: dict[str, Column], block_rows: int | None = None, step: Column | None = None) -> DataFrame:
    """Per row, aggregates over the frame of the row and up to ``preceding``
    earlier rows of its key in ``order``; also adds ``row_no`` (1, 2, …)."""
    blocks = row_blocks(df, chunking, key, order, preceding, block_rows, step)
    w = Window.partitionBy(key, "blk").orderBy("row_no").rowsBetween(-preceding, 0)
    framed = blocks.select("*", *[e.over(w).alias(n) for n, e in aggs.items()])
    return framed.where(~F.col("ghost")).drop("blk", "ghost")


def sliding_count_mean(df: DataFrame, chunking: Chunking, size: int = 10, slide: int = 2,
                       key: str = "id", order: str = "seq", value: str = "temperature",
                       block_rows: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, the mean of its last ``size`` rows'
    non-null values (fewer at the start; NaN if one is NaN, null if none)."""
    framed = row_frame(df, chunking, key, [order], size - 1, {"avg_temp": F.avg(value)}, block_rows)
    return framed.where(F.col("row_no") % slide == 0).select(order, key, "row_no", "avg_temp")
