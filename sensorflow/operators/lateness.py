"""Event time, the bounded-disorder watermark, and allowed lateness.

The watermark before a reading is the highest event time among all earlier
readings (any key) minus a delay; it never decreases in arrival order.  It is a
global prefix maximum, computed with the chunked scan so no task holds the
whole table.

With a tumbling window ``[start, end)``, allowed lateness ``L`` and ``wm`` the
watermark before a reading:

* ``on_time``  when there is no watermark yet or ``wm < end``;
* ``late_ok``  when ``end <= wm < end + L``: the reading joins its window and
  fires it again at once;
* ``too_late`` when ``wm >= end + L``: the reading goes to the late output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.scan import Chunking, chunked, global_running_max, keyed_running_sums
from sensorflow.session import cut_lineage

ON_TIME = "on_time"
LATE_OK = "late_ok"
TOO_LATE = "too_late"


def with_max_before(df: DataFrame, chunking: Chunking, order: str = "seq", ts: str = "ts",
                    name: str = "_max_ts_before") -> DataFrame:
    """Add the highest ``ts`` among all rows before this one in ``order``."""
    return global_running_max(df, [order], F.col(ts), name, chunking)


def watermark_before_ms(df: DataFrame, chunking: Chunking, delay_ms: int = 2000,
                        order: str = "seq", ts: str = "ts") -> DataFrame:
    """Add ``watermark_before_ms`` = 1000 × (highest earlier ts) − delay, in ms."""
    m = with_max_before(df, chunking, order, ts)
    return m.withColumn("watermark_before_ms", F.col("_max_ts_before") * 1000 - F.lit(delay_ms))


def with_status(df: DataFrame, chunking: Chunking, size_s: int = 15, delay_s: int = 2,
                lateness_s: int = 60, order: str = "seq", ts: str = "ts") -> DataFrame:
    """Add ``_wstart`` (window start, epoch seconds), ``_wm`` and ``status``."""
    return classify(with_max_before(df, chunking, order, ts), size_s, delay_s, lateness_s, ts)


def classify(m: DataFrame, size_s: int = 15, delay_s: int = 2, lateness_s: int = 60, ts: str = "ts") -> DataFrame:
    """:func:`with_status` for rows that have the highest earlier event time already."""
    wm = F.col("_max_ts_before") - F.lit(delay_s)
    start = F.floor(F.col(ts) / F.lit(size_s)) * F.lit(size_s)
    end = start + F.lit(size_s)
    status = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
              .when(wm < end + F.lit(lateness_s), F.lit(LATE_OK))
              .otherwise(F.lit(TOO_LATE)))
    return m.withColumn("_wstart", start.cast("bigint")).withColumn("_wm", wm).withColumn("status", status)


def losses_by_delay(df: DataFrame, chunking: Chunking, size_s: int = 10, key: str = "id", order: str = "seq", ts: str = "ts") -> DataFrame:
    """What a stream with tumbling windows loses at every delay of its watermark.

    A row is dropped when its window ends at or below the watermark, so each row has a
    shortest delay that keeps it.  Rows are counted by this delay, and windows by those of
    their first and last row to be kept; the losses are sums over all longer delays.

    Returns a row for delay 0 and one for each delay that keeps more rows than the one before:
    ``delay_s``, ``dropped_readings``, ``incomplete_windows`` (those that lack a row) and
    ``lost_windows`` (those that have none left).
    """
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size_s))
    needed = F.greatest(F.col("_max_ts_before") - start - F.lit(size_s) + 1, F.lit(0).cast("bigint"))
    rows = with_max_before(df, chunking, order, ts).groupBy(key, start.alias("_wstart"), F.coalesce(needed, F.lit(0)).alias("delay_s"))
    rows = cut_lineage(rows.agg(F.count("*").alias("n")))
    none = F.lit(0).cast("bigint")
    windows = rows.groupBy(key, "_wstart").agg(F.max("delay_s").alias("all"), F.min("delay_s").alias("any"))
    counts = (rows.select("delay_s", "n", none.alias("part"), none.alias("whole"))
              .union(windows.groupBy("all").count().select("all", none, "count", none))
              .union(windows.groupBy("any").count().select("any", none, none, "count"))
              .groupBy((-F.col("delay_s")).alias("_longest_first")).agg(*[F.sum(c).alias(c) for c in ("n", "part", "whole")]))
    ranged, ranges = chunked(cut_lineage(counts), "_longest_first")
    sums = {"dropped_readings": F.col("n"), "incomplete_windows": F.col("part"), "lost_windows": F.col("whole")}
    summed = keyed_running_sums(ranged, [], ["_longest_first"], sums, ranges, before="_beyond")
    return summed.select((-F.col("_longest_first")).alias("delay_s"), *[F.col(f"{c}_beyond").cast("bigint").alias(c) for c in sums])


def window_rows(status_df: DataFrame, opened: DataFrame | None = None, key: str = "id", order: str = "seq",
                ts: str = "ts", value: str = "temperature") -> DataFrame:
    """The accepted rows with a value, and what their windows hold by then.

    ``opened`` are windows of earlier rows, as :func:`windows_left_open` returns them.  Each
    of them has a row without ``order``, before all others.  Adds ``m`` (the minimum so far),
    ``m_on_time`` (that of the on-time rows of the whole window), ``fired`` (how often the
    window fired for earlier rows), ``late`` and ``late_no`` (late rows so far).
    """
    v = F.col(value)
    rows = status_df.where((F.col("status") != TOO_LATE) & v.isNotNull()).select(
        key, "_wstart", order, (F.col("status") == LATE_OK).alias("late"),
        F.struct(v.alias("v"), F.col(order).alias("o"), F.col(ts).alias("t")).alias("cand"), F.lit(0).cast("bigint").alias("_fired"))
    if opened is not None:
        rows = rows.unionByName(opened.select(key, "_wstart", F.lit(None).cast(rows.schema[order].dataType).alias(order),
                                              F.lit(False).alias("late"), F.col("m").alias("cand"), F.col("fired").alias("_fired")))
    whole = Window.partitionBy(key, "_wstart")
    so_far = whole.orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        key, "_wstart", order, "late", F.min("cand").over(so_far).alias("m"),
        F.min(F.when(~F.col("late"), F.col("cand"))).over(whole).alias("m_on_time"), F.max("_fired").over(whole).alias("fired"),
        F.count_if("late").over(so_far).alias("late_no"), F.row_number().over(whole.orderBy(F.col(order).asc_nulls_first())).alias("_rn"))


def windows_left_open(rows: DataFrame, watermark: int | None, size_s: int = 15, lateness_s: int = 60, key: str = "id") -> DataFrame:
    """``key, _wstart, m, fired`` of the windows of :func:`window_rows` that later rows may still join."""
    end = F.col("_wstart") + size_s
    passed = F.coalesce(F.lit(watermark).cast("bigint") >= end, F.lit(False))
    kept = F.coalesce(F.lit(watermark).cast("bigint") < end + lateness_s, F.lit(True))
    first = F.when((F.col("fired") == 0) & F.col("m_on_time").isNotNull() & passed, 1).otherwise(0)
    return rows.where(kept).groupBy(key, "_wstart").agg(F.min("m").alias("m"), F.max(F.col("fired") + first + F.col("late_no")).alias("fired"))


def firings(rows: DataFrame, status_df: DataFrame, size_s: int = 15, delay_s: int = 2, key: str = "id",
            order: str = "seq", ts: str = "ts", value: str = "temperature") -> DataFrame:
    """Every firing of the windows of ``rows`` (from :func:`window_rows`) that a row of ``status_df``
    brings about, and, with a null ``fired_after_seq``, the first one of those that no row has
    fired yet."""
    never = (F.col("fired") == 0) & F.col("m_on_time").isNotNull()
    late = rows.where("late").select(key, "_wstart", (F.col("fired") + F.when(never, 1).otherwise(0) + F.col("late_no")).alias("fire_no"),
                                     F.col(order).alias("fired_after_seq"), "m")
    unfired = rows.where((F.col("_rn") == 1) & never).select(key, "_wstart", F.col("m_on_time").alias("m"))

    # First reading (in order) whose ts - delay reaches each window end: a
    # suffix minimum over event-time slots.  The slot table has one row per
    # occupied window-sized slot, so its size follows the time span, not the rows.
    slot = (F.floor((F.col(ts) - F.lit(delay_s)) / F.lit(size_s)) * F.lit(size_s)).cast("bigint")
    reached = status_df.groupBy(slot.alias("_val")).agg(F.min(order).alias("_h"))
    ends = unfired.select((F.col("_wstart") + F.lit(size_s)).alias("_val")).distinct().withColumn("_h", F.lit(None).cast("bigint"))
    suffix = Window.orderBy(F.desc("_val")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fire_at = (reached.unionByName(ends).select("_val", F.min("_h").over(suffix).alias("_s"))
               .groupBy("_val").agg(F.min("_s").alias("fired_after_seq")))
    first = (unfired.join(fire_at, unfired["_wstart"] + F.lit(size_s) == fire_at["_val"], "left")
             .select(key, "_wstart", F.lit(1).cast("bigint").alias("fire_no"), "fired_after_seq", "m"))
    return first.unionByName(late).select(
        key, F.timestamp_seconds("_wstart").alias("window_start"), F.col("fire_no").cast("int").alias("fire_no"),
        F.col("fired_after_seq").cast("bigint").alias("fired_after_seq"),
        F.col("m.o").alias(order), F.col("m.t").alias(ts), F.col("m.v").alias(value))


def min_with_lateness(status_df: DataFrame, size_s: int = 15, delay_s: int = 2, key: str = "id",
                      order: str = "seq", ts: str = "ts", value: str = "temperature") -> DataFrame:
    """Firings of the lowest-value row per key and event-time window.

    Input: the output of :func:`with_status`.  A window's first firing comes
    when the watermark passes its end (after the first reading whose
    ``ts - delay`` reaches it, over all keys) or at end of input, and shows the
    minimum of its on-time rows.  Every accepted late row with a value fires its
    window again with the minimum of all rows so far.  The minimum is the
    lowest value, NaN above all numbers, ties to the lowest ``order``.

    Returns ``key, window_start, fire_no, fired_after_seq, order, ts, value``.
    """
    return firings(window_rows(status_df, None, key, order, ts, value), status_df, size_s, delay_s, key, order, ts, value)
