"""Stateful alerts over each sensor's readings in arrival order.

Batch forms use the chunked scans of :mod:`sensorflow.operators.scan`; the
streaming forms in :mod:`sensorflow.streaming.processors` keep the same state
per sensor in the query checkpoint and give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import CHUNK, Chunking, keyed_previous, keyed_running_sums


def _ensure_chunks(df: DataFrame, order: str, chunking: Chunking | None) -> tuple[DataFrame, Chunking]:
    if CHUNK in df.columns and chunking is not None:
        return df, chunking
    chunking = chunking or Chunking.plan(df, order)
    return chunking.apply(df), chunking


def is_jump(value: Column, previous: Column, threshold: float) -> Column:
    """Whether two values differ by ``threshold`` or more; false next to a NaN or null."""
    diff = F.abs(value - previous)
    return F.coalesce(~F.isnan(diff) & (diff >= F.lit(threshold)), F.lit(False))


def jump_alerts(df: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq",
                value: str = "temperature", chunking: Chunking | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Alert when two consecutive readings of a key differ by ``threshold`` or more.

    Readings are taken in ``order`` per ``key``; rows with a null key or value are
    skipped.  A key's first reading never alerts; the test is inclusive and
    covers rises and falls; every reading replaces the stored value.  A NaN
    never alerts, and neither does the reading after it.

    Returns ``order, key, previous, current`` and the ``carry`` columns of the current
    reading: one row per alert.
    """
    df, chunking = _ensure_chunks(df, order, chunking)
    r = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    r = keyed_previous(r, [key], [order], [value], chunking)
    prev = F.col("prev_" + value)
    alerts = r.where(is_jump(F.col(value), prev, threshold))
    return alerts.select(order, key, prev.alias("previous"), F.col(value).alias("current"), *carry)


# Alert text of the sustained-rise alert: "sensor <id> temperature rose for <n> s".
RISE_MESSAGE_PARTS = ("传感器", "温度连续", "s上升")
SMALLEST_POSITIVE_DOUBLE = 4.9e-324


def rise_message(key: str, interval_s: int):
    head, middle, tail = RISE_MESSAGE_PARTS
    return F.concat(F.lit(head), F.col(key), F.lit(middle), F.lit(str(interval_s)), F.lit(tail))


def rise_alerts(df: DataFrame, interval_s: int = 10, key: str = "id", order: tuple[str, ...] = ("seq",),
                clock: str = "arrival", value: str = "temperature",
                initial: float = SMALLEST_POSITIVE_DOUBLE, carry: tuple[str, ...] = (),
                chunking: Chunking | None = None, earlier: str | None = None) -> DataFrame:
    """Alert when a key's value rises and shows no flat or falling reading for
    ``interval_s`` seconds of ``clock``.

    Per key, in ``order``: a reading above the last value with no pending timer
    sets one at ``clock + interval``; an equal or lower reading cancels it; a
    timer due at or before a reading's clock fires before that reading; firing
    clears only the timer; timers pending at the end fire.  A NaN neither sets
    nor cancels, nor does the reading after it.  The last value starts at
    ``initial`` (the smallest positive double).

    Plan: classify each reading against the previous one (chunked scan), cut
    each key's readings into runs that end at a fall, and fold each run's
    rising clocks into the chain of deadlines with ``F.aggregate``.

    Rows of earlier batches may come first.  For them the column ``earlier`` says whether
    they set a timer that is still pending, and they do nothing else; it is null for new rows.

    Returns ``key, fired_at, message`` and the ``carry`` columns of the reading
    that set the timer; with ``earlier`` also ``pending``: true if nothing in ``df`` has fired the
    timer yet, so that later rows may still cancel it.
    """
    df, chunking = _ensure_chunks(df, order[0], chunking)
    r = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    r = keyed_previous(r, [key], list(order), [value], chunking)
    v = F.col(value)
    prev = F.coalesce(F.col("prev_" + value), F.lit(initial))
    kind = F.when(F.isnan(v) | F.isnan(prev), F.lit(0)).when(v > prev, F.lit(1)).otherwise(F.lit(-1))
    if earlier is not None:
        kind = F.coalesce(F.col(earlier).cast("int"), kind)
    r = r.withColumn("_kind", kind)
    r = keyed_running_sums(r, [key], list(order), {"_falls": F.when(F.col("_kind") == -1, F.lit(1))},
                           chunking)
    run = F.col("_falls") - F.when(F.col("_kind") == -1, F.lit(1)).otherwise(F.lit(0))
    c_us = F.unix_micros(F.col(clock))
    rise = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], c_us.alias("c"),
                    *[F.col(x).alias(x) for x in carry])
    runs = r.groupBy(key, run.alias("_run")).agg(
        F.sort_array(F.collect_list(F.when(F.col("_kind") == 1, rise))).alias("rises"),
        F.max(F.when(F.col("_kind") == -1, c_us)).alias("fall_us"))

    step_us = interval_s * 1_000_000
    setter_type = runs.schema["rises"].dataType.elementType
    fired_type = f"array<struct<due:bigint,setter:{setter_type.simpleString()}>>"
    init = F.struct(F.lit(None).cast("bigint").alias("due"), F.lit(None).cast(setter_type).alias("setter"),
                    F.array().cast(fired_type).alias("out"))

    def step(acc, x):
        due_passed = acc["due"].isNotNull() & (acc["due"] <= x["c"])
        fired = F.when(due_passed, F.concat(acc["out"], F.array(
            F.struct(acc["due"].alias("due"), acc["setter"].alias("setter"))))).otherwise(acc["out"])
        arm = acc["due"].isNull() | due_passed
        return F.struct(F.when(arm, x["c"] + F.lit(step_us)).otherwise(acc["due"]).alias("due"),
                        F.when(arm, x).otherwise(acc["setter"]).alias("setter"),
                        fired.alias("out"))

    folded = runs.select(key, "fall_us", F.aggregate("rises", init, step).alias("s"))
    pending_fires = F.col("s.due").isNotNull() & (F.col("fall_us").isNull() | (F.col("fall_us") >= F.col("s.due")))
    all_fired = F.when(pending_fires, F.concat(F.col("s.out"), F.array(
        F.struct(F.col("s.due").alias("due"), F.col("s.setter").alias("setter"))))).otherwise(F.col("s.out"))
    pending = F.col("fall_us").isNull() & (F.col("f.due") == F.col("s.due"))
    out = folded.select(key, "fall_us", "s", F.explode(all_fired).alias("f"))
    return out.select(key, F.timestamp_micros(F.col("f.due")).alias("fired_at"),
                      rise_message(key, interval_s).alias("message"),
                      *[F.col(f"f.setter.{x}").alias(x) for x in carry],
                      *([] if earlier is None else [F.coalesce(pending, F.lit(False)).alias("pending")]))
