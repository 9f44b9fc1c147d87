"""Stateful processors for ``transformWithStateInPandas``.

Each keeps one key's state in the query checkpoint (RocksDB), handles the
key's rows of a micro-batch in order, and ignores rows at or before the last
order value it has handled, so a replayed row is never counted twice.

pandas holds null and NaN alike, so inputs carry explicit null flags and
outputs carry NaN flags; :mod:`sensorflow.streaming.jobs` restores both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorflow.operators.alerts import RISE_MESSAGE_PARTS, SMALLEST_POSITIVE_DOUBLE


def _rows(rows: Iterator[pd.DataFrame], order: list[str], after: tuple | None) -> pd.DataFrame:
    pdf = pd.concat(list(rows), ignore_index=True)
    pdf = pdf.sort_values(order, kind="stable").drop_duplicates(order, keep="first")
    if after is not None:
        keys = list(pdf[order].itertuples(index=False, name=None))
        pdf = pdf[[k > after for k in keys]]
    return pdf.reset_index(drop=True)


def _put(state, values: list) -> None:
    """Replace a list state's contents; an empty list clears it."""
    if values:
        state.put(values)
    else:
        state.clear()


class RiseAlert(StatefulProcessor):
    """Sustained-rise alert with one event-time timer per key.

    The clock is a data column (microseconds, ``clock_us``) that the query also
    uses as its event time; a timer fires when the watermark passes it, and a
    due timer fires before the key's next row is handled, even inside one
    micro-batch.  Only the alert still pending after a batch's rows needs a timer, so
    each batch sets at most one per key."""

    def __init__(self, interval_s: int = 10, initial: float = SMALLEST_POSITIVE_DOUBLE):
        self.step_us = interval_s * 1_000_000
        self.interval_s = interval_s
        self.initial = initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "rise", "last double, last_nan boolean, due bigint, timer_ms bigint, last_seq bigint")

    def _message(self, key) -> str:
        head, middle, tail = RISE_MESSAGE_PARTS
        return f"{head}{key}{middle}{self.interval_s}{tail}"

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        saved = self.state.get()
        if saved:
            last = float("nan") if saved[1] else saved[0]
            due, timer_ms, last_seq = saved[2], saved[3], saved[4]
        else:
            last, due, timer_ms, last_seq = self.initial, None, None, None
        set_ms = timer_ms
        pdf = _rows(rows, ["seq"], (last_seq,) if last_seq is not None else None)
        fired = []
        for t, c in zip(pdf["temperature"], pdf["clock_us"]):
            t, c = float(t), int(c)
            if due is not None and due <= c:
                fired.append(due)
                due = None
            if not (math.isnan(t) or math.isnan(last)):
                if t > last and due is None:
                    due = c + self.step_us
                elif t <= last:
                    due = None
            last = t
        timer_ms = None if due is None else -(-due // 1000)
        if timer_ms != set_ms:
            if set_ms is not None:
                self.handle.deleteTimer(set_ms)
            if timer_ms is not None:
                self.handle.registerTimer(timer_ms)
        if len(pdf):
            nan = math.isnan(last)
            self.state.update((0.0 if nan else last, nan, due, timer_ms, int(pdf["seq"].iloc[-1])))
        if fired:
            yield pd.DataFrame({"id": key[0], "fired_us": fired, "message": self._message(key[0])})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        saved = self.state.get()
        if saved and saved[2] is not None:
            due = saved[2]
            self.state.update((saved[0], saved[1], None, None, saved[4]))
            yield pd.DataFrame({"id": [key[0]], "fired_us": [due], "message": [self._message(key[0])]})

    def close(self) -> None:
        pass


class OverRows(StatefulProcessor):
    """Count and mean over each row and the key's ``preceding`` earlier rows in
    event-time order.  Rows wait in state, by event time, until the watermark passes it.
    Each event time has one timer, and timers fire in order; a batch so only touches the
    times of its own rows and those that are due, however many wait.  A row at or before
    the last handled one of its key in (ts, seq) order is dropped."""

    def __init__(self, preceding: int = 2):
        self.preceding = preceding

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState(
            "waiting", "ts bigint", "rows array<struct<seq:bigint,t:double,is_null:boolean,is_nan:boolean>>")
        self.recent = handle.getListState("recent", "t double, is_null boolean, is_nan boolean")
        self.last = handle.getValueState("last", "ts bigint, seq bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        for ts, same in pdf.groupby("ts"):
            ts = int(ts)
            new = []
            for seq, t, null in zip(same["seq"], same["temperature"], same["temperature_is_null"]):
                nan = (not null) and math.isnan(t)
                new.append((int(seq), 0.0 if null or nan else float(t), bool(null), bool(nan)))
            before = self.waiting.getValue((ts,))
            if before is None:
                self.handle.registerTimer(ts * 1000)
            self.waiting.updateValue((ts,), ([*map(tuple, before[0] if before else ()), *new],))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ts = expiredTimerInfo.getExpiryTimeInMs() // 1000
        due = sorted(map(tuple, self.waiting.getValue((ts,))[0]))
        self.waiting.removeKey((ts,))
        last = self.last.get()
        recent = [None if n else (float("nan") if x else t) for t, n, x in (self.recent.get() or [])]
        out = []
        for seq, t, null, nan in due:
            if last is not None and (ts, seq) <= (last[0], last[1]):
                continue
            recent = (recent + [None if null else (float("nan") if nan else t)])[-(self.preceding + 1):]
            values = [v for v in recent if v is not None]
            is_nan = any(math.isnan(v) for v in values)
            mean = None if not values or is_nan else sum(values) / len(values)
            out.append((seq, key[0], ts, len(recent), mean, bool(values) and is_nan))
            last = (ts, seq)
        if out:
            self.last.update(last)
            keep = recent[-self.preceding:] if self.preceding else []
            _put(self.recent, [(0.0 if v is None or math.isnan(v) else v, v is None, v is not None and math.isnan(v))
                               for v in keep])
            yield pd.DataFrame(out, columns=["seq", "id", "ts", "cnt", "avg_temp", "_nan_avg_temp"])

    def close(self) -> None:
        pass
