"""Timers of the sustained-rise alert."""

import pandas as pd

from sensorflow.streaming.processors import RiseAlert


class Handle:
    """Keeps one key's state and timers in memory and counts the calls for timers."""

    def __init__(self):
        self.value, self.timers, self.calls = None, set(), 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def registerTimer(self, ms):
        self.calls += 1
        self.timers.add(ms)

    def deleteTimer(self, ms):
        self.calls += 1
        self.timers.remove(ms)


def test_a_batch_sets_one_timer_per_key():
    handle, alert = Handle(), RiseAlert(interval_s=10)
    alert.init(handle)

    def batch(first, temperatures):
        seq = range(first, first + len(temperatures))
        rows = pd.DataFrame({"seq": seq, "temperature": temperatures, "clock_us": [s * 1_000_000 for s in seq]})
        return [us for out in alert.handleInputRows(("s",), iter([rows]), None) for us in out["fired_us"]]

    assert batch(0, [1.0, 0.5] * 50 + [1.0]) == []
    assert handle.timers == {110_000} and handle.calls == 1
    assert batch(101, [float(t) for t in range(2, 14)]) == [110_000_000]
    assert handle.timers == {120_000} and handle.calls == 3
    assert batch(113, [0.0]) == []
    assert handle.timers == set() and handle.calls == 4
