"""Small hand-built inputs with their expected rows, and brute-force
sequential models for the jobs whose semantics SQL cannot state."""

import heapq
import math

from pyspark.sql import functions as F
from sensorflow.operators import alerts, lateness, windows
from sensorflow.operators.scan import Chunking
from sensorflow.operators.text import tokenize
from sensorflow.plans import lateness as lateness_jobs
from sensorflow.sources import tables
from tests.conftest import sf_dir

READINGS = "seq long, id string, ts long, temperature double"

# The seven-line sensor file, with seq as the line number.
SENSOR_FILE = [
    (1, "sensor_1", 1547718199, 35.8), (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7), (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718207, 36.3), (6, "sensor_1", 1547718209, 32.8),
    (7, "sensor_1", 1547718212, 37.1),
]


def test_lateness_table(spark):
    rows = [(1, "a", 199, 35.8), (2, "a", 207, 36.3), (3, "a", 212, 37.1), (4, "a", 203, 30.0),
            (5, "a", 204, 31.0), (6, "b", 272, 20.0), (7, "a", 205, 1.0), (8, "a", 211, 37.1)]
    df = spark.createDataFrame(rows, READINGS)
    chunking = Chunking("seq")
    status = lateness.with_status(chunking.apply(df), chunking)
    got_status = {r.seq: r.status for r in status.collect()}
    assert got_status == {1: "on_time", 2: "on_time", 3: "on_time", 4: "late_ok", 5: "late_ok",
                          6: "on_time", 7: "too_late", 8: "late_ok"}
    fired = lateness.min_with_lateness(status).select(
        "id", F.unix_seconds("window_start").alias("ws"), "fire_no", "fired_after_seq", "seq", "ts",
        "temperature")
    assert sorted(tuple(r) for r in fired.collect()) == sorted([
        ("a", 195, 1, 3, 1, 199, 35.8), ("a", 195, 2, 4, 4, 203, 30.0), ("a", 195, 3, 5, 4, 203, 30.0),
        ("a", 210, 1, 6, 3, 212, 37.1), ("a", 210, 2, 8, 3, 212, 37.1), ("b", 270, 1, None, 6, 272, 20.0)])


def _min_with_lateness_model(rows, size=15, delay=2, late=60):
    """Reading-at-a-time model: rows are (seq, id, ts, temperature) in seq order."""
    def rank(seq, ts, t):
        return ((1, 0.0) if math.isnan(t) else (0, t), seq, ts, t)

    wm, wins, pending, out = None, {}, [], []
    for seq, key, ts, t in rows:
        ws = ts // size * size
        end = ws + size
        status = "on_time" if wm is None or wm < end else "late_ok" if wm < end + late else "too_late"
        if status != "too_late" and t is not None:
            w = wins.get((key, ws))
            if w is None:
                w = wins[(key, ws)] = {"min": None, "n": 0, "fired": False}
                heapq.heappush(pending, (end, key, ws))
            c = rank(seq, ts, t)
            w["min"] = c if w["min"] is None or c[:2] < w["min"][:2] else w["min"]
        if status == "late_ok" and (key, ws) in wins:
            w = wins[(key, ws)]
            w["n"] += 1
            w["fired"] = True
            out.append((key, ws, w["n"], seq, w["min"][1], w["min"][2], w["min"][3]))
        wm = ts - delay if wm is None else max(wm, ts - delay)
        while pending and pending[0][0] <= wm:
            _, k, s = heapq.heappop(pending)
            w = wins[(k, s)]
            if not w["fired"]:
                w["fired"] = True
                w["n"] += 1
                out.append((k, s, w["n"], seq, w["min"][1], w["min"][2], w["min"][3]))
    for (k, s), w in wins.items():
        if not w["fired"]:
            out.append((k, s, w["n"] + 1, None, w["min"][1], w["min"][2], w["min"][3]))
    return out


def _norm(rows):
    return sorted((tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
                  key=repr)


def test_min_with_lateness_matches_model(spark):
    folder = sf_dir("0.001")
    raw = tables.readings(spark, folder).dropDuplicates(["seq"])
    rows = [tuple(r) for r in raw.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
            .select("seq", "id", "ts", "temperature").orderBy("seq").collect()]
    expected = _min_with_lateness_model(rows)
    got = lateness_jobs.event_time_min_with_lateness(spark, folder).select(
        "id", F.unix_seconds("window_start"), "fire_no", "fired_after_seq", "seq", "ts", "temperature")
    assert _norm(tuple(r) for r in got.collect()) == _norm(expected)


def test_min_with_lateness_chunked_matches_model(spark, small_chunks):
    test_min_with_lateness_matches_model(spark)


def test_rise_cases(spark):
    cases = {
        "a": [(0, 10.0), (4, 11.0), (8, 12.0), (12, 13.0), (15, 13.0), (20, 14.0)],
        "b": [(0, 5.0)], "c": [(0, 0.0)], "d": [(0, -5.0), (3, -4.0)], "e": [(0, 1.0), (10, 0.5)],
    }
    rows, seq = [], 0
    for key, readings in cases.items():
        for clock, t in readings:
            seq += 1
            rows.append((seq, key, t, clock))
    df = spark.createDataFrame(rows, "seq long, id string, temperature double, c long") \
        .withColumn("arrival", F.timestamp_seconds("c"))
    got = alerts.rise_alerts(df, interval_s=10).select("id", F.unix_seconds("fired_at"), "message")
    got = sorted(tuple(r) for r in got.collect())
    assert [(k, t) for k, t, _ in got] == [("a", 10), ("a", 30), ("b", 10), ("d", 13), ("e", 10)]
    assert got[0][2] == "传感器a温度连续10s上升"


def test_sensor_file_count_window_and_jump(spark):
    df = spark.createDataFrame(SENSOR_FILE, READINGS)
    c = Chunking("seq")
    got = windows.sliding_count_mean(c.apply(df), c).select("id", "row_no", "avg_temp").collect()
    assert [(r.id, r.row_no, round(r.avg_temp, 4)) for r in sorted(got)] == [
        ("sensor_1", 2, 36.05), ("sensor_1", 4, 35.5)]
    assert alerts.jump_alerts(df).count() == 0
    ramp = spark.createDataFrame([(i, "k", 0, float(i)) for i in range(1, 16)], READINGS)
    means = [r.avg_temp for r in windows.sliding_count_mean(c.apply(ramp), c).orderBy("seq").collect()]
    assert means == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5, 9.5]


def test_session_example(spark):
    df = spark.createDataFrame([(1, "k", 0), (2, "k", 60), (3, "k", 121)], "seq long, id string, c long") \
        .withColumn("arrival", F.timestamp_seconds("c"))
    c = Chunking("arrival")
    got = windows.sessions(c.apply(df), c, "arrival", 60, order=("seq",)).select(
        F.unix_seconds("session_start"), F.unix_seconds("session_end"), "cnt").collect()
    assert sorted(tuple(r) for r in got) == [(0, 120, 2), (121, 181, 1)]
