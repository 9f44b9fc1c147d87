"""Streams that stop in the middle of a batch and go on give the rows of the batch jobs."""

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import aggregates, windows
from sensorflow.plans import alerts as alert_jobs
from sensorflow.plans.recovery import usual_form
from sensorflow.sources import landing, tables
from sensorflow.streaming import alerts, counting, jobs
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def replay(spark, base, src, order, handler, parts=5, fails_at=2):
    """Run ``src`` through ``handler`` in batches; the job dies once before it can commit batch ``fails_at``."""
    landing.land_in_order(src, order, parts, f"{base}/in")
    died = []

    def dies_once(batch, batch_id):
        handler(batch, batch_id)
        if batch_id == fails_at and not died:
            died.append(batch_id)
            raise RuntimeError("stopped before the commit")

    start = lambda: jobs.run_batches(landing.read_landing(spark, f"{base}/in", src.schema), dies_once, f"{base}/checkpoint").awaitTermination()
    with pytest.raises(Exception, match="stopped before the commit"):
        start()
    start()


def test_jump_alerts_of_a_hot_sensor_resume(spark, small_chunks, tmp_path):
    readings = tables.readings(spark, sf_dir("0.001"))
    replay(spark, tmp_path, readings, "seq", alerts.jump_writer(f"{tmp_path}/out"))
    found = spark.read.parquet(f"{tmp_path}/out/alerts").select("seq", "id", "previous", "current")
    assert assert_same_rows(found, sf_dir("0.001"), alert_jobs.TEMPERATURE_JUMP_ALERT_SQL) > 50


@pytest.mark.parametrize("writer, table, sql", [
    (counting.changelog_writer, "changes", aggregates.RETRACT_CHANGELOG_SQL), (counting.sliding_mean_writer, "means", windows.SLIDING_COUNT_AVG_SQL)])
def test_changelog_and_count_windows_resume(spark, small_chunks, tmp_path, writer, table, sql):
    replay(spark, tmp_path, tables.readings(spark, sf_dir("0.001")), "seq", writer(f"{tmp_path}/out"))
    assert assert_same_rows(spark.read.parquet(f"{tmp_path}/out/{table}").drop("batch_id"), sf_dir("0.001"), sql) > 1000


@pytest.mark.parametrize("size, slide", [(1, 1), (2, 3), (7, 2)])
def test_count_windows_of_few_rows_go_on(spark, tmp_path, size, slide):
    values = [None if i % 5 == 3 else float(i * i) for i in range(23)]
    handle = counting.sliding_mean_writer(str(tmp_path), size, slide)
    for batch_id, (low, high) in enumerate([(0, 1), (1, 3), (2, 3), (3, 20), (15, 23)]):  # some again, one batch with nothing new
        handle(spark.createDataFrame([(i, "a", values[i]) for i in range(low, high)], "seq long, id string, temperature double"), batch_id)
    got = spark.read.parquet(f"{tmp_path}/means").orderBy("seq").collect()
    frames = {n: [v for v in values[max(n - size, 0):n] if v is not None] for n in range(slide, 24, slide)}
    assert [(r.row_no, r.avg_temp) for r in got] == [(n, pytest.approx(sum(f) / len(f)) if f else None) for n, f in frames.items()]


class StoppingTopic:
    """Keeps published records in a folder, and stops half-way through its second call."""

    def __init__(self, folder):
        self.folder, self.calls = folder, 0

    def send(self, rows):
        self.calls += 1
        half = rows.where("log_offset % 2 = 0") if self.calls == 2 else rows
        half.write.mode("append").parquet(self.folder)
        if self.calls == 2:
            raise RuntimeError("stopped before the commit")

    def sent(self, spark, since):
        return spark.read.parquet(self.folder).where(F.col("published_at") >= since).select("topic_partition", "log_offset")


def test_lines_in_their_usual_form(spark):
    # Made-up lines with slips in their writing, and what becomes of them.
    lines = {"a;12;3.5": "a,12,3.5", "a, 12.00\t,3.5": "a,12,3.5", "a;b,1.0,2;x": "a;b,1,2;x", "a,1.0.0,2": "a,1.0,2", "a,12 .0,1": "a,12 ,1",
             "a,1.,2": "a,1.,2", "a": "a", "": "", None: None, "a,.0,1,,": "a,,1,,", "a;": "a,"}
    found = spark.createDataFrame([(v,) for v in lines], "value string").select("value", usual_form("value").alias("usual")).collect()
    assert {r.value: r.usual for r in found} == lines
