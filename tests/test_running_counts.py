"""Counts that continue over batches and restarts, and user functions with null keys and failing tasks."""

from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorflow.operators import user
from sensorflow.streaming.counting import running_count_writer, shard_count_writer


def test_counts_continue_after_each_batch(spark, tmp_path, small_chunks):
    rows = [(i, "hot" if i % 3 else f"k{i % 5}" if i % 4 else None) for i in range(300)]
    handle = running_count_writer(str(tmp_path), "id", ["seq"])
    for batch_id, part in ((0, rows[:120]), (1, rows[90:200]), (1, rows[90:200]), (2, rows[200:] + rows[200:])):
        handle(spark.createDataFrame(part, "seq long, id string"), batch_id)  # some rows are delivered again
    seen, want = Counter(), []
    for seq, key in rows:
        if key:
            seen[key] += 1
            want.append((seq, key, seen[key]))
    got = spark.read.parquet(f"{tmp_path}/counts").select("seq", "id", "n").orderBy("seq").collect()
    assert [tuple(r) for r in got] == want


def test_shard_counts_are_summed_on_restore(spark, tmp_path):
    seqs = lambda low, high: spark.range(low, high).withColumnRenamed("id", "seq")
    shard_count_writer(str(tmp_path), 3)(seqs(0, 50), 0)
    shard_count_writer(str(tmp_path), 1)(seqs(50, 60), 1)
    got = spark.read.parquet(f"{tmp_path}/counts/batch_id=1").orderBy("seq").collect()
    assert [r.running_count for r in got] == list(range(51, 61))


def test_null_keys_form_a_group(spark):
    rows = [(k, i, 1.0 * i) for i in range(40) for k in ("a", None)]
    df = spark.createDataFrame(rows, "id string, w long, temperature double").withColumn("w", F.col("w") % 2)
    df = df.withColumn("temperature_is_null", F.col("temperature").isNull())
    got = user.aggregate_groups(df, ["id", "w"], user.COUNT_AND_MEAN).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(k, w, 20, 19.0 + w) for k in ("a", None) for w in (0, 1)], key=str)


@pytest.mark.parametrize("fails", [False, True])
def test_one_set_up_and_tear_down_per_task(spark, tmp_path, fails):
    def mark(step):
        def write(*args):
            with open(tmp_path / f"{step}-{args[-1]}", "a") as file:
                file.write("x")
        return write

    def work(batch: pd.DataFrame, resource, task: int) -> pd.DataFrame:
        if fails:
            raise ValueError("made to fail")
        return batch

    found = user.rich_map(spark.range(100).repartition(3), work, "id long", mark("up"), mark("down"))
    if fails:
        with pytest.raises(Exception, match="made to fail"):
            found.collect()
    else:
        assert len(found.collect()) == 100
        assert len(list(tmp_path.iterdir())) == 6
    marks = {p.name: p.read_text() for p in tmp_path.iterdir()}
    assert marks and set(marks.values()) == {"x"}
    if fails:
        assert any(name.startswith("down") for name in marks)


class FolderHash:
    """Stands in for a Redis client: a file for each call and field."""

    def __init__(self, folder):
        self.folder = folder

    def hset(self, name, mapping):
        assert len(mapping) <= 7
        for field, value in mapping.items():
            (self.folder / f"{name}-{field}").write_text(value)
