"""Windows with allowed lateness over a stream give the rows of the batch job, however it is cut."""

import random

import pytest

from sensorflow.operators import lateness
from sensorflow.operators.scan import Chunking
from sensorflow.streaming.jobs import run_batches
from sensorflow.streaming.lateness import fired_windows, min_writer

SCHEMA = "seq long, id string, ts long, temperature double"


@pytest.fixture(scope="module")
def readings():
    """Made-up readings: mostly in order, some late, some far too late, with ties, nulls and NaN."""
    rng, rows = random.Random(21), []
    for seq in range(400):
        late = rng.choice([0, 0, 0, 1, 5, 20, 40, 70, 200])
        value = rng.choice([None, float("nan"), 5.0, 5.0, *[round(rng.uniform(0, 30), 1) for _ in range(8)]])
        rows.append((seq, rng.choice(["a", "a", "b", None]), None if rng.random() < 0.03 else 1000 + seq * 2 - late, value))
    return rows


def plain(rows):
    return sorted((tuple("nan" if x != x else x for x in r) for r in rows), key=str)


@pytest.mark.parametrize("cuts", [[0, 400], [0, 1, 2, 150, 151, 390, 400], [0, 0, 200, 200, 400]])
def test_same_firings_at_any_cut(spark, tmp_path, readings, cuts):
    df = spark.createDataFrame(readings, SCHEMA)
    ranges = Chunking("seq")
    status = lateness.with_status(ranges.apply(df.where("id is not null and ts is not null")), ranges).cache()
    handle = min_writer(str(tmp_path))
    for nth, (first, last) in enumerate(zip(cuts, cuts[1:])):
        rows = spark.createDataFrame(readings[max(first - 5, 0):last], SCHEMA)  # some are delivered again
        handle(rows, nth)
        handle(rows, nth)
    found = fired_windows(spark, str(tmp_path), ended=True).collect()
    assert plain(found) == plain(lateness.min_with_lateness(status).collect())
    late = spark.read.parquet(f"{tmp_path}/late").select("seq").collect()
    assert sorted(late) == sorted(status.where("status = 'too_late'").select("seq").collect()) and late


def test_stop_in_the_middle_of_a_batch(spark, tmp_path, readings):
    """A stream fails after half of its second batch's results; the next run completes them."""
    folder, handle = str(tmp_path), min_writer(f"{tmp_path}/out")
    for first in (0, 130, 260):
        spark.createDataFrame(readings[first:first + 140], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = lambda: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")

    def breaks(batch, batch_id):
        handle(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        run_batches(stream(), breaks, f"{folder}/checkpoint").awaitTermination()
    run_batches(stream(), handle, f"{folder}/checkpoint").awaitTermination()
    ranges = Chunking("seq")
    df = spark.createDataFrame(readings, SCHEMA).where("id is not null and ts is not null")
    want = lateness.min_with_lateness(lateness.with_status(ranges.apply(df), ranges)).collect()
    assert plain(fired_windows(spark, f"{folder}/out", ended=True).collect()) == plain(want)
