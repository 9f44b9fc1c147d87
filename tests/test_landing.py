"""Landing folders whose slices are written by many tasks."""

import glob

from sensorflow.sources import landing
from sensorflow.streaming import jobs


def test_slice_written_by_many_tasks_is_one_batch(spark, tmp_path):
    src = spark.range(0, 400, 1, 8).withColumnRenamed("id", "seq")
    bounds = landing.slice_bounds(src, "seq", 2)
    batches = []
    for nth in range(2):
        landing.land_in_order(src, "seq", 2, f"{tmp_path}/in", first=nth, last=nth + 1, bounds=bounds, one_file=False)
        stream = landing.read_landing(spark, f"{tmp_path}/in", src.schema, files_per_batch=None)
        jobs.run_batches(stream, lambda rows, _: batches.append([r.seq for r in rows.collect()]), f"{tmp_path}/checkpoint").awaitTermination()
    assert len(glob.glob(f"{tmp_path}/in/*.parquet")) > 2
    assert len(batches) == 2 and max(batches[0]) < min(batches[1])
    assert sorted(batches[0] + batches[1]) == list(range(400))


def test_text_slices_hold_only_the_lines(spark, tmp_path):
    src = spark.createDataFrame([(i, f"line {i}") for i in range(20)], "at int, value string")
    landing.land_in_order(src, "at", 2, f"{tmp_path}/in", fmt="text", one_file=False)
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/in").collect()) == sorted(f"line {i}" for i in range(20))
