"""Streaming jobs that keep rows in state, and their checkpoint folder."""

from pyspark.sql import functions as F

from sensorflow.operators import windows
from sensorflow.operators.scan import chunked
from sensorflow.sources import landing, tables
from sensorflow.streaming import jobs
from tests.conftest import sf_dir


def test_checkpoint_is_required(spark):
    import pytest

    src = tables.readings(spark, sf_dir("0.001"))
    with pytest.raises(ValueError):
        jobs.run(src, "/nowhere", "")


def test_over_rows_follow_event_time(spark, tmp_path):
    """Over the readings that were not too late, the stream gives the rows of the batch operator."""
    src = tables.readings(spark, sf_dir("0.001"))
    for first, last in ((0, 2), (2, None)):  # with a stop between
        landing.land_in_order(src, "seq", 4, f"{tmp_path}/in", first=first, last=last, bounds=landing.slice_bounds(src, "seq", 4))
        jobs.run(jobs.over_rows(landing.read_landing(spark, f"{tmp_path}/in", src.schema)), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/out")
    ranged, ranges = chunked(src.join(found.select("seq"), "seq", "left_semi").distinct(), "ts")
    want = windows.row_frame(ranged, ranges, "id", ["ts", "seq"], 2, {"cnt": F.count("*"), "mean": F.avg("temperature")}).select("seq", "cnt", "mean")
    both = found.join(want.withColumnRenamed("cnt", "n"), "seq")
    near = F.coalesce(F.abs(F.col("avg_temp") - F.col("mean")) < 1e-9, F.lit(False)) | F.col("avg_temp").eqNullSafe(F.col("mean"))
    assert found.count() == both.where((F.col("cnt") == F.col("n")) & near).count() > 2000
