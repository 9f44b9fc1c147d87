"""Row frames over a stream; all readings are made up for the tests."""

from sensorflow.streaming.over import over_rows_writer

SCHEMA = "seq long, id string, ts long, temperature double"


def test_frames_go_on_from_batch_to_batch_behind_the_watermark(spark, tmp_path):
    handle = over_rows_writer(str(tmp_path))
    first = spark.createDataFrame([(1, "a", 10, 1.0), (2, "a", 12, None), (3, "a", 11, 5.0), (3, "a", 11, 5.0), (4, "b", 20, 7.0), (5, None, 99, 1.0)], SCHEMA)
    # Number 6 comes at the watermark, too late; number 7 is before number 4.
    second = spark.createDataFrame([(6, "a", 18, 0.0), (7, "b", 19, 9.0), (8, "a", 21, 3.0), (9, "c", 40, 2.0)], SCHEMA)
    found = lambda: sorted((r.seq, r.id, int(r.rt.timestamp()), r.cnt, r.avg_temp) for r in spark.read.parquet(f"{tmp_path}/rows").collect())
    early = [(1, "a", 10, 1, 1.0), (2, "a", 12, 3, 3.0), (3, "a", 11, 2, 3.0)]
    handle(first, 0)
    assert found() == early
    for _ in range(2):  # a batch that is repeated writes the same rows
        handle(second, 1)
        assert found() == [*early, (4, "b", 20, 2, 8.0), (7, "b", 19, 1, 9.0), (8, "a", 21, 3, 4.0)]
