from sensorflow.streaming.tumbling import count_mean_writer

# Made-up readings; the fifth comes after its window closed, the sixth before.
READINGS = [(1, "a", 5, 1.0), (2, "a", 8, None), (3, "b", 11, 2.0), (4, "b", 12, 4.0), (5, "a", 3, 9.0), (6, "b", 10, 6.0),
            (7, None, 500, 0.0), (8, "end", 100, 0.0)]


def test_result_does_not_depend_on_the_cut(spark, tmp_path):
    results = []
    for cuts in ([0, 8], [0, 1, 4, 5, 8], [0, 5, 8]):
        folder = f"{tmp_path}/{len(results)}"
        handle = count_mean_writer(folder)
        for nth, (first, last) in enumerate(zip(cuts, cuts[1:])):
            # The batch before is delivered again, and each batch is handled twice.
            rows = spark.createDataFrame(READINGS[max(first - 2, 0):last], "seq long, id string, ts long, temperature double")
            handle(rows, nth)
            handle(rows, nth)
        closed, late = (sorted(tuple(r)[:3] for r in spark.read.parquet(f"{folder}/{t}").collect()) for t in ("closed", "late"))
        results.append((closed, late))
    assert results[0] == ([("a", 2, 1.0), ("b", 3, 4.0)], [(5, "a", 3)])
    assert results[1] == results[2] == results[0]
