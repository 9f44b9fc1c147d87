"""Ranges of the order column; all rows are made up for the tests."""

from pyspark.sql import functions as F

from sensorflow.operators.scan import CHUNK, Chunking


def sizes(df, order="x", rows=1000):
    found = Chunking.plan(df, order, rows).apply(df).groupBy(CHUNK).agg(F.count("*").alias("n"), F.min(order).alias("low"), F.max(order).alias("high"))
    found = found.where(f"{CHUNK} is not null").orderBy(CHUNK).collect()
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
    return [r.n for r in found]


def test_far_off_values_leave_the_other_ranges_as_they_were(spark):
    even = spark.range(100_000).select(F.col("id").alias("x"))
    assert len(sizes(even)) >= 60 and max(sizes(even)) < 2500
    far = even.union(spark.createDataFrame([(4_000_000_000_000,), (-9_000_000_000,), (None,)], "x long"))
    assert len(sizes(far)) >= 60 and max(sizes(far)) < 2500


def test_uneven_and_repeated_values(spark):
    steep = spark.range(50_000).select(F.exp(F.col("id") / 2500).alias("x"))
    assert max(sizes(steep)) < 2500
    tied = spark.range(50_000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("x"))
    assert sorted(sizes(tied))[-2] < 2500  # one value has a third of all rows
    assert sizes(spark.range(10).select(F.lit(5).alias("x"))) == [10]
    assert sizes(spark.range(0).select(F.col("id").alias("x"))) == []
