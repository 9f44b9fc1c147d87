"""Landing folders: files that arrive one after another and are read as a stream.

``land_in_order`` replays a table into a landing folder as consecutive slices
of an order column, one slice per append, so a file stream source with
``maxFilesPerTrigger`` turns each slice into a micro-batch in order.  It is how
a stored table is backfilled through a streaming job.

One task writes a slice that is one file.  Slices of a large table are written by many
tasks instead; each is then read as one micro-batch if the job runs before the next one lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def slice_bounds(df: DataFrame, order: str, parts: int) -> list[float]:
    """Inner boundaries that cut ``order`` into ``parts`` slices of about equal size."""
    probs = [i / parts for i in range(1, parts)]
    qs = df.select(F.col(order).cast("double").alias("_x")).approxQuantile("_x", probs, 0.001)
    return sorted(set(qs))


def land_in_order(df: DataFrame, order: str, parts: int, folder: str, fmt: str = "parquet",
                  first: int = 0, last: int | None = None,
                  bounds: list[float] | None = None, one_file: bool = True) -> list[tuple[float | None, float | None]]:
    """Append slices ``first`` … ``last - 1`` of ``df`` (by ``order``) to ``folder``,
    one file per slice, oldest first; without ``one_file``, a slice has a file per task that
    reads some of it.  Returns the slice ranges written.  Pass
    the same ``bounds`` (from :func:`slice_bounds`) when landing in several steps."""
    bounds = [None, *(bounds if bounds is not None else slice_bounds(df, order, parts)), None]
    ranges = list(zip(bounds[:-1], bounds[1:]))[first:last]
    x = F.col(order).cast("double")
    for lo, hi in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= F.lit(lo))
        if hi is not None:
            cond = cond & (x < F.lit(hi))
        rows = df.where(cond)
        if fmt == "text":
            rows = rows.select("value")
        (rows.coalesce(1) if one_file else rows).write.mode("append").format(fmt).save(folder)
    return ranges


def read_landing(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet",
                 files_per_batch: int | None = 1) -> DataFrame:
    """Stream the files of a landing folder, ``files_per_batch`` per micro-batch (None: all
    that are there), oldest first; progress is kept in the query checkpoint."""
    return _reader(spark, files_per_batch).format(fmt).schema(schema).load(folder)


def read_text_landing(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the lines of text files landing in ``folder`` (column ``value``), without
    their LF or CRLF ending."""
    lines = _reader(spark, files_per_batch).option("lineSep", "\n").text(folder)
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)
