"""Word tokenising and counting over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import java_split
from sensorflow.operators.scan import CHUNK, Chunking, keyed_running_sums


def tokenize(df: DataFrame, line: str = "line", line_id: str = "line_id",
             delimiter: str = " ", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``line_id, position, word`` (plus the ``keep`` columns).

    Splits at every ``delimiter`` the way Java's ``String.split`` does; no other
    character separates, and case, punctuation and accents are kept."""
    return df.select(line_id, F.posexplode(java_split(line, delimiter)).alias("position", "word"),
                     *keep)


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of every distinct word (exact string).  Counts combine
    map-side, so a very frequent word costs one row per task in the shuffle."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, chunking: Chunking, word: str = "word",
                       order: tuple[str, ...] = ("line_id", "position")) -> DataFrame:
    """Per token, the number of tokens of the same word at or before it in
    ``order``.  Expects ``_chunk`` planned on the first order column."""
    if CHUNK not in tokens.columns:
        tokens = chunking.apply(tokens)
    out = keyed_running_sums(tokens, [word], list(order), {"running_count": F.lit(1)}, chunking)
    return out.select(*order, word, F.col("running_count").cast("bigint").alias("running_count"))
