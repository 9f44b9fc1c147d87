"""Word jobs over the text_lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import text
from sensorflow.operators.scan import Chunking
from sensorflow.sources import tables

# Reference SQL (DuckDB): tokens with Java split semantics.
TOKENS_SQL = """
WITH s AS (
  SELECT line_id, line, regexp_replace(line, ' +$', '') AS stripped FROM text_lines
), a AS (
  SELECT line_id,
         CASE WHEN line = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, ' ') END AS words
  FROM s
)
SELECT line_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position, unnest(words) AS word
FROM a
"""

TOKENIZE_WORDS_SQL = TOKENS_SQL

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({TOKENS_SQL}) t GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM ({TOKENS_SQL}) t
"""


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into words on single spaces, with positions."""
    return text.tokenize(tables.text_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every word over all lines."""
    return text.word_count(tokenize_words(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, the running total of its word in (line_id, position) order."""
    lines = tables.text_lines(spark, folder)
    chunking = Chunking.plan(lines, "line_id")
    tokens = text.tokenize(chunking.apply(lines), keep=("_chunk",))
    return text.running_word_count(tokens, chunking)
