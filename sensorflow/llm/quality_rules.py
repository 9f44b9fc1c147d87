"""Quality rules: fixed limits on a text's statistics, then an isolation forest.

Each statistic counts by how far it leaves the range usual among documents
labelled good.  The forest splits these distances at random; a document that few
splits set apart from the others is odd.  How odd is too odd is read off all
labelled rows: at most a given share of the documents labelled good may go.

A null or empty text has no words and breaks the limits.  Repeated rows are judged
alike, one result for each.  Without usable labels only the fixed limits count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import spaced_words
from sensorflow.session import cut_lineage

SYMBOLS = "#*$%&|<>"
_UPPER = bytes(range(0x41, 0x5B))
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_DIGITS = b"0123456789"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks", "n_digits")
SHARES = 7


def count_repeats(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    inside = np.zeros(len(words), bool)
    again = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        inside[shift:shift + len(windows)] |= again
    return int(inside.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; all 0 for a null one."""
    if not text:
        return (0,) * len(COUNTS)
    raw, words = text.encode(), spaced_words(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    without = lambda kind: len(raw) - len(raw.translate(None, kind))
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), count_repeats(words),
            len(lines), without(_UPPER), without(_MARKS), without(_DIGITS))


def count_texts(texts: pa.Array) -> np.ndarray:
    return np.array([count_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))


def text_counts(text: Column) -> Column:
    """For every text a struct of ``COUNTS`` and its ``shares``."""
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS) + ", shares array<double>")
    def counts(texts: pa.Array) -> pa.Array:
        rows = count_texts(texts)
        each = pa.FixedSizeListArray.from_arrays(shares(rows).ravel(), SHARES).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([*map(pa.array, rows.T), each], names=[*COUNTS, "shares"])

    return counts(text)


def breaks_limits(counts, min_words: int = 50, max_repeat_percent: int = 50):
    """True for texts that are too short or mostly repeat themselves.

    ``counts`` gives a column or an array for each of ``COUNTS``; so is the result."""
    n = counts["n_words"]
    return (n < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * n)


def shares(counts: np.ndarray) -> np.ndarray:
    """Statistics free of the text's length, one column each, from ``COUNTS``."""
    words, chars, symbols, dup, repeat, lines, upper, marks, digits = counts.astype(float).T
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([chars / words, symbols / words, dup / lines, repeat / words, upper / chars,
                     marks / words, digits / chars], axis=1)


class Forest(NamedTuple):
    """Trees as heaps: node n has children 2n + 1 and 2n + 2; feature -1 is a leaf."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    usual: float


def _usual_length(rows: float) -> float:
    """Mean path length of an unsuccessful search among so many rows."""
    return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (np.log(rows - 1) + np.euler_gamma - (rows - 1) / rows)


def grow_forest(rows: np.ndarray, trees: int, tree_rows: int, seed: int) -> Forest:
    """Isolation trees, each over ``tree_rows`` of ``rows`` drawn at random."""
    rng = np.random.default_rng(seed)
    size = min(tree_rows, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    nodes = 2 ** (depth + 1) - 1
    feature, split, length = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        todo = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
        while todo:
            node, level, own = todo.pop()
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
            open_features = np.flatnonzero(high > low)
            if level == depth or not len(open_features):
                length[tree, node] = level + _usual_length(len(own))
                continue
            f = rng.choice(open_features)
            at = rng.uniform(low[f], high[f])
            feature[tree, node], split[tree, node] = f, at
            todo += [(2 * node + 1, level + 1, own[own[:, f] <= at]), (2 * node + 2, level + 1, own[own[:, f] > at])]
    return Forest(feature, split, length, _usual_length(size) or 1.0)


def oddness(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """0 to 1 for each row; the shorter its mean path, the higher."""
    total, each = np.zeros(len(rows)), np.arange(len(rows))
    for feature, split, length in zip(forest.feature, forest.split, forest.length):
        node = np.zeros(len(rows), int)
        for _ in range(int(np.log2(len(feature) + 1)) - 1):
            f = feature[node]
            node = np.where(f < 0, node, 2 * node + 1 + (rows[each, f] > split[node]))
        total += length[node]
    return 2.0 ** (-total / len(forest.feature) / forest.usual)


class Rules(NamedTuple):
    """What is learned from labelled documents; ``most`` is the highest oddness kept."""

    low: np.ndarray
    high: np.ndarray
    forest: Forest | None
    most: float

    def oddness(self, shares_column: Column) -> Column:
        """0 to 1 for every array of shares."""
        if self.forest is None:
            return F.lit(0.0)

        @F.arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            values = np.asarray(rows.flatten(), float).reshape(-1, SHARES)
            return pa.array(oddness(self.forest, beyond(values, self.low, self.high)))

        return score(shares_column)

    def keeps(self, text: Column) -> Column:
        """Whether each whole text follows all rules; it is counted and judged in one pass."""
        @F.arrow_udf("boolean")
        def kept(texts: pa.Array) -> pa.Array:
            rows = count_texts(texts)
            fine = ~breaks_limits(dict(zip(COUNTS, rows.T)))
            if self.forest is not None:
                fine &= oddness(self.forest, beyond(shares(rows), self.low, self.high)) <= self.most
            return pa.array(fine)

        return kept(text)


def beyond(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each value leaves its usual range, in widths of that range."""
    return (np.maximum(rows - high, 0) + np.minimum(rows - low, 0)) / np.maximum(high - low, 1e-6)


def learn_rules(counted: DataFrame, labels: DataFrame, key: str = "doc_id", good: str = "quality",
                trees: int = 100, tree_rows: int = 256, tail: float = 0.001,
                max_good_loss: float = 0.001, seed: int = 17) -> Rules:
    """Rules from ``counted`` (``key`` and ``counts``) and ``labels`` (``key``, ``good``: 1 or 0).

    The usual range leaves out ``tail`` of the good rows on either side.  The trees
    grow over a sample of about ``trees * tree_rows`` labelled rows, the only thing
    fitted on a sample; range and threshold come from all labelled rows.
    """
    marks = labels.where(F.col(good).isNotNull()).groupBy(key).agg(F.min(good).alias("_good"))
    rows = cut_lineage(counted.where(~breaks_limits(F.col("counts"))).join(marks, key)
                       .select(F.col("counts.shares").alias("shares"), "_good", F.hash(key).alias("_hash")))
    ranges = rows.where("_good = 1").agg(F.count("*").alias("n"), *[
        F.percentile_approx(F.col("shares")[i], [tail, 1 - tail], 10_000).alias(f"p{i}") for i in range(SHARES)]).first()
    if not ranges["n"]:
        return Rules(np.zeros(SHARES), np.zeros(SHARES), None, 1.0)
    low, high = np.array([ranges[f"p{i}"] for i in range(SHARES)]).T
    part = min(1.0, trees * tree_rows / rows.count())
    sample = rows.where(F.pmod("_hash", F.lit(1_000_000)) < int(1_000_000 * part) + 1).select("shares", "_hash").toPandas()
    sample = np.array(sorted(map(list, sample["shares"])), float).reshape(-1, SHARES)
    if not len(sample):
        return Rules(low, high, None, 1.0)
    rules = Rules(low, high, grow_forest(beyond(sample, low, high), trees, tree_rows, seed), 1.0)
    steps = (rows.where("_good = 1").groupBy(F.ceil(rules.oddness(F.col("shares")) * 10_000).alias("step"))
             .count().orderBy(F.desc("step")).collect())
    allowed, most = max_good_loss * ranges["n"], 10_000
    for step, count in steps:
        most = step
        allowed -= count
        if allowed < 0:
            break
    return rules._replace(most=most / 10_000)


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = cut_lineage(docs.select("doc_id", text_counts(F.col("text")).alias("counts")))
    rules = learn_rules(counted, spark.read.parquet(f"{folder}/labels.parquet"))
    counts = F.col("counts")
    return (counted.withColumn("oddness", rules.oddness(counts["shares"]))
            .select("doc_id", *[counts[name].alias(name) for name in COUNTS[:5]],
                    breaks_limits(counts).alias("base_failed"),
                    (~breaks_limits(counts) & (F.col("oddness") <= rules.most)).alias("kept"), "oddness"))
