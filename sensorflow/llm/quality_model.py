"""Quality classifier: random-indexing word vectors, pooled, and a small network.

Every word has an index vector, a few random signs among zeros.  A word's vector
is the sum of its neighbours' index vectors over the whole corpus.  A document's
features are mean and spread of its words' vectors; a network of two layers turns
them into a probability, whose temperature is set on rows kept out of its training.

Words are runs of letters, digits or marks, with A-Z apart from a-z.  They share a given
number of vectors by hash, so that the table of vectors has the same size for any
corpus; a larger vocabulary deserves more of them.  A null or empty text has features of 0 and is scored like any other.
Without labels of both kinds every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import Remembered, numbers

WIDTH = 32
SIGNS = 4
_WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def slots(known: Remembered, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words' slots of all texts in one row, and each text's number of words."""
    each = [numbers(known, _WORD.findall(t or ""), np.int64) for t in texts]
    return np.concatenate([np.zeros(0, np.int64), *each]), np.fromiter(map(len, each), np.int64, len(each))


def word_slots(n_vectors: int) -> Remembered:
    return Remembered(lambda word: xxhash.xxh3_64_intdigest(word) % n_vectors)


def index_vectors(n_vectors: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """For each slot the places of its signs, and the signs."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, WIDTH, (n_vectors, SIGNS)), rng.choice([-1.0, 1.0], (n_vectors, SIGNS))


def learn_word_vectors(texts: DataFrame, text: str = "text", n_vectors: int = 1 << 15) -> np.ndarray:
    """Vectors of unit length by slot, from all rows of ``texts``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (places, signs) = word_slots(n_vectors), index_vectors(n_vectors)
        total = np.zeros(n_vectors * WIDTH)
        parts = (batch.column(0)[at:at + 1000] for batch in batches for at in range(0, batch.num_rows, 1000))
        for part in parts:  # the arrays below are many times as large as the texts
            each, sizes = slots(known, part.to_pylist())
            joined = np.ones(max(len(each) - 1, 0), bool)
            ends = np.cumsum(sizes)[:-1]
            joined[ends[(ends > 0) & (ends < len(each))] - 1] = False
            left, right = each[:-1][joined], each[1:][joined]
            for word, other in ((left, right), (right, left)):
                for i in range(SIGNS):
                    total += np.bincount(word * WIDTH + places[other, i], signs[other, i], n_vectors * WIDTH)
        table = total.reshape(n_vectors, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)],
                                         names=["slot", *(f"v{i}" for i in range(WIDTH))])

    sums = (texts.select(text)
            .mapInArrow(gather, "slot long, " + ", ".join(f"v{i} double" for i in range(WIDTH)))
            .groupBy("slot").agg(*[F.sum(f"v{i}").alias(f"v{i}") for i in range(WIDTH)]).toPandas().to_numpy(float))
    table = np.zeros((n_vectors, WIDTH))
    table[sums[:, 0].astype(int)] = sums[:, 1:]
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(vectors: np.ndarray, each: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of each text's words."""
    out = np.zeros((len(sizes), 2 * WIDTH), np.float32)
    start = 0
    for row, size in enumerate(sizes):
        if size:
            own = vectors[each[start:start + size]]
            out[row, :WIDTH] = own.mean(axis=0)
            out[row, WIDTH:] = own.std(axis=0)
            start += size
    return out


class Network(NamedTuple):
    """Standardised features, a hidden layer of tanh, a logit over a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.centre) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def train_network(rows: np.ndarray, good: np.ndarray, units: int = 24, epochs: int = 40,
                  decay: float = 1e-4, seed: int = 3) -> Network:
    """Fit on four fifths of the rows, set the temperature on the rest."""
    if len(rows) < 10 or good.min() == good.max():
        share = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
        flat = np.zeros(2 * WIDTH)
        return Network(flat, flat + 1, np.zeros((2 * WIDTH, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    kept_out, used = order[:len(rows) // 5], order[len(rows) // 5:]
    centre, scale = rows[used].mean(axis=0), rows[used].std(axis=0) + 1e-4
    x, y = (rows[used] - centre) / scale, good[used].astype(float)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), rng.normal(0, units ** -0.5, units), np.zeros(1)]
    mean, square, step = [w * 0 for w in weights], [w * 0 for w in weights], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            a = np.tanh(x[part] @ weights[0] + weights[1])
            wrong = (1 / (1 + np.exp(-np.clip(a @ weights[2] + weights[3], -30, 30))) - y[part]) / len(part)
            back = np.outer(wrong, weights[2]) * (1 - a * a)
            slopes = [x[part].T @ back + decay * weights[0], back.sum(axis=0), a.T @ wrong + decay * weights[2], wrong.sum(keepdims=True)]
            step += 1
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    net = Network(centre, scale, weights[0], weights[1], weights[2], float(weights[3][0]))
    logits, truth = net.logits(rows[kept_out]), good[kept_out]
    loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
    return net._replace(temperature=float(min(np.geomspace(0.25, 8, 60), key=loss)))


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Probability that each whole text is good."""
        @F.arrow_udf("double")
        def scores(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = word_slots(len(self.vectors))
            for texts in parts:
                yield pa.array(self.network.scores(pool(self.vectors, *slots(known, texts.to_pylist()))).astype(float))

        return scores(text)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  good: str = "quality", max_rows: int = 20_000, n_vectors: int = 1 << 15) -> QualityModel:
    """``n_vectors`` word vectors from all ``docs``; the network from a sample of about
    ``max_rows`` of the documents that ``labels`` covers."""
    vectors = learn_word_vectors(docs, text, n_vectors)
    marks = labels.where(F.col(good).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min(good).alias("_good"))
    part = int(1_000_000 * min(1.0, max_rows / max(1, marks.count()))) + 1
    chosen = F.pmod(F.hash(key), F.lit(1_000_000)) < part

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_slots(n_vectors)
        for batch in batches:
            rows = pool(vectors, *slots(known, batch.column(0).to_pylist()))
            lists = pa.FixedSizeListArray.from_arrays(rows.ravel(), 2 * WIDTH).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], names=["features", "good"])

    found = (docs.select(key, text).where(chosen).join(marks.where(chosen), key).select(text, F.col("_good").cast("int"))
             .mapInArrow(features, "features array<float>, good int").toPandas())
    rows = np.array([*found["features"]], float).reshape(-1, 2 * WIDTH)
    order = np.lexsort((*rows.T[:4], found["good"]))  # the same network however Spark orders the rows
    return QualityModel(vectors, train_network(rows[order], found["good"].to_numpy()[order]))


def held_out(key: Column) -> Column:
    """True for the fold of documents whose labels are kept for tests."""
    return F.crc32(key.cast("string")) % 4 == 2


def quality_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of ``folder``, learned without the held-out labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
