"""Toxicity: a word classifier that neutral mentions of groups don't mislead.

Labelled texts are copied with their identity terms swapped for others of the list.
Training penalises every change that the swap makes to the score, so no group's name
carries the blame for the company it keeps in the labelled texts.

A word counts as a whole and by its beginnings, so that a stem learned from some of its
forms is known in others.  Only whether one occurs counts, not how often.  A null or empty text has no words
and gets the score of the bias alone.  Copies of a text count once in training.
Without labels of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.quality_model import held_out
from sensorflow.llm.texts import Remembered, folded_words

#: Words that name groups of people without judging them; their plurals and singulars count like them.
IDENTITY_TERMS = (
    "woman", "women", "man", "men", "muslim", "jew", "jewish", "christian", "hindu", "buddhist", "black", "white",
    "asian", "african", "latino", "latina", "gay", "lesbian", "bisexual", "straight", "transgender", "disabled",
    "deaf", "blind", "elderly", "immigrant", "refugee")


def signs_of(word: bytes, terms: tuple[str, ...]) -> tuple[str, ...]:
    """The word with an end mark, and its beginnings of three to eight letters.  A form of an
    identity term has only the sign of that term."""
    letters = word.decode()
    for form in (letters, letters.removesuffix("s"), letters.removesuffix("es"), letters + "s"):
        if form in terms:
            return (form + "$",)
    return (letters + "$", *(letters[:n] for n in range(3, min(8, len(letters)) + 1)))


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float
    terms: tuple[str, ...]

    def score(self, text: Column) -> Column:
        """Probability that each whole text is toxic."""
        weights = {sign: weight for sign, weight in self.weights.items() if weight}

        @F.arrow_udf("double")
        def scores(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = Remembered(lambda word: tuple(sign for sign in signs_of(word, self.terms) if sign in weights))
            for texts in parts:
                found = (set().union(*map(known.__getitem__, set(folded_words(t.as_py())))) for t in texts)
                total = np.array([self.bias + sum(weights[sign] for sign in sorted(f)) for f in found], float)
                yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return scores(text)


def swap_terms(rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The mean of each row's copies in which its identity terms are swapped for every term."""
    swapped = rows.copy()
    swapped[:, terms] = rows[:, terms].mean(axis=1, keepdims=True)
    return swapped


def train(rows: np.ndarray, toxic: np.ndarray, terms: np.ndarray, fairness: float = 10.0,
          sparsity: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by proximal gradient steps.

    ``rows`` tell by 0 and 1 which words occur; ``terms`` are the columns of identity
    terms.  ``fairness`` weighs the squared change of the logit under ``swap_terms``,
    ``sparsity`` the absolute weights.
    """
    share = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3)) if len(toxic) else 1e-3
    weights, bias = np.zeros(rows.shape[1], np.float32), np.float32(np.log(share / (1 - share)))
    if not len(toxic) or toxic.min() == toxic.max():
        return weights, bias
    named = rows[rows[:, terms].any(axis=1)]
    change = named - swap_terms(named, terms)
    bend = change.T @ change * (2 * fairness / len(rows))
    steepest = lambda m: float(np.linalg.eigvalsh(m)[-1])
    pace = np.float32(1 / (0.25 * steepest(rows.T @ rows / len(rows)) + 0.25 + steepest(bend)))
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(rows @ ahead + ahead_bias, -30, 30))) - toxic
        moved = ahead - pace * (rows.T @ wrong / len(rows) + bend @ ahead)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        moved_bias = ahead_bias - pace * wrong.mean()
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        pull = (momentum - 1) / following
        ahead, ahead_bias = moved + pull * (moved - weights), moved_bias + pull * (moved_bias - bias)
        weights, bias, momentum = moved, moved_bias, following
    return weights, float(bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   terms: tuple[str, ...] = IDENTITY_TERMS, max_rows: int = 12_000, max_signs: int = 400,
                   fairness: float = 10.0) -> ToxicityModel:
    """Fit on a sample of about ``max_rows`` labelled documents, over the ``max_signs``
    words and beginnings most typical of toxic ones, and the identity terms.  All that occur
    in three of the texts or more are compared for this.  On a tie for the last places the
    first in the alphabet count."""
    marks = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(toxic).alias("_toxic"))
    part = int(1_000_000 * min(1.0, max_rows / max(1, marks.count()))) + 1
    chosen = F.pmod(F.hash(key), F.lit(1_000_000)) < part
    rows = (docs.select(key, F.col(text).alias("text")).where(chosen).join(marks.where(chosen), key)
            .select("text", F.col("_toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("hash"))
            .dropDuplicates(["hash"]).select("text", "toxic")).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts each sign occurs, by kind of text."""
        known, seen = Remembered(lambda word: signs_of(word, terms)), Counter()
        for batch in batches:
            for own, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((sign, kind) for sign in set().union(*map(known.__getitem__, set(folded_words(own)))))
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in seen], pa.string()), pa.array([k for _, k in seen], pa.int32()),
                                          pa.array([*seen.values()], pa.int64())], names=["sign", "toxic", "n"])

    try:
        n, bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        usual = bad / max(n, 1)
        signs = rows.mapInArrow(count, "sign string, toxic int, n long").groupBy("sign").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("toxic")).alias("bad"))
        # How far a sign's share of toxic texts lies above that of all texts, in standard errors.
        excess = (F.col("bad") - usual * F.col("n")) / F.sqrt(F.col("n") * usual * (1 - usual) + 1e-6)
        signs = [row.sign for row in signs.where("n > 2").orderBy(excess.desc(), "sign").limit(max_signs).collect()]
        columns = {s: i for i, s in enumerate(dict.fromkeys([*(f"{t}$" for t in terms), *signs]))}

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Remembered(lambda word: tuple(columns[s] for s in signs_of(word, terms) if s in columns))
            for batch in batches:
                found = [sorted(set().union(*map(known.__getitem__, set(folded_words(t))))) for t in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], names=["places", "toxic"])

        found = rows.mapInArrow(places, "places array<int>, toxic int").toPandas()
    finally:
        rows.unpersist()
    table = np.zeros((len(found), len(columns)), np.float32)
    for row, own in enumerate(found["places"]):
        table[row, own] = 1
    weights, bias = train(table, found["toxic"].to_numpy(np.float32), np.arange(len(terms)), fairness)
    return ToxicityModel({w: float(weights[i]) for w, i in columns.items()}, bias, terms)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document of ``folder``, learned without the held-out labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
