"""Prepares a corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before it kept and
returns documents; the last returns the packed training sequences.  Stages set what the
library expects of a session themselves, as small batches keep Python workers small.  ``sf_dir`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.decontamination import find_benchmark_text
from sensorflow.llm.near_duplicates import group_near_duplicates
from sensorflow.llm.packing import pack_documents
from sensorflow.llm.quality_model import held_out, learn_quality
from sensorflow.llm.quality_rules import learn_rules, text_counts
from sensorflow.session import checkpoint_root, cut_lineage, prepare, remove_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that break the limits or are odd."""
    prepare(spark)
    counted = cut_lineage(docs.select("doc_id", text_counts(F.col("text")).alias("counts")))
    rules = learn_rules(counted, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(rules.keeps(F.col("text"))).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that are more likely bad than good."""
    prepare(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = learn_quality(docs, labels)
    return docs.where(model.score(F.col("text")) >= 0.5).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least ``doc_id``.

    Ids may be missing or repeated, so rows are told apart by numbers of their own.  These are
    written with the rows, as they could differ when computed again."""
    prepare(spark)
    folder = f"{checkpoint_root(spark)}/numbered-{uuid.uuid4().hex}"
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    docs = spark.read.parquet(folder)
    grouped = group_near_duplicates(docs, "row").select("row", "component_id").join(docs.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = grouped.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return docs.join(kept, "row", "left_semi").select(*COLUMNS)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Contaminated documents lose their benchmark passages; one without other text goes."""
    prepare(spark)
    found = find_benchmark_text(docs.select(*COLUMNS), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    rest = F.col("benchmark.rest")
    other_text = rest.isNull() | (F.size("benchmark.hits") < F.col("benchmark.n_words"))
    return (found.where(other_text).withColumn("n_chars", F.coalesce(F.length(rest).cast("long"), F.col("n_chars")))
            .withColumn("text", F.coalesce(rest, F.col("text"))).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048."""
    prepare(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``.

    Each stage's result is written below the checkpoint folder, and removed when the next
    stage's is complete; only the last one's stays."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for nth, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{nth}")
        docs = spark.read.parquet(f"{folder}/{nth}")
        if nth:
            remove_folder(spark, f"{folder}/{nth - 1}")
    return docs
