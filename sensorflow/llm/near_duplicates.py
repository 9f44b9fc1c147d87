"""Groups of documents whose word pairs are nearly the same.

A document's set holds its distinct pairs of neighbouring words (its whole sequence if it
has one word).  Documents are linked when their sets' intersection makes up 80 % of the
union, and grouped by chains of links:

1. Texts with equal sets form one class, so copies are compared once.
2. MinHash samples of a class give band keys and an odd sketch: each sample flips one bit,
   so the bits in which two sketches differ tell how many samples differ.
3. In each bucket of classes with a band key in common, all are compared with one of
   them.  What chains of these links connect gets a common label.
4. Classes whose label isn't the most frequent one of their bucket are compared with all
   of the bucket that have other labels.  So each pair of a bucket is compared or has
   a chain of links already, and large groups of near copies never meet in all pairs.

Each comparison looks at set sizes, then at sketches, then at the full sets.

A row without words or text is linked with nothing.  Rows without an id take the group of
an equal set that has one, else none, and are never the row to keep.  Repeated rows
belong to the same group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.texts import Remembered, numbers, word_hashes
from sensorflow.session import cut_lineage

BANDS, ROWS = 24, 4
SAMPLE_LONGS, SET_LONGS = 8, 16
#: Estimates of similar pairs fall short by more than this about once in a million.
MARGIN = 0.22

_RANDOM = np.random.default_rng(11)
_SCALE, _SHIFT = (_RANDOM.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
_FIRST, _SECOND, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_pairs(known: Remembered, text: str | None) -> np.ndarray:
    """Sorted 64-bit numbers of the distinct pairs of neighbouring words, A-Z lower-cased."""
    words = numbers(known, text.encode().lower().split() if text else [])
    if len(words) > 1:
        words = words[:-1] * _FIRST + words[1:] * _SECOND
    return np.unique(_mixed(words))


def set_numbers(pairs: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers: equal for equal sets, and practically only for them, also among billions."""
    return tuple(int(_mixed(x).sum(dtype=np.uint64).view(np.int64)) for x in (pairs * _SECOND, (pairs ^ _MIX) * _FIRST))


def samples(pairs: np.ndarray) -> np.ndarray:
    """The least value of the set under each of many hash functions."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(pairs), 1024):
        np.minimum(least, (pairs[start:start + 1024, None] * _SCALE + _SHIFT).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    spread = _mixed(least + np.arange(len(least), dtype=np.uint64))
    return _mixed((spread.reshape(BANDS, ROWS) * _SCALE[:ROWS]).sum(axis=1)).view(np.int64)


def parity_bits(values: np.ndarray, longs: int) -> np.ndarray:
    """Bits that an odd number of the values fall on, as 64-bit numbers."""
    odd = np.bincount((values % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches(pairs: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The odd sketch of the samples, then that of the whole set."""
    numbered = _mixed(least * _FIRST + np.arange(len(least), dtype=np.uint64))
    return np.concatenate([parity_bits(numbered, SAMPLE_LONGS), parity_bits(pairs, SET_LONGS)])


def may_be_linked(left: Column, right: Column, n_left: Column, n_right: Column, min_percent: int) -> Column:
    """False only for pairs that sizes or sketches rule out.

    Differing bits of the samples' sketches give an estimate of the similarity.  Those of
    the sets' sketches are never more than the elements that only one set has.
    """
    differ = lambda longs: reduce(Column.__add__, [F.bit_count(left[i].bitwiseXOR(right[i])) for i in longs])
    bits = 64 * SAMPLE_LONGS
    odd = differ(range(SAMPLE_LONGS))
    estimate = 1 + bits / (4.0 * BANDS * ROWS) * F.log(F.greatest(1 - 2.0 * odd / bits, F.lit(1e-9)))
    apart = differ(range(SAMPLE_LONGS, SAMPLE_LONGS + SET_LONGS))
    return ((100 * F.least(n_left, n_right) >= min_percent * F.greatest(n_left, n_right))
            & ((100 + min_percent) * apart <= (100 - min_percent) * (n_left + n_right))
            & (estimate >= min_percent / 100 - MARGIN))


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``n`` (set size), ``one`` and ``two`` (the set's numbers), ``keys`` and ``sketch``."""
    kind = "n long, one long, two long, keys array<long>, sketch array<long>"

    @F.arrow_udf(kind)
    def sign(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_hashes()
        for texts in parts:
            n, sets, keys, bits = [], [], [], []
            for t in texts:
                pairs = word_pairs(known, t.as_py())
                least = samples(pairs)
                n.append(len(pairs))
                sets.append(set_numbers(pairs))
                keys.append(band_keys(least))
                bits.append(sketches(pairs, least))
            lists = [pa.FixedSizeListArray.from_arrays(np.concatenate([np.zeros(0, np.int64), *x]), w).cast(pa.list_(pa.int64()))
                     for x, w in ((keys, BANDS), (bits, SAMPLE_LONGS + SET_LONGS))]
            both = [pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1)]
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), *both, *lists], names=["n", "one", "two", "keys", "sketch"])

    return docs.select(F.col(key).alias("id"), sign(F.col(text)).alias("s")).select("id", "s.*")


def full_sets(docs: DataFrame, key: str, text: str, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``pairs`` for the rows of ``nodes`` (``node``, the
    set's numbers and the ``id`` of a document with this set)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_hashes()
        for batch in batches:
            sets = [(*names, word_pairs(known, t.as_py())) for *names, t in zip(*[c.to_pylist() for c in batch.columns[:3]], batch.column(3))]
            sets = [(node, pairs.view(np.int64)) for node, one, two, pairs in sets if (one, two) == set_numbers(pairs)]  # an id may be repeated
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in sets], pa.int64()), pa.array([p for _, p in sets], pa.list_(pa.int64()))],
                                             names=["node", "pairs"])

    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(nodes, "id")
    return found.select("node", "one", "two", "text").mapInArrow(read, "node long, pairs array<long>").dropDuplicates(["node"])


def linked(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The rows of ``pairs`` (nodes ``a`` and ``b``) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("pairs").alias(f"pairs_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("pairs_a", "pairs_b"))
    union = F.size("pairs_a") + F.size("pairs_b") - shared
    return both.where(100 * shared >= min_percent * union).select("a", "b")


def groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, equal for all nodes that chains of ``links`` connect.

    ``nodes`` has a first ``root`` for each node, equal only where a chain exists.  In each
    round every root joins its least neighbour, until no link leads to another root.  Links
    name roots, not nodes, and move with them: a root's own node may have gone elsewhere
    than the nodes that carry the root.
    """
    def renamed(names: DataFrame, old: str, new: str) -> DataFrame:
        name = lambda end: names.select(F.col(old).alias(end), F.col(new).alias(f"new_{end}"))
        both = links.join(name("a"), "a", "left").join(name("b"), "b", "left")
        both = both.select(F.coalesce("new_a", "a").alias("a"), F.coalesce("new_b", "b").alias("b"))
        return cut_lineage(both.where("a != b").distinct())

    links = renamed(nodes, "node", "root")
    while not links.isEmpty():
        least = (links.union(links.select("b", "a")).groupBy(F.col("a").alias("root")).agg(F.min("b").alias("less"))
                 .where("less < root"))
        least = cut_lineage(least.join(least.select(F.col("root").alias("less"), F.col("less").alias("least")), "less", "left").select(
            "root", F.coalesce("least", "less").alias("less")))
        nodes = cut_lineage(nodes.join(least, "root", "left").select("node", F.coalesce("less", "root").alias("root")))
        links = renamed(least, "root", "less")
    return nodes


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", min_percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (least ``key`` of the group) and ``kept`` (the row
    has that key) for every row of ``docs``."""
    signed = cut_lineage(signatures(docs, key, text))
    classes = signed.where("n > 0").groupBy("one", "two").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "keys", "sketch")])
    classes = cut_lineage(classes.withColumn("node", F.monotonically_increasing_id()))  # written, as it could differ when computed again
    members = classes.select("node", F.explode("keys").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(members.join(buckets, "bucket"))
    nodes = cut_lineage(classes.join(shared.select("node").distinct(), "node"))
    sets = cut_lineage(full_sets(docs, key, text, nodes.select("node", "one", "two", "id")))

    sketch = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    similar = may_be_linked(F.col("sketch_a"), F.col("sketch_b"), F.col("n_a"), F.col("n_b"), min_percent)
    to_centre = shared.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    first = cut_lineage(linked(to_centre.join(sketch("a"), "a").join(sketch("b"), "b").where(similar).select("a", "b"), sets, min_percent))
    labels = (nodes.join(first.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), "node", "left")
              .select("node", F.coalesce(F.least("root", "node"), "node").alias("root")))
    labels = groups(cut_lineage(labels), first)

    # Centres were compared with their whole bucket; of the others, those that lack its most frequent label are compared too.
    others = shared.where("size > 2 and node != centre").select("bucket", "node").join(labels, "node")
    main = (others.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("labels")).where("labels > 1"))
    mixed = cut_lineage(others.join(main, "bucket").join(nodes.select("node", "n", "keys", "sketch"), "node"))
    side = lambda rows, name: rows.select("bucket", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "root", "n", "keys", "sketch")])
    once = F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("bucket")  # not in each bucket that a pair shares
    across = (side(mixed.where("root != main"), "a").join(side(mixed, "b"), "bucket").where((F.col("root_a") != F.col("root_b")) & similar & once)
              .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())
    found = groups(labels, linked(across, sets, min_percent))

    roots = classes.select("node", "one", "two", "id").join(found, "node", "left").select("one", "two", "id", F.coalesce("root", "node").alias("root"))
    least = roots.groupBy("root").agg(F.min("id").alias("component"))
    placed = signed.where("n > 0").select("id", "n", "one", "two").join(roots.join(least, "root").select("one", "two", "component"), ["one", "two"])
    alone = signed.where("n = 0").select("id", "n", F.col("id").alias("component"))
    return placed.select("id", "n", "component").union(alone).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document of ``folder``."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
