"""Finds the vectors with the largest inner products by one-bit codes.

Vectors are taken relative to their mean, padded with zeros, turned by one random rotation
and reduced to the signs of their components.  With two numbers per vector, its length and how
well its signs point in its direction, the bits tell an estimate of the inner product with any
query and how far the estimate may be off.

Queries meet all vectors in blocks of both.  Within a block, a query's estimates are read
off the packed bits, and only vectors that may still be among its nearest are compared in
full.  Each block passes on a query's nearest; the nearest of all blocks are the result.

Vectors that are null, zero, or hold null or non-finite components take no part, nor do
vectors of another length than most and rows without an id.  Of rows with the same id, one counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.session import cut_lineage

#: Estimates are off by more than the bound in about 3 of 100 cases on either side.
DEVIATIONS = 1.9
#: A query's components are rounded to this many bits.
QUERY_BITS = 4
#: Pairs that are estimated at once: 256 queries with 4,096 vectors.
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 256, 4096


class Codes:
    """One-bit codes of vectors of one length."""

    def __init__(self, mean: np.ndarray):
        self.mean = mean
        self.bits = 64 * ceil(2 * len(mean) / 64)
        random = np.random.default_rng(17).standard_normal((self.bits, self.bits))
        self.rotation = np.linalg.qr(random)[0][:len(mean)]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, lengths relative to the mean, and the share of the length along the signs."""
        turned = (vectors - self.mean) @ self.rotation
        length = np.linalg.norm(turned, axis=1)
        along = np.abs(turned).sum(axis=1) / sqrt(self.bits) / np.maximum(length, 1e-300)
        return np.packbits(turned > 0, axis=1).view(np.uint64), length, np.maximum(along, 1e-9)

    def estimates(self, queries: np.ndarray, codes: np.ndarray, length: np.ndarray, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of all queries with all coded vectors, and by how much they may be off."""
        turned = queries @ self.rotation
        least = turned.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(turned, axis=1, keepdims=True) / (2 ** QUERY_BITS - 1), 1e-300)
        level = np.rint((turned - least) / step).astype(np.uint8)
        total = np.zeros((len(queries), len(codes)), np.float32)
        for bit in range(QUERY_BITS):
            plane = np.packbits(level >> bit & 1, axis=1).view(np.uint64)
            for word in range(self.bits // 64):
                total += np.bitwise_count(plane[:, word, None] & codes[:, word]) * np.float32(1 << bit)
        ones = np.bitwise_count(codes).sum(axis=1)
        along_signs = 2 * (step * total + least * ones) - (step * level + least).sum(axis=1, keepdims=True)
        scale = length / along / sqrt(self.bits)
        size = np.linalg.norm(turned, axis=1, keepdims=True)
        spread = np.sqrt(size ** 2 * (1 - along ** 2).clip(0) + step ** 2 * self.bits / 12)
        return along_signs * scale + queries @ self.mean[:, None], DEVIATIONS * spread * scale


def nearest_in_block(codes: Codes, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids and inner products of each query's ``k`` nearest, other than itself."""
    coded = codes.encode(vectors)
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some, own = queries[first:first + QUERIES_AT_ONCE], query_ids[first:first + QUERIES_AT_ONCE]
        best_of, best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        worst = np.full(len(some), -np.inf)
        for start in range(0, len(vectors), VECTORS_AT_ONCE):
            part = slice(start, start + VECTORS_AT_ONCE)
            guess, off = codes.estimates(some, *(x[part] for x in coded))
            guess[own[:, None] == ids[part]] = -np.inf
            sure = guess - off
            if sure.shape[1] > k:
                worst = np.maximum(worst, np.partition(sure, -k, axis=1)[:, -k])
            of, at = np.nonzero((guess + off >= worst[:, None]) & (guess > -np.inf))
            exact = (some[of] * vectors[part][at]).sum(axis=1)
            best_of, best_ids, best = (np.concatenate(x) for x in ((best_of, of), (best_ids, ids[part][at]), (best, exact)))
            order = np.lexsort((best_ids, -best, best_of))
            place = np.arange(len(order)) - np.searchsorted(best_of[order], best_of[order])
            kept = order[place < k]
            best_of, best_ids, best = best_of[kept], best_ids[kept], best[kept]
            full = np.flatnonzero(place[place < k] == k - 1)
            worst[best_of[full]] = np.maximum(worst[best_of[full]], best[full])
        yield own[best_of], best_ids, best


def usable(vector: str) -> Column:
    """Whether a vector can be compared."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(F.col(vector), finite) & F.exists(F.col(vector), lambda x: x != 0), F.lit(False))


def mean_vector(vectors: DataFrame) -> np.ndarray:
    """Of the vectors in ``vector`` that have the most frequent length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lists = batch.column(0)
            lengths = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy()
            places = np.repeat(lengths, lengths)
            for length in np.unique(lengths).tolist():
                n, total = sums.get(length, (0, 0.0))
                rows = values[places == length].reshape(-1, length)
                sums[length] = n + len(rows), total + rows.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([len(t) for _, t in sums.values()], pa.int32()), pa.array([n for n, _ in sums.values()], pa.int64()),
                                          pa.array([t for _, t in sums.values()], pa.list_(pa.float64()))], names=["length", "n", "total"])

    sums = cut_lineage(vectors.select("vector").mapInArrow(add, "length int, n long, total array<double>"))
    usual = sums.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "length").first()
    if usual is None:
        return np.zeros(0)
    total = sums.where(F.col("length") == usual.length).select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos")
    return total.toArrow()["sum"].to_numpy() / usual.n


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                    queries_per_block: int = 65_536) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each row for
    which ``is_query`` holds; of equally near ones, those with smaller ids.

    Vectors lie in blocks, of which there are as many as a sixteenth of the root of their
    number, so that both the size of a block and what all blocks pass on stay moderate.
    """
    rows = vectors.where(F.col(key).isNotNull() & usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = cut_lineage(rows)
    codes = Codes(mean_vector(rows))
    rows = rows.where(F.size("vector") == len(codes.mean))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = ceil(sqrt(n) / 16) or 1, ceil(asking / queries_per_block) or 1
    shared = vectors.sparkSession.sparkContext.broadcast(codes)  # one rotation matrix

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        found = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((found[:, 0] if len(ids) else ids, ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
        return ids[order], found[order]

    def search(asked: pa.Table, others: pa.Table) -> pa.Table:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(asked) or not len(others):
            return kind.empty_table()
        found = nearest_in_block(shared.value, *read(asked), *read(others), k)
        return pa.Table.from_batches([pa.RecordBatch.from_arrays([pa.array(x) for x in part], schema=kind) for part in found], kind)

    block = lambda of: F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    asked = rows.where("asks").select("id", "vector", block(query_blocks).alias("queries"), every(row_blocks).alias("others"))
    others = rows.select("id", "vector", every(query_blocks).alias("queries"), block(row_blocks).alias("others"))
    tasks = row_blocks * query_blocks
    grouped = [side.repartition(tasks, "queries", "others").groupBy("queries", "others") for side in (asked, others)]
    found = grouped[0].cogroup(grouped[1]).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector of ``folder``."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
