"""Vector search against comparing everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm.nearest_vectors import nearest_vectors, nearest_vectors_report
from tests.conftest import sf_dir


def plain(ids, vectors, k, every):
    found = {}
    for query in [i for i in ids if i % every == 0]:
        scores = (vectors * vectors[ids.index(query)]).sum(axis=1)
        found[query] = [(i, s) for s, i in sorted((-s, i) for s, i in zip(scores, ids) if i != query)[:k]]
    return {q: [(i, -s) for i, s in rows] for q, rows in found.items()}


def recall(rows, want, k):
    got = {}
    for r in sorted(rows):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == {q for q, near in want.items() if near}
    for query, near in got.items():
        exact = dict(want[query])
        assert len(near) == len(exact) and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(i != query for i, _ in near)
        assert all(abs(exact[i] - s) < 1e-12 for i, s in near if i in exact)
    return np.mean([len({i for i, _ in near} & {i for i, _ in want[q]}) / len(near) for q, near in got.items()])


def test_stored_vectors(spark):
    rows = spark.read.parquet(f"{sf_dir('0.1')}/embeddings.parquet").toArrow()
    ids, vectors = rows["vec_id"].to_pylist(), np.array(rows["embedding"].to_pylist(), np.float64)
    assert recall(nearest_vectors_report(spark, sf_dir("0.1")).collect(), plain(ids, vectors, 20, 20), 20) > 0.97


@pytest.mark.parametrize("queries_per_block", [7, 65_536])
def test_far_from_the_origin_and_of_any_length(spark, queries_per_block):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((900, 10)) * rng.exponential(1, (900, 1)) + 3).astype(np.float32).astype(np.float64)
    vectors[100:140] = vectors[100]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    rows = nearest_vectors(df, F.col("vec_id") % 10 == 0, 5, queries_per_block=queries_per_block).collect()
    assert recall(rows, plain(list(range(900)), vectors, 5, 10), 5) > 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 1.0]), (20, [1.0, 1.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0, 2.0, 3.0]), (None, [5.0, 5.0]), (40, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0, 20)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 2.0), (0, 2, 20, 1.0), (0, 3, 1, 0.5), (20, 1, 2, 3.0), (20, 2, 0, 1.0), (20, 3, 1, 1.0)]
    assert nearest_vectors(df.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest_vectors(df.where("false"), F.lit(True)).count() == 0
