"""Approximate and exact nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from zscorer.llm.graph_search import nearest
from zscorer.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<double>"


def best(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_small_tables_are_searched_whole_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(60, 3)), 1) + 0.05
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 40, axis=0)])
    ids = np.arange(len(vectors))
    odd = [(900, None), (901, [0.0, 0.0, 0.0]), (902, [float("nan"), 1.0, 1.0]), (903, [None, 1.0, 1.0]), (904, []), (905, [1.0, 2.0]), (None, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame([*zip(ids.tolist(), vectors.tolist()), *odd], SCHEMA).selectExpr("*", "1 as v", "2 as size", "3 as shard")
    got = by_query(nearest(df, F.col("vec_id") % 10 == 0, 5).collect())
    assert {q: [i for i, _ in r] for q, r in got.items()} == {q: [i for i, _ in best(ids, vectors, q, 5)] for q in range(0, 100, 10)}
    assert nearest(df.limit(0), F.lit(True), 5).count() == 0


def test_recall_with_clusters_copies_and_vectors_of_any_length(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 12_000)] + rng.normal(size=(12_000, 16)) * 0.3
    vectors *= rng.uniform(0.5, 3, size=(12_000, 1))
    vectors[6_000:9_000] = vectors[5]
    ids = np.arange(12_000)
    df = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), SCHEMA)
    got = by_query(nearest(df, F.col("vec_id") % 100 == 0, 10).collect())
    found = total = 0
    for q in range(0, 12_000, 100):
        want = best(ids, vectors, q, 10)
        assert len(got[q]) == 10 and all(abs(s - vectors[q] @ vectors[i]) < 1e-9 for i, s in got[q])
        found += len({i for i, _ in want} & {i for i, _ in got[q]})
        total += 10
    assert found / total >= 0.9


def test_exact_search_with_large_components(spark):
    rng = np.random.default_rng(6)
    vectors = rng.uniform(-1e6, 1e6, size=(80, 16))
    whole = [[int(np.floor(64 * x)) for x in v] for v in vectors]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    got = by_query(top_k(df, F.col("vec_id") < 8, 5).collect())
    for q in range(8):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:5]]
