"""Nearest vectors against brute force, with ties, odd vectors and few candidates."""

import numpy as np

from cadenza.llm.vectors import nearest

SCHEMA = "id long, v array<double>"


def test_recall_against_brute_force(spark):
    v = np.random.default_rng(2).standard_normal((1500, 48))
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], SCHEMA).repartition(3)
    got = nearest(rows.where("id % 50 = 0"), rows).collect()
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        s = u @ u[q]
        s[q] = -2
        hits += len(set(np.argsort(-s)[:5].tolist()) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.98 * 150 and len(got) == 150


def test_ties_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (5, [2.0, 0.0]), (3, [1.0, 0.0]), (7, [0.0, 0.0]), (8, None), (9, [1.0, None]), (10, [float("nan"), 1.0]), (11, [1.0]), (12, [0.0, 1.0])]
    t = spark.createDataFrame(rows, SCHEMA)
    got = nearest(t.where("id = 0 or id = 7"), t).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 3), (0, 2, 5), (0, 3, 12)]
    assert nearest(t.limit(0), t).count() == 0
