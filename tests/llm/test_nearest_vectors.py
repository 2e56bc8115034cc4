"""Nearest neighbours against a full comparison, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np

from tillroll.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def full_comparison(vectors: dict[int, np.ndarray], queries, k: int) -> dict[int, list[tuple[float, int]]]:
    ids, table = np.array(list(vectors)), np.stack(list(vectors.values())).astype(float)
    found = {}
    for q in queries:
        scores = table @ vectors[q].astype(float)
        found[q] = sorted((-round(s, 12), i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if i != q)[:k]
    return found


def test_neighbours_are_found_also_among_thousands_of_near_copies(spark):
    rng = np.random.default_rng(1)
    table = rng.normal(size=(9000, 24)).astype(np.float32)
    table[:3000] = table[0] + 0.02 * rng.normal(size=(3000, 24))  # a third are near copies
    table[3000:3400] = table[3000]  # and some are the same
    table[3400:4400] *= rng.uniform(0.2, 3, (1000, 1))  # lengths differ
    vectors = dict(enumerate(table))
    docs = spark.createDataFrame([(i, v.tolist(), None) for i, v in vectors.items()], SCHEMA)
    rows = nearest_vectors(docs, "vec_id % 50 = 0").collect()
    expected = full_comparison(vectors, range(0, 9000, 50), 20)
    found = {q: [] for q in expected}
    for r in sorted(rows):
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append((-round(r.score, 12), r.vec_id))
    hits = sum(len(set(found[q]) & set(best)) for q, best in expected.items())
    assert all(len(x) == 20 and x == sorted(x) for x in found.values())
    assert hits >= 0.95 * 20 * len(expected)
    assert all(found[q] == expected[q] for q in range(3000, 3400, 50))  # ties go to the smaller id


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "a"), (1, [0.5, 0.5], None), (2, [0.5, 0.5], None), (3, [-1.0, 1.0], None), (4, None, "b"),
            (5, [0.0, 0.0], None), (6, [nan, 1.0], None), (7, [inf, 1.0], None), (8, [None, 1.0], None), (9, [], None),
            (None, [1.0, 1.0], None), (1, [0.5, 0.5], None), (10, [2.0], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in nearest_vectors(docs, "vec_id in (0, 4, 5, 6)").collect())
    assert found == [(0, 1, 10, 2.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5), (0, 4, 3, -1.0)]
    assert nearest_vectors(docs.limit(0), "vec_id = 0").count() == 0
    assert nearest_vectors(docs.where("vec_id = 0"), "vec_id = 0").count() == 0
