"""Exact top-k search against brute force."""

import numpy as np

from hexfleet.llm.topk import quantised, top_k


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6)], "x") for i in range(300)]
    odd = [(400, None, "x"), (401, [1.0, None] * 3, "x"), (402, [float("nan")] * 6, "x"), (403, [float("inf")] * 6, "x"), (None, [9.0] * 6, "x")]
    vectors = quantised(spark.createDataFrame(rows + odd, "vec_id INT, embedding ARRAY<FLOAT>, id STRING"), "vec_id", "embedding", 4)
    expected = set()
    for i, query, _ in rows[::20]:
        scores = [(-int(16 * np.dot(query, x)), j) for j, x, _ in rows if j != i]
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in top_k(vectors, vectors.filter("id % 20 = 0")).collect()} == expected
    few = vectors.filter("id < 3")
    assert top_k(few, few).count() == 6
    assert top_k(few.limit(0), few).count() == 0


def test_scores_beyond_doubles_are_exact(spark):
    rows = [(1, [2**31 + 1, 3]), (2, [2**31 + 3, 5]), (3, [2**31 + 3, 4])]
    vectors = spark.createDataFrame(rows, "id BIGINT, parts ARRAY<BIGINT>")
    found = top_k(vectors, vectors.filter("id = 1"), k=2).collect()
    assert [tuple(r) for r in found] == [(1, i, j, sum(x * y for x, y in zip(rows[0][1], rows[j - 1][1]))) for i, j in ((1, 2), (2, 3))]
