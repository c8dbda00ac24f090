"""Vector search against comparing all vectors."""

import numpy as np

from churnscope.llm.vector_search import search

SCHEMA = "vec_id long, embedding array<float>, vector string"


def exact(vectors, query, k):
    ids = np.array([i for i in sorted(vectors) if i != query])
    scores = np.stack([vectors[i] for i in ids]) @ vectors[query]
    order = np.lexsort((ids, -np.round(scores, 10)))[:k]
    return ids[order].tolist(), scores[order]


def test_finds_nearly_all_neighbours_and_settles_ties(spark):
    random = np.random.default_rng(1)
    groups = random.normal(size=(12, 16))
    data = {i: (groups[i % 12] + random.normal(size=16) * 0.4).astype(np.float32).astype(float) for i in range(3000)}
    data |= {i: data[0] for i in range(3000, 4000)}
    rows = [(i, v.tolist(), "x") for i, v in data.items()]
    rows += [(9000, None, "x"), (9020, [0.0] * 16, "x"), (9040, [float("nan")] * 16, None), (9060, [1.0, None] * 8, "x"),
             (9080, [float("inf")] * 16, "x"), (9100, [1.0], "x"), (None, [1.0] * 16, "x"), rows[20]]
    found = {}
    for r in search(spark.createDataFrame(rows, SCHEMA), leaf_size=60).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in data if i % 20 == 0}
    hits = 0
    for query, got in found.items():
        ids, scores = exact(data, query, 20)
        assert [r.rank for r in got] == list(range(1, 21)) and query not in [r.vec_id for r in got]
        assert np.allclose([r.score for r in got], [data[r.vec_id] @ data[query] for r in got], rtol=0, atol=1e-12)
        hits += len(set(ids) & {r.vec_id for r in got})
    assert hits >= 0.9 * 20 * len(found)
    # All copies of vector 0 score alike: the smallest ids come first.
    assert [r.vec_id for r in found[3500]][:20] == exact(data, 3500, 20)[0]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x"), (2, [-1.0, 0.0], "x")], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in search(few).collect()] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert search(few.limit(0)).collect() == []
