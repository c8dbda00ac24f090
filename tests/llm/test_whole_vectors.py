"""Codes, whitening and exact search of embeddings, against plain versions of the same rules."""

import numpy as np
import pytest

from churnscope.llm import exact_search, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, code string, row string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None if (i or 0) % 5 == 0 else i % 3, "x", "y", "z") for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Made-up embeddings with a frequent vector, a repeated row, large numbers and unusable rows."""
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=16).astype(np.float32).tolist()) for i in range(600)]
    rows += [(i, rows[7][1]) for i in range(600, 900)] + [rows[50]]
    return rows, [(1000, None), (1050, [None] * 16), (1100, [float("nan")] * 16), (1150, [float("-inf")] + [0.0] * 15)]


def whole(rows, scale):
    return [(i, [int(np.floor(float(c) * scale)) for c in v]) for i, v in rows]


def plain_codes(rows, parts, entries, rounds):
    rows = sorted(rows)
    length = len(rows[0][1]) // parts
    codes, books = [[] for _ in rows], []
    errors = [0] * len(rows)
    for p in range(parts):
        cut = [v[p * length:(p + 1) * length] for _, v in rows]
        book = cut[:entries]
        for turn in range(rounds + 1):
            near = [min((sum((a - b) ** 2 for a, b in zip(c, e)), i) for i, e in enumerate(book)) for c in cut]
            if turn < rounds:
                for i in range(len(book)):
                    own = [c for c, (_, at) in zip(cut, near) if at == i]
                    if own:
                        book[i] = [sum(x) // len(own) for x in zip(*own)]
        books.append(book)
        for at, (error, i) in enumerate(near):
            codes[at].append(i)
            errors[at] += error
    return sorted((i, c, e) for (i, _), c, e in zip(rows, codes, errors)), books


@pytest.mark.parametrize("size", [1, 2 ** 15])
def test_codes_equal_the_plain_version(spark, vectors, size):
    good = [(i, [c * size for c in v]) for i, v in vectors[0]]
    found = vector_codes.compress(table(spark, good + vectors[1]), keep=("vec_id", "label"), rounds=3)
    codes, books = plain_codes(whole(good, 4096), 8, 16, 3)
    assert found.codebooks == books
    assert sorted((r.vec_id, r.code, r.error) for r in found.rows.collect()) == codes


def test_codes_of_few_and_no_vectors(spark):
    few = vector_codes.compress(table(spark, [(2, [0.5]), (1, [0.25, 1.0]), (None, [])]))
    # Filled up to eight components; the row without an id comes last and equals no other.
    assert sorted((r.vec_id or 9, r.code, r.error) for r in few.rows.collect()) == [
        (1, [0] * 8, 0), (2, [1] + [1] + [0] * 6, 0), (9, [2, 1] + [0] * 6, 0)]
    none = vector_codes.compress(table(spark, [(1, None)]))
    assert none.codebooks == [] and none.rows.collect() == []


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, vectors, weigh_copies):
    rows = whole(vectors[0], 256)
    fit = np.array([v for _, v in rows] if weigh_copies else sorted({tuple(v) for _, v in rows}))
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = {i: (np.array(v) - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4]) for i, v in rows}
    got = whitening.whiten(table(spark, vectors[0] + vectors[1]), weigh_copies=weigh_copies).collect()
    assert sorted(r.vec_id for r in got) == sorted(i for i, _ in rows)
    signs = np.sign(np.array(got[0].whitened) * want[got[0].vec_id])
    numbers = dict(rows)
    for r in got:
        assert np.allclose(np.array(r.whitened) * signs, want[r.vec_id], rtol=0, atol=1e-9)
        assert r.n == len(fit) and r.deviation == sum((r.n * x - s) ** 2 for x, s in zip(numbers[r.vec_id], fit.sum(0).tolist()))
        assert np.allclose(r.explained, variance[::-1][:4] / variance.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    one = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 0, [0.0, 0.0], [0.0, 0.0], 1.0)] * 2
    assert whitening.whiten(table(spark, [(1, None)])).collect() == []


def plain_neighbours(rows, every, k):
    found = []
    for at, (query, q) in enumerate(rows):
        if query is not None and query % every == 0:
            near = sorted((-sum(a * b for a, b in zip(q, v)), i) for n, (i, v) in enumerate(rows) if n != at and i is not None)
            found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(near[:k])]
    return sorted(found)


@pytest.mark.parametrize("block, size", [(2 ** 19, 1), (1000, 1), (2000, 2 ** 20)])
def test_search_equals_comparing_all(spark, vectors, monkeypatch, block, size):
    monkeypatch.setattr(exact_search, "BLOCK", block)
    good = [(i, [c * size for c in v]) for i, v in vectors[0]] + [(None, [1.0] * 16)]
    got = exact_search.search(table(spark, good + vectors[1]))
    assert sorted(map(tuple, got.collect())) == plain_neighbours(whole(good, 256), 50, 5)


def test_search_among_few_and_no_vectors(spark):
    few = exact_search.search(table(spark, [(0, [1.0, 0.0]), (50, [0.5]), (2, [-1.0, 0.0])]))
    assert sorted(map(tuple, few.collect())) == [(0, 1, 50, 32768), (0, 2, 2, -65536), (50, 1, 0, 32768), (50, 2, 2, -32768)]
    assert exact_search.search(table(spark, [(0, None)])).collect() == []
    assert exact_search.search(table(spark, [(0, [1.0])])).collect() == []
