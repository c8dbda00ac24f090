"""Source mixing: targets by hand, exact fits by brute force, and whole mixes."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from churnscope.llm.mixing import close_gap, fit_lengths, mix_sources, mixed, shared_budget

SCHEMA = "doc_id long, text string, source string, times string"


def test_shares_stop_at_the_cap_and_are_shared_again():
    assert shared_budget([600, 600, 600], [1, 2, 3], 3) == [300, 600, 900]
    assert shared_budget([10, 990, 0], [3, 1, 5], 3) == [30, 970, 0]
    assert shared_budget([], [], 3) == [] and shared_budget([0], [1], 3) == [0]


def test_gap_is_closed_as_well_as_any_choice_can():
    pick = random.Random(1)
    for _ in range(200):
        lengths = np.array(pick.sample(range(1, 40), 4))
        spare = np.array([pick.randrange(0, 4) for _ in lengths])
        gap = pick.randrange(0, 120)
        taken = close_gap(lengths, spare, gap)
        assert (taken <= spare).all() and (taken >= 0).all()
        best = min(abs(gap - int(np.dot(lengths, c))) for c in itertools.product(*(range(s + 1) for s in spare)))
        assert abs(gap - int(taken @ lengths)) == best


def test_large_budgets_fit_exactly():
    pick = np.random.default_rng(1)
    lengths = np.unique(pick.integers(1, 20_000, 3_000))
    docs = pick.integers(1, 500, len(lengths))
    for share in (0.1, 0.731, 1.0, 2.4, 3.0):
        target = share * float(lengths @ docs)
        taken = fit_lengths(lengths, docs, target, 3)
        assert (taken <= 3 * docs).all() and abs(taken @ lengths - target) <= 1
        assert np.abs(taken / docs - share).max() <= 1.01


def rows():
    pick = random.Random(3)
    made = [(i, "w " * (pick.randrange(1, 60) if i % 3 else 7), pick.choice(["a", "b", "b", "b", None, "Z"]), "x")
            for i in range(5000)]
    return made + [(6000, None, "a", "x"), (6001, "", "new", "x"), (None, "one two", "a", None), (5, made[5][1], "b", "x")]


def test_mix_reaches_its_targets_and_reruns_agree(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = [r.asDict() for r in mix_sources(docs).collect()]
    assert len(got) == len(rows())
    source = dict((r[0], r[2]) for r in rows()[:5000])
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r["times"] <= 3
        if r["doc_id"] in source and r["doc_id"] != 5:
            taken[source[r["doc_id"]]] += r["times"] * r["size"]
            target[source[r["doc_id"]]] = r["target"]
    for s, t in target.items():
        assert taken[s] == pytest.approx(t, abs=200)
    again = mix_sources(docs.repartition(7)).collect()
    assert Counter((r["key"], r["times"]) for r in got) == Counter((r.key, r.times) for r in again)


def test_mixed_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(rows()[:300], SCHEMA)
    times = {r.doc_id: r.times for r in mix_sources(docs).collect()}
    out = mixed(docs)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == Counter({k: v for k, v in times.items() if v})


def test_copies_of_a_row_share_their_repeats(spark):
    made = [(1, "one two three", "a", str(i)) for i in range(50)] + [(1, "one two three", "b", str(i)) for i in range(40)]
    docs = spark.createDataFrame(made + [(2, "one two", "c", "0")] * 10, SCHEMA).repartition(5)
    times = Counter()
    for r in mix_sources(docs, weights=(1, 4, 1)).collect():
        times[r.doc_id, r.source] += r.times
    out = mixed(docs, weights=(1, 4, 1)).collect()
    assert 0 < times[1, "a"] < 25 and Counter((r.doc_id, r.source) for r in out) == times
    assert max(Counter(r.times for r in out if r.source == "a").values()) == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).collect() == [] and mixed(empty).collect() == []
