"""Near-duplicate components against comparing all pairs."""

import random

import numpy as np
import pytest

from churnscope.llm.jaccard_join import adaptive_prefix, near_duplicates

SCHEMA = "doc_id long, text string, node string"


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, row in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None]
        out.append((row[0], len(sets[i]), min(ids, default=None)))
    return sorted(out, key=repr)


def run(spark, rows, size, percent):
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent)
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=repr)


def test_prefixes_of_linked_sets_share_the_tokens_asked_for():
    pick = np.random.default_rng(2)
    for _ in range(2000):
        size = int(pick.integers(1, 60))
        a = pick.choice(90, size, replace=False).astype(np.uint64)
        b = np.unique(np.r_[a[int(pick.integers(0, size // 5 + 1)):], pick.integers(0, 90, 3).astype(np.uint64)])
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * (len(a) + len(b) - common):
            (x, asked), (y, also) = (adaptive_prefix(s, (s % np.uint64(7) + np.uint64(1)).astype(int), 80) for s in (a, b))
            assert len(np.intersect1d(x, y)) >= min(asked, also)


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_equals_all_pairs(spark, size, percent):
    pick = random.Random(size)
    common = [f"c{i}" for i in range(30)]
    rows = []
    for base in range(25):
        words = [f"{base % 3}w{pick.randrange(400)}" for _ in range(pick.randrange(1, 120))] + common * (base % 2)
        for _ in range(pick.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(pick.randrange(0, 5)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(99)}"
            rows.append((pick.randrange(10_000), " ".join(copy).upper() if pick.random() < .2 else "\n".join(copy), "x"))
    rows += [(1, None, "x"), (2, "", "x"), (3, " ", None), (4, "one two", "x"), (5, "One  two", "x"), (6, "two one", "x"),
             (None, "one two", "x"), (None, "alone here", "x"), (4, "one two", "x"), (7, "again " * 50, "x")]
    assert run(spark, rows, size, percent) == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert run(spark, [], 5, 80) == []
