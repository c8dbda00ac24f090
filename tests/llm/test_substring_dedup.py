"""Substring removal against a brute-force count of every window."""

import random
from collections import Counter

from churnscope.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, key string"


def brute_force(rows, size):
    texts = [(r[1] or "").encode().split() for r in rows]
    starts = Counter(tuple(t[i:i + size]) for t in texts for i in range(len(t) - size + 1))
    out = []
    for row, words in zip(rows, texts):
        gone = {j for i in range(len(words) - size + 1) if starts[tuple(words[i:i + size])] > 1
                for j in range(i, i + size)}
        out.append((row[0], len(words), len(gone),
                    b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=repr)


def run(spark, rows, **kw):
    return sorted(map(tuple, remove_repeats(spark.createDataFrame(rows, SCHEMA), **kw).collect()), key=repr)


def test_equals_brute_force_on_overlapping_passages(spark):
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(80)]
    rows = []
    for i in range(60):
        words = [f"w{pick.randrange(3000)}" for _ in range(pick.randrange(0, 90))]
        for _ in range(pick.randrange(0, 3)):
            a = pick.randrange(0, 60)
            words += passage[a:a + pick.randrange(5, 40)] + [f"é{pick.randrange(9)}"]
        rows.append((i, pick.choice([" ", "\n", "  \t"]).join(words), "x"))
    rows += [(100, "a " * 70, "x"), (101, "a b " * 9, "x"), (102, "a b " * 12, None)]
    for size in (12, 20):
        assert run(spark, rows, min_words=size, seed_words=4) == brute_force(rows, size)


def test_odd_rows(spark):
    same = " ".join(f"s{i}" for i in range(40))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", None), (None, same, "x"), (None, same, "x"),
            (4, "short text", "x"), (4, "other text of that id", "x"), (5, same + " end", "x")]
    assert run(spark, rows) == brute_force(rows, 35)


def test_empty_table(spark):
    assert run(spark, []) == []
