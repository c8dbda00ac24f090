"""Line removal against a brute-force count, with a line that fills many partitions."""

import random
from collections import defaultdict

import pytest

from churnscope.llm.line_dedup import without_shared_lines

SCHEMA = "doc_id long, text string, line string"
SPACE = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    rank = lambda doc: float("-inf") if doc is None else doc
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(rank(doc))
    out = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key_of(x)) < min_chars or len(holders[key_of(x)]) < min_docs
                or max(holders[key_of(x)]) == rank(doc)]
        out.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=repr)


def run(spark, rows, **kw):
    left = without_shared_lines(spark.createDataFrame(rows, SCHEMA), **kw)
    assert left.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in left.collect()), key=repr)


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_equals_brute_force(spark, partitions):
    pick = random.Random(2)
    pool = [f"line {i} " + "é" * pick.randrange(5, 25) for i in range(60)]
    rows = [(i, "\n".join(pick.choice(["", " ", "\t"]) + pick.choice([str.upper, str])(pick.choice(pool))
                          for _ in range(pick.randrange(0, 9))) + "\nA line that every document has", "x")
            for i in range(400)]
    rows += [(7, rows[7][1], None), (7, "A line that every document has\nother", "x"), (None, pool[0], "x"),
             (None, pool[0] + "\n" + pool[0], "x"), (900, None, "x"), (901, "", "x"), (902, "\n\n", "x")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert run(spark, rows) == brute_force(rows)
        assert run(spark, rows, min_chars=12, min_docs=5) == brute_force(rows, 12, 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table(spark):
    assert run(spark, []) == []
