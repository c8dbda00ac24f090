"""Toxicity and quality: held-out accuracy on labelled tables, and measures by brute force."""

import re
from collections import Counter

import pytest

from churnscope.llm import queries, toxicity
from churnscope.llm.quality import assess, texts_of

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def labelled(spark, tables, frame):
    return frame.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()


def test_toxicity_on_held_out_labels(spark, sf001):
    rows = [r for r in labelled(spark, sf001, queries.toxicity_scores(spark, sf001)) if r.held_out]
    toxic, clean = ([r for r in rows if r.toxic == t] for t in (1, 0))
    better = sum(a.score > b.score for a in toxic for b in clean) / len(toxic) / len(clean)
    assert better > 0.9
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)
    assert sum(r.predicted for r in toxic) >= 0.4 * len(toxic)


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "some text"), (2, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score(docs.selectExpr("*", "'x' toxicity"), toxicity.fit(docs, labels)).collect()
    assert len(rows) == 4 and all(0 < r.toxicity < 0.5 for r in rows)


def measures(text):
    words = SPACE.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again), len(words) < 20 or 100 * len(again) > 30 * len(words))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_quality_measures(spark, table, sf001):
    folder = sf001.rsplit("/", 1)[0] + f"/{table}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    extra = [(-1, "a b c d e f g h " * 3 + "é| & x\nx\n x\nx"), (-2, ""), (-3, None), (-4, "\n\n"), (-5, "é"), (None, "x y")]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    rows = assess(docs, docs.where("doc_id % 3 = 0")).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in rows)
    assert got == Counter((r.doc_id, *measures(r.text)) for r in docs.collect())
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_keeps_good_documents(spark, sf001):
    rows = [r for r in labelled(spark, sf001, queries.quality_rules(spark, sf001)) if not r.base_failed]
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.2 * len(bad)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert assess(docs, docs).collect() == []


def test_trusted_texts_are_those_of_a_bounded_number_of_ids(spark):
    docs = spark.createDataFrame([(1, "a", 0), (1, "b", 0), (2, None, 0), (None, "c", 0), (3, "d", 0)],
                                 "doc_id long, text string, quality int")
    ids = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (None, 1), (9, 1)], "doc_id long, quality int")
    assert sorted(texts_of(docs, ids).collect(), key=str) == [(1, "a"), (1, "b"), (2, None)]
    assert texts_of(docs, ids.where("doc_id < 3"), max_ids=1).select("doc_id").distinct().count() == 1
