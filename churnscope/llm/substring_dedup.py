"""Removal of passages that occur more than once in a corpus, by seed and extend.

1. *Seeds.* Every window of ``min_words`` words elects the ``SEED_WORDS``-word sequence
   with the smallest hash inside it. Equal windows elect equal seeds at the same place,
   so no repeat is missed, and neighbouring windows mostly share one seed (winnowing):
   a text has about one seed per 14 words.
2. *Join.* Only seeds found at two or more places go on.
3. *Extend.* A seed's span is all words of the windows that elected it. Places with equal
   spans match over the whole span at once, so a thousand copies cost one comparison.
   Where spans differ, the match ends inside the span: there one place per distinct span
   is extended word by word, by comparing its windows.
4. *Keep maximal repeats.* Matched windows of a text merge into its maximal repeated
   passages, and these are cut out.

No step pairs places with each other: matching places are found by counting equal hashes,
which Spark pre-aggregates, and joins bring the counts back to the places, which Spark may
split where one passage is very frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.tables import keyed_texts, stored
from churnscope.llm.words import Words, sequence_hashes, text_slices

SEED_WORDS = 8


def elected_seeds(words: Words, min_words: int, seed_words: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one seed: ``seed`` and ``span`` hashes, ``text``
    number, ``begin`` (first window's first word, counted over all texts), ``windows``."""
    hashes = words.hashes()
    begins = np.arange(max(len(hashes) - min_words + 1, 0))
    ends_at = words.first[1:][words.text_of()]
    whole = begins + min_words <= ends_at[:len(begins)]
    grams = np.arange(max(len(hashes) - seed_words + 1, 0))
    values = sequence_hashes(hashes, grams, grams + seed_words)
    # Leftmost smallest gram of the next `width` grams, by doubling the width seen.
    width, seen, best, at = min_words - seed_words + 1, 1, values, grams
    while seen < width and len(best):
        step = min(seen, width - seen)
        right = best[step:] < best[:-step]
        at = np.where(right, at[step:], at[:-step])
        best = np.minimum(best[step:], best[:-step])
        seen += step
    begins, at = begins[whole], at[:len(whole)][whole]
    starts_run = np.ones(len(at), bool)
    starts_run[1:] = at[1:] != at[:-1]
    run = np.flatnonzero(starts_run)
    windows = np.diff(np.r_[run, len(at)])
    begin, at = begins[run], at[run]
    span = sequence_hashes(hashes, begin, begin + windows - 1 + min_words)
    span = sequence_hashes(np.stack([span, (at - begin).astype(np.uint64)], 1).ravel(),
                           np.arange(len(span)) * 2, np.arange(len(span)) * 2 + 2)
    return {"seed": values[at].view(np.int64), "span": span.view(np.int64),
            "text": np.searchsorted(words.first, begin, "right") - 1,
            "begin": begin, "windows": windows}


def _seeds(min_words: int, seed_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for begin, end, data, offsets in text_slices(batch.column("text")):
                words = Words(data, offsets)
                found = elected_seeds(words, min_words, seed_words)
                yield pa.RecordBatch.from_pydict({
                    "seed": found["seed"], "span": found["span"],
                    "key": keys[begin:end][found["text"]],
                    "begin": (found["begin"] - words.first[found["text"]]).astype(np.int32),
                    "windows": found["windows"].astype(np.int32)})
    return run


def _windows(min_words: int) -> Callable:
    """Every window of the places listed with a text, by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                places = batch.column("places").slice(begin, end - begin)
                listed = places.flatten()
                if not len(listed):
                    continue
                words = Words(data, offsets)
                text = np.repeat(np.arange(end - begin), places.value_lengths().fill_null(0).to_numpy())
                windows = listed.field("windows").to_numpy()
                nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                start = np.repeat(listed.field("begin").to_numpy(), windows) + nth
                at = start + np.repeat(words.first[text], windows)
                yield pa.RecordBatch.from_pydict({
                    "seed": np.repeat(listed.field("seed").to_numpy(), windows),
                    "window": sequence_hashes(words.hashes(), at, at + min_words).view(np.int64),
                    "key": np.repeat(batch.column("key").to_numpy()[begin:end][text], windows),
                    "begin": start.astype(np.int32),
                    "alone": np.repeat(listed.field("alone").to_numpy(zero_copy_only=False), windows)})
    return run


def _cut(min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                words = (text.as_py() or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if repeats.is_valid:
                    begin = repeats.values.field("begin").to_numpy()
                    np.add.at(covered, begin, 1)
                    np.add.at(covered, begin + repeats.values.field("windows").to_numpy() - 1 + min_words, -1)
                    stay = np.cumsum(covered[:-1]) == 0
                    rest = [words[i] for i in np.flatnonzero(stay)]
                else:
                    rest = words
                n_words.append(len(words))
                n_removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest).decode())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})
    return run


def remove_repeats(docs: DataFrame, min_words: int = 35, seed_words: int = SEED_WORDS) -> DataFrame:
    """Cut every word that lies in a passage of ``min_words`` words or more which also
    starts elsewhere in the corpus, in the same text or another; all its copies go.

    Returns ``doc_id, n_words, n_removed, kept`` per row of ``docs`` (which needs
    ``doc_id`` and ``text``), ``kept`` being the remaining words joined by spaces. Null and
    empty texts have no words; shorter texts than ``min_words`` stay whole; repeated rows
    are repeats of each other; an id may be null; other columns are ignored.
    """
    texts = keyed_texts(docs)
    seeds = texts.select("key", "text").mapInArrow(
        _seeds(min_words, seed_words), "seed long, span long, key long, begin int, windows int")
    # Stored, so that the join below is between plain shuffles and Spark can split a hot seed.
    found_again = stored(seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("seed"))
    shared = stored(seeds.join(found_again, "seed"))

    spans = shared.groupBy("seed", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "begin", "windows")).alias("one"))
    equal = shared.join(spans.where("n > 1").select("seed", "span"), ["seed", "span"])
    contested = (shared.groupBy("seed").agg(F.min("span").alias("a"), F.max("span").alias("b"))
                 .where("a != b").select("seed"))
    places = (spans.join(contested, "seed")
              .groupBy(F.col("one.key").alias("key"))
              .agg(F.collect_list(F.struct("seed", "one.begin", "one.windows",
                                           (F.col("n") == 1).alias("alone"))).alias("places")))
    windows = (texts.join(places.hint("shuffle_hash"), "key", "left")
               .select("key", "text", "places")
               .mapInArrow(_windows(min_words),
                           "seed long, window long, key long, begin int, alone boolean"))
    matched = (windows.groupBy("seed", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("seed", "window"))
    extended = windows.where("alone").join(matched, ["seed", "window"])

    repeats = (equal.select("key", "begin", "windows")
               .unionByName(extended.select("key", "begin", F.lit(1).alias("windows")))
               .groupBy("key").agg(F.collect_set(F.struct("begin", "windows")).alias("repeats")))
    return (texts.join(repeats.hint("shuffle_hash"), "key", "left")
            .select("doc_id", "text", "repeats")
            .mapInArrow(_cut(min_words), "doc_id long, n_words long, n_removed long, kept string"))
