"""Quality rules: simple counts, and how a text's n-grams compare with trusted texts.

Two multinomials over hashed 4-byte sequences are counted, one over trusted texts and one
over the whole corpus. A text's score is the mean log-likelihood ratio of its sequences:
near 0 for texts like the trusted ones, far below where sequences abound that these lack,
such as markup remains, symbols or shouting. The same threshold decides on every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.counters import hashed_counts
from churnscope.llm.words import Words, mix, sequence_hashes, text_slices

PLACES = 1 << 16
#: Mean log-likelihood ratio that a text must reach.
THRESHOLD = -0.5
MIN_WORDS, REPEATED, MAX_REPEATED_PERCENT = 20, 8, 30
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def grams(data: np.ndarray) -> np.ndarray:
    """Place of each 4-byte sequence."""
    if len(data) < 4:
        return np.zeros(0, np.uint64)
    b = data.astype(np.uint32)
    four = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return (four * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint64)


def _all_grams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(batch.column("text")):
        found, last = grams(data), offsets[1:-1]
        inside = np.ones(len(found), bool)  # not across two texts
        for back in (1, 2, 3):
            at = last - back
            inside[at[(at >= 0) & (at < len(found))]] = False
        yield found[inside]


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each place: ``trusted`` texts against all of ``docs``, with one
    sequence more counted for every place."""
    good, all_ = (hashed_counts(d.select("text"), _all_grams, PLACES) + 1.0 for d in (trusted, docs))
    return np.log(good / good.sum()) - np.log(all_ / all_.sum())


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text in sequences of REPEATED words that the text has twice."""
    starts = np.arange(max(len(words.starts) - REPEATED + 1, 0))
    text = words.text_of()[:len(starts)]
    whole = starts + REPEATED <= words.first[1:][text]
    starts, text = starts[whole], text[whole]
    hashes = sequence_hashes(words.hashes(), starts, starts + REPEATED)
    _, nth, times = np.unique(mix(hashes + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = starts[times[nth] > 1]
    covered = np.zeros(len(words.starts) + 1, np.int64)
    covered[again] += 1
    np.subtract.at(covered, again + REPEATED, 1)
    done = np.r_[0, np.cumsum(np.cumsum(covered[:-1]) > 0)]
    return np.diff(done[words.first])


def texts_of(docs: DataFrame, ids: DataFrame, max_ids: int = 100_000) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text``) named by ``ids`` (``doc_id``), to be trusted.

    At most ``max_ids`` ids are used, those with the smallest hashes, which bounds what is
    broadcast: texts stay where they are. Null ids are left out.
    """
    sample = (ids.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi")


def assess(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measures and verdict per row of ``docs``; ``trusted`` holds texts to compare with.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept``. Texts under MIN_WORDS words, null and empty ones included,
    and those with more than MAX_REPEATED_PERCENT % of their words in repeated sequences fail
    outright. Without trusted texts, all sequences score alike and the counts decide.
    """
    ratios = log_ratios(docs, trusted) if trusted.take(1) else np.zeros(PLACES)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                words = Words(data, offsets)
                in_words = np.zeros(len(data) + 1, np.int64)
                np.add.at(in_words, words.starts, 1)
                np.subtract.at(in_words, words.ends, 1)
                letter = (np.cumsum(in_words[:-1]) > 0) & (data & 0xC0 != 0x80)
                per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
                values = np.r_[0.0, np.cumsum(shared.value[grams(data).astype(np.int64)])]
                ends = np.maximum(offsets[1:] - 3, offsets[:-1])
                among = np.maximum(ends - offsets[:-1], 1)
                score = (values[np.minimum(ends, len(values) - 1)]
                         - values[np.minimum(offsets[:-1], len(values) - 1)]) / among
                repeated, twice = _repeated_words(words), []
                text = data.tobytes()
                for a, b in zip(offsets, offsets[1:]):
                    lines = [line for line in text[a:b].split(b"\n") if line.strip()]
                    twice.append(len(lines) - len(set(lines)))
                failed = (words.counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words.counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(begin, end - begin), "n_words": words.counts,
                    "word_chars": per_text(letter), "n_symbols": per_text(_SYMBOL[data]),
                    "n_dup_lines": np.array(twice, np.int64), "n_repeat_words": repeated,
                    "base_failed": failed, "score": score, "kept": ~failed & (score >= THRESHOLD)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, score double, kept boolean")
