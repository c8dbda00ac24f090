"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

FTRL-proximal logistic regression (McMahan et al. 2013) learns from a bounded sample of
labelled documents: every weight has its own learning rate, and the L1 penalty leaves only
few weights other than zero. These are small enough to send to every task, whatever the
size of the corpus that they score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.words import Words, mix, text_slices

FEATURES = 1 << 20
#: Bytes of the beginnings of words that count as words of their own, for inflected forms.
BEGINNINGS = (4, 6)
_BETA = 1.0

#: Upper case to lower case, and everything that is neither letter nor digit to a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 0x20 for i in range(128)]


class Model(NamedTuple):
    """Weights other than zero, by feature number, and the log-odds without any feature."""
    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``begin, end, text, feature`` for runs of rows: the words, their beginnings, pairs of
    neighbours and pairs around one word of each text, as hashed numbers. Letters in decorated words such
    as ``(wo-rd)`` count as words of their own."""
    for begin, end, data, offsets in text_slices(column):
        words = Words(_LETTERS[data], offsets)
        hashes, text = words.hashes(), words.text_of()
        texts, found = [text], [hashes]
        for gap in (1, 2):
            same = text[gap:] == text[:-gap]
            texts.append(text[gap:][same])
            found.append(mix(hashes[:-gap][same] * np.uint64(2 * gap + 1) + hashes[gap:][same]))
        for size in BEGINNINGS:
            longer, begins = words.beginnings(size)
            texts.append(text[longer])
            found.append(begins + np.uint64(size))
        yield begin, end, np.concatenate(texts), (np.concatenate(found) & np.uint64(FEATURES - 1)).astype(np.int64)


def fit_ftrl(examples: list[tuple[np.ndarray, int]], passes: int, rate: float, l1: float, l2: float) -> Model:
    """Learn from ``(distinct features, 0 or 1)`` in the given order."""
    toxic = sum(label for _, label in examples)
    bias = float(np.log((toxic + 1) / (len(examples) - toxic + 3)))
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        (np.sign(z[at]) * l1 - z[at]) / ((_BETA + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for features, label in examples:
            w = weights(features)
            slope = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            squares = n[features] + slope * slope
            z[features] += slope - (np.sqrt(squares) - np.sqrt(n[features])) / rate * w
            n[features] = squares
    learned = np.flatnonzero(np.abs(z) > l1)
    return Model(learned, weights(learned), bias)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, passes: int = 8, rate: float = 1.0,
        l1: float = 3.0, l2: float = 1.0) -> Model:
    """Learn ``labels.toxic`` (0 or 1, by ``doc_id``) from the texts of ``docs``.

    At most ``max_rows`` labelled ids are used, those with the smallest hashes; their features
    are found in parallel and learnt from in one task. Null labels and ids are left out;
    an id labelled twice is toxic if any label says so. Without labels, nothing is toxic.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, text, found in text_features(batch.column("text")):
                both = np.unique(text * FEATURES + found)
                cuts = np.searchsorted(both, np.arange(end - begin + 1) * FEATURES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), batch.column("toxic").slice(begin, end - begin),
                     pa.array([(both[a:b] % FEATURES).astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.frombuffer(found.as_buffer(), "<i4"), toxic) for batch in batches
                    for found, toxic in zip(batch.column("features"), batch.column("toxic").to_pylist())]
        model = fit_ftrl(examples, passes, rate, l1, l2)
        yield pa.RecordBatch.from_pydict({"features": [model.features], "weights": [model.weights], "bias": [model.bias]})

    # One task learns from the sample, whose size is fixed; only the weights reach Spark's driver.
    row = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
           .join(F.broadcast(sample.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")), "doc_id")
           .select("doc_id", "toxic", "text").mapInArrow(features, "doc_id long, toxic int, features binary")
           .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "features")
           .mapInArrow(learn, "features array<long>, weights array<double>, bias double").first())
    if row is None:
        return fit_ftrl([], passes, rate, l1, l2)
    return Model(np.array(row.features, np.int64), np.array(row.weights, float), row.bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the column ``toxicity``, 0 to 1. Null and empty texts get the share of
    toxic documents among those learnt from. Other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, bias = shared.value
        table = np.zeros(FEATURES)
        table[features] = weights
        for batch in batches:
            odds = np.full(batch.num_rows, bias)
            for begin, end, text, found in text_features(batch.column("text")):
                telling = table[found] != 0
                both = np.unique(text[telling] * FEATURES + found[telling])
                odds[begin:end] += np.bincount(both // FEATURES, table[both % FEATURES], end - begin)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))],
                                             [*batch.schema.names, "toxicity"])

    kept = [c for c in docs.columns if c != "toxicity"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema)
    return docs.select(kept).mapInArrow(run, f"{schema}, toxicity double")
