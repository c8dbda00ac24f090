"""Removal of lines that many documents share, returned as compressed keep bitmaps.

Line hashes are range-partitioned and sorted by hash, then by document (largest id first)
and position. Each partition streams through its lines once and lets only the first
document of a hash keep them; a few counters are all it remembers. A frequent line may
fill many partitions: then the first two documents of the piece that each partition sees,
and their number, are settled together afterwards. Texts are not shuffled for this.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.tables import keyed_texts, row_key, stored

_SPACE = b" \t\n\v\f\r"
_NO_ID = -(1 << 63)


def _lines(min_chars: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                digests, rows, numbers = [], [], []
                for row, text in enumerate(part.column("text").cast(pa.large_binary())):
                    for number, line in enumerate((text.as_py() or b"").split(b"\n")):
                        key = line.strip(_SPACE).lower()
                        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                            digests.append(xxhash.xxh3_128_digest(key))
                            rows.append(row)
                            numbers.append(number)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "h1": halves[:, 0].copy(), "h2": halves[:, 1].copy(), "doc": part.column("doc").take(rows),
                    "key": part.column("key").take(rows), "line": pa.array(numbers, pa.int32())})
    return run


class _Run:
    """Lines of one hash seen so far: those of its first two documents, and the number of
    documents."""

    def __init__(self, h1: int, h2: int, at_edge: bool):
        self.hash, self.at_edge = (h1, h2), at_edge
        self.last, self.docs, self.kept = None, 0, []


def _first_document_keeps(min_docs: int) -> Callable:
    """Drop lines of all but the first of ``min_docs`` documents. ``docs`` is null for lines
    to drop. Lines at a partition's edges are left open, as their hash may go on next door:
    there the sum of ``docs`` is the number of documents seen."""
    schema = pa.schema({"h1": pa.int64(), "h2": pa.int64(), "doc": pa.int64(), "key": pa.int64(),
                        "line": pa.int32(), "docs": pa.int64()})

    def close(run: _Run | None, at_edge: bool, out: list) -> None:
        if run is None:
            return
        if at_edge or run.at_edge:
            out.extend((*run.hash, doc, key, line, 0 if i else run.docs)
                       for i, (_, doc, key, line) in enumerate(run.kept))
        elif run.docs >= min_docs:
            out.extend((*run.hash, doc, key, line, None) for nth, doc, key, line in run.kept if nth > 1)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = None
        for batch in batches:
            out: list = []
            for h1, h2, doc, key, line in zip(*(c.to_pylist() for c in batch.columns)):
                if run is None or run.hash != (h1, h2):
                    close(run, False, out)
                    run = _Run(h1, h2, at_edge=run is None)
                if doc != run.last:
                    run.last, run.docs = doc, run.docs + 1
                if run.docs < min_docs:
                    run.kept.append((run.docs, doc, key, line))
                else:
                    out.append((h1, h2, doc, key, line, None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * 6, schema)], schema=schema)
        out = []
        close(run, True, out)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * 6, schema)], schema=schema)
    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for lines in batch.column("lines"):
            dropped = lines.values.to_numpy()
            bits = np.ones(8 * (dropped.max() // 8 + 1), bool)
            bits[dropped] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "keep": pa.array(keep, pa.binary())})


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``key, keep`` for every document that loses lines: one bit per line, 1 to keep it, as
    zlib-compressed bytes with the first line in the highest bit. Lines past the end stay.

    Lines are compared without white space at their ends and in lower-case ASCII. One of
    ``min_chars`` code points or more that ``min_docs`` documents hold stays only in the
    largest ``doc_id`` that has it. Rows that share an id count as one document, and so do
    all rows without one, which rank last. Null texts are one empty line.
    """
    texts = keyed_texts(docs).select("key", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), "text")
    lines = texts.mapInArrow(_lines(min_chars), "h1 long, h2 long, doc long, key long, line int")
    order = ["h1", "h2", F.desc("doc")]
    seen = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order, "key", "line")
                  .mapInArrow(_first_document_keeps(min_docs),
                              "h1 long, h2 long, doc long, key long, line int, docs long"))
    # Open lines are those of a few documents per partition.
    edge = seen.where("docs is not null")
    whole = edge.groupBy("h1", "h2").agg(F.sum("docs").alias("n"), F.max("doc").alias("first"))
    settled = edge.join(whole, ["h1", "h2"]).where((F.col("n") >= min_docs) & (F.col("doc") < F.col("first")))
    dropped = seen.where("docs is null").select("key", "line").unionByName(settled.select("key", "line"))
    return (dropped.groupBy("key").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(_bitmaps, "key long, keep binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts, n_lines, n_dropped = [], [], []
            for text, keep in zip(part.column("text"), part.column("_keep")):
                lines = (text.as_py() or "").split("\n")
                n_lines.append(len(lines))
                if keep.is_valid:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))
                    lines = [line for line, bit in zip_longest(lines, bits[:len(lines)], fillvalue=1) if bit]
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append("\n".join(lines))
            found = dict(zip(part.schema.names, part.columns)) | {
                "text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64())}
            del found["_keep"]
            yield pa.RecordBatch.from_pydict(found)


def without_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the text that the bitmaps of ``line_keep_bitmaps`` leave, and the columns
    ``n_lines`` (before) and ``n_dropped``, which replace any of these names."""
    rest = docs.drop("n_lines", "n_dropped")
    keep = line_keep_bitmaps(docs, **options).select(F.col("key").alias("_key"), F.col("keep").alias("_keep"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return (rest.withColumn("_key", row_key()).join(keep.hint("shuffle_hash"), "_key", "left").drop("_key")
            .mapInArrow(_apply, f"{schema}, n_lines long, n_dropped long"))
