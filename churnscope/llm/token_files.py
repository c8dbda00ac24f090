"""Token ids of a corpus in compact binary files, in ascending order of document id.

Each file is a run of blocks, and a newline byte follows each block. A block holds whole
documents: a header, document ids, their numbers of ids, the block's vocabulary by falling
frequency, and then each token's rank in that vocabulary in 1 to 4 bytes. All lengths come
first, as control bytes that hold four 2-bit lengths each, so decoding needs no branches:
numpy looks every control byte up in a table and gathers the data bytes by position.
All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.library_encoding import library_encoder

#: Ids after which a block ends with its document, and blocks in a file. A file has some 64 MB
#: at most, unless a single document is larger.
BLOCK_IDS, FILE_BLOCKS = 1 << 20, 16
#: Mark, shard, ids before the block in its shard, documents, ids, vocabulary, data bytes.
_HEADER = np.dtype([("mark", "<u4"), ("shard", "<u4"), ("before", "<u8"), ("docs", "<u4"),
                    ("ids", "<u8"), ("ranked", "<u4"), ("data", "<u8")])
_MARK = 0x31444954
_NO_ID = -(1 << 63)
#: Lengths of the four tokens that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def pack_ids(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers."""
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    each = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), each[np.arange(4) < lengths[:, None]].tobytes()


def unpack_ids(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers that ``pack_ids`` packed."""
    lengths = _LENGTHS[control].ravel()[:count]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[at].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        if not len(longer):
            break
        ranks[longer] |= data[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def pack_block(shard: int, before: int, docs: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    seen = np.bincount(ids)
    vocabulary = np.argsort(-seen, kind="stable")[:np.count_nonzero(seen)]
    rank = np.zeros(len(seen), np.uint32)
    rank[vocabulary] = np.arange(len(vocabulary))
    control, data = pack_ids(rank[ids])
    header = np.array((_MARK, shard, before, len(docs), len(ids), len(vocabulary), len(data)), _HEADER)
    return b"".join([header.tobytes(), docs.astype("<i8").tobytes(), counts.astype("<u4").tobytes(),
                     vocabulary.astype("<u4").tobytes(), control, data])


def blocks(content: memoryview) -> Iterator[tuple[np.void, np.ndarray, np.ndarray, tuple]]:
    """``header, docs, counts, packed`` of each block of a file; ``packed`` is for ``unpack_block``."""
    at = 0

    def take(kind, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(content, kind, count, at)
        at += part.nbytes
        return part

    while at < len(content):
        header = take(_HEADER, 1)[0]
        if header["mark"] != _MARK:
            raise ValueError("not a token file, or a damaged one")
        docs, counts = take("<i8", int(header["docs"])), take("<u4", int(header["docs"]))
        packed = (take("<u4", int(header["ranked"])), take(np.uint8, -(-int(header["ids"]) // 4)),
                  take(np.uint8, int(header["data"])), int(header["ids"]))
        at += 1  # the newline
        yield header, docs, counts, packed


def unpack_block(packed: tuple) -> np.ndarray:
    vocabulary, control, data, count = packed
    return vocabulary[unpack_ids(control, data, count)]


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Encode every text of ``docs`` with the ``tokenizers`` file ``vocabulary``, append
    ``end_id`` to each, and write the files into the new folder ``path``, through Spark's
    output committer. Null and empty texts are just their end id; rows without ``doc_id``
    come first; rows that share one stand together."""
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, waiting = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            nonlocal before, waiting
            names, counts, ids = map(np.concatenate, zip(*waiting))
            packed = pack_block(shard, before, names, counts, ids)
            before, waiting = before + len(ids), []
            return pa.RecordBatch.from_pydict({"block": pa.array([packed], pa.binary())})

        for batch in batches:
            names = batch.column("doc").to_numpy()
            for begin, end, ids, counts in library_encoder(shared.value).slices(batch.column("text")):
                ids = np.insert(ids, np.cumsum(counts), end_id)
                waiting.append((names[begin:end], counts + 1, ids))
                if sum(len(w[2]) for w in waiting) >= BLOCK_IDS:
                    yield block()
        if waiting:
            yield block()

    (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), "text")
     .repartitionByRange("doc").sortWithinPartitions("doc").mapInArrow(run, "block binary")
     # The text writer copies a string's bytes as they are, to any file system Spark knows.
     .select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files below ``path``: ``start`` counts
    the ids of all documents before it, ``ids`` are 32-bit unsigned little-endian numbers.
    One number per file passes through Spark's driver."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for header, *_ in blocks(memoryview(content.as_buffer())):
                    yield pa.RecordBatch.from_pydict({"shard": pa.array([header["shard"]], pa.int64()),
                                                      "ids": pa.array([header["ids"]], pa.int64())})

    shards = files.mapInArrow(sizes, "shard long, ids long").groupBy("shard").agg(F.sum("ids").alias("ids"))
    starts, total = {}, 0
    for shard, ids in sorted(map(tuple, shards.collect())):
        starts[shard], total = total, total + ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for header, docs, counts, packed in blocks(memoryview(content.as_buffer())):
                    done = np.r_[0, np.cumsum(counts, dtype=np.int64)]
                    ids = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(docs),
                        [None, pa.py_buffer(done * 4), pa.py_buffer(unpack_block(packed))]).cast(pa.binary())
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(docs, mask=docs == _NO_ID),
                        "start": starts[int(header["shard"])] + int(header["before"]) + done[:-1], "ids": ids})

    return files.mapInArrow(run, "doc_id long, start long, ids binary")
