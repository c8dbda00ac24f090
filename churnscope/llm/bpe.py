"""Byte-pair encoding of whole corpora with a lexicon of the corpus's frequent words.

The corpus's most frequent words are encoded once and compiled into a minimal acyclic
transducer (``lexicon``), which every Python worker memory-maps and walks for all words of
a batch at once. Words it lacks are merged exactly, pair by pair in the vocabulary's order.
This is right for vocabularies that never join text across white space.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm.lexicon import Lexicon, compile_lexicon
from churnscope.llm.tables import write_bytes
from churnscope.llm.words import Words, text_slices, word_counts

#: Words in the lexicon; some 30 bytes of the file each. The longest it may hold, in bytes.
LEXICON_WORDS, LEXICON_LENGTH = 1 << 18, 100
#: Encoded rare words that a worker remembers.
REMEMBERED = 1 << 18
#: Rank of pairs that are never merged.
NEVER = 1 << 30
#: Ids decoded at once.
DECODED = 1 << 19


class WordEncoder:
    """Exact encoding of single words by a ``tokenizers`` vocabulary file's contents."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if (model["type"] != "BPE" or spec["decoder"] or model["byte_fallback"] or model["ignore_merges"]
                or model["dropout"] or model["continuing_subword_prefix"] or model["unk_token"]):
            raise ValueError("only plain BPE vocabularies without a decoder are supported")
        library = Tokenizer.from_str(vocabulary)
        if [w for w, _ in library.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError("the vocabulary joins text across white space")
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(a, b): rank for rank, (a, b) in enumerate(pairs)}

    def merge(self, word: str) -> list[int]:
        """Ids of one pre-split word: the earliest merge that applies comes first."""
        parts = [*word[:-1], word[-1] + self.end]
        rank = self.merges.get
        while len(parts) > 500:  # join all pairs of the earliest merge at once
            best = min(zip(parts, parts[1:]), key=lambda pair: rank(pair, NEVER))
            if best not in self.merges:
                break
            joined, i = [], 0
            while i < len(parts):
                both = i + 1 < len(parts) and (parts[i], parts[i + 1]) == best
                joined.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = joined
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return [self.ids[p] for p in parts if p in self.ids]

    def __call__(self, word: str) -> list[int]:
        """Ids of a word without white space, merged here."""
        out = []
        for piece in self.special_pattern.split(word) if self.special_pattern else [word]:
            if piece in self.special:
                out.append(self.special[piece])
            elif piece:
                for part, _ in self.split(self.normalize(piece)):
                    out += self.merge(part)
        return out


@lru_cache(2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


@lru_cache(2)
def _tokens(vocabulary: str) -> pa.Array:
    """The vocabulary's tokens by id."""
    spec = json.loads(vocabulary)
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)], pa.string())


@lru_cache(2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


class TextEncoder:
    """Encodes texts inside Spark tasks; ``frequent_words`` makes one. Small to send."""

    def __init__(self, vocabulary, lexicon: str):
        self.vocabulary, self.lexicon, self.remembered = vocabulary, lexicon, {}

    def slices(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``begin, end, ids, counts`` of runs of rows: all their ids, and how many each has."""
        encode, lexicon, remembered = _encoder(self.vocabulary.value), _lexicon(self.lexicon), self.remembered
        for begin, end, data, offsets in text_slices(column):
            words = Words(data, offsets)
            rank = lexicon.ranks(data, words.starts, words.ends)
            rare, text = np.flatnonzero(rank < 0), data.tobytes()
            unseen = [text[a:b] for a, b in zip(words.starts[rare].tolist(), words.ends[rare].tolist())]
            if len(remembered) > REMEMBERED:
                remembered.clear()
            for word in unseen:
                if word not in remembered:
                    remembered[word] = encode(word.decode())
            lists = [remembered[w] for w in unseen]
            table = np.r_[lexicon.outputs, np.fromiter(chain.from_iterable(lists), np.int32)]
            sizes = lexicon.begin[rank + 1] - lexicon.begin[rank]
            at = lexicon.begin[rank].astype(np.int64)
            sizes[rare] = rare_sizes = np.fromiter(map(len, lists), np.int32, len(lists))
            at[rare] = len(lexicon.outputs) + np.cumsum(rare_sizes) - rare_sizes
            done = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
            ids = table[np.repeat(at - done[:-1], sizes) + np.arange(done[-1])]
            yield begin, end, ids, np.diff(done[words.first])


def frequent_words(docs: DataFrame, vocabulary: str, size: int = LEXICON_WORDS) -> TextEncoder:
    """An encoder for texts like those of ``docs``, with a lexicon of their ``size`` most
    frequent words. ``vocabulary`` is the path of a ``tokenizers`` JSON file. Which words the
    lexicon holds decides the speed only, never the ids."""
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [*map(_encoder(shared.value), batch.column("word").to_pylist())]
            yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    def compiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids = [], []
        for batch in batches:
            words += map(str.encode, batch.column("word").to_pylist())
            ids += batch.column("ids").to_pylist()
        yield pa.RecordBatch.from_pydict({"lexicon": [compile_lexicon(words, ids)]})

    # One task compiles the words, whose number is fixed; only the file reaches Spark's driver.
    frequent = word_counts(docs, LEXICON_LENGTH).orderBy(F.desc("n"), "word").limit(size)
    row = (frequent.select("word").repartition(spark.sparkContext.defaultParallelism)
           .mapInArrow(encode, "word string, ids array<int>")
           .repartition(1).mapInArrow(compiled, "lexicon binary").first())
    name = f"lexicon-{uuid.uuid4().hex}"
    spark.sparkContext.addFile(write_bytes(spark, row.lexicon if row else compile_lexicon([], []), name))
    return TextEncoder(shared, name)


def encode(docs: DataFrame, vocabulary: str, encoder: TextEncoder | None = None) -> DataFrame:
    """``doc_id, ids`` per row of ``docs``: its text's ids in the vocabulary, as the
    ``tokenizers`` library gives them without adding special tokens. Null and empty texts
    have none. Other columns are ignored; ids may be null or repeat."""
    encoder = encoder or frequent_words(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, ids, counts in encoder.slices(batch.column("text")):
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(begin, end - begin), "ids": lists})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the column ``decoded``: the tokens joined by spaces,
    word-end marks included, as the library decodes with a vocabulary that has no decoder."""
    with open(vocabulary, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tokens(shared.value)
        for batch in batches:
            done = np.r_[0, np.cumsum(batch.column("ids").value_lengths().fill_null(0).to_numpy())]
            begin = 0
            while begin < batch.num_rows:
                end = max(begin + 1, int(np.searchsorted(done, done[begin] + DECODED, "right")) - 1)
                part = batch.slice(begin, end - begin)
                words = pa.ListArray.from_arrays((done[begin:end + 1] - done[begin]).astype(np.int32),
                                                 table.take(part.column("ids").flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(words, " ")],
                                                 ["doc_id", "ids", "decoded"])
                begin = end

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
