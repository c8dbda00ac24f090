"""Encoding and decoding against the tokenizers library, and the lexicon against a dict."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnscope.llm.bpe import decode, encode, frequent_words
from churnscope.llm.lexicon import Lexicon, compile_lexicon
from churnscope.llm.library_encoding import LibraryEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_lexicon_ranks_and_outputs(tmp_path):
    pick = random.Random(4)
    words = sorted({bytes(pick.choice(b"abc\xc3\xff") for _ in range(pick.randrange(1, 9))) for _ in range(5000)})
    outputs = [[pick.randrange(9) for _ in range(pick.randrange(0, 4))] for _ in words]
    path = tmp_path / "words"
    path.write_bytes(compile_lexicon(words, outputs))
    lexicon, asked = Lexicon(str(path)), [*words, b"d", b"abcabcabcabc", b"\x00"]
    data, sizes = np.frombuffer(b"".join(asked), np.uint8), np.array([*map(len, asked)])
    ranks = lexicon.ranks(data, np.cumsum(sizes) - sizes, np.cumsum(sizes))
    known = {w: i for i, w in enumerate(words)}
    assert ranks.tolist() == [known.get(w, -1) for w in asked]
    assert [lexicon.outputs[lexicon.begin[r]:lexicon.begin[r + 1]].tolist() for r in range(len(words))] == outputs


def texts():
    pick = random.Random(8)
    letters = "aabcdeehiilnoorsttu" "ÀéßİǅΣςñ" "'’-.,!#$0129" "漢字👍🏽́​  \x1c\x85"
    made = ["".join(pick.choice(letters + "  \n\t") for _ in range(pick.randrange(0, 200))) for _ in range(300)]
    return made + ["Hello  World! it's HE'LL we've 'd", "a<|endoftext|>b <|startoftext|> <|endoftext|", "", None, " \n ",
                   "x" * 5000 + " " + "ab" * 900, "the the the", "ﬁ ẛ̣ ́ͅ"]


@pytest.mark.parametrize("size", [50, 1 << 18])
def test_equals_the_library(spark, size):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").selectExpr("*", "'x' ids")
    library = Tokenizer.from_file(VOCABULARY)
    rows = decode(encode(docs, VOCABULARY, frequent_words(docs, VOCABULARY, size)), VOCABULARY).collect()
    assert len(rows) == len(texts())
    for row in rows:
        ids = library.encode(texts()[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, repr(texts()[row.doc_id])
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, VOCABULARY), VOCABULARY).collect() == []


def test_words_met_before_are_encoded_alike(monkeypatch):
    monkeypatch.setattr("churnscope.llm.library_encoding.PLACES", 64)
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    monkeypatch.setattr("churnscope.llm.words.SLICE_BYTES", 300)
    library = Tokenizer.from_file(VOCABULARY)
    for _ in range(2):
        for begin, end, ids, counts in encoder.slices(pa.array(texts())):
            cuts = np.cumsum([0, *counts])
            for i in range(begin, end):
                want = library.encode(texts()[i] or "", add_special_tokens=False).ids
                assert ids[cuts[i - begin]:cuts[i - begin + 1]].tolist() == want
