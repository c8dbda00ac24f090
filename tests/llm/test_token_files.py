"""Token files: packing by hand, and whole round trips against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnscope.llm.token_files import blocks, pack_ids, read_tokens, unpack_ids, write_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_numbers_take_the_bytes_they_need():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = pack_ids(numbers)
    assert control == bytes([0b01010000, 0b11111010, 0]) and len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1
    back = unpack_ids(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(numbers))
    assert back.tolist() == numbers.tolist()


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("churnscope.llm.token_files.BLOCK_IDS", 500)
    monkeypatch.setattr("churnscope.llm.token_files.FILE_BLOCKS", 2)
    texts = [None if i % 50 == 0 else f"Document {i}, line\n" * (i % 30) for i in range(600)]
    rows = [((i * 7919) % 600, t) for i, t in enumerate(texts)] + [(None, "no id"), (900, "twice"), (900, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as doc")
    path = str(tmp_path / "tokens")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        write_tokens(docs.repartition(5), VOCABULARY, path, end_id=1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [sum(1 for _ in blocks(memoryview(f.read_bytes()))) for f in (tmp_path / "tokens").glob("part-*")]
    assert max(files) == 2 and sum(files) > 5
    library, start = Tokenizer.from_file(VOCABULARY), 0
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert len(got) == len(rows)
    for row, (doc, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc, start, ids)
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, VOCABULARY, str(tmp_path / "none"), end_id=1)
    assert read_tokens(spark, str(tmp_path / "none")).collect() == []


def test_damaged_files_are_refused(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"something else" * 9)
    with pytest.raises(Exception, match="not a token file"):
        read_tokens(spark, str(tmp_path)).collect()
