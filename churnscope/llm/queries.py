"""The operators of this package applied to whole tables, as ``(spark, tables_dir)``
functions. Each returns one small row per document, page or match; long texts appear as
digests, so that results of two runs can be compared cheaply."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import bpe, exact_search, html_text, jaccard_join
from churnscope.llm import line_dedup as lines
from churnscope.llm import mixing, quality
from churnscope.llm import substring_dedup as substrings
from churnscope.llm import token_files, toxicity, vector_codes, vector_search, whitening
from churnscope.llm.tables import stored
from churnscope.session import work_dir


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 35 words or more that occur twice in
    the corpus are cut, as counts and a digest."""
    cut = substrings.remove_repeats(_table(spark, tables_dir, "documents"), min_words=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, the sources weighing 1, 2 and
    3 in turn and no document counting more than three times."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document before and after lines found in three documents or more are
    left to the last of them, with a digest of the text that stays."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    left = lines.without_shared_lines(docs, min_chars=20, min_docs=3)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's ids in the word-level vocabulary and the text they decode to, as
    digests."""
    encoded = bpe.encode(_table(spark, tables_dir, "documents"), word_vocabulary())
    return bpe.decode(encoded, word_vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from the token files
    that this writes into a new folder below the checkpoint folder."""
    path = work_dir(spark, "tokens", uuid.uuid4().hex)
    token_files.write_tokens(_table(spark, tables_dir, "documents"), word_vocabulary(), path, end_id=1)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by an overlap of 85 % or more of their 4-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return vector_search.search(_table(spark, tables_dir, "embeddings"), every=20, k=20)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of each document, trusting documents labelled as good."""
    docs = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").where("quality = 1")
    return quality.assess(docs, quality.texts_of(docs, good))


def _held_out() -> Column:
    """Marks a fifth of the ids, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    """The toxicity model learnt from the labels of ``docs`` that aren't held out."""
    return toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that has seen no label of those held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, docs, tables_dir)).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight indexes of codebook entries, with its error, the errors of all
    embeddings with its label, and a digest of the codebooks."""
    found = vector_codes.compress(_table(spark, tables_dir, "embeddings"), keep=("vec_id", "label"))
    rows = stored(found.rows)
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    numbers = ",".join(str(n) for book in found.codebooks for entry in book for n in entry)
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"),
                    "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each, fitted on distinct
    embeddings."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=4)
    return found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"), "identity_error")


def exact_embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings with the largest whole-number inner product, for every fiftieth."""
    return exact_search.search(_table(spark, tables_dir, "embeddings"), every=50, k=5)
