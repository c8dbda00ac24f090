"""From raw documents to token ids: the steps that turn a crawl into training data.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last keep
the columns of ``docs``, whatever further ones it has. ``run`` stores each
stage's result as Parquet in the shared checkpoint folder and reads it again for the next, so
a lost executor never recomputes more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import bpe, jaccard_join, line_dedup, mixing, toxicity
from churnscope.llm.queries import toxicity_model, word_vocabulary
from churnscope.llm.tables import set_aside, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    texts, columns = set_aside(docs, "doc_id", "text")
    return toxicity.score(texts, toxicity_model(spark, docs, tables_dir)).where("toxicity < 0.5").select(columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    texts, columns = set_aside(docs, "doc_id", "text", "n_chars")
    return (line_dedup.without_shared_lines(texts).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    texts, columns = set_aside(docs, "doc_id", "text")
    return jaccard_join.one_of_each(texts).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    texts, columns = set_aside(docs, "doc_id", "text", "source")
    return mixing.mixed(texts).select(columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that all stages leave, as often as the mix takes them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
