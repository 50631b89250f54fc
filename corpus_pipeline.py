"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm.blocks import stored
from logkiln.llm.contamination import contamination, is_contaminated
from logkiln.llm.near_duplicates import near_duplicates
from logkiln.llm.packing import pack_documents
from logkiln.llm.queries import word_tokenizer
from logkiln.llm.repeated_text import without_repeats
from logkiln.llm.toxicity import TOXIC, fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity(docs, fit_toxicity(docs, labels)).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words that repeat."""
    cut = F.size("removed_spans") > 0
    text = F.when(cut, F.col("kept_bytes").cast("string")).otherwise(F.col("text"))
    shorter = without_repeats(docs, words=51).withColumn("text", text)
    return shorter.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of the table ``benchmark``."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination(docs, items).where(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 2048 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
