"""The operators applied to whole tables of a folder: each function takes a
session and the folder and returns one summary row per document, page or vector."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm.alignment import align_tokens, with_link_counts
from logkiln.llm.contamination import contamination, is_contaminated
from logkiln.llm.embeddings import similar_vectors
from logkiln.llm.fill_middle import fill_in_middle, restored
from logkiln.llm.hidden_states import language_scores
from logkiln.llm.language import fit_languages, identify_languages
from logkiln.llm.licenses import license_notices
from logkiln.llm.near_duplicates import near_duplicates
from logkiln.llm.packing import pack_documents
from logkiln.llm.repeated_text import without_repeats
from logkiln.llm.sharding import assign_shards
from logkiln.llm.toxicity import TOXIC, fit_toxicity, toxicity
from logkiln.llm.url_rules import judge_urls


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` and the one document kept of each."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each text of ``documents`` once every passage of 400 bytes
    or more that repeats anywhere is cut out."""
    cut = without_repeats(_table(spark, tables_dir, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every text of ``documents``, learnt from ``labels``."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = toxicity(docs, fit_toxicity(docs, labels.where(~_held_out())))
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learnt from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """A shuffled, equal deal of ``documents`` into shards."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Sites by language: allowed and blocked parts of the crawl.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each url of ``pages`` may be used, and the rule that says so."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in ``documents``: the three base phrases by place, and the labels
    of all phrases and whole notices."""
    base = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = license_notices(_table(spark, tables_dir, "documents"))
    places = F.filter("notices", lambda x: x["phrase"].isin(*base))

    def labels(*found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{x}.label") for x in found)))), ",")

    return found.withColumn("base", places).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.get("base.start", F.lit(0)).cast("long").alias("first_word"),
        F.get("base.start", F.size("base") - 1).cast("long").alias("last_word"), labels("base").alias("base_labels"),
        labels("notices", "templates").alias("labels"), "score")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` in sequences of 2048 tokens. The tokenizer's folder defaults
    to the environment variable TOKENIZER_DIR."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer(tokenizer_dir))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The content of the word-level tokenizer's file."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of at least 0.9."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text of ``documents`` lies in passages of ``benchmark``."""
    docs, items = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return contamination(docs.select("doc_id", "text"), items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each text of ``documents``. Their
    folder defaults to the environment variable TOKENIZER_DIR."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligned = align_tokens(_table(spark, tables_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
                           (folder / "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_filled_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill-in-middle form of each text of ``documents``, and the text rebuilt from it."""
    return fill_in_middle(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probabilities of all texts of ``documents`` under a model of four fifths of them."""
    fifth = "crc32(CAST(doc_id AS STRING)) % 5"
    scores = language_scores(_table(spark, tables_dir, "documents"), f"{fifth} != 1")
    return scores.select("doc_id", F.coalesce(F.expr(f"{fifth} = 1"), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
