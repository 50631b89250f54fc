"""Token, stop-word, bigram and term-weight queries over kept log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.operators import parse, text
from logkiln.operators import pairs as kv
from logkiln.plans import inputs

KEY = ["file_id", "line_no"]


def _kept(spark: SparkSession, tables_dir: str, cols=("content",)) -> DataFrame:
    return parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=list(cols))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = inputs.stop_words(spark, tables_dir)
    return text.with_clean_tokens(_kept(spark, tables_dir), words).select(*KEY, "tokens")


def alpha_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purely alphabetic words of each kept message, case and repeats kept."""
    return text.with_tokens(_kept(spark, tables_dir)).select(*KEY, "tokens")


def regex_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept message cut at non-word characters, lower-cased."""
    return _kept(spark, tables_dir).select(*KEY, C.regex_tokens("content").alias("tokens"))


def custom_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabetic tokens without the words of the custom stop list (case-sensitive)."""
    return _clean(spark, tables_dir)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabetic tokens without Spark's English stop words, ignoring case."""
    toks = text.with_tokens(_kept(spark, tables_dir), out="_tokens")
    out = text.remove_english_stop_words(toks, "_tokens", "tokens")
    return out.select(*KEY, "tokens")


def token_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-word sequences of each line's clean tokens."""
    return _clean(spark, tables_dir).select(*KEY, C.bigrams("tokens").alias("bigrams"))


def preprocessed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept record with its tokens, English-stop-word-free tokens, their
    bigrams and its key/value map: the text view the level classifier reads."""
    recs = _kept(spark, tables_dir, ("date", "time", "component", "content"))
    recs = text.with_tokens(recs, out="content_tokens")
    recs = text.remove_english_stop_words(recs, "content_tokens", "content_cleaned")
    recs = recs.withColumn("content_ngrams", C.bigrams("content_cleaned"))
    recs = kv.with_pairs(recs).withColumn("key_value_map", kv.pair_map())
    return recs.select(*KEY, "date", "time", "component", "content", "content_tokens",
                       "content_cleaned", "content_ngrams", "key_value_map")


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean token: kept lines containing it and total occurrences."""
    return text.document_frequency(text.line_terms(_clean(spark, tables_dir)))


def _tfidf(spark: SparkSession, tables_dir: str, plus_one: bool) -> DataFrame:
    clean = _clean(spark, tables_dir)
    n = clean.agg(F.count(F.lit(1))).scalar()
    return text.tfidf(text.line_terms(clean), n, plus_one=plus_one)


def tfidf_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) for each clean token of each kept line."""
    return _tfidf(spark, tables_dir, plus_one=False)


def tfidf_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As tfidf_terms with idf + 1, so a term in every line keeps weight tf."""
    return _tfidf(spark, tables_dir, plus_one=True)


def hashed_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-token counts per line in 1,000 hash buckets, one row per non-empty bucket."""
    hashed = text.hashed_counts(_clean(spark, tables_dir), "tokens", 1000)
    ex = C.explode_rows(hashed, text.sparse_entries("tf"), "_e", KEY)
    return ex.select(*KEY, F.col("_e.bucket").alias("bucket"), F.col("_e.count").cast("long").alias("count"))


def hashed_tf_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line's 1,000 hashed clean-token counts as a dense array."""
    from pyspark.ml.functions import vector_to_array

    hashed = text.hashed_counts(_clean(spark, tables_dir), "tokens", 1000)
    return hashed.select(*KEY, vector_to_array("tf").alias("counts"))


def tfidf_vectors(spark: SparkSession, tables_dir: str, num_features: int = 1000) -> DataFrame:
    """Each kept line's hashed clean-token counts weighted by Spark's ``IDF``
    (ln((N + 1) / (df + 1)) per bucket, no length normalisation), as sparse
    parts: size, bucket indices and weights."""
    from pyspark.ml.feature import IDF

    hashed = text.hashed_counts(_clean(spark, tables_dir), "tokens", num_features)
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(hashed).transform(hashed)
    ex = weighted.select(*KEY, text.sparse_entries("tfidf").alias("_e"))
    return ex.select(*KEY, F.lit(num_features).alias("size"), F.col("_e.bucket").alias("indices"),
                     F.col("_e.count").alias("values"))
