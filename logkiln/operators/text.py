"""Text features of log messages: tokens, stop words, bigrams, term weights.

Per-line work (splitting, filtering, counting a line's own terms) is array
expressions inside one row, so it needs no shuffle. Only corpus-wide
figures (document frequency) are aggregations, and those are map-side
combined so a very common term costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.functions import patterns as P

LINE_KEY = ["file_id", "line_no"]


def with_tokens(df: DataFrame, content: str = "content", out: str = "tokens") -> DataFrame:
    """Alphabetic tokens of ``content`` (letters only, case and repeats kept)."""
    return df.withColumn(out, C.alpha_tokens(content))


def with_clean_tokens(df: DataFrame, stop_words: Sequence[str] | None = None, content: str = "content",
                      out: str = "tokens") -> DataFrame:
    """Alphabetic tokens without the given stop words (exact, case-sensitive;
    a short list of English function words when none is given)."""
    words = P.DEFAULT_STOP_WORDS if stop_words is None else stop_words
    return df.withColumn(out, C.without_words(C.alpha_tokens(content), list(words)))


def remove_english_stop_words(df: DataFrame, tokens: str, out: str,
                              extra: Sequence[str] = ()) -> DataFrame:
    """Drop Spark's English stop words, ignoring case, plus ``extra`` words."""
    words = StopWordsRemover.loadDefaultStopWords("english") + list(extra)
    return StopWordsRemover(inputCol=tokens, outputCol=out, stopWords=words,
                            caseSensitive=False).transform(df)


def term_counts(tokens: Column | str) -> Column:
    """``array<struct<term, tf>>``: each distinct token of a line with its count."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(F.array_distinct(tokens),
                       lambda t: F.struct(t.alias("term"),
                                          F.size(F.filter(tokens, lambda x: x == t)).cast("long").alias("tf")))


def line_terms(lines: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row per line and distinct term with its in-line count ``tf``.

    ``lines`` must already hold one row per line; the rows are produced by
    exploding each line's own counts, without any shuffle.
    """
    ex = C.explode_rows(lines, term_counts(tokens), "_t", LINE_KEY)
    return ex.select(*LINE_KEY, F.col("_t.term").alias("term"), F.col("_t.tf").alias("tf"))


def document_frequency(terms: DataFrame) -> DataFrame:
    """Per term: lines containing it and total occurrences."""
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("lines"), F.sum("tf").alias("occurrences"))


def tfidf(terms: DataFrame, n_lines: Column, plus_one: bool = False) -> DataFrame:
    """tf * idf per (line, term) with idf = ln((N + 1) / (df + 1)) (+ 1).

    ``n_lines`` is the corpus size N as a column (usually a scalar subquery).
    The join to document frequencies is on the term: Spark broadcasts the
    vocabulary when its statistics allow and otherwise uses a sort-merge
    join whose hot terms adaptive execution splits at run time.
    """
    df = document_frequency(terms).select("term", F.col("lines").alias("_df"))
    idf = F.ln((n_lines + F.lit(1)).cast("double") / (F.col("_df") + F.lit(1)).cast("double"))
    if plus_one:
        idf = idf + F.lit(1.0)
    out = terms.join(df, "term").withColumn("idf", idf)
    return out.select(*LINE_KEY, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def hashed_counts(df: DataFrame, tokens: str, num_features: int = 1000, out: str = "tf") -> DataFrame:
    """Spark's ``HashingTF``: token counts in ``num_features`` buckets
    (MurmurHash3 x86 32-bit, seed 42, of the UTF-8 bytes)."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)


def sparse_entries(vector: str) -> Column:
    """``array<struct<bucket, count>>`` of a vector's non-zero entries.

    A sparse vector is stored as its indices and values; these are read as they are.
    """
    parsed = F.unwrap_udt(vector)
    return F.arrays_zip(parsed["indices"].alias("bucket"), parsed["values"].alias("count"))
