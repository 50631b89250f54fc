"""Message templates: messages grouped by masking their variable parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.functions import patterns as P


def content_templates(records: DataFrame) -> DataFrame:
    """Per template (content with ASCII digit runs masked as '#'): lines,
    distinct components and the sorted distinct levels using it."""
    t = records.withColumn("template", C.content_template("content"))
    return t.groupBy("template").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("component").alias("components"),
        F.array_sort(F.collect_set("level")).alias("levels"))


def rare_templates(records: DataFrame, below: int = 5) -> DataFrame:
    """Templates used by fewer than ``below`` lines, with one example line."""
    from logkiln.operators.timeline import line_of, line_ref

    t = records.withColumn("template", C.content_template("content"))
    agg = t.groupBy("template").agg(F.count(F.lit(1)).alias("lines"), F.min(line_ref()).alias("_ex"))
    file_id, line_no = line_of("_ex")
    return agg.where(F.col("lines") < below).select("template", "lines", file_id.alias("file_id"),
                                                    line_no.alias("line_no"))


def message_signature(content: Column | str) -> Column:
    """A message with its variable parts masked: hex literals, numbers of any
    script (with separators and units glued to them), long hex or
    alphanumeric ids, and quoted strings; blank runs collapse to one space.
    An apostrophe within a word opens no quotation."""
    c = F.col(content) if isinstance(content, str) else content
    c = F.regexp_replace(c, r"(?<![\p{L}\p{Nd}])'(?:[^']|(?<=\p{L})'(?=\p{L}))*'(?!\p{L})|\"[^\"]*\"", "<str>")
    c = F.regexp_replace(c, r"\b0[xX][0-9a-fA-F]+\b", "<hex>")
    c = F.regexp_replace(c, r"\b(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{8,}\b", "<id>")
    c = F.regexp_replace(c, r"[+-]?\p{Nd}+(?:[.,_:]\p{Nd}+)*(?:[eE][+-]?\p{Nd}+)?", "<num>")
    c = F.regexp_replace(c, r"(?i)\b(?:nan|inf|infinity)\b", "<num>")
    return F.trim(F.regexp_replace(c, P.WHITESPACE_CLASS + "+", " "))


def near_duplicates(records: DataFrame) -> DataFrame:
    """Groups of messages of one component that differ only in masked parts.

    One row per (component, signature) with at least two distinct messages:
    distinct messages, lines, and the smallest message as an example.
    """
    s = records.withColumn("signature", message_signature("content"))
    per_message = s.groupBy("component", "signature", "content").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_message.groupBy("component", "signature").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_n").alias("lines"), F.min("content").alias("example"))
    return agg.where(F.col("messages") > 1)
