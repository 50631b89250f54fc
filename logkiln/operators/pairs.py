"""Key/value pairs in log messages.

Messages carry ``key=value`` and ``key: value`` pairs. They are extracted
with two regex passes, reduced to the last value of each key, and typed as
boolean, number or text, all with built-in expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import columns as C

LINE_KEY = ["file_id", "line_no"]


def with_pairs(df: DataFrame, content: str = "content", out: str = "pairs") -> DataFrame:
    """Add ``array<struct<key, value>>``: one entry per key, last value wins."""
    keyed = df.withColumn("_k", C.pair_keys(content)).withColumn("_v", C.pair_values(content))
    return keyed.withColumn(out, C.last_pairs("_k", "_v")).drop("_k", "_v")


def pair_map(pairs: str = "pairs") -> F.Column:
    """The pairs as ``map<string,string>`` (keys are already unique)."""
    return F.map_from_entries(F.col(pairs))


def default_pairs(df: DataFrame, col: str = "key_value_map", key: str = "default_key",
                  value: str = "N/A") -> DataFrame:
    """Replace a NULL pair map with ``{key: value}``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.create_map(F.lit(key), F.lit(value))))


def explode_pairs(df: DataFrame, key: Sequence[str] = LINE_KEY, pairs: str = "pairs") -> DataFrame:
    """One row per line and key: value (booleans lower-cased), value_type, number."""
    ex = C.explode_rows(df, pairs, "_p", list(key))
    v = F.col("_p.value")
    return ex.select(*key, F.col("_p.key").alias("key"), C.typed_value(v).alias("value"),
                     C.value_type(v).alias("value_type"), C.value_number(v).alias("number"))


def numeric_pairs(kv: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Numeric and boolean pairs as numbers (NaN and infinities kept)."""
    return kv.where(F.col("value_type").isin("number", "boolean")).select(*key, "key", "number")


def top_keys(numeric: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` keys on most lines, ties to the smaller key; ``rank`` 1..n.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``limit`` rows per task move; the rank window then runs over at most
    ``limit`` rows.
    """
    counts = numeric.groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("key")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("key"))).cast("int")
    return top.select(rank.alias("rank"), "key", "lines")


def numeric_stats(kv: DataFrame) -> DataFrame:
    """Per key, over finite numeric values: n, min, max, mean, sample stddev."""
    finite = kv.where((F.col("value_type") == "number") & ~F.isnan("number")
                      & ~F.col("number").isin(float("inf"), float("-inf")))
    return finite.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("number").alias("min_value"),
        F.max("number").alias("max_value"), F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("stddev"))


def key_column_names(keys: Sequence[str], prefix: str = "kv_") -> list[str]:
    """Column names for keys: ``kv_<key>``, made unique ignoring case (Spark
    resolves column names case-insensitively) by a positional suffix."""
    seen: set[str] = set()
    out = []
    for i, k in enumerate(keys, start=1):
        name = prefix + re.sub(r"[^0-9A-Za-z_]", "_", k)
        if name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        out.append(name)
    return out


def widen_numeric(df: DataFrame, keys: Sequence[str], numbers: str = "numbers",
                  fill: float | None = None) -> DataFrame:
    """One column per key from a ``map<string,double>`` column; NULL (or
    ``fill``) where a row lacks the key."""
    cols = []
    for k, name in zip(keys, key_column_names(keys)):
        v = F.try_element_at(F.col(numbers), F.lit(k))
        if fill is not None:
            v = F.coalesce(F.when(F.isnan(v) | v.isin(float("inf"), float("-inf")), F.lit(fill)).otherwise(v),
                           F.lit(fill))
        cols.append(v.alias(name))
    return df.select("*", *cols)
