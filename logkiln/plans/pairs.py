"""Key/value pair queries over kept log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.operators import pairs as kv
from logkiln.operators import parse, profile
from logkiln.plans import inputs

KEY = ["file_id", "line_no"]


def _with_pairs(spark: SparkSession, tables_dir: str, cols=("content",)) -> DataFrame:
    kept = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=list(cols))
    return kv.with_pairs(kept)


def key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of every kept line: value, its type and its number."""
    return kv.explode_pairs(_with_pairs(spark, tables_dir))


def numeric_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric and boolean pairs of each kept line, as numbers."""
    return kv.numeric_pairs(key_values(spark, tables_dir))


def numeric_keys(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The keys that most often carry numeric or boolean values."""
    return kv.top_keys(numeric_key_values(spark, tables_dir), limit)


def numeric_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of each key's finite numbers."""
    return kv.numeric_stats(key_values(spark, tables_dir))


def filter_has_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines whose message holds at least one pair, with the number of keys."""
    df = _with_pairs(spark, tables_dir, ("level", "component", "content"))
    df = df.where(F.size("pairs") > 0)
    return df.select(*KEY, "level", "component", "content", F.size("pairs").cast("int").alias("pairs"))


def key_value_columns(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Kept lines with one column per frequent numeric key (NULL where absent).

    The key list is the top ``limit`` keys by lines, so at most ``limit``
    strings reach the driver to build the projection.
    """
    keys = [r.key for r in numeric_keys(spark, tables_dir, limit).orderBy("rank").collect()]
    kept = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["level", "component", "content"])
    wide = kv.with_pairs(kept).withColumn("numbers", C.numeric_map("pairs")).drop("pairs")
    return kv.widen_numeric(wide, keys).drop("numbers")


def distinct_keys_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: lines holding a pair and the number of distinct keys used."""
    kept = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["content"])
    files = inputs.log_files(spark, tables_dir).select("file_id", "device_id")
    lines = kv.with_pairs(kept).where(F.size("pairs") > 0).join(files, "file_id")
    lines = lines.where(F.col("device_id").isNotNull())
    per_line = lines.groupBy("device_id").agg(F.count(F.lit(1)).alias("lines_with_pairs"))
    keys = C.explode_rows(lines, "pairs.key", "key", ["device_id"])
    per_key = profile.distinct_per_group(keys, ["device_id"], "key", "keys")
    return per_line.join(per_key, "device_id").select("device_id", "lines_with_pairs", "keys")
