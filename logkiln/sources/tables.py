"""Table readers.

Log data arrives either as the collector's Parquet tables (``log_lines``,
``log_files``, ``scoring_input``, ``log_stopwords``) or as raw logcat text
files. Both come back as DataFrames; nothing is read eagerly, so column
pruning and filters reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table, optionally projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_text_logs(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Scan logcat text files into the raw line table: ``file_id``,
    ``line_no`` (1-based, exact), ``value`` and the source ``file``.

    All paths go into one multi-path scan. Line numbers are computed without
    ordering a file in one task: rows of one file block are read
    consecutively, so ``monotonically_increasing_id`` numbers them
    contiguously; a one-row-per-block table gives each block's first id and
    its offset (lines in earlier blocks of the same file). ``file_id`` is a
    62-bit hash of the path.
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    if not paths:
        raise ValueError("read_text_logs needs at least one path")
    raw = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"))
    blocks = raw.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    lines = raw.join(blocks, ["file", "_block"])
    line_no = (F.col("_off") + F.col("_id") - F.col("_first") + F.lit(1)).cast("int")
    file_id = F.pmod(F.xxhash64("file"), F.lit(1 << 62))
    return lines.select(file_id.alias("file_id"), line_no.alias("line_no"), "value", "file")


def text_file_table(lines: DataFrame, capture_year: int | None = None) -> DataFrame:
    """A file table for text logs: one row per file with its name and the
    given capture year (device, upload time and model unknown)."""
    files = lines.select("file_id", "file").distinct()
    return files.select("file_id", F.lit(None).cast("long").alias("device_id"),
                        F.regexp_extract("file", r"([^/]*)$", 1).alias("file_name"),
                        F.lit(capture_year).cast("int").alias("capture_year"),
                        F.lit(None).cast("timestamp").alias("uploaded_at"),
                        F.lit(None).cast("string").alias("device_model"),
                        F.lit(None).cast("string").alias("os_build"))


def union_logs(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate several line tables by column name, keeping every row."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_logs needs at least one table")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """Read a CSV file; with ``schema`` no inference pass is made over the data."""
    reader = spark.read.option("header", header)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
