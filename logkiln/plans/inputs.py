"""The log tables, read with only the columns each query needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.sources import read_table


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines", ["file_id", "line_no", "value"])


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files",
                      ["file_id", "device_id", "file_name", "capture_year", "uploaded_at",
                       "device_model", "os_build"])


def scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_input",
                      ["entry_id", "logged_at", "pid", "tid", "tag", "message"])


def recent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recent_lines", ["line_id", "received_on", "value"])


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    """The custom stop-word list, read once and inlined into expressions. It is a
    fixed vocabulary (tens of words), not data that grows with the logs."""
    rows = read_table(spark, tables_dir, "log_stopwords", ["word"]).where("word IS NOT NULL").distinct().collect()
    return sorted(r.word for r in rows)
