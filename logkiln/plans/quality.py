"""Data-quality queries: message templates, near duplicates, re-delivered
files, and checks of the batch waiting to be labeled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.operators import dedup, intake, parse, templates
from logkiln.plans import inputs
from logkiln.storage import job_dir, publish


def _kept(spark: SparkSession, tables_dir: str, levels=parse.P.KEPT_LEVELS) -> DataFrame:
    return parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=levels,
                            columns=["level", "component", "content"])


def content_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates (digits masked) with their use, components and levels."""
    return templates.content_templates(_kept(spark, tables_dir))


def rare_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates used by fewer than five kept lines, with an example line."""
    return templates.rare_templates(_kept(spark, tables_dir))


def near_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of a component that differ only in numbers, ids or quoted text."""
    return templates.near_duplicates(_kept(spark, tables_dir))


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with verbatim repeats and re-delivered files removed.

    The list of dropped files and the copies they duplicate is written to
    the job's output folder as ``dropped_files``.
    """
    lines = inputs.log_lines(spark, tables_dir)
    files = inputs.log_files(spark, tables_dir)
    distinct = parse.distinct_lines(lines)
    dropped = dedup.redelivered_files(distinct, files)
    out = job_dir(spark, "redelivery_dedup", tables_dir)
    dropped = publish(dropped, f"{out}/dropped_files")
    kept = distinct.join(dropped.select("file_id"), "file_id", "left_anti")
    return kept.select("file_id", "line_no", "value")


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files dropped as copies, each with the kept file it repeats."""
    lines = parse.distinct_lines(inputs.log_lines(spark, tables_dir))
    return dedup.redelivered_files(lines, inputs.log_files(spark, tables_dir))


def scoring_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exported entry checked before labeling, with the first failed check.

    Invalid entries are written to the job's ``quarantine`` folder with their
    reason, valid ones to ``valid`` for the labeling job.
    """
    checked = intake.validate_entries(inputs.scoring_input(spark, tables_dir))
    out = job_dir(spark, "scoring_input_validation", tables_dir)
    checked = publish(checked, f"{out}/checked")
    publish(checked.where(~F.col("is_valid")), f"{out}/quarantine")
    publish(checked.where(F.col("is_valid")).drop("reason", "is_valid"), f"{out}/valid")
    return checked.select("entry_id", "is_valid", "reason")


def unseen_scoring_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags in the batch to be labeled that never occur as a component in the logs."""
    known = parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=None, columns=["component"])
    known = known.select(F.col("component").alias("tag")).distinct()
    entries = inputs.scoring_input(spark, tables_dir).select("entry_id", "tag").where(F.col("tag").isNotNull())
    entries = entries.distinct()
    unseen = entries.join(known, "tag", "left_anti")
    return unseen.groupBy("tag").agg(F.count(F.lit(1)).alias("entries"))


def scoring_vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of messages to be labeled that never occur in kept log lines."""
    kept = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["content"])
    known = C.explode_rows(kept, F.array_distinct(C.alpha_tokens("content")), "word").distinct()
    entries = inputs.scoring_input(spark, tables_dir).select("entry_id", "message")
    entries = entries.where(F.col("message").isNotNull()).distinct()
    words = C.explode_rows(entries, F.array_distinct(C.alpha_tokens("message")), "word", ["entry_id"])
    unseen = words.join(known, "word", "left_anti")
    return unseen.groupBy("word").agg(F.count(F.lit(1)).alias("entries"))
