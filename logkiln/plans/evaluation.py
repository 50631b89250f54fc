"""Evaluation and encoding queries: a stand-in predictor and its quality,
the train/test split, and the label indexes the classifier uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.operators import evaluate, parse, series
from logkiln.plans import inputs

KEY = ["file_id", "line_no"]


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["level", "component"])


def component_baseline_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line's level beside its component's majority level."""
    pred = evaluate.baseline_predictions(_kept(spark, tables_dir))
    return pred.select(*KEY, "level", "predicted_level")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (actual, predicted) level pair of the stand-in predictor."""
    return evaluate.confusion_counts(component_baseline_predictions(spark, tables_dir))


def confusion_by_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix: one row per actual level, one column per predicted level."""
    return evaluate.confusion_by_actual(confusion_counts(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of kept lines whose predicted level equals the actual one."""
    return evaluate.accuracy(component_baseline_predictions(spark, tables_dir))


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: tp, fp, fn, tn, precision, recall, F1 of the stand-in predictor."""
    return evaluate.class_metrics(confusion_counts(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line on the 'train' or 'test' side, about 80/20, by key hash."""
    kept = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=[])
    return evaluate.hash_split(kept, KEY).select(*KEY, "side")


def index_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components numbered by descending line count, ties in code-point order.

    Numbering runs over the per-component table, in chunks of equal line
    count shifted by the sizes of earlier chunks, so no step orders the
    whole table in one task.
    """
    counts = _kept(spark, tables_dir).groupBy("component").agg(F.count(F.lit(1)).alias("lines"))
    counts = counts.withColumn("_chunk", -F.col("lines"))
    ranked = series.series_positions(counts, [F.desc("lines"), F.asc("component")], chunk="_chunk")
    return ranked.select("component", "lines", F.col("pos").cast("int").alias("idx"))


def index_alphabetical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct levels and components numbered in code-point order per field."""
    kept = _kept(spark, tables_dir)
    both = F.array(F.struct(F.lit("level").alias("field"), F.col("level").alias("value")),
                   F.struct(F.lit("component").alias("field"), F.col("component").alias("value")))
    values = kept.select(F.explode(both).alias("_v")).select("_v.*").distinct()
    values = values.withColumn("_chunk", F.substring("value", 1, 2))
    ranked = series.series_positions(values, ["value"], by=["field"], chunk="_chunk")
    return ranked.select("field", "value", F.col("pos").cast("int").alias("idx"))
