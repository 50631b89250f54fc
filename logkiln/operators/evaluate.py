"""Splitting, stand-in predictors and quality measures for classifiers.

Every measure is an aggregation over predictions: the confusion counts are a
grouped count (map-side combined), and per-class figures are derived from
that small table without collecting anything to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import patterns as P


def hash_split(df: DataFrame, key: Sequence[str], test_fraction: float = 0.2, seed: int = 1234,
               side_col: str = "side") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its key and ``seed``.

    A row's side depends only on its own key, so it is the same on every
    run whatever the partitioning, row order or other rows.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1_000_000))
    side = F.when(bucket < F.lit(int(round(test_fraction * 1_000_000))), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn(side_col, side)


def majority_level_by_component(records: DataFrame, component: str = "component",
                                level: str = "level") -> DataFrame:
    """Each component's most frequent level; ties go to the alphabetically first."""
    counts = records.groupBy(component, level).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min_by(level, F.struct(-F.col("_n"), F.col(level)))
    return counts.groupBy(component).agg(best.alias("predicted_level"))


def baseline_predictions(records: DataFrame) -> DataFrame:
    """Predict each record's level as its component's majority level: a fixed
    stand-in predictor for exercising the evaluation operators."""
    return records.join(majority_level_by_component(records), "component")


def confusion_counts(pred: DataFrame, actual: str = "level", predicted: str = "predicted_level") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return pred.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("count"))


def confusion_by_actual(counts: DataFrame, classes: Sequence[str] = P.KEPT_LEVELS,
                        actual: str = "level", predicted: str = "predicted_level") -> DataFrame:
    """Confusion matrix with one row per actual class and one column per
    predicted class; every listed class appears on both axes, gaps are 0.

    The class list is passed to ``pivot`` so no extra pass discovers it.
    """
    spark = counts.sparkSession
    zeros = spark.createDataFrame([(c, c, 0) for c in classes],
                                  f"{actual} string, {predicted} string, count long")
    cells = counts.select(actual, predicted, F.col("count").cast("long")).unionByName(zeros)
    pivot = cells.groupBy(F.col(actual).alias("actual")).pivot(predicted, list(classes)).sum("count")
    pivot = pivot.where(F.col("actual").isin(list(classes)))
    return pivot.select("actual", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in classes])


def binary_confusion_by_predicted(scored: DataFrame, actual: str = "actual",
                                  prediction: str = "prediction") -> DataFrame:
    """2x2 matrix: rows are prediction 0 and 1 (always both), columns
    ``actual_0`` and ``actual_1``."""
    spark = scored.sparkSession
    cells = scored.groupBy(prediction).agg(
        F.count(F.when(F.col(actual) == 0, 1)).alias("actual_0"),
        F.count(F.when(F.col(actual) == 1, 1)).alias("actual_1"))
    both = spark.createDataFrame([(0,), (1,)], f"{prediction} int")
    out = both.join(cells, prediction, "left")
    return out.select(F.col(prediction).cast("int").alias("prediction"),
                      F.coalesce("actual_0", F.lit(0)).cast("long").alias("actual_0"),
                      F.coalesce("actual_1", F.lit(0)).cast("long").alias("actual_1"))


def accuracy(pred: DataFrame, actual: str = "level", predicted: str = "predicted_level") -> DataFrame:
    """One row: rows, correct and their ratio."""
    hit = (F.col(actual) == F.col(predicted))
    return (pred.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(hit, 1)).alias("correct"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows"))))


def class_metrics(counts: DataFrame, classes: Sequence[str] = P.KEPT_LEVELS,
                  actual: str = "level", predicted: str = "predicted_level",
                  class_col: str = "level") -> DataFrame:
    """Per class: tp, fp, fn, tn, precision, recall and F1 from confusion counts.

    Each cell adds its count to its actual class (tp or fn) and, when wrong,
    to its predicted class (fp). A zero denominator gives 0.
    """
    spark = counts.sparkSession
    a, p, n = F.col(actual), F.col(predicted), F.col("count").cast("long")
    zero = F.lit(0).cast("long")
    parts = F.array(
        F.struct(a.alias("c"), F.when(a == p, n).otherwise(zero).alias("tp"),
                 zero.alias("fp"), F.when(a != p, n).otherwise(zero).alias("fn")),
        F.struct(p.alias("c"), zero.alias("tp"), F.when(a != p, n).otherwise(zero).alias("fp"),
                 zero.alias("fn")))
    contrib = counts.select(F.explode(parts).alias("x")).select("x.*")
    zeros = spark.createDataFrame([(c, 0, 0, 0) for c in classes], "c string, tp long, fp long, fn long")
    per = (contrib.unionByName(zeros).groupBy("c")
           .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")))
    # Every counted row adds to exactly one class's tp or fn, so the total is
    # the sum of tp + fn over this per-class table (one row per class); the
    # window spans only those few rows and the predictions are not re-read.
    total = F.sum(F.col("tp") + F.col("fn")).over(Window.partitionBy())
    per = per.withColumn("tn", total - F.col("tp") - F.col("fp") - F.col("fn"))

    def ratio(x, y):
        return F.coalesce(F.try_divide(x.cast("double"), y.cast("double")), F.lit(0.0))

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = per.where(F.col("c").isin(list(classes))).select(
        F.col("c").alias(class_col), "tp", "fp", "fn", "tn", prec.alias("precision"), rec.alias("recall"))
    f1 = ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def quality_by_group(pred: DataFrame, by: Sequence[str], classes: Sequence[str] = P.KEPT_LEVELS) -> DataFrame:
    """Per group and class: lines, predicted_lines, precision, recall, f1 (0 where
    undefined) and the group's accuracy. ``pred`` holds ``level, predicted_level``;
    every class gets a row in every group."""
    by, n, zero = list(by), F.col("count"), F.lit(0).cast("long")
    counts = pred.groupBy(*by, "level", "predicted_level").agg(F.count("*").alias("count"))
    hit = F.when(F.col("level") == F.col("predicted_level"), n).otherwise(zero)

    def part(level, lines, predicted, hits):
        return F.struct(level.alias("level"), lines.alias("lines"), predicted.alias("predicted"), hits.alias("hits"))

    parts = F.array(part(F.col("level"), n, zero, hit), part(F.col("predicted_level"), zero, n, zero),
                    *[part(F.lit(c), zero, zero, zero) for c in classes])
    per = counts.select(*by, F.explode(parts).alias("p")).groupBy(*by, "p.level").agg(
        *[F.sum(f"p.{c}").alias(c) for c in ("lines", "predicted", "hits")])
    group = Window.partitionBy(*by)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    both = F.col("lines") + F.col("predicted")
    return per.select(*by, "level", "lines", F.col("predicted").alias("predicted_lines"),
                      ratio(F.col("hits"), F.col("predicted")).alias("precision"), ratio(F.col("hits"), F.col("lines")).alias("recall"),
                      ratio(2 * F.col("hits"), both).alias("f1"), (F.sum("hits").over(group) / F.sum("lines").over(group)).alias("accuracy"))


def overall_quality(pred: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: rows, accuracy and ``macro_f1``, the mean f1 of the levels present."""
    present = F.when(F.col("lines") > 0, F.col("f1"))
    return quality_by_group(pred, by).groupBy(*by).agg(F.sum("lines").alias("rows"), F.max("accuracy").alias("accuracy"),
                                                       F.avg(present).alias("macro_f1"))


def nearest_ranks(df: DataFrame, by: Sequence[str], value: str, shares: dict[str, float], width: int) -> DataFrame:
    """Exact percentiles of an integer column: for each name in ``shares``, the
    smallest value of the group that at least that share of its values don't exceed.

    Values are first counted. Running totals over slots of ``width`` find the slot that
    holds each rank, and only that slot's values are ordered, so no group is sorted
    in one task.
    """
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count("*").alias("_n")).withColumn("_slot", F.floor(F.col(value) / width))
    slots = counts.groupBy(*by, "_slot").agg(F.sum("_n").alias("_in"))
    upto = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, 0)
    slots = slots.withColumn("_upto", F.sum("_in").over(upto)).withColumn("_all", F.sum("_in").over(Window.partitionBy(*by)))
    # in thousandths, so that a share like 0.95 is exact
    ranks = F.array(*[F.struct(F.lit(n).alias("name"), F.ceil(F.col("_all") * F.lit(round(s * 1000)) / F.lit(1000)).alias("rank"))
                      for n, s in shares.items()])
    wanted = slots.withColumn("_w", F.explode(ranks)).where((F.col("_w.rank") <= F.col("_upto")) & (F.col("_w.rank") > F.col("_upto") - F.col("_in")))
    inside = counts.join(wanted.select(*by, "_slot", "_w", (F.col("_upto") - F.col("_in")).alias("_before")), [*by, "_slot"])
    running = Window.partitionBy(*by, "_w").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = inside.withColumn("_at", F.col("_before") + F.sum("_n").over(running)).where(F.col("_at") >= F.col("_w.rank"))
    return reached.groupBy(*by).agg(*[F.min(F.when(F.col("_w.name") == n, F.col(value))).alias(n) for n in shares])
