"""Hourly volume series and burst detection over the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.operators import parse, series
from logkiln.plans import inputs


def _counts(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["date", "time", "level"])
    return series.hourly_counts(recs, inputs.log_files(spark, tables_dir), by_device=bool(by))


def level_time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines per hour and level: the series burst detection runs on."""
    return _counts(spark, tables_dir).select("hour", "level", "count")


def count_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly level count with the counts one and five rows earlier in
    the global series ordered by hour, then level."""
    feats = series.rolling_features(_counts(spark, tables_dir))
    return feats.select("hour", "level", "count", "prev_count", "prev_5_count")


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean and sample deviation over each row and the five before it."""
    feats = series.rolling_features(_counts(spark, tables_dir))
    return feats.select("hour", "level", "count", "rolling_mean", "rolling_stddev")


def burst_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose level count exceeds the rolling mean plus half a rolling
    deviation, over one global series."""
    return series.flag_bursts(_counts(spark, tables_dir)).select(*series.BURST_COLUMNS)


def burst_flags_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst flags within each level's own hourly series."""
    flags = series.flag_bursts(_counts(spark, tables_dir), order=("hour",), by=("level",))
    return flags.select(*series.BURST_COLUMNS)


def burst_flags_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst flags per device and level, so a noisy device cannot hide another's."""
    flags = series.flag_bursts(_counts(spark, tables_dir, by=("device_id",)), order=("hour",),
                               by=("device_id", "level"))
    return flags.select("device_id", *series.BURST_COLUMNS)


def burst_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive flagged hours of a level, with length and volume."""
    flags = series.flag_bursts(_counts(spark, tables_dir), order=("hour",), by=("level",))
    return series.burst_episodes(flags).select("level", "start_hour", "end_hour", "hours", "lines")


def burst_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven forest features of each global-series row as one array."""
    return series.burst_feature_array(series.flag_bursts(_counts(spark, tables_dir)))


def confusion_by_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary burst confusion matrix, one row per predicted value, for a
    stand-in rule that predicts a burst whenever the count rose."""
    from logkiln.operators import evaluate

    flags = series.flag_bursts(_counts(spark, tables_dir))
    scored = flags.select(F.col("anomaly").alias("actual"),
                          (F.col("count") > F.col("prev_count")).cast("int").alias("prediction"))
    return evaluate.binary_confusion_by_predicted(scored)


def burst_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three components that drove each hourly burst of a level."""
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["date", "time", "level", "component"])
    return series.burst_causes(series.hourly_counts(recs, inputs.log_files(spark, tables_dir), also=["component"]))


def burst_rule_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many slots each of 18 burst rules flags, to choose one for detection."""
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["date", "time", "level"])
    counts = series.hourly_counts(recs, inputs.log_files(spark, tables_dir), minutes=15)
    return series.compare_burst_rules(counts, slots=(15, 60, 360), windows=(6, 24), multipliers=(0.5, 1.0, 2.0))
