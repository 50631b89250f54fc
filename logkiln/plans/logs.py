"""Parsing and profiling queries over the raw log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.functions import patterns as P
from logkiln.operators import parse, profile
from logkiln.plans import inputs


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row split into date, time, pid, tid, level, component, content."""
    return parse.parse_logs(inputs.log_lines(spark, tables_dir))


def filter_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows at levels V, D, I, W, E; copies stay."""
    return parse.filter_levels(parse_log_lines(spark, tables_dir))


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows read, parsed or not."""
    return profile.line_count(inputs.log_lines(spark, tables_dir))


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per kept level, most frequent first."""
    records = parse.filter_levels(parse_log_lines(spark, tables_dir).select("level"))
    return profile.level_counts(records)


def content_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length statistics of content over kept rows (copies included)."""
    records = parse.filter_levels(parse_log_lines(spark, tables_dir).select("level", "content"))
    return profile.content_length_stats(records)


def content_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of content length per level."""
    kept = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["level", "content"])
    return profile.content_length_quantiles(kept)


def log_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full wall-clock time of each parsed line, from its file's capture year."""
    timed = parse.timed_lines(inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir),
                              levels=None, columns=(), require_time=False)
    return parse.with_calendar(timed.select("file_id", "line_no", "line_time"))


def lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of each delivered file: rows, lines, parsed, banners, blanks."""
    return profile.lines_per_file(inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir))


def fatal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal and Assert records, which classification and burst jobs leave out."""
    timed = parse.timed_lines(inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir),
                              levels=("F", "A"), columns=("level", "component", "content"),
                              require_time=False)
    return timed.select("file_id", "line_no", "device_id", "line_time", "level", "component", "content")


def component_level_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component: volume per level and share of warnings and errors."""
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=None, columns=["level", "component"])
    return profile.component_level_profile(recs)


def hourly_level_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept-level volume spread over the hours of the day."""
    from logkiln.operators import series

    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["date", "time", "level"])
    return profile.hourly_level_profile(series.hourly_counts(recs, inputs.log_files(spark, tables_dir)))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: volume, errors, first and last line, files."""
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=None, columns=["date", "time", "level"])
    return profile.device_daily_summary(recs, inputs.log_files(spark, tables_dir))


def distinct_components_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct components per calendar day."""
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=None, columns=["date", "time", "component"])
    per_file = (recs.where(C.valid_clock("time")).groupBy("file_id", "date", "component")
                .agg(F.count(F.lit(1)).alias("_n")))
    dated = parse.with_day(per_file, inputs.log_files(spark, tables_dir))
    per_pair = dated.groupBy("day", "component").agg(F.sum("_n").alias("_n"))
    per_day = per_pair.groupBy("day").agg(F.sum("_n").cast("long").alias("lines"),
                                          F.count(F.lit(1)).alias("components"))
    return per_day.select("day", "lines", "components")


def heavy_hitter_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components writing at least one percent of kept lines."""
    kept = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["component"])
    return profile.heavy_hitters(kept, "component", 0.01)


def top_error_components_per_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` components with most error lines on each day."""
    from logkiln.operators import timeline

    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=("E",), columns=["date", "time", "component"])
    per_file = (recs.where(C.valid_clock("time")).groupBy("file_id", "date", "component")
                .agg(F.count(F.lit(1)).alias("_n")))
    dated = parse.with_day(per_file, inputs.log_files(spark, tables_dir))
    return timeline.top_per_group(dated, ["day"], "component", top, count_name="errors", weight="_n")




def device_model_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device model (name trimmed and lower-cased, since collectors report
    it with varying case and trailing blanks): devices, files, parsed lines,
    error lines (E, F, A) and their share."""
    files = inputs.log_files(spark, tables_dir).select(
        "file_id", "device_id", F.lower(F.trim("device_model")).alias("device_model"))
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=None, columns=["level"])
    per_file = recs.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("level").isin(list(P.ERROR_LEVELS)), 1)).alias("errors"))
    joined = files.join(per_file, "file_id", "left")
    out = joined.groupBy("device_model").agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("errors"))
    return out.withColumn("error_share", F.try_divide(F.col("errors").cast("double"), F.col("lines")))
