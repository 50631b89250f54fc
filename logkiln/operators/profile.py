"""Profiles of parsed logs: counts, length statistics, per-file audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.functions import patterns as P


def line_count(lines: DataFrame) -> DataFrame:
    """Every row read, parsed or not, copies included."""
    return lines.agg(F.count(F.lit(1)).alias("line_count"))


def level_counts(records: DataFrame) -> DataFrame:
    """Rows per level, most frequent first, ties by level."""
    return (records.groupBy("level").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("level")))


def content_length_stats(records: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of content length
    in code points, as typed columns (``describe`` would return strings)."""
    n = F.length("content")
    return records.agg(F.count(F.lit(1)).alias("n"), F.avg(n).alias("mean"),
                       F.stddev_samp(n).alias("stddev"), F.min(n).alias("min_length"),
                       F.max(n).alias("max_length"))


def content_length_quantiles(records: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate length quantiles per level from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries, so no group is sorted; rank error is about
    1/``accuracy`` of the group size.
    """
    q = F.percentile_approx(F.length("content"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    agg = records.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("level", "n", *[F.col("_q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])


def lines_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: rows read, distinct lines, parsed lines, banners
    and blank lines; files with no lines get zeros.

    Flags are computed per row and reduced to one row per line before the
    per-file count, so the only wide step is keyed by the line.
    """
    level = F.regexp_extract(F.col("value"), P.LINE_PATTERN, 5)
    per_row = lines.select(
        "file_id", "line_no",
        C.is_parsed(level).alias("_parsed"),
        F.coalesce(F.col("value").startswith(P.BANNER_PREFIX), F.lit(False)).alias("_banner"),
        (F.col("value").isNull() | (F.trim(F.col("value")) == F.lit(""))).alias("_blank"))
    per_line = per_row.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_parsed").alias("_parsed"),
        F.max("_banner").alias("_banner"), F.max("_blank").alias("_blank"))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_parsed"), 1)).alias("parsed"),
        F.count(F.when(F.col("_banner"), 1)).alias("banners"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank"))
    out = files.select("file_id").join(per_file, "file_id", "left")
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("rows", "lines", "parsed", "banners", "blank")])


def level_columns(levels: Sequence[str] = P.ALL_LEVELS, level: str = "level") -> list:
    """Conditional counts, one column ``n_<level>`` per level."""
    return [F.count(F.when(F.col(level) == F.lit(lv), 1)).alias(f"n_{lv.lower()}") for lv in levels]


def component_level_profile(records: DataFrame) -> DataFrame:
    """Per component: lines, lines per level and the share of W/E/F/A."""
    agg = records.groupBy("component").agg(F.count(F.lit(1)).alias("lines"), *level_columns())
    share = (F.col("n_w") + F.col("n_e") + F.col("n_f") + F.col("n_a")).cast("double") / F.col("lines")
    return agg.withColumn("error_share", share)


def hourly_level_profile(hourly: DataFrame) -> DataFrame:
    """Lines and active days per hour of day and level, from an hourly
    series (``hour``, ``level``, ``count``) with one row per hour and level."""
    return (hourly.groupBy(F.hour("hour").alias("hour_of_day"), "level")
            .agg(F.sum("count").cast("long").alias("lines"), F.count(F.lit(1)).alias("days")))


def device_daily_summary(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per device and day: lines, error lines, their share, first and last
    line time, and files contributing.

    ``records`` are distinct parsed lines (``file_id``, ``date``, ``time``,
    ``level``). They are first reduced per file and date (clock times of one
    file and date sort as text), and only those rows meet the file table.
    """
    from logkiln.operators.parse import with_day

    err = F.col("level").isin(list(P.ERROR_LEVELS))
    per_file = (records.where(C.valid_clock("time")).groupBy("file_id", "date")
                .agg(F.count(F.lit(1)).alias("_lines"), F.count(F.when(err, 1)).alias("_errors"),
                     F.min("time").alias("_first"), F.max("time").alias("_last")))
    dated = with_day(per_file, files, require_device=True)
    dated = (dated.withColumn("_first_ts", C.line_time("year", "date", "_first"))
             .withColumn("_last_ts", C.line_time("year", "date", "_last")))
    agg = dated.groupBy("device_id", "day").agg(
        F.sum("_lines").cast("long").alias("lines"), F.sum("_errors").cast("long").alias("errors"),
        F.min("_first_ts").alias("first_time"), F.max("_last_ts").alias("last_time"),
        F.count_distinct("file_id").alias("files"))
    return agg.select("device_id", "day", "lines", "errors",
                      (F.col("errors").cast("double") / F.col("lines")).alias("error_share"),
                      "first_time", "last_time", "files")


def distinct_per_group(df: DataFrame, group: Sequence[str], value: str, name: str,
                       total_name: str | None = None) -> DataFrame:
    """Exact distinct count of ``value`` per group in two aggregation steps.

    The first step reduces rows to distinct (group, value) pairs with a
    map-side partial aggregate; the second counts pairs per group. Both
    shuffles carry pairs, not rows, and no group's values are held in one
    buffer, so a group holding a third of the data costs no more than any
    other.
    """
    group = list(group)
    pairs = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    cols = [F.count(F.lit(1)).alias(name)]
    if total_name:
        cols.append(F.sum("_rows").alias(total_name))
    return pairs.groupBy(*group).agg(*cols)


def heavy_hitters(records: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts per key are exact (a partial aggregate per task, then one small
    shuffle of per-key subtotals); the total is a one-row aggregate of the
    same counts, planned as a scalar subquery.
    """
    counts = records.groupBy(key).agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") >= F.lit(share) * total).select(key, "est_lines")


def level_summary(records: DataFrame) -> DataFrame:
    """One pass over parsed rows: per level (empty for unparsed lines, NULL
    for NULL values) the rows and exact sums of content length and its
    square, with minimum and maximum. A handful of rows, from which
    :func:`summary_reports` derives the line count, level counts and length
    statistics without reading the logs again."""
    n = F.length("content")
    d = "decimal(38,0)"
    return records.groupBy("level").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(n.cast(d)).alias("len_sum"),
        F.sum(n.cast("decimal(18,0)") * n).alias("len_sumsq"), F.min(n).alias("min_length"), F.max(n).alias("max_length"))


def summary_reports(summary: DataFrame, levels: Sequence[str] = P.KEPT_LEVELS) -> dict[str, DataFrame]:
    """``line_count``, ``level_counts`` and ``content_length_stats`` from a
    :func:`level_summary` table. The sample deviation comes from the exact
    sums: sqrt((n*Q - S^2) / (n*(n-1)))."""
    kept = summary.where(F.col("level").isin(list(levels)))
    tot = kept.agg(F.sum("rows").alias("n"), F.sum("len_sum").alias("s"), F.sum("len_sumsq").alias("q"),
                   F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"))
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    var = F.try_divide((n * q - s * s).cast("double"), (n * (n - 1)).cast("double"))
    stats = tot.select(F.coalesce(n, F.lit(0)).cast("long").alias("n"), (s / n).cast("double").alias("mean"),
                       F.when(n > 1, F.sqrt(var)).alias("stddev"), "min_length", "max_length")
    return {
        "line_count": summary.agg(F.sum("rows").cast("long").alias("line_count")),
        "level_counts": kept.select("level", F.col("rows").alias("count")).orderBy(F.desc("count"), F.asc("level")),
        "content_length_stats": stats,
    }


def preview(df: DataFrame, order: Sequence, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``: a bounded look at a result.
    Planned as a per-partition top-n merged once, never a full sort."""
    return df.orderBy(*order).limit(n)
