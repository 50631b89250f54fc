"""Parsing raw lines into typed log records.

The raw table has one row per delivered line: ``file_id``, ``line_no`` and the
text ``value``. Retried uploads repeat rows verbatim, so (file_id, line_no)
identifies a line and its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.functions import patterns as P

LINE_KEY = ["file_id", "line_no"]


def parse_logs(lines: DataFrame, pattern: str = P.LINE_PATTERN, value_col: str = "value",
               keep_value: bool = False) -> DataFrame:
    """Add the seven logcat fields of ``value``; every row is kept. The raw
    text is dropped unless ``keep_value`` is set."""
    keep = [c for c in lines.columns if keep_value or c != value_col]
    return lines.select(*keep, *C.parse_fields(value_col, pattern))


def filter_levels(records: DataFrame, levels: Sequence[str] = P.KEPT_LEVELS) -> DataFrame:
    """Keep records whose level is exactly one of ``levels`` (case matters).

    Unparsed lines carry an empty level, so they drop out too.
    """
    return records.where(F.col("level").isin(list(levels)))


def parsed_only(records: DataFrame) -> DataFrame:
    """Keep records whose line matched the logcat pattern, at any level."""
    return records.where(C.is_parsed("level"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per line. Copies of a line are verbatim, so every column
    derived from the raw row is equal across copies and ``distinct`` keeps
    exactly one row per (file_id, line_no).

    ``distinct`` plans as a hash aggregate on the row (``dropDuplicates`` on
    the key would need ``first`` over strings, which forces a sort-based
    aggregate). Apply it after filters and projections: the shuffle then
    moves only the rows and columns still needed, and the map-side partial
    aggregate collapses copies before they leave their task.
    """
    return df.distinct()


def kept_lines(lines: DataFrame, levels: Sequence[str] | None = P.KEPT_LEVELS,
               columns: Sequence[str] | None = None, pattern: str = P.LINE_PATTERN, copies: bool = False) -> DataFrame:
    """Distinct parsed lines, optionally restricted to ``levels``. With ``copies``,
    repeated lines stay, for callers that remove them by key.

    ``levels=None`` keeps every parsed line (Fatal and Assert included).
    ``columns`` narrows the result before the de-duplicating shuffle.
    """
    records = parse_logs(lines, pattern, keep_value=columns is not None and "value" in columns)
    records = parsed_only(records) if levels is None else filter_levels(records, levels)
    if columns is not None:
        records = records.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    return records if copies else distinct_lines(records)


def file_calendar(files: DataFrame) -> DataFrame:
    """Per file: device, capture year and the month its capture started."""
    return files.select("file_id", "device_id", "capture_year",
                        C.capture_start_month("file_name").alias("start_month"))


def with_line_time(records: DataFrame, files: DataFrame, keep_device: bool = True) -> DataFrame:
    """Attach ``line_time`` (and ``device_id``) from the file each line came from.

    The file table is joined on ``file_id``; Spark picks a broadcast join when
    its statistics show the file table is small enough and a sort-merge join
    otherwise, and adaptive execution splits a skewed file at run time.
    """
    cal = file_calendar(files)
    if not keep_device:
        cal = cal.drop("device_id")
    joined = records.join(cal, "file_id", "left")
    year = C.line_year("capture_year", "start_month", "date")
    out = joined.withColumn("line_time", C.line_time(year, "date", "time"))
    return out.drop("capture_year", "start_month")


def with_day(per_file_date: DataFrame, files: DataFrame, require_device: bool = False) -> DataFrame:
    """Attach ``device_id``, the line ``year`` and the calendar ``day`` to rows
    keyed by ``file_id`` and ``date`` (usually per-file, per-date aggregates,
    so the file table meets counts rather than lines). Rows whose date does
    not exist in its year, or whose file has no capture year, are dropped."""
    cal = file_calendar(files)
    joined = per_file_date.join(cal, "file_id", "left")
    year = C.line_year("capture_year", "start_month", "date")
    day = C.line_time(year, "date", F.lit("00:00:00.000"))
    out = joined.withColumn("year", year).withColumn("day", F.to_date(day)).where(F.col("day").isNotNull())
    if require_device:
        out = out.where(F.col("device_id").isNotNull())
    return out.drop("capture_year", "start_month")


def with_calendar(df: DataFrame, ts: str = "line_time") -> DataFrame:
    """Minute of hour, day of month and month of ``ts``; NULL with it."""
    return df.select("*", F.minute(ts).alias("minute"), F.dayofmonth(ts).alias("day"),
                     F.month(ts).alias("month"))


def timed_lines(lines: DataFrame, files: DataFrame, levels: Sequence[str] | None = P.KEPT_LEVELS,
                columns: Sequence[str] = ("level",), require_time: bool = True,
                require_device: bool = False, copies: bool = False) -> DataFrame:
    """Distinct parsed lines (all, with ``copies``) with ``device_id`` and ``line_time`` attached.

    Only ``columns`` of the record travel through the shuffles; rows without
    a time (or device, when asked) are dropped before anything downstream.
    """
    cols = list(dict.fromkeys(["date", "time", *columns]))
    recs = kept_lines(lines, levels, cols, copies=copies)
    out = with_line_time(recs, files)
    if require_time:
        out = out.where(F.col("line_time").isNotNull())
    if require_device:
        out = out.where(F.col("device_id").isNotNull())
    return out
