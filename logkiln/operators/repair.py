"""Device ids and capture years that delivered files lost, restored from their names.

A file is named ``<device>_main_<yyyyMMdd...>``. Only names with one ``_main_``
that eight digits follow serve for repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.parse import with_line_time


def restored_files(files: DataFrame) -> DataFrame:
    """``files`` with ``device_id`` and ``capture_year`` filled in where they were
    NULL. A device comes from the other files with the same text before ``_main_``, if
    these name one device only; a year comes from the digits. Files repaired once stay
    as they are, and repeated rows count once."""
    parts = F.split("file_name", "_main_")
    serves = (F.size(parts) == 2) & F.get(parts, F.lit(1)).rlike("^[0-9]{8}")
    named = files.distinct().withColumn("_device_name", F.when(serves, parts[0]))
    devices = (named.where("_device_name IS NOT NULL").groupBy("_device_name")
               .agg(F.min("device_id").alias("_only"), F.max("device_id").alias("_last")).where("_only = _last"))
    year = F.when(serves, F.substring(parts[1], 1, 4)).try_cast("int")
    return named.join(devices, "_device_name", "left").select(*(
        {"device_id": F.coalesce("device_id", "_only").alias("device_id"),
         "capture_year": F.coalesce("capture_year", year).alias("capture_year")}.get(c, F.col(c)) for c in files.columns))


def repaired_lines(typed: DataFrame, restored: DataFrame) -> DataFrame:
    """Typed lines with the device and time that their restored file gives them;
    values that were there stay."""
    before = typed.withColumnsRenamed({"device_id": "_device", "line_time": "_time"})
    return with_line_time(before, restored).select(*(
        {"device_id": F.coalesce("_device", "device_id").alias("device_id"),
         "line_time": F.coalesce("_time", "line_time").alias("line_time")}.get(c, F.col(c)) for c in typed.columns))


def repair_report(records: DataFrame, files: DataFrame, restored: DataFrame) -> DataFrame:
    """Per file its device and year after the repair, its parsed lines, and how many of
    them got a time only by it. ``records`` holds one row per line with ``date, time``."""
    undated = files.where("capture_year IS NULL").select("file_id").distinct().withColumn("_undated", F.lit(True))
    per_file = (with_line_time(records, restored, keep_device=False).groupBy("file_id")
                .agg(F.count("*").alias("lines"), F.count("line_time").alias("dated")))
    zero = F.lit(0).cast("long")
    return restored.join(per_file, "file_id", "left").join(undated, "file_id", "left").select(
        "file_id", "device_id", "capture_year", F.coalesce("lines", zero).alias("lines"),
        F.when(F.col("_undated"), F.coalesce("dated", zero)).otherwise(zero).alias("redated_lines"))
