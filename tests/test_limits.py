"""Very long messages and very large counts don't overflow."""

from pyspark.sql import functions as F

from logkiln.operators import profile, series


def test_length_squares_of_a_long_message(spark):
    long = spark.range(1).select(F.lit("I").alias("level"), F.repeat(F.lit("x"), 50_000).alias("content"))
    assert profile.level_summary(long).first().len_sumsq == 50_000 ** 2


def test_bursts_in_hours_of_billions_of_lines(spark):
    hour = F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit("2024-01-01").cast("timestamp_ntz"))
    counts = spark.range(8).select(hour.alias("hour"), F.lit("I").alias("level"), (F.lit(4_000_000_000) + F.col("id")).alias("count"))
    assert series.flag_bursts(counts).count() == 7
