"""Which messages count as the same but for their variable parts. They are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from logkiln.operators import series, templates


def test_apostrophes_within_words_open_no_quotation(spark):
    same = [("opened 'a.txt' in 12 ms", "opened 'b c.txt' in 7 ms"), ('say "x"', 'say "it\'s"'), ("user='ann'", "user='bob'"),
            ("can't read 'a'", "can't read 'b'"), ("id 00ff12ab34", "id 99ee12ab34")]
    other = [("can't open door, won't retry", "can't delete account, won't retry"), ("the devices' door", "the devices' account")]
    rows = spark.createDataFrame([(a, b, True) for a, b in same] + [(a, b, False) for a, b in other], "a string, b string, same boolean")
    found = rows.select("a", "same", (templates.message_signature("a") == templates.message_signature("b")).alias("found")).collect()
    assert [r for r in found if r.same != r.found] == []


def test_a_series_is_counted_once(spark):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(n):
        runs.add(1)
        return n

    hours = spark.range(30).select(F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, id)").alias("hour"),
                                   F.lit("E").alias("level"), seen("id").alias("count"))
    assert series.flag_bursts(hours).count() == 29
    assert runs.value == 30
