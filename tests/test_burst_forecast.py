"""Burst forecasts from earlier hours, and burst rules that the user chooses."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logkiln.ml import bursts as forest
from logkiln.operators import series
from logkiln.plans import bursts, jobs
from logkiln.storage import job_dir, read_latest


def test_features_look_at_earlier_hours_only(spark):
    rng = random.Random(6)
    start = datetime(2024, 1, 1)
    made = [(start + timedelta(hours=h), level, rng.randint(1, 50)) for h in range(60) for level in "EI" if rng.random() < 0.8]
    changed = [(h, x, n + 1000 if h == start + timedelta(hours=40) else n) for h, x, n in made]
    before, after = ({(r.hour, r.level): tuple(r[c] for c in forest.FORECAST_FEATURES)
                      for r in jobs.forecast_rows(spark.createDataFrame(rows, "hour timestamp_ntz, level string, count long")).collect()}
                     for rows in (made, changed))
    assert before.keys() == after.keys() and len(before) == len(made) + 2
    differ = {h for h, x in before if before[h, x] != after[h, x]}
    assert differ and min(differ) > start + timedelta(hours=40)
    own = [n for h, x, n in made if x == "E"]
    e = sorted((h, v) for (h, x), v in before.items() if x == "E")
    assert [v[2] for _, v in e] == [0, *own]


@pytest.mark.parametrize("hours, train", [(10, 8), (11, 9), (1, None), (0, None)])
def test_split_by_time(spark, hours, train):
    start = datetime(2024, 2, 28, 20)
    rows = spark.createDataFrame([(start + timedelta(hours=3 * i),) for i in range(hours)] * 2, "hour timestamp_ntz")
    assert jobs.first_test_hour(rows) == (None if train is None else start + timedelta(hours=3 * train))


def test_forecast_job(spark, small_dir):
    rows = {(r.hour, r.level): r for r in jobs.burst_forecast_job(spark, small_dir).collect()}
    flags = {(r.hour, r.level): r for r in bursts.burst_flags_per_level(spark, small_dir).collect()}
    hours = sorted({h for h, _ in flags})
    assert set(rows) == {k for k in flags if k[0] >= hours[-(-len(hours) * 80 // 100)]}
    assert all((r.count_, r.anomaly) == (flags[k]["count"], flags[k].anomaly) for k, r in ((k, _Row(r)) for k, r in rows.items()))
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows.values())
    ahead = read_latest(spark, f"{job_dir(spark, 'burst_forecast', small_dir)}/forecast").collect()
    assert ahead and {r.hour for r in ahead} == {hours[-1] + timedelta(hours=1)}


class _Row:
    def __init__(self, row):
        self.count_, self.anomaly = row["count"], row.anomaly


def test_burst_rules_are_exact_at_ties(spark):
    # counts 1 and 3: mean 2, deviation sqrt(2); 3 exceeds it by 1 = 0.7071 deviations
    rows = spark.createDataFrame([(datetime(2024, 1, 1, h), "E", n) for h, n in ((0, 1), (1, 3))], "hour timestamp_ntz, level string, count long")
    flags = [series.flag_bursts(rows, multiplier=m).first().anomaly for m in (0, 0.5, "0.70", 0.71, 2)]
    assert flags == [1, 1, 1, 0, 0]
    level = series.flag_bursts(rows.withColumn("count", F.lit(5).cast("long")), multiplier=0).first()
    assert level.anomaly == 0
    with pytest.raises(ValueError):
        series.burst_flag(multiplier=0.123)
