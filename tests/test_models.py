"""Laws of the classifier and forest jobs on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from logkiln.plans import classifier, jobs


@pytest.fixture(scope="module")
def metrics(spark, small_dir):
    return classifier.level_classifier_job(spark, small_dir).collect()


def test_level_job_laws(spark, small_dir, metrics):
    eligible = classifier.eligible_lines(classifier.inputs.log_lines(spark, small_dir)).count()
    share = sum(r.test_rows for r in metrics) / eligible
    assert 0.15 <= share <= 0.25
    acc, majority = metrics[0].accuracy, metrics[0].majority_rate
    assert all(r.accuracy == acc and r.majority_rate == majority for r in metrics)
    assert acc > majority
    for r in metrics:
        if r.precision + r.recall > 0:
            assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))


def test_save_load_same_labels(spark, small_dir):
    rows = classifier.model_save_load(spark, small_dir).collect()
    assert rows and all(r.before == r.after for r in rows)


def test_scoring_laws(spark, small_dir, metrics):
    out = classifier.level_scoring_job(spark, small_dir)
    entries = classifier.inputs.scoring_input(spark, small_dir)
    assert out.count() == entries.select("entry_id").distinct().count()
    joined = out.join(entries.dropDuplicates(["entry_id"]), "entry_id")
    per_input = joined.groupBy("tag", "message").agg(F.count_distinct("predicted_level").alias("n"))
    assert per_input.where("n > 1").count() == 0
    assert out.where("probability <= 0 OR probability > 1").count() == 0


def test_burst_forest_laws(spark, small_dir):
    pred = jobs.burst_detection_job(spark, small_dir)
    rows = pred.collect()
    series = jobs.series.flag_bursts(jobs.series.level_time_counts(
        jobs.parse.timed_lines(jobs.inputs.log_lines(spark, small_dir), jobs.inputs.log_files(spark, small_dir)))).count()
    assert 0.1 <= len(rows) / series <= 0.3
    hits = sum(1 for r in rows if r.prediction == r.anomaly) / len(rows)
    ones = sum(r.anomaly for r in rows) / len(rows)
    assert hits >= max(ones, 1 - ones) - 0.02
    assert len({(r.hour, r.level) for r in rows}) == len(rows)


def test_every_numeric_key_reaches_the_features(spark):
    # made-up log lines: 100 common keys, and a rare one that alone tells the level
    lines = [(i, "I", "Net", f"k{i % 100}=1") for i in range(200)] + [(200, "E", "Net", "rare=5")]
    train = spark.createDataFrame(lines, "line_no int, level string, component string, content string").withColumn("file_id", F.lit(1))
    model = classifier.fit_level_model(train)
    new = spark.createDataFrame([("Net", "rare=7"), ("Net", "rare=8"), ("Net", "rare=nan")], "component string, content string")
    seven, eight, none = (r.features.toArray() for r in model.transform(new).collect())
    assert (seven - none).sum() == 7 and (eight - none).sum() == 8
