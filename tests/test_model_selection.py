"""Laws of candidate comparison and regularisation tuning."""

from __future__ import annotations

from pyspark.sql import functions as F

from logkiln.plans import classifier


def test_comparison_laws(spark, small_dir):
    rows = {r.candidate: r for r in classifier.classifier_comparison(spark, small_dir).collect()}
    assert "logreg_l2_0.1" in rows
    assert len({r.test_rows for r in rows.values()}) == 1
    assert all(0 <= r.accuracy <= 1 and 0 <= r.macro_f1 <= 1 for r in rows.values())
    test = classifier.training_table(spark, small_dir).where(F.col("side") == "test")
    largest = test.groupBy("level").count().agg(F.max("count")).first()[0] / test.count()
    assert rows["logreg_l2_0.1"].accuracy > largest


def test_tuning_laws(spark, small_dir):
    rows = classifier.level_classifier_tuning(spark, small_dir).collect()
    assert sorted(r.reg_param for r in rows) == [0.01, 0.1, 1.0]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = max(rows, key=lambda r: (r.mean_accuracy, r.reg_param))
    assert chosen[0].reg_param == best.reg_param
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)
