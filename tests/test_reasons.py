"""Reasons for labels, against scoring every shortened entry. The entries are made up."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array

from logkiln.ml.reasons import label_reasons
from logkiln.plans import classifier

ENTRIES = [("Net", "socket  closed unexpectedly\tsocket failed"), ("Net", "up"), (None, "battery low level=3"), ("Net", None), (None, None), (None, " "), ("", "")]


def test_reason_is_the_greatest_drop(spark, small_dir):
    model = classifier.latest_model(spark, small_dir)
    tried = [(i, None, c, t) for i, (c, t) in enumerate(ENTRIES)]
    for i, (component, text) in enumerate(ENTRIES):
        words = (text or "").split()
        tried += [(i, ("word", w), component, " ".join(x for x in words if x != w)) for w in set(words)]
        tried += [(i, ("component", component), None, text)] if component is not None else []
    frame = spark.createDataFrame([(n, c, t) for n, (_, _, c, t) in enumerate(tried)], "n int, component string, content string")
    scored = {r.n: r for r in model.transform(frame).select("n", "prediction", vector_to_array("probability").alias("p")).collect()}
    whole = [scored[i] for i in range(len(ENTRIES))]
    drops = {(i, what): whole[i].p[int(whole[i].prediction)] - scored[n].p[int(whole[i].prediction)]
             for n, (i, what, _, _) in enumerate(tried) if what}
    rows = {(r.component, r.content): r for r in label_reasons(model, spark.createDataFrame(ENTRIES * 2, "component string, content string")).collect()}
    assert len(rows) == len(ENTRIES)
    for i, entry in enumerate(ENTRIES):
        most = max([d for (k, _), d in drops.items() if k == i], default=0)
        r = rows[entry]
        assert r.probability == pytest.approx(max(whole[i].p))
        if most > 1e-12:
            assert r.drop == pytest.approx(most) and drops[i, (r.kind, r.reason)] == pytest.approx(most)
        else:
            assert (r.kind, r.reason) == (None, None) or r.drop < 1e-12


def test_every_entry_gets_its_label_and_reason(spark, small_dir):
    rows = {r.entry_id: r for r in classifier.label_reasons(spark, small_dir).collect()}
    labels = {r.entry_id: r for r in classifier.level_scoring_job(spark, small_dir).collect()}
    assert rows.keys() == labels.keys()
    assert all((rows[i].predicted_level, rows[i].probability) == (r.predicted_level, pytest.approx(r.probability)) for i, r in labels.items())
    assert any(r.kind == "word" for r in rows.values())
