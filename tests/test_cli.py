"""The command line runs jobs end to end on tables and on CSV input."""

from __future__ import annotations

import os
import tempfile

from logkiln import cli
from logkiln.plans import classifier, inputs, jobs
from logkiln.storage import read_latest


def test_cli_ingest_matches_job(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-cli-")
    cli.main(["ingest", "--tables", small_dir, "--out", out])
    table = read_latest(spark, os.path.join(out, "table"))
    direct = jobs.run_log_ingest(inputs.log_lines(spark, small_dir), inputs.log_files(spark, small_dir),
                                 tempfile.mkdtemp(prefix="run-direct-"))
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in direct.collect())


def test_cli_scores_csv(spark, small_dir):
    model = classifier.latest_model(spark, small_dir)
    model_dir = os.path.join(tempfile.mkdtemp(prefix="run-model-"), "m")
    model.save(model_dir)
    folder = tempfile.mkdtemp(prefix="run-csv-")
    csv = os.path.join(folder, "entries.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        # made-up exported entries for the test, one repeated and one without a message
        fh.write("entry_id,logged_at,pid,tid,tag,message\n")
        fh.write("1,03-10 00:17:43.090,7,7,AlarmMgr,battery level=46 temp=276\n")
        fh.write("1,03-10 00:17:43.090,7,7,AlarmMgr,battery level=46 temp=276\n")
        fh.write("2,03-10 00:18:00.000,,8,NewTag,\n")
    out = tempfile.mkdtemp(prefix="run-cli-")
    cli.main(["score-levels", "--model", model_dir, "--input", csv, "--csv", "--out", out])
    rows = read_latest(spark, os.path.join(out, "labeled")).collect()
    assert sorted(r.entry_id for r in rows) == [1, 2]
    assert all(r.predicted_level in ("V", "D", "I", "W", "E") and 0 < r.probability <= 1 for r in rows)
