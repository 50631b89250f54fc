"""Batch jobs: reruns replace output, and a stopped incremental run is redone
without losing or doubling rows."""

from __future__ import annotations

import os
import tempfile

from logkiln.plans import inputs, jobs
from logkiln.storage import read_latest


def _rows(df):
    return sorted(tuple(r) for r in df.select(*jobs.TYPED_COLUMNS).collect())


def test_ingest_rerun_replaces(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-ingest-")
    lines, files = inputs.log_lines(spark, small_dir), inputs.log_files(spark, small_dir)
    first = _rows(jobs.run_log_ingest(lines, files, out))
    second = _rows(jobs.run_log_ingest(lines, files, out))
    assert first == second
    table = read_latest(spark, os.path.join(out, "table"))
    quarantine = read_latest(spark, os.path.join(out, "quarantine"))
    keys = lines.select("file_id", "line_no").distinct()
    both = table.select("file_id", "line_no").unionByName(quarantine.select("file_id", "line_no"))
    assert both.count() == keys.count() == both.distinct().count()


def test_incremental_ingest_survives_a_stop(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-incr-")
    lines, files = inputs.log_lines(spark, small_dir), inputs.log_files(spark, small_dir)
    order = [r.file_id for r in files.orderBy("uploaded_at", "file_id").collect()]
    early = files.where(files.file_id.isin(order[:2]))
    assert jobs.ingest_pending_files(spark, lines, early, out) == 2
    # a run that wrote its output and stopped before recording progress
    part = lines.where(lines.file_id.isin(order[2:4]))
    jobs.write_ingest(jobs.typed_lines(part, files), os.path.join(out, "runs", "stopped"))
    assert jobs.ingest_pending_files(spark, lines, files, out) == len(order) - 2
    assert jobs.ingest_pending_files(spark, lines, files, out) == 0
    final = jobs.read_incremental_table(spark, out)
    batch = jobs.run_log_ingest(lines, files, tempfile.mkdtemp(prefix="run-full-"))
    assert _rows(final) == _rows(batch)
    assert final.count() == final.select("file_id", "line_no").distinct().count()
