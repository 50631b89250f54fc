"""Physical plans stay inside the JVM and never pair rows up wholesale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from logkiln.plans import bursts, evaluation, logs, pairs, quality, text

QUERIES = [logs.level_counts, logs.log_timestamps, logs.device_daily_summary, bursts.burst_flags,
           bursts.burst_flags_per_device, pairs.key_values, pairs.distinct_keys_per_device, text.tfidf_terms,
           text.hashed_tf, evaluation.class_metrics, evaluation.index_by_frequency,
           
           quality.redelivered_files, quality.rare_templates]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(logs.fatal_lines(spark, small_dir))
    assert "ReadSchema: struct<file_id:bigint,line_no:int,value:string>" in plan
    files = re.search(r"ReadSchema: struct<file_id:bigint,[^>]*>", plan.split("log_files")[-1])
    assert files and "os_build" not in files.group(0) and "uploaded_at" not in files.group(0)


def test_messages_are_searched_for_pairs_once(spark, small_dir):
    plan = pairs.key_value_columns(spark, small_dir, limit=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 2, plan  # keys and values
