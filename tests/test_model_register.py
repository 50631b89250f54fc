"""Rating, refreshing and selecting level classifiers, on the smallest tables."""

from __future__ import annotations

from datetime import date

import pytest
from logkiln.operators import evaluate


def test_quality_by_group_counts_each_line_once(spark):
    rows = [(1, "E", "E"), (1, "E", "I"), (1, "I", "I"), (2, "W", "W")]
    found = {(r.day, r.level): r for r in evaluate.quality_by_group(spark.createDataFrame(rows, "day int, level string, predicted_level string"), ["day"]).collect()}
    assert len(found) == 10
    e, i, none = found[1, "E"], found[1, "I"], found[1, "V"]
    assert (e.lines, e.predicted_lines, e.precision, e.recall) == (2, 1, 1.0, 0.5) and e.f1 == pytest.approx(2 / 3)
    assert (i.lines, i.predicted_lines, i.precision, i.recall) == (1, 2, 0.5, 1.0)
    assert (none.lines, none.f1, none.accuracy) == (0, 0.0, e.accuracy) and e.accuracy == pytest.approx(2 / 3)
