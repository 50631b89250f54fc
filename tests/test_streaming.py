"""Streaming jobs stopped and restarted over files that arrive in pieces
end with the same tables as the batch jobs."""

from __future__ import annotations

import os
import random
import shutil
import tempfile
from datetime import datetime
from pathlib import Path

import pytest

from logkiln.operators import evaluate, parse
from logkiln.plans import inputs, jobs
from logkiln.plans.classifier import label_raw_logs, latest_model


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nearest_ranks_equal_sorting(spark):
    rng = random.Random(3)
    values = [(g, rng.randint(-40, 40) * rng.choice([1, 7])) for g in "abc" for _ in range(rng.randint(1, 60))] + [("d", -3)]
    found = evaluate.nearest_ranks(spark.createDataFrame(values, "g string, v long"), ["g"], "v", {"half": 0.5, "most": 0.95}, width=9)
    for r in found.collect():
        own = sorted(v for g, v in values if g == r.g)
        assert (r.half, r.most) == tuple(own[-(-len(own) * p // 100) - 1] for p in (50, 95))
    assert found.count() == 4
