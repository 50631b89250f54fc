"""Texts rearranged around their middle, against a plain version in Python.
The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from logkiln.llm.fill_middle import fill_in_middle, restored

ODD = [None, "", " ", " \n\t ", "one", "  one", "one ", "Two  Words\n", "é ü 日本語 🙂", "a <P> marker", "a <", "S> b", "\x00 \x1f x",
       "non breaking space", "#" * 3000, "same line\n" * 2000]


def plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), output


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = ["".join(rng.choice(["a", "é", "<", ">", "P", " ", "\n", "🙂"]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*enumerate(ODD * 6), *enumerate(made, 1000), (None, "no id"), (7, "an id twice"), (7, "an id twice")]


def test_forms_equal_a_plain_version_and_restore(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit("clash")).withColumn("n", F.lit(1))
    found = fill_in_middle(docs).withColumn("back", restored()).collect()
    assert [tuple(r)[:-1] for r in found] == [(i, *plainly(i, t)) for i, t in rows]
    assert [r.back for r in found] == [t or "" for _, t in rows]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_texts(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rates(spark, rows):
    docs = spark.createDataFrame([(i, "some words here") for i in range(300)], "doc_id long, text string")
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, rate=100, suffix_first=0).collect()} == {"psm"}
