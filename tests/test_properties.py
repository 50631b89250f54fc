"""Property tests: rendering then parsing round-trips, and value typing
agrees with Python's own float grammar on ASCII values."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logkiln.operators import pairs, parse

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

dates = st.tuples(st.integers(1, 12), st.integers(1, 28)).map(lambda t: f"{t[0]:02d}-{t[1]:02d}")
times = st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59), st.integers(0, 999)).map(
    lambda t: f"{t[0]:02d}:{t[1]:02d}:{t[2]:02d}.{t[3]:03d}")
tags = st.text(string.ascii_letters + string.digits + "_", min_size=1, max_size=12)
message_chars = st.characters(blacklist_categories=("Cs", "Cc", "Zl", "Zp"), blacklist_characters="\x85")
messages = st.text(message_chars, min_size=1, max_size=40).filter(lambda m: not m[0].isspace())
records = st.tuples(dates, times, st.integers(0, 2**31 - 1), st.integers(0, 2**31 - 1),
                    st.sampled_from("VDIWEFA"), tags, messages)


@SETTINGS
@given(st.lists(records, min_size=1, max_size=30))
def test_render_then_parse(spark, recs):
    lines = [f"{d} {t} {p:>5} {i:>5} {lv} {tag}: {msg}" for d, t, p, i, lv, tag, msg in recs]
    df = spark.createDataFrame([(1, n, v) for n, v in enumerate(lines)], "file_id long, line_no int, value string")
    got = {r.line_no: (r.date, r.time, r.pid, r.tid, r.level, r.component, r.content)
           for r in parse.parse_logs(df).collect()}
    for n, rec in enumerate(recs):
        assert got[n] == rec


def python_type(v: str) -> str:
    if v.lower() in ("true", "false"):
        return "boolean"
    try:
        float(v)
        return "number"
    except ValueError:
        return "text"


value_text = st.text(string.ascii_letters + string.digits + "+-._", min_size=1, max_size=8)
special = st.sampled_from(["1_000", "1__0", "_1", "1_", "1e1_0", "1._5", ".5", "5.", "-inf", "NaN", "Infinity",
                           "+nan", "1f", "0x1F", "TRUE", "fAlSe", "1e", "e5", "1.5E+3", "--1", "."])
keys = st.text(string.ascii_letters + "_", min_size=1, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(keys, st.one_of(value_text, special), st.sampled_from(["=", ": ", " = ", ":"])),
                min_size=1, max_size=12))
def test_pairs_match_python(spark, kvs):
    message = " ".join(f"{k}{sep}{v}" for k, v, sep in kvs)
    df = spark.createDataFrame([(1, 1, message)], "file_id long, line_no int, content string")
    got = {r.key: (r.value, r.value_type) for r in pairs.explode_pairs(pairs.with_pairs(df)).collect()}
    want = {}
    for k, v, _ in kvs:
        want[k] = (v.lower() if v.lower() in ("true", "false") else v, python_type(v))
    assert got == want
