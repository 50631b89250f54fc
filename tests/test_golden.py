"""Hand-worked cases for parsing, pairs, tokens, bursts and metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.functions import patterns as P
from logkiln.operators import evaluate, pairs, parse, series, text


def _lines(spark, values):
    return spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(values)],
                                 "file_id long, line_no int, value string")


def test_parse_cases(spark):
    values = [
        "05-06 07:08:09.010  11  22 W Power: lock: held",
        "xx 05-06 07:08:09.010 11 22 I Net: up",
        "05-06 07:08:09.010 11 22 F Core: abort",
        "05-06 07:08:09.010 11 22 I a.b: up",
        "05-06 07:08:09.010 11 22 I Net  : up",
        "05-06 07:08:09.010 99999999999 22 I Big: pid",
        None,
        "",
    ]
    rows = parse.parse_logs(_lines(spark, values)).orderBy("line_no").collect()
    assert tuple(rows[0])[2:] == ("05-06", "07:08:09.010", 11, 22, "W", "Power", "lock: held")
    assert rows[1].component == "Net" and rows[1].content == "up"
    assert rows[2].level == "F"
    for r in rows[3:5]:
        assert (r.date, r.level, r.component, r.content, r.pid, r.tid) == ("", "", "", "", None, None)
    assert rows[5].pid is None and rows[5].tid == 22
    assert rows[6].date is None and rows[6].pid is None
    assert rows[7].level == ""
    kept = parse.filter_levels(parse.parse_logs(_lines(spark, values))).collect()
    assert sorted(r.line_no for r in kept) == [1, 2, 6]


def test_leap_day_and_new_year(spark):
    df = spark.createDataFrame([(2023, 2, "02-29"), (2024, 2, "02-29"), (2023, 12, "01-02"),
                                (2023, 12, "12-31"), (None, 12, "01-02")],
                               "y int, start int, d string")
    out = df.select(C.line_time(C.line_year("y", "start", "d"), "d", F.lit("07:08:09.010")).alias("t")).collect()
    assert out[0].t is None
    assert out[1].t == dt.datetime(2024, 2, 29, 7, 8, 9, 10000)
    assert out[2].t == dt.datetime(2024, 1, 2, 7, 8, 9, 10000)
    assert out[3].t == dt.datetime(2023, 12, 31, 7, 8, 9, 10000)
    assert out[4].t is None


PAIR_CASES = [
    ("transferRemoteInputFocus: 190", {"transferRemoteInputFocus": ("190", "number", 190.0)}),
    ("a=1, b=TRUE c: x a=2", {"a": ("2", "number", 2.0), "b": ("true", "boolean", 1.0), "c": ("x", "text", None)}),
    ("flag=false)", {"flag": ("false)", "text", None)}),
    ("state: on=1", {"state": ("on=1", "text", None)}),
    ("at 12:30:45", {"12": ("30:45", "text", None)}),
    ("size=1,024", {"size": ("1", "number", 1.0)}),
    ("scale=1f n=1_000 h=0x1F", {"scale": ("1f", "text", None), "n": ("1_000", "number", 1000.0),
                                 "h": ("0x1F", "text", None)}),
    ("x=٣٢ y=-1.5e3 z=.5 w=1.", {"x": ("٣٢", "text", None), "y": ("-1.5e3", "number", -1500.0),
                                  "z": ("0.5".lstrip("0"), "number", 0.5), "w": ("1.", "number", 1.0)}),
    ("no pairs here", {}),
    ("", {}),
    (None, {}),
]


@pytest.mark.parametrize("content,expected", PAIR_CASES)
def test_pairs(spark, content, expected):
    df = spark.createDataFrame([(1, 1, content)], "file_id long, line_no int, content string")
    rows = pairs.explode_pairs(pairs.with_pairs(df)).collect()
    got = {r.key: (r.value, r.value_type, r.number) for r in rows}
    assert got == expected


def test_special_numbers(spark):
    df = spark.createDataFrame([(1, 1, "a=NaN b=inf c=-Infinity d=1__0 e=_1")],
                               "file_id long, line_no int, content string")
    got = {r.key: (r.value_type, r.number) for r in pairs.explode_pairs(pairs.with_pairs(df)).collect()}
    assert got["a"][0] == "number" and got["a"][1] != got["a"][1]
    assert got["b"] == ("number", float("inf"))
    assert got["c"] == ("number", float("-inf"))
    assert got["d"] == ("text", None) and got["e"] == ("text", None)


def test_tokens(spark):
    s = "The Screen is off, café lock2 held held"
    df = spark.createDataFrame([(s,)], "content string")
    row = df.select(C.alpha_tokens("content").alias("a"), C.regex_tokens("content").alias("r")).first()
    assert row.a == ["The", "Screen", "is", "café", "held", "held"]
    assert row.r == ["the", "screen", "is", "off", "café", "lock2", "held", "held"]
    cleaned = text.remove_english_stop_words(df.select(C.alpha_tokens("content").alias("t")), "t", "c").first().c
    assert cleaned == ["Screen", "café", "held", "held"]
    bi = spark.createDataFrame([(cleaned,), (["one"],), ([],)], "t array<string>")
    assert [r.b for r in bi.select(C.bigrams("t").alias("b")).collect()] == [
        ["Screen café", "café held", "held held"], [], []]
    custom = df.select(C.without_words(C.alpha_tokens("content"), ["the", "is"]).alias("c")).first().c
    assert custom == ["The", "Screen", "café", "held", "held"]


def test_term_counts(spark):
    df = spark.createDataFrame([(1, 1, ["a", "b", "a"]), (1, 2, [])], "file_id long, line_no int, tokens array<string>")
    got = sorted((r.line_no, r.term, r.tf) for r in text.line_terms(df).collect())
    assert got == [(1, "a", 2), (1, "b", 1)]


def _series(spark, counts):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(hours=i), "E", c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "hour timestamp_ntz, level string, count long")


def test_burst_rows(spark):
    out = series.flag_bursts(_series(spark, [1, 1, 1, 1, 1, 7, 1])).orderBy("hour").collect()
    assert len(out) == 6
    assert [r.anomaly for r in out] == [0, 0, 0, 0, 1, 0]
    assert [r.prev_5_count for r in out] == [0, 0, 0, 0, 1, 1]
    assert out[4].rolling_mean == pytest.approx(2.0) and out[4].rolling_stddev == pytest.approx(2.449490, abs=1e-6)


def test_burst_exact_tie(spark):
    out = series.flag_bursts(_series(spark, [1, 3, 3, 3])).orderBy("hour").collect()
    assert out[-1].rolling_mean == pytest.approx(2.5) and out[-1].rolling_stddev == pytest.approx(1.0)
    assert out[-1].anomaly == 0


def test_metrics_from_published_matrix(spark):
    matrix = [[266829, 48685, 151, 158, 149], [23298, 292169, 203, 203, 1208],
              [11579, 11982, 28508, 145, 91], [547, 15744, 23, 32446, 43], [4286, 5185, 43, 13, 23438]]
    cells = [(str(a), str(p), matrix[a][p]) for a in range(5) for p in range(5)]
    counts = spark.createDataFrame(cells, "level string, predicted_level string, count long")
    m = {r.level: r for r in evaluate.class_metrics(counts, classes=[str(i) for i in range(5)]).collect()}
    assert m["0"].precision == pytest.approx(0.8705, abs=1e-4) and m["0"].recall == pytest.approx(0.8445, abs=1e-4)
    assert m["2"].f1 == pytest.approx(0.7019, abs=1e-4)
    macro = sum(r.f1 for r in m.values()) / 5
    assert macro == pytest.approx(0.8017, abs=1e-4)
    total = sum(map(sum, matrix))
    assert all(r.tp + r.fp + r.fn + r.tn == total for r in m.values())
    correct = sum(matrix[i][i] for i in range(5))
    assert correct / total == pytest.approx(0.8387, abs=1e-4)


def test_never_predicted_class(spark):
    counts = spark.createDataFrame([("V", "D", 3), ("D", "D", 5)], "level string, predicted_level string, count long")
    m = {r.level: r for r in evaluate.class_metrics(counts, classes=["V", "D", "I"]).collect()}
    assert m["V"].precision == 0.0 and m["V"].f1 == 0.0 and m["V"].fn == 3
    assert m["I"].tp == 0 and m["I"].tn == 8


def test_confusion_matrix_fills_gaps(spark):
    counts = spark.createDataFrame([("V", "D", 3), ("D", "D", 5)], "level string, predicted_level string, count long")
    rows = {r.actual: r for r in evaluate.confusion_by_actual(counts).collect()}
    assert set(rows) == {"V", "D", "I", "W", "E"}
    assert rows["V"].D == 3 and rows["V"].V == 0 and rows["E"].E == 0


def test_hashed_buckets_match_hashing_tf(spark):
    from pyspark.ml.feature import HashingTF

    df = spark.createDataFrame([(["cat", "dog", "cat", "Ωmega"],)], "tokens array<string>")
    hashed = text.hashed_counts(df, "tokens", 1000)
    got = {r.bucket: r["count"] for r in hashed.select(F.explode(text.sparse_entries("tf")).alias("e")).select("e.*").collect()}
    tf = HashingTF(numFeatures=1000)
    want = {}
    for t in ["cat", "dog", "cat", "Ωmega"]:
        want[tf.indexOf(t)] = want.get(tf.indexOf(t), 0) + 1
    assert got == want


def test_blocked_series_equals_global_window(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2023, 12, 30, 20)
    rows = []
    for h in range(0, 24 * 5, 1):
        for lv in ["D", "E", "I"]:
            if rnd.random() < 0.7:
                rows.append((base + dt.timedelta(hours=h), lv, rnd.randint(1, 40)))
    df = spark.createDataFrame(rows, "hour timestamp_ntz, level string, count long")
    cols = ["hour", "level", "count", "prev_count", "prev_5_count", "rolling_mean", "rolling_stddev"]

    def norm(d):
        return sorted((r.hour, r.level, r["count"], r.prev_count, r.prev_5_count,
                       round(r.rolling_mean, 9), None if r.rolling_stddev is None else round(r.rolling_stddev, 9))
                      for r in d.select(*cols).collect())

    w = Window.orderBy("hour", "level")
    frame = w.rowsBetween(-5, 0)
    plain = df.select("*", F.lag("count", 1).over(w).alias("prev_count"), F.lag("count", 5).over(w).alias("prev_5_count"),
                      F.avg("count").over(frame).alias("rolling_mean"),
                      F.stddev_samp("count").over(frame).alias("rolling_stddev"))
    expected = norm(plain)
    for block in (5, 7, 100):
        assert norm(series.rolling_features(df, block_rows=block)) == expected
    with pytest.raises(ValueError):
        series.rolling_features(df, block_rows=3)
    per = Window.partitionBy("level").orderBy("hour")
    pframe = per.rowsBetween(-5, 0)
    plain_per = df.select("*", F.lag("count", 1).over(per).alias("prev_count"),
                          F.lag("count", 5).over(per).alias("prev_5_count"),
                          F.avg("count").over(pframe).alias("rolling_mean"),
                          F.stddev_samp("count").over(pframe).alias("rolling_stddev"))
    assert norm(series.rolling_features(df, order=("hour",), by=("level",), block_rows=6)) == norm(plain_per)


def test_hash_split_laws(spark):
    df = spark.range(20000).select(F.col("id").alias("file_id"), (F.col("id") % 97).cast("int").alias("line_no"))
    a = evaluate.hash_split(df, ["file_id", "line_no"]).repartition(7)
    b = evaluate.hash_split(df.orderBy(F.desc("file_id")).repartition(3), ["file_id", "line_no"])
    sa = {(r.file_id, r.line_no): r.side for r in a.collect()}
    sb = {(r.file_id, r.line_no): r.side for r in b.collect()}
    assert sa == sb and len(sa) == 20000
    share = sum(1 for s in sa.values() if s == "test") / len(sa)
    assert 0.18 <= share <= 0.22


def test_summary_reports_equal_direct_profiles(spark, mid_dir):
    from logkiln.operators import profile
    from logkiln.plans import inputs

    lines = inputs.log_lines(spark, mid_dir)
    recs = parse.parse_logs(lines).select("level", "content")
    reports = profile.summary_reports(profile.level_summary(recs))
    assert reports["line_count"].first()[0] == profile.line_count(lines).first()[0]
    assert [tuple(r) for r in reports["level_counts"].collect()] == \
        [tuple(r) for r in profile.level_counts(parse.filter_levels(recs)).collect()]
    a = reports["content_length_stats"].first()
    b = profile.content_length_stats(parse.filter_levels(recs)).first()
    assert (a.n, a.min_length, a.max_length) == (b.n, b.min_length, b.max_length)
    assert a.mean == pytest.approx(b.mean) and a.stddev == pytest.approx(b.stddev)


def test_tfidf_vectors_brute_force(spark, small_dir):
    import math

    from logkiln.plans import text as text_plans

    vec = {(r.file_id, r.line_no): dict(zip(r.indices, r["values"]))
           for r in text_plans.tfidf_vectors(spark, small_dir).collect()}
    counts = {}
    for r in text_plans.hashed_tf(spark, small_dir).collect():
        counts.setdefault((r.file_id, r.line_no), {})[r.bucket] = r["count"]
    n = len(vec)
    df = {}
    for buckets in counts.values():
        for b in buckets:
            df[b] = df.get(b, 0) + 1
    for key, weights in vec.items():
        want = {b: c * math.log((n + 1) / (df[b] + 1)) for b, c in counts.get(key, {}).items()}
        assert set(weights) <= set(want)
        for b, w in want.items():
            assert weights.get(b, 0.0) == pytest.approx(w, abs=1e-9)


def test_default_pairs_and_widening(spark):
    df = spark.createDataFrame([(1, {"a": "1"}), (2, None)], "id int, key_value_map map<string,string>")
    rows = {r.id: r.key_value_map for r in pairs.default_pairs(df).collect()}
    assert rows == {1: {"a": "1"}, 2: {"default_key": "N/A"}}
    nums = spark.createDataFrame([(1, {"Rate": 2.0, "rate": float("nan")}), (2, {})], "id int, numbers map<string,double>")
    names = pairs.key_column_names(["Rate", "rate", "x-y"])
    assert names == ["kv_Rate", "kv_rate_2", "kv_x_y"]
    wide = pairs.widen_numeric(nums, ["Rate", "rate"], fill=0.0).orderBy("id").collect()
    assert (wide[0].kv_Rate, wide[0].kv_rate_2) == (2.0, 0.0)
    assert (wide[1].kv_Rate, wide[1].kv_rate_2) == (0.0, 0.0)
    raw = pairs.widen_numeric(nums, ["Rate"]).orderBy("id").collect()
    assert raw[1].kv_Rate is None


def test_preview_is_ordered_and_bounded(spark):
    from logkiln.operators import profile

    df = spark.range(100).select((F.col("id") * 7 % 100).alias("v"))
    assert [r.v for r in profile.preview(df, [F.desc("v")], 3).collect()] == [99, 98, 97]


def test_metrics_agree_with_spark_evaluator(spark):
    import random

    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rnd = random.Random(3)
    rows = [(float(a), float(a if rnd.random() < 0.7 else rnd.randrange(4))) for a in (rnd.randrange(4) for _ in range(500))]
    df = spark.createDataFrame(rows, "label double, prediction double")
    letters = df.select(F.col("label").cast("int").cast("string").alias("level"),
                        F.col("prediction").cast("int").cast("string").alias("predicted_level"))
    acc = evaluate.accuracy(letters).first().accuracy
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert acc == pytest.approx(ev.setMetricName("accuracy").evaluate(df))
    per = {r.level: r for r in evaluate.class_metrics(evaluate.confusion_counts(letters),
                                                       classes=["0", "1", "2", "3"]).collect()}
    for c in range(4):
        for ours, theirs in (("precision", "precisionByLabel"), ("recall", "recallByLabel"), ("f1", "fMeasureByLabel")):
            want = ev.setMetricName(theirs).setMetricLabel(float(c)).evaluate(df)
            assert getattr(per[str(c)], ours) == pytest.approx(want)


def test_results_survive_repartitioning(spark, small_dir):
    from logkiln.operators import profile
    from logkiln.plans import inputs

    lines = inputs.log_lines(spark, small_dir)
    files = inputs.log_files(spark, small_dir)

    def run(df):
        recs = parse.kept_lines(df, columns=["date", "time", "level", "component"])
        hourly = series.hourly_counts(recs, files)
        return (sorted(tuple(r) for r in series.flag_bursts(hourly).select(*series.BURST_COLUMNS).collect()),
                sorted(tuple(r) for r in profile.component_level_profile(
                    parse.kept_lines(df, levels=None, columns=["level", "component"])).collect()))

    assert run(lines) == run(lines.repartition(7)) == run(lines.orderBy(F.rand(5)).repartition(3))


def test_length_quantiles_within_rank_error(spark, mid_dir):
    import math

    from logkiln.plans import inputs
    from logkiln.plans import logs as log_plans

    kept = parse.kept_lines(inputs.log_lines(spark, mid_dir), columns=["level", "content"])
    lengths = {}
    for r in kept.select("level", F.length("content").alias("n")).collect():
        lengths.setdefault(r.level, []).append(r.n)
    for row in log_plans.content_length_quantiles(spark, mid_dir).collect():
        values = sorted(lengths[row.level])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_train_test_split_laws(spark, mid_dir):
    from logkiln.plans import evaluation as eval_plans
    from logkiln.plans import inputs

    a = {(r.file_id, r.line_no): r.side for r in eval_plans.train_test_split(spark, mid_dir).collect()}
    b = {(r.file_id, r.line_no): r.side for r in eval_plans.train_test_split(spark, mid_dir).collect()}
    kept = parse.kept_lines(inputs.log_lines(spark, mid_dir), columns=[]).count()
    assert a == b and len(a) == kept
    assert 0.18 <= sum(1 for s in a.values() if s == "test") / len(a) <= 0.22


def test_default_custom_stop_words(spark):
    df = spark.createDataFrame([("The Screen is off, café lock2 held held and the end",)], "content string")
    assert text.with_clean_tokens(df).first().tokens == ["The", "Screen", "is", "café", "held", "held", "end"]


def test_hashed_queries_brute_force(spark, small_dir):
    from pyspark.ml.feature import HashingTF

    from logkiln.plans import text as text_plans

    tf = HashingTF(numFeatures=1000)
    want = {}
    for r in text_plans.custom_stopwords(spark, small_dir).collect():
        counts = {}
        for t in r.tokens:
            counts[tf.indexOf(t)] = counts.get(tf.indexOf(t), 0) + 1
        want[(r.file_id, r.line_no)] = counts
    got = {}
    for r in text_plans.hashed_tf(spark, small_dir).collect():
        got.setdefault((r.file_id, r.line_no), {})[r.bucket] = r["count"]
    assert got == {k: v for k, v in want.items() if v}
    for r in text_plans.hashed_tf_dense(spark, small_dir).collect():
        assert len(r.counts) == 1000
        assert {i: int(c) for i, c in enumerate(r.counts) if c} == want[(r.file_id, r.line_no)]


def test_chunked_ranks_with_many_ties(spark):
    import random

    rnd = random.Random(11)
    names = [f"{p}{rnd.randrange(1000)}" for p in ("Ab", "Ab", "Ac", "B", "Ωx", "_z") for _ in range(40)]
    counts = {}
    for n in names:
        counts[n] = rnd.choice([1, 1, 2, 3, 3, 7])
    df = spark.createDataFrame(list(counts.items()), "component string, lines long")
    ranked = series.series_positions(df.withColumn("_chunk", -F.col("lines")),
                                     [F.desc("lines"), F.asc("component")], chunk="_chunk")
    got = {r.component: r.pos for r in ranked.collect()}
    by_utf8 = sorted(counts, key=lambda c: (-counts[c], c.encode("utf-8")))
    assert got == {c: i for i, c in enumerate(by_utf8)}
    alpha = series.series_positions(df.withColumn("_chunk", F.substring("component", 1, 2)), ["component"],
                                    chunk="_chunk")
    assert {r.component: r.pos for r in alpha.collect()} == {
        c: i for i, c in enumerate(sorted(counts, key=lambda c: c.encode("utf-8")))}


def test_burst_episodes_brute_force(spark):
    import random

    rnd = random.Random(4)
    base = dt.datetime(2023, 12, 31, 18)
    rows = []
    for lv in ("E", "W"):
        for h in range(60):
            if rnd.random() < 0.8:
                rows.append((base + dt.timedelta(hours=h), lv, rnd.randint(1, 9), int(rnd.random() < 0.45)))
    flags = spark.createDataFrame(rows, "hour timestamp_ntz, level string, count long, anomaly int")
    got = sorted(tuple(r) for r in series.burst_episodes(flags).select(
        "level", "start_hour", "end_hour", "hours", "lines").collect())
    want = []
    for lv in ("E", "W"):
        hits = sorted((h, c) for h, level, c, a in rows if level == lv and a == 1)
        run = []
        for h, c in hits:
            if run and h - run[-1][0] != dt.timedelta(hours=1):
                want.append((lv, run[0][0], run[-1][0], len(run), sum(x for _, x in run)))
                run = []
            run.append((h, c))
        if run:
            want.append((lv, run[0][0], run[-1][0], len(run), sum(x for _, x in run)))
    assert got == sorted(want)


def test_blank_and_other_characters_are_complements(spark):
    points = spark.range(1, 0x110000).where("id NOT BETWEEN 55296 AND 57343")
    char = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex("id"), 8, "0"))), "UTF-32")  # after a byte order mark
    chars = points.select(char.alias("c"), F.concat(F.lit("a="), char).alias("pair"))
    blank = F.col("c").rlike(P.WHITESPACE_CLASS)
    word = F.size(C.alpha_tokens(F.concat(F.lit("a"), "c"))) == 1
    wrong = (blank | (F.col("c") == ",")) == F.col("pair").rlike(P.PAIR_PATTERN)
    assert chars.where(wrong | (word != (blank | F.col("c").rlike(r"^\p{L}$")))).count() == 0
