"""The corpus operators against brute force, on small rows that the tests make up.
All texts, labels and urls here are invented for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeated_passages
from logkiln.llm import embeddings
from logkiln.llm.components import components
from logkiln.llm.contamination import contamination
from logkiln.llm.embeddings import similar_vectors
from logkiln.llm.language import fit_languages, identify_languages
from logkiln.llm.licenses import TEMPLATES, license_notices
from logkiln.llm.near_duplicates import near_duplicates
from logkiln.llm.packing import WholeTexts, pack_documents, plan_sequences
from logkiln.llm.repeated_text import without_repeats
from logkiln.llm.sharding import assign_shards, permuted
from logkiln.llm.toxicity import fit_toxicity, toxicity
from logkiln.llm.url_rules import judge_urls

ODD = [None, "", " \n\t ", "one", "Two  Words", "é ü 日本語 🙂", "#" * 3000, "same line\n" * 200]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "ne", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, exact and near copies, a passage with many surroundings, and a long text."""
    rng = random.Random(3)
    base, passage = prose(rng, 150), prose(rng, 120)
    words = base.split()
    near = []
    for _ in range(25):
        changed = words.copy()
        for _ in range(rng.randint(1, 5)):
            changed[rng.randrange(len(changed))] = "new" + str(rng.randrange(99))
        near.append(" ".join(changed))
    shared = [f"{prose(rng, rng.randint(0, 40))} {passage} {prose(rng, rng.randint(0, 40))}" for _ in range(15)]
    return [*ODD, *ODD, base, base, base.upper(), *near, *shared, prose(rng, 8000), *(prose(rng, 60) for _ in range(20))]


def frame(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema).repartition(3)


def roots(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if j != i and linked(i, j))]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (101, 100)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    expected = roots(len(texts), lambda i, j: bool(sets[i] and sets[j]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    rows = near_duplicates(frame(spark, texts).withColumn("root", F.lit("clash"))).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (i, len(s), e, i == e) for i, (s, e) in enumerate(zip(sets, expected))]


def test_near_duplicates_without_ids_or_rows(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d e"), (2, "a b c d e"), (2, "a b c d e")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows.collect() if r.doc_id) == [(2, 2, True)] * 2
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("part_segments", [2500, 2])
def test_repeats_equal_brute_force(spark, texts, part_segments):
    length, seen = 400, {}
    bodies = [(t or "").encode() for t in texts]
    for body in bodies:
        for i in range(len(body) - length + 1):
            seen[body[i:i + length]] = seen.get(body[i:i + length], 0) + 1
    expected = []
    for body in bodies:
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone[i:i + length] = True
        expected.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
    docs = frame(spark, texts).withColumn("gram", F.lit(1))
    rows = without_repeats(docs, part_segments=part_segments).orderBy("doc_id").collect()
    assert [bytes(r.kept_bytes) for r in rows] == expected
    for r, body in zip(rows, bodies):
        assert len(body) - len(r.kept_bytes) == sum(s["last"] - s["first"] for s in r.removed_spans)


@pytest.mark.parametrize("part_segments", [2500, 2])
def test_repeated_words_equal_brute_force(spark, texts, part_segments):
    rng, seen = random.Random(5), {}
    short = " ".join(rng.choice("abcdefgh") for _ in range(51))
    signs = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(60))
    fifty = prose(rng, 50)
    made = [f"{prose(rng, 9)} x{i} {p} y{i} {prose(rng, 9)}" for p in (short, signs, fifty) for i in range(2)]
    bodies = [(t or "").encode() for t in [*texts, *made]]
    # a word is a Chinese or Japanese character or what stands between white space and these
    places = [[m.span() for m in re.finditer(rb"[\xE3-\xE9]..|[^\s\xE3-\xE9]+", body, re.S)] for body in bodies]
    for body, at in zip(bodies, places):
        for i in range(len(at) - 50):
            passage = body[at[i][0]:at[i + 50][1]]
            seen[passage] = seen.get(passage, 0) + 1
    expected = []
    for body, at in zip(bodies, places):
        gone = np.zeros(len(body), bool)
        for i in range(len(at) - 50):
            if seen[body[at[i][0]:at[i + 50][1]]] > 1:
                gone[at[i][0]:at[i + 50][1]] = True
        expected.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
    rows = without_repeats(frame(spark, [*texts, *made]), part_segments=part_segments, words=51).orderBy("doc_id").collect()
    assert [bytes(r.kept_bytes) for r in rows] == expected
    assert [len(b) - len(e) for b, e in zip(bodies, expected)][-6:] == [101, 101, 180, 180, 0, 0]


def test_pipeline_cuts_51_short_words(spark):
    rng = random.Random(6)
    passage = " ".join(rng.choice("abcdefgh") for _ in range(51))
    docs = frame(spark, [f"one {passage} two", f"three {passage} four", "five"]).withColumn("n_chars", F.length("text").cast("long"))
    rows = cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [("one  two", 8), ("three  four", 11), ("five", 4)]


def test_contamination_equals_brute_force(spark, texts):
    items = [(1, " ".join(texts[45].split()[5:60])), (2, "Two words"), (3, None), (4, " ".join(texts[-1].split()[:13])), (5, "one")]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    fold = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    expected = []
    for text in texts:
        words, hit, found = find(fold(text)), set(), set()
        for item, item_text in items:
            own = find(fold(item_text))
            n = min(13, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        expected.append((len(words), len(hit), sorted(found)))
    rows = contamination(frame(spark, texts).withColumn("item", F.lit(0)), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows.orderBy("doc_id").collect()] == expected
    assert sum(hit > 0 for _, hit, _ in expected) >= 5
    none = contamination(frame(spark, texts), spark.createDataFrame([], "item_id long, text string"))
    assert none.where("n_hit > 0").count() == 0


def test_license_notices(spark):
    given = ["Under CC BY-NC 4.0.", "GNU General Public License; all rights\nreserved. All Rights Reserved", "general public", None, "cc, by"]
    rows = license_notices(frame(spark, given)).orderBy("doc_id").collect()
    assert [[(n.start, n.phrase) for n in r.notices] for r in rows] == [
        [(1, "cc by"), (1, "cc by nc")], [(1, "general public license"), (4, "all rights reserved"), (7, "all rights reserved")],
        [], [], [(0, "cc by")]]
    assert [r.n_words for r in rows] == [6, 10, 2, 0, 2]
    assert all(0 <= r.score <= 1 for r in rows)


def test_whole_license_notices(spark):
    """Notices with changed names, line breaks and inserted words are found at their
    places; the same words scattered or without the key phrase are not."""
    rng = random.Random(8)
    isc = next(t.text for t in TEMPLATES if t.label == "isc")
    changed = isc.replace("this software", "the Fooble\n * program").replace("copyright", "(c) 2020 A. Person")
    scattered = isc.split()
    rng.shuffle(scattered)
    spread = " ".join(f"{w} {prose(rng, 9)}" for w in isc.split())
    given = [isc, f"{prose(rng, 300)} {changed} {prose(rng, 100)} {isc}", " ".join(scattered), spread, isc.replace("without fee", "without cost"),
             *(t.text for t in TEMPLATES), None, "", "the of and " * 5000]
    rows = license_notices(frame(spark, given)).orderBy("doc_id").collect()
    found = [[x.label for x in r.templates] for r in rows]
    assert found == [["isc"], ["isc", "isc"], [], [], [], *([t.label] for t in TEMPLATES), [], [], []]
    assert abs(rows[1].templates[0].start - 300) <= 12 and rows[0].templates[0].start == 0
    assert rows[0].score == 1 and all(0 <= r.score <= 1 for r in rows)


def test_packing_is_gapless_and_gives_the_ids_back(spark, texts):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    pieces = pack_documents(frame(spark, texts), content, capacity=256).toPandas()
    plain = Tokenizer.from_str(content)
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), np.uint32).tolist()
        assert ids == [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert (own["length"].iloc[:-1] == 256).all() and own["start"].tolist() == [256 * i for i in range(len(own))]
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 256
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 256) + 2


def test_plan_uses_every_piece_once():
    stock = np.bincount(np.random.default_rng(1).integers(1, 101, 5000), minlength=101)
    plan = plan_sequences(stock)
    assert (sum(filling * times for filling, times in plan) == stock).all()
    assert all((filling * np.arange(101)).sum() <= 100 for filling, _ in plan)
    assert sum(times for _, times in plan) <= 1.01 * (stock * np.arange(101)).sum() / 100 + 1


def test_shards_differ_by_one_row_and_are_reproducible(spark):
    assert sorted(permuted(np.arange(1000), 1000)) == list(range(1000))
    docs = spark.range(1003).withColumn("slot", F.lit(0))
    deal = lambda df: {(r.id, r.shard, r.slot) for r in assign_shards(df, ["id"], 16).collect()}
    first = deal(docs.repartition(3))
    assert first == deal(docs.repartition(7, "id"))
    for shard in range(16):
        slots = sorted(s for _, x, s in first if x == shard)
        assert slots == list(range(len(slots))) and len(slots) in (62, 63)
    assert assign_shards(docs.limit(0), ["id"]).count() == 0


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = ["http://www.Example.ORG/es/1?x=/es/", "https://example.org", "http://badexample.org/es/", "https://a.com/de/#x", "com/de/", None]
    rows = judge_urls(frame(spark, urls, "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "", None, "allow"),
        ("badexample.org", "/es/", "org/", "allow"), ("a.com", "/de/", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.35, 0.4)]
    rows += [None, [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1e-200] * 16]
    unit = np.array([np.array(r) / np.linalg.norm(r) for r in rows[:84]])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = [*zip(linked.sum(1).tolist(), roots(84, lambda i, j: linked[i, j])), *((0, i) for i in range(84, 90))]
    found = similar_vectors(frame(spark, rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == expected


def test_vectors_travel_with_their_run_to_few_tiles(spark, monkeypatch):
    rng = np.random.default_rng(5)
    unit = np.concatenate([c + rng.normal(size=(60, 8)) * 0.2 for c in rng.normal(size=(5, 8))])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = [*zip(linked.sum(1).tolist(), roots(300, lambda i, j: linked[i, j]))]
    written, kept = {}, embeddings.stored
    monkeypatch.setattr(embeddings, "stored", lambda df, name: written.setdefault(name, kept(df, name)))
    monkeypatch.setattr(embeddings, "RUN", 10)
    for runs, most in ((30, 10), (1, 30)):
        written.clear()
        monkeypatch.setattr(embeddings, "TILE_BYTES", runs * 10 * 8 * 8)
        found = similar_vectors(frame(spark, unit.tolist(), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
        assert [(r.n_links, r.component_id) for r in found] == expected
        assert written["tile-runs"].groupBy("run").count().agg({"count": "max"}).first()[0] <= most


def test_languages_on_held_out_texts(spark):
    rng, parts = random.Random(5), {"xx": ["lo", "mi", "ra", "to"], "yy": ["sch", "tz", "ung", "ke"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(30)), x) for i, x in enumerate(["xx", "yy"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == x and found[i].score > 0.5 for i, _, x in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_toxicity_on_held_out_texts_and_misspellings(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words, toxic = prose(rng, rng.randint(20, 300)).split(), i % 5 == 0
        for _ in range(2 + len(words) // 50 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["grumblefink", "snortwaddle"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(2000, None), (2001, "ba ko grumblefinck ne tu ri")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if zlib.crc32(str(i).encode()) % 4 != 2] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in toxicity(docs, fit_toxicity(docs, labels)).collect()}
    held = [(score[i] >= 0.3, bool(x)) for i, _, x in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([a == b for a, b in held]) > 0.97
    assert score[2001] > 0.3 > score[2000]


def test_packed_ids_are_the_tokenizer_s():
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    odd = ["", "ΣΑΣ İx ǅ ẞ ﬁ", "don't it'LL 12½", "a\x00b \x1cq \x85k", "<|endoftext|>x", "日本。🙂🏽", "é̀ ́a  b", "a" * 5000]
    odd += [f"{chr(c)}a{chr(c)} {chr(c)}" for c in [*range(1, 0x3100), *range(0x3100, 0x110000, 97)] if not 0xD800 <= c < 0xE000]
    whole = WholeTexts(tokenizer)
    expected = Tokenizer.from_str(tokenizer).encode_batch(odd, add_special_tokens=False)
    assert [np.frombuffer(whole(t), np.uint32).tolist() for t in odd] == [e.ids for e in expected]


def test_shards_keep_clashing_columns(spark):
    rows = spark.createDataFrame([(i, "keep", f"p{i}") for i in range(9)], "doc_id long, place string, place_ string")
    assert {(r.place, r.place_) for r in assign_shards(rows, ["doc_id"], 2).collect()} == {("keep", f"p{i}") for i in range(9)}
