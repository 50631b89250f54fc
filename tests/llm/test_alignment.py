"""Token alignment against a plain version. The texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logkiln.llm.alignment import align_tokens, common_cuts, with_link_counts

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ODD = [None, "", " ", "\n\t  \n", "one", "  Two   words ", "é ü 日本語の文章 🙂🙂🏽", "<|endoftext|> and <s> </s>", "a▁b", "\x00nul",
       "a" * 700, "=" * 3000 + "x", "same line\n" * 300, "ﬁne ①", "naïve café", "𝔘𝔫𝔦" * 90, "​" * 50, "é" * 40]


def spelled(token: str) -> bytes:
    """The bytes of a token of the byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return bytes(ord(c) if ord(c) < 256 else rest[ord(c) - 256] for c in token)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    signs = ["the ", "tokens ", "über", "zé", " ", "\n", "12", "3.5", "語", "🙂", "ing", "-", "()", "=="]
    return [*ODD, *ODD[:8], *("".join(rng.choice(signs) for _ in range(rng.randint(1, 120))) for _ in range(150))]


@pytest.fixture(scope="module")
def expected(texts):
    byte, pieces = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    byte.encode_special_tokens = True
    found, held = [], Counter()
    for text in texts:
        a = byte.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        a_bytes = [spelled(t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
        groups = []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
            x = y = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
                groups.append((a.ids[x:i], b[y:j]))
                x, y = i, j
        found.append(groups)
        held.update({(i, j) for g in groups for i in g[0] for j in g[1]})
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    rows = []
    for groups in found:
        links = [(i, j) for g in groups for i in g[0] for j in g[1]]
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                     ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups),
                     sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links)))
    return rows


@pytest.mark.parametrize("block_bytes", [2 << 20, 500])
def test_alignment_equals_a_plain_version(spark, texts, expected, block_bytes):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("block", F.lit("clash")).repartition(3)
    aligned = align_tokens(docs, (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes(), block_bytes=block_bytes)
    rows = with_link_counts(aligned).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows] == expected
    assert sum(r.n_groups > 0 for r in rows) > 150


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes())
    assert with_link_counts(aligned).count() == 0


def test_cuts_of_random_ends():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n = int(rng.integers(1, 60))
        a, b = (np.union1d(rng.choice(np.arange(1, n + 1), int(rng.integers(0, n))), [n]) for _ in range(2))
        cuts = common_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[cuts].tolist() == np.intersect1d(a, b).tolist()
