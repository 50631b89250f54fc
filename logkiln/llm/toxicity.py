"""A toxicity score from subword embeddings.

A word is the average of its hashed character n-grams' vectors, a passage the
average of its words, and a linear softmax turns that into a probability; vectors
and softmax are trained together. Unseen misspellings share most n-grams with
the words they imitate. A text is as toxic as its most toxic passage of four words,
in training as in scoring, so an insult in a long text isn't averaged away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from logkiln.llm.near_duplicates import shingle_sets

#: Labelled texts that training reads at most (about; the model needs no more).
SAMPLE = 10_000
#: Score from which a text is called toxic.
TOXIC = 0.3
BUCKETS, DIM, PASSAGE = 1 << 16, 8, 4
#: Sampled texts in which an n-gram must occur to get a vector.
LEAST_TEXTS = 10
BLOCK_BYTES = 1 << 19
RATE, DECAY = 0.1, 1e-3
#: Log-odds under which a positive label is doubted, and prior texts per n-gram.
DOUBT, SMOOTH = -0.8, 20

_SHIFT = np.uint64(48)
_STEP, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def subwords(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 3- to 5-byte n-grams of a text's words, each word with a mark at
    either end: the bucket and the place of every n-gram, and the words' starts
    and ends in places. ASCII letters are folded; a word is a run of ASCII
    letters and non-ASCII bytes."""
    flat = np.frombuffer(b" " + text.lower() + b"    ", np.uint8)
    letter = ((flat >= 97) & (flat <= 122)) | (flat >= 128)
    flat = np.where(letter, flat, 32).astype(np.uint64)
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    n = len(flat) - 4
    hashed, inner, buckets, places = flat[:n] * _STEP + flat[1:n + 1], np.ones(n, bool), [], []
    for size in (3, 4, 5):
        hashed = hashed * _STEP + flat[size - 1:n + size - 1]
        inner = inner & letter[size - 2:n + size - 2]
        at = np.flatnonzero(inner)
        buckets.append(((hashed[at] * _SPREAD) >> _SHIFT).astype(np.int64))
        places.append(at + 1)
    return np.concatenate(buckets), np.concatenate(places), edge[::2], edge[1::2]


def word_odds(text: bytes, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mean weight of each word's n-grams, with the words' starts and ends."""
    buckets, places, starts, ends = subwords(text)
    total = np.concatenate(([0.0], np.cumsum(np.bincount(places, weights[buckets], len(text) + 6))))
    count = np.concatenate(([0], np.cumsum(np.bincount(places, minlength=len(text) + 6))))
    return (total[ends] - total[starts]) / (count[ends] - count[starts]), starts, ends


def hottest(odds: np.ndarray) -> tuple[int, float]:
    """Start and mean of the passage with the highest mean."""
    n = min(PASSAGE, len(odds))
    total = np.concatenate(([0.0], np.cumsum(odds)))
    means = (total[n:] - total[:-n]) / n
    best = int(means.argmax())
    return best, float(means[best])


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: log-odds of each subword bucket; ``bias``: those of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        odds = np.full(len(texts), self.bias)
        i = 0
        while i < len(texts):
            j, size = i, 0
            while j < len(texts) and (j == i or size + len(texts[j] or b"") < BLOCK_BYTES):
                size += len(texts[j] or b"") + 1
                j += 1
            block = [t or b"" for t in texts[i:j]]
            words, starts, _ = word_odds(b"\n".join(block), self.weights)
            edges = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in block)]))
            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if b > a:
                    odds[i + k] += hottest(words[a:b])[1]
            i = j
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(texts: list[bytes | None], toxic: np.ndarray, epochs: int = 6, seed: int = 1) -> ToxicityModel:
    """Fit subword vectors and softmax together by stochastic gradient steps.
    Without both labels present the model gives every text their share. Texts
    that share their smallest hashed shingle, as near copies do, count once."""
    sketch = [int(s[0]) if len(s) else 0 for s in shingle_sets(pa.array(texts, pa.binary()))]
    once = np.sort(np.unique(np.array(sketch, np.uint64), return_index=True)[1])
    texts, toxic = [texts[i] for i in once], toxic[once]
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    bias = np.array([0.0, np.log(share / (1 - share))])
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(BUCKETS), float(bias[1]))
    found = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic.astype(int)):
        found[label, np.unique(subwords(text or b"")[0])] += 1
    common = found.sum(0) >= min(LEAST_TEXTS, len(texts) // 10 + 1)
    likely = (found[1] + SMOOTH * share) / (found.sum(0) + SMOOTH)  # of being toxic, cautious about rare n-grams

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIM)) * common[:, None]
    vectors[common, 0] += (np.log(likely / (1 - likely)) - bias[1])[common]  # first passages to look at: by counts
    softmax = np.zeros((DIM, 2))
    softmax[0] = -1, 1
    seen_v, seen_s, seen_b = np.full(BUCKETS, 1e-4), 1e-3, 1.0
    trusted = np.arange(len(texts))
    for epoch in range(epochs):
        weights = vectors @ (softmax[:, 1] - softmax[:, 0])
        spots, best = [], np.full(len(texts), bias[1] - bias[0])
        for i, text in enumerate(texts):
            odds, starts, ends = word_odds(text or b"", weights)
            if len(odds):
                at, mean = hottest(odds)
                best[i] += mean
                spots.append(subwords((text or b"")[starts[at] - 1:ends[min(at + PASSAGE, len(odds)) - 1] - 1])[0])
            else:
                spots.append(np.zeros(0, np.int64))
        if epoch == 0:  # a positive without any common evidence is taken for a labelling error
            trusted = np.flatnonzero((toxic == 0) | (best > DOUBT))
        for part in np.array_split(random.permutation(trusted), max(1, len(trusted) // 128)):
            sizes = np.array([len(spots[i]) for i in part])
            ids, owner = np.concatenate([spots[i] for i in part]), np.repeat(np.arange(len(part)), sizes)
            weight = 1 / sizes[owner]
            mean = np.stack([np.bincount(owner, weight * vectors[ids, k], len(part)) for k in range(DIM)], 1)
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = chance - np.stack((1 - toxic[part], toxic[part]), 1)
            step = error @ softmax.T
            gradient = np.stack([np.bincount(ids, weight * step[owner, k], BUCKETS) for k in range(DIM)], 1)
            gradient = (gradient + DECAY * vectors) * common[:, None]
            seen_v += (gradient ** 2).mean(1)
            vectors -= RATE * gradient / np.sqrt(seen_v)[:, None]
            change = mean.T @ error
            seen_s += (change ** 2).mean()
            softmax -= RATE * change / np.sqrt(seen_s)
            seen_b += (error.sum(0) ** 2).mean()
            bias -= RATE * error.sum(0) / np.sqrt(seen_b)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Train on about ``sample`` of the labelled documents, chosen by a hash of
    their id. Null labels are ignored; of several labels for one id the highest
    counts; labels without a document are ignored."""
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).cast("int").alias("label")))
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(max(total, 1))) < sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow().sort_by("id")
    return train(rows["text"].to_pylist(), rows["label"].to_numpy().astype(float))


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``toxicity`` between 0 and 1; higher is likelier toxic. Null
    and wordless texts get the score of a text without evidence."""
    spread = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(spread.value.scores(texts.tolist()))

    return docs.withColumn("toxicity", score(F.col(text_col).cast("binary")))
