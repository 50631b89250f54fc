"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence binds the
vectors of its letters, each permuted by its place, into one vector; a text or a
language is the bundle (sum) of its sequences. A text's language is the prototype
with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM, SLOTS = 512, 48
#: Labelled texts that the prototypes are bundled from at most (about).
SAMPLE = 20_000

_LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SLOTS, DIM))


@lru_cache(1)
def _slots() -> np.ndarray:
    """The letter slot of each code point: a to z have their own, other letters
    share the rest, and all else is the gap 0."""
    slots = np.array([27 + c % (SLOTS - 27) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint8)
    slots[97:123] = np.arange(1, 27)
    return slots


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's three-letter sequences, case folded; runs of
    other characters count as one gap."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    slot = _slots()[points].astype(np.int64)
    slot = slot[np.concatenate(([True], (slot[1:] > 0) | (slot[:-1] > 0)))]
    counts = np.bincount((slot[:-2] * SLOTS + slot[1:-1]) * SLOTS + slot[2:])
    codes = np.flatnonzero(counts)
    return codes, counts[codes]


class Binder:
    """Sequence vectors, made when first needed."""

    def __init__(self):
        self.row = np.full(SLOTS ** 3, -1)
        self.vectors, self.used = np.zeros((1024, DIM), np.float32), 0

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        fresh = codes[self.row[codes] < 0]
        if len(fresh):
            while self.used + len(fresh) > len(self.vectors):
                self.vectors = np.concatenate((self.vectors, np.zeros_like(self.vectors)))
            self.row[fresh] = np.arange(self.used, self.used + len(fresh))
            self.vectors[self.used:self.used + len(fresh)] = (
                np.roll(_LETTERS[fresh // SLOTS ** 2], 2, 1) * np.roll(_LETTERS[fresh // SLOTS % SLOTS], 1, 1) * _LETTERS[fresh % SLOTS])
            self.used += len(fresh)
        return counts.astype(np.float32) @ self.vectors[self.row[codes]]


@dataclass(frozen=True)
class LanguageModel:
    """``prototypes``: one unit vector per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  sample: int = SAMPLE) -> LanguageModel:
    """Bundle about ``sample`` labelled texts, chosen by a hash of their id, into
    one prototype per language. Texts without language or letters are ignored."""
    known = docs.where(F.col(lang_col).isNotNull())
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(max(total, 1))) < sample)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binder, sums = Binder(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes, counts = sequences(text or "")
                if len(codes):
                    vector = binder.bundle(codes, counts)
                    sums[lang] = sums.get(lang, 0) + vector / max(np.linalg.norm(vector), 1e-9)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.string()), pa.array(
            [v.astype(np.float64).tobytes() for v in sums.values()], pa.binary())], ["lang", "sum"])

    # the sample is bounded, so a few tasks bundle it and one vector per task and language returns
    rows = (chosen.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).repartition(8)
            .mapInArrow(bundle, "lang string, sum binary").collect())
    sums = {}
    for r in sorted(rows):
        sums[r.lang] = sums.get(r.lang, 0) + np.frombuffer(r.sum)
    languages = sorted(sums)
    stack = np.array([sums[x] / max(np.linalg.norm(sums[x]), 1e-9) for x in languages]).reshape(-1, DIM)
    return LanguageModel(languages, stack.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; the score is the cosine with the
    best prototype, at least 0. Null texts and texts without letters get ``und``
    and 0, as does every text when the model knows no language."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binder = Binder()
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                codes, counts = sequences(text.as_py() or "")
                if len(codes) and model.languages:
                    vector = binder.bundle(codes, counts)
                    cosines = model.prototypes @ vector / max(np.linalg.norm(vector), 1e-9)
                    langs.append(model.languages[int(cosines.argmax())])
                    scores.append(float(np.clip(cosines.max(), 0, 1)))
                else:
                    langs.append("und")
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
