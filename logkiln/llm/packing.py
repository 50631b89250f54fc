"""Packing tokenized documents into sequences of fixed capacity.

Only the number of pieces of each length matters for a plan, so the driver solves
a configuration linear program over at most ``capacity`` lengths, whatever the
corpus size: a configuration is one way to fill a sequence, multiplicative weights
price the lengths, and a knapsack dynamic program finds the most valuable filling.
Each filling is used a whole number of times, as far as its pieces last; what the
weights leave over is packed by first-fit decreasing. The plan is then dealt to
the pieces by their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from logkiln.llm.blocks import byte_view, bytes_to_letters, row_blocks, stored

#: Rounds of the linear program, and how far a round raises neglected lengths.
PRICING_ROUNDS, RATE = 200, 0.1
BLOCK_BYTES = 1 << 20


def fullest(prices: np.ndarray) -> np.ndarray:
    """The most valuable multiset of lengths that fits: counts by length, where
    ``prices[n]`` is the value of a piece of length n (0: not on offer)."""
    capacity = len(prices) - 1
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    offered = np.flatnonzero(prices)
    for room in range(1, capacity + 1):
        fits = offered[:np.searchsorted(offered, room, "right")]
        if len(fits):
            worth = value[room - fits] + prices[fits]
            best = worth.argmax()
            if worth[best] > value[room - 1]:
                value[room], taken[room] = worth[best], fits[best]
                continue
        value[room] = value[room - 1]
    counts, room = np.zeros(capacity + 1, np.int64), capacity
    while room > 0:
        counts[taken[room]] += taken[room] > 0
        room -= max(int(taken[room]), 1)
    return counts


def plan_sequences(stock: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Fillings (counts by length) and how many sequences use each, which together
    take exactly ``stock[n]`` pieces of each length n."""
    left, capacity = stock.copy(), len(stock) - 1
    lengths, plan = np.arange(capacity + 1), []
    weights = 1 + 0.5 * lengths / capacity  # long pieces first, while short ones can fill their gaps
    for _ in range(PRICING_ROUNDS):
        if not left.any():
            break
        filling = fullest(weights * lengths * (left > 0))
        used = np.flatnonzero(filling)
        times = int((left[used] // filling[used]).min())
        if times:  # half of what the stock allows: later prices may find better company
            times = (times + 1) // 2
            left[used] -= times * filling[used]
            plan.append((filling, times))
            weights[used] *= np.exp(-RATE * np.minimum(1, times * filling[used] / stock[used]))
        else:
            weights[used[left[used] < filling[used]]] *= np.exp(-RATE)
    while left.any():
        filling, room = np.zeros(capacity + 1, np.int64), capacity
        offered = np.flatnonzero(left)
        while room and len(offered := offered[:np.searchsorted(offered, room, "right")]):
            n = int(offered[-1])
            filling[n] = min(left[n], room // n)
            room -= n * int(filling[n])
            offered = offered[:-1]
        used = np.flatnonzero(filling)
        times = int((left[used] // filling[used]).min())
        left[used] -= times * filling[used]
        plan.append((filling, times))
    return plan


@dataclass(frozen=True)
class Deal:
    """A plan as runs of ranks: pieces ``key = length << 40 | rank`` from ``begin``
    on lie ``per`` to a sequence, starting at ``sequence`` and at ``offset`` in it."""

    begin: np.ndarray
    per: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(plan: list[tuple[np.ndarray, int]]) -> Deal:
        runs, sequence, rank = [], 0, {}
        for filling, times in plan:
            offset = 0
            for n in np.flatnonzero(filling).tolist():
                count, first = int(filling[n]), rank.get(n, 0)
                runs.append((n << 40 | first, count, sequence, offset))
                rank[n] = first + count * times
                offset += n * count
            sequence += times
        return Deal(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces given by length and rank within the length."""
        key = length << 40 | rank
        run = np.searchsorted(self.begin, key, "right") - 1
        along = key - self.begin[run]
        return self.sequence[run] + along // self.per[run], self.offset[run] + along % self.per[run] * length


class WholeTexts:
    """The packed ids of whole texts: a text is folded and cut into the tokenizer's own
    pieces, whose merges tiktoken then applies, with a mark for the end of a piece.

    Texts with a special token, the mark, or characters whose class or folding
    depends on the library's version go through the tokenizer itself."""

    #: Stands for the end of a piece, which the vocabulary writes as a suffix.
    MARK = "\0"

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(tokenizer)
        special = {t["id"]: t["content"] for t in parts["added_tokens"]}
        suffix, merges = parts["model"]["end_of_word_suffix"], {}
        letters = dict(zip(map(ord, bytes_to_letters()), range(256)))
        for token, i in parts["model"]["vocab"].items():
            if i not in special:
                whole = token.removesuffix(suffix)
                merges[bytes(letters[ord(c)] for c in whole) + self.MARK.encode() * (whole != token)] = i
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.encode = tiktoken.Encoding("pieces", pat_str=r"[^\x00]+\x00", mergeable_ranks=merges, special_tokens={}).encode_ordinary
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        old = unicodedata.ucd_3_2_0.category
        runs = [(k, [*g]) for k, g in groupby(range(0x110000), lambda c: old(chr(c)) == "Cn" or c in (0x130, 0x3A3))]
        self.special = [*special.values()]
        self.odd = re.compile("[\\x00\\x1c-\\x1f\\x85" + "".join(
            f"\\U{g[0]:08x}-\\U{g[-1]:08x}" for k, g in runs if k) + "]").search

    def __call__(self, text: str) -> bytes:
        if self.odd(text) or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            found = self.pieces((text if text.isascii() else unicodedata.normalize("NFC", text)).lower())
            ids = self.encode(self.MARK.join(found) + self.MARK) if found else []
        return np.array(ids, np.uint32).tobytes()


@lru_cache(1)
def _whole_texts(tokenizer: str) -> WholeTexts:
    return WholeTexts(tokenizer)


def _tokenize(tokenizer: str, end_id: int, capacity: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _whole_texts(tokenizer)
        seen, task, end = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId(), np.uint32(end_id).tobytes()
        width = 4 * capacity
        for batch in batches:
            row, number, ids = [], [], []
            for first, last in row_blocks(byte_view(batch.column(1))[1], BLOCK_BYTES):
                for i, text in enumerate(batch.column(1)[first:last].to_pylist(), first):
                    whole = ids_of(text or "") + end
                    for p, at in enumerate(range(0, len(whole), width)):
                        row.append(i)
                        number.append(p)
                        ids.append(whole[at:at + width])
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            rank = np.empty(len(lengths), np.int64)
            rank[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), pa.array(lengths),
                 pa.array(ids, pa.binary()), pa.array(np.full(len(lengths), task), pa.int32()), pa.array(rank)],
                ["doc_id", "piece", "length", "ids", "task", "rank"])

    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize texts, cut those longer than ``capacity`` and pack all pieces.

    ``tokenizer`` is the content of a tokenizer file that splits at white space
    and keeps none. Each document gets ``end_id`` at its end; a null or empty text
    is that id alone. Returns one row per piece: ``doc_id, piece, start, length,
    ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``. Repeated
    and null ids are packed like others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(_tokenize(tokenizer, end_id, capacity),
                                     "doc_id long, piece int, length long, ids binary, task int, rank long"), "pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    stock = np.zeros(capacity + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        stock[r.length] = r.n
    deal = Deal.of(plan_sequences(stock))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = deal.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(begins, ["length", "task"]).withColumn("place", place("length", F.col("begin") + F.col("rank")))
            .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "length", "ids", "place.*"))
