"""Aligning the tokens that two tokenizers make of the same text.

Where tokens of both end at the same byte, the text is cut; a group holds the
tokens between two cuts. The cuts are found by divide and conquer: a common end
near the middle of an interval, looked up by bisection, splits it in two, and an
interval without one is a group. All intervals of a level are handled at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.blocks import byte_view, bytes_to_letters, row_blocks, stored
from logkiln.llm.vocabulary import key_columns, listed_keys, totals_per_row

#: How byte-level vocabularies split texts: endings, letters, digits, signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Groups with more links than this are counted by distinct token instead of link by link.
WIDE_GROUP = 256


def common_cuts(a: np.ndarray, b: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the ends that ``b`` shares.

    ``a`` and ``b`` are rising ends. The intervals to start with are the positions
    ``firsts`` to ``lasts`` in ``a``, of which each last one is known to be shared.
    """
    cuts, b = [lasts], np.concatenate([[0], b])  # no end lies before the first token
    while len(firsts):
        middle = (firsts + lasts) // 2
        found = np.full(len(firsts), -1)
        for step, side in ((1, "left"), (-1, "right")):  # the nearest common end from the middle on, else before it
            open_, at = np.flatnonzero(found < 0), middle.copy() if step > 0 else middle - 1
            while len(open_ := open_[at[open_] < lasts[open_] if step > 0 else at[open_] >= firsts[open_]]):
                near = b[np.searchsorted(b, a[at[open_]], side) - (step < 0)]
                hit = near == a[at[open_]]
                found[open_[hit]] = at[open_[hit]]
                open_, near = open_[~hit], near[~hit]
                at[open_] = np.searchsorted(a, near, side) - (step < 0)
        split = found >= 0
        cuts.append(found[split])
        firsts, lasts = np.concatenate([firsts[split], found[split] + 1]), np.concatenate([found[split], lasts[split]])
        wide = lasts > firsts
        firsts, lasts = firsts[wide], lasts[wide]
    return np.sort(np.concatenate(cuts))


class TokenPair:
    """The two tokenizers and the bytes of their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        vocabulary = json.loads(byte_tokenizer)
        special = {t["id"] for t in vocabulary["added_tokens"]}
        letters = {c: b for b, c in enumerate(bytes_to_letters())}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if i not in special}
        self.bytes_encoder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a, b = [b""] * (1 + max(ranks.values())), []
        for token, i in ranks.items():
            a[i] = token
        for i in range(self.pieces.vocab_size()):
            piece = self.pieces.id_to_piece(i)
            b.append(bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode())
        self.tokens = a, b
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in self.tokens]
        ids = max(len(a), len(b))
        self.written = [f"{i}{mark}".encode() for i in range(ids) for mark in ",|;"]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where the tokens' bytes aren't the text's."""
        none, sides = np.empty(0, np.int64), ([], [])
        for text, pieces in zip(texts, self.pieces.encode(texts, num_threads=1)):
            whole = " " + text
            ids = self.bytes_encoder.encode_ordinary(whole) if text else []
            exact = whole.encode()
            same = bool(text) and all(b"".join(map(t.__getitem__, i)) == exact for t, i in zip(self.tokens, (ids, pieces)))
            for side, found in zip(sides, (ids, pieces)):
                side.append(np.array(found, np.int64) if same else none)
        return sides


@lru_cache(1)
def _token_pair(byte_tokenizer: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_tokenizer, piece_model)


def _links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, pair, times) of the linked ids. Groups are given by their number
    of tokens on either side and their document; a pair is ``a << 32 | b``."""
    begin_a, begin_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    wide = in_a * in_b > WIDE_GROUP
    each = np.repeat(np.where(wide, 0, in_b), in_a)  # links of each token on the first side
    first = np.repeat(np.arange(len(a)), each)
    along = np.arange(len(first)) - np.repeat(np.cumsum(each) - each, each)
    second = np.repeat(np.repeat(begin_b, in_a), each) + along
    docs, pairs, times = [np.repeat(np.repeat(doc, in_a), each)], [a[first] << 32 | b[second]], [np.ones(len(first), np.int64)]
    for g in np.flatnonzero(wide).tolist():
        (x, n), (y, m) = (np.unique(ids[s:s + k], return_counts=True) for ids, s, k in
                          ((a, begin_a[g], in_a[g]), (b, begin_b[g], in_b[g])))
        pairs.append((x[:, None] << 32 | y).ravel())
        times.append((n[:, None] * m).ravel())
        docs.append(np.full(len(pairs[-1]), doc[g]))
    return np.concatenate(docs), np.concatenate(pairs), np.concatenate(times)


def _aligned(pair: TokenPair, texts: list[str]) -> list[pa.Array]:
    """n_a, n_b, n_groups, n_links, groups, places, times, keys and counts of a block."""
    rows = len(texts)
    (sides_a, sides_b), doc = pair.encode(texts), np.arange(rows)
    n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (sides_a, sides_b))
    a, b = np.concatenate(sides_a), np.concatenate(sides_b)
    ends_a, ends_b = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
    some = n_a > 0
    last_a = common_cuts(ends_a, ends_b, (np.cumsum(n_a) - n_a)[some], np.cumsum(n_a)[some] - 1)
    last_b = np.searchsorted(ends_b, ends_a[last_a])
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    group_doc = np.repeat(doc, n_a)[last_a]
    n_groups = np.bincount(group_doc, minlength=rows)
    n_links = np.zeros(rows, np.int64)
    np.add.at(n_links, group_doc, in_a * in_b)

    written = np.empty(len(a) + len(b), np.int64)  # both sides' tokens in the order of the groups
    marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks[0][last_a], marks[1][last_b] = 1, 2
    written[np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)] = 3 * a + marks[0]
    written[np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)] = 3 * b + marks[1]
    groups, at = [], 0
    for n in (n_a + n_b).tolist():
        groups.append(b"".join(map(pair.written.__getitem__, written[at:at + n].tolist()))[:-1])
        at += n

    link_doc, links, times = _links(a, b, in_a, in_b, group_doc)
    keys, place = np.unique(links, return_inverse=True)
    return [*map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.binary()).cast(pa.string()),
            *key_columns(pa.array(keys), link_doc, place, times, rows)]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes,
                 id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 2 << 20) -> DataFrame:
    """The token groups of every text, one row per document.

    ``byte_tokenizer`` is the content of a byte-level tokenizer's JSON file, which
    reads the text after a blank; ``piece_model`` that of a sentencepiece model,
    which adds the blank itself. Special tokens written in a text are plain text.
    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links`` (pairs of tokens in
    a group) and ``groups``: ids as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and
    texts that either tokenizer changes, have no tokens. Repeated and null ids are
    aligned like others. About ``block_bytes`` of text are handled at a time. The
    remaining columns are for :func:`with_link_counts`.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = _token_pair(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last in row_blocks(byte_view(batch.column(1))[1], block_bytes):
                texts = [t or "" for t in batch.column(1)[first:last].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.full(last - first, block)), *_aligned(pair, texts)],
                    ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "places", "times", "keys", "counts"])
                block += 1

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        align, "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "places array<int>, times array<long>, keys array<long>, counts array<long>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """How common the links of each aligned document are.

    The count of two linked ids is the number of documents that link them. Adds
    ``count_sum`` (over a document's links) and ``n_best``: links whose count is the
    highest that their first id has with any partner. Columns of ``aligned`` that
    aren't needed should be dropped or shortened before, as its rows are stored.
    """
    rows = stored(aligned, "alignments")
    listed = listed_keys(rows)
    counts = stored(listed.groupBy("key").agg(F.sum("count").alias("total")), "link-counts").withColumn("a", F.shiftright("key", 32))
    highest = counts.groupBy("a").agg(F.max("total").alias("highest"))  # at most one row per id of the vocabulary
    judged = counts.join(F.broadcast(highest), "a").select("key", "total", (F.col("total") == F.col("highest")).alias("best"))
    found = listed.join(judged, "key").select("block", "place", "total", "best")
    return totals_per_row(rows, found, {"n_best": ("long", lambda known: known["best"].astype("int64")),
                                        "count_sum": ("long", lambda known: known["total"])})
