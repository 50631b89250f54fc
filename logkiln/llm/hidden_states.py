"""Scoring texts with a hidden Markov language model.

Every word belongs to one of ``SYMBOLS`` symbols by a checksum. Hidden states emit
symbols, and a symbol's words have shares by their counts in the corpus, so the
states' tables keep their size while the vocabulary grows with the data. States are
trained by Baum-Welch: tasks add up expected counts of their documents, and one row
per symbol reaches the driver. A text's probability is exact: the scaled forward
recursion runs over all its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.llm.blocks import byte_view, row_blocks, stored
from logkiln.llm.vocabulary import key_columns, list_column, listed_keys, totals_per_row

STATES, SYMBOLS = 16, 1 << 14
#: Training runs over stretches of so many tokens, and passes over the whole corpus.
STRETCH, PASSES = 128, 3
#: How many tokens of a symbol weigh as much as the usual states.
LEAN = 5
#: Starting values come from so many documents (their first tokens) in so many rounds.
STARTERS, STARTER_TOKENS, STARTER_ROUNDS = 2000, 2000, 30
BLOCK_BYTES = 4 << 20
#: Tokens whose state probabilities are held at a time.
BATCH_TOKENS = 1 << 18
#: The end of a text, as a word that no text has.
END = b" "


@dataclass(frozen=True)
class States:
    """Probabilities: first state of a text, state anywhere, next state, and symbol
    (a row each) by state."""

    first: np.ndarray
    usual: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def of(first: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> States:
        """From expected counts. Rare symbols lean on how usual the states are, and
        symbols never seen share as many tokens as there are symbols seen once."""
        usual, seen = emits.sum(0) + 1e-3, emits.sum(1)
        once, never = ((seen > 0) & (seen < 1.5)).sum(), seen == 0
        seen[never] = (once + 0.5) / max(never.sum(), 1)
        emits = (emits + LEAN * usual / usual.sum()) * (seen / (emits.sum(1) + LEAN))[:, None]
        moves = moves + 0.1
        return States((first + 0.1) / (first + 0.1).sum(), usual / usual.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


class Lanes:
    """Token sequences side by side, longest first: step t holds the t-th token of all
    sequences that are long enough."""

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.begins, self.sizes, self.symbols = begins[self.order], sizes[self.order], symbols
        longest = int(sizes.max(initial=0))
        self.active = len(sizes) - np.searchsorted(self.sizes[::-1], np.arange(longest), "right")

    def __iter__(self) -> Iterator[np.ndarray]:
        for t, n in enumerate(self.active.tolist()):
            yield self.begins[:n] + t


def log_likelihoods(model: States, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence of symbols."""
    lanes = Lanes(symbols, np.cumsum(sizes) - sizes, sizes)
    total, state = np.zeros(len(sizes)), None
    for at in lanes:
        state = np.broadcast_to(model.first, (len(at), len(model.first))) if state is None else state[:len(at)] @ model.moves
        state = state * model.emits[symbols[at]]
        scale = state.sum(1)
        total[:len(at)] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(sizes))
    out[lanes.order] = total
    return out


def expected_counts(model: States, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first states, moves, distinct symbols, their emissions by state) that the model
    expects in texts given by their symbols. Longer texts are cut into stretches."""
    parts = -(-sizes // STRETCH)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(np.cumsum(sizes) - sizes, parts) + number * STRETCH
    lanes = Lanes(symbols, begins, np.minimum(np.repeat(sizes, parts) - number * STRETCH, STRETCH))
    opening = (number == 0)[lanes.order]
    moves, emits = model.moves.astype(np.float32), model.emits.astype(np.float32)
    steps, states, scales, state = list(lanes), [], [], None
    for at in steps:
        state = np.where(opening[:, None], model.first, model.usual).astype(np.float32) if state is None else state[:len(at)] @ moves
        state = state * emits[symbols[at]]
        scales.append(state.sum(1, keepdims=True))
        state /= scales[-1]
        states.append(state)
    share, moved, later = np.zeros((len(symbols), len(moves)), np.float32), np.zeros(moves.shape), None
    for at, state, scale in zip(reversed(steps), reversed(states), reversed(scales)):
        back = np.ones_like(state)
        if later is not None:
            back[:len(later)] = later @ moves.T
            moved += state[:len(later)].T @ later
        share[at] = state * back
        later = emits[symbols[at]] * back / scale
    order = np.argsort(symbols, kind="stable")
    distinct, start = np.unique(symbols[order], return_index=True)
    return share[lanes.begins[opening]].sum(0), moved * moves, distinct, np.add.reduceat(share[order], start, dtype=np.float64)


def _batches(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(flat values, sizes) of a column of lists, some lists at a time."""
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    for first, last in row_blocks(np.concatenate([[0], np.cumsum(sizes)]), BATCH_TOKENS):
        yield pc.list_flatten(lists[first:last]).to_numpy(), sizes[first:last]


def _starting_states(lists: pa.Array, seed: int) -> States:
    """States after some rounds of Baum-Welch over a few texts, from chance values."""
    rng, texts = np.random.default_rng(seed), list(_batches(lists))
    seen = np.bincount(np.concatenate([s for s, _ in texts]), minlength=SYMBOLS) if texts else np.zeros(SYMBOLS)
    model = States.of(np.ones(STATES), np.eye(STATES) * 8 * STATES + 1, (seen[:, None] + 0.01) * rng.dirichlet(np.ones(STATES), SYMBOLS))
    for _ in range(STARTER_ROUNDS if texts else 0):
        first, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))
        for symbols, sizes in texts:
            a, b, distinct, e = expected_counts(model, symbols, sizes)
            first, moves = first + a, moves + b
            emits[distinct] += e
        model = States.of(first, moves, emits)
    return model


def _improved(model: States, texts: DataFrame) -> States:
    """One pass of Baum-Welch over all ``texts``."""
    names = [f"s{k}" for k in range(STATES)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows 0 to STATES: first states and moves; then the symbols
        total = np.zeros((1 + STATES + SYMBOLS, STATES))
        for symbols, sizes in chain.from_iterable(_batches(b.column(0)) for b in batches):
            first, moves, distinct, emits = expected_counts(model, symbols, sizes)
            total[0] += first
            total[1:1 + STATES] += moves
            total[1 + STATES + distinct] += emits
        some = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, k]) for k in range(STATES))], ["entry", *names])

    counts = texts.select("symbols").mapInArrow(add, "entry long, " + ", ".join(f"{n} double" for n in names))
    rows = counts.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).toPandas()  # at most one row per symbol and state
    total = np.zeros((1 + STATES + SYMBOLS, STATES))
    total[rows["entry"].to_numpy()] = rows[names].to_numpy()
    return States.of(total[0], total[1:1 + STATES], total[1 + STATES:])


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, last in row_blocks(byte_view(batch.column(2))[1], BLOCK_BYTES):
            known: dict[bytes, int] = {}
            found = [[known.setdefault(w, len(known)) for w in (*(t or b"").lower().split(), END)] for t in batch.column(2)[first:last].to_pylist()]
            sizes = np.array([len(x) for x in found], np.int64)
            places = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
            symbol = np.array([zlib.crc32(w) % SYMBOLS for w in known], np.int32)
            learnt = batch.column(1)[first:last]
            columns = key_columns(pa.array(known, pa.binary()), np.repeat(np.arange(len(found)), sizes), places,
                                  np.ones(len(places), np.int64), len(found), learnt.to_numpy(zero_copy_only=False).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:last], learnt, pa.array(np.full(len(found), block)), pa.array(sizes), list_column(symbol[places], sizes), *columns],
                ["doc_id", "learnt", "block", "n_tokens", "symbols", "places", "times", "keys", "counts"])
            block += 1


def language_scores(docs: DataFrame, learnt: str = "true", seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of all texts under a model of some of them.

    ``learnt`` is a condition on the columns of ``docs`` that picks the texts to learn
    from. Words are separated by ASCII white space, A-Z are folded, and every text
    ends in one further token; a null text is empty. Returns ``doc_id, n_tokens,
    n_known`` (tokens that the learnt texts have), ``train_tokens`` (their number
    there), ``base_score`` (words drawn independently, each count raised by a half)
    and ``score`` (the hidden Markov model). Repeated and null ids are scored like
    others; with nothing to learn from, all words are equally unknown.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.expr(learnt), F.lit(False)).alias("learnt"),
                        F.col(text_col).cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(_read_words, "doc_id long, learnt boolean, block long, n_tokens long, symbols array<int>, "
                                                "places array<int>, times array<long>, keys array<binary>, counts array<long>"), "words")
    listed, word = listed_keys(rows), Window.partitionBy("key").orderBy("block")  # a word has one row per block
    everywhere = word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    once = (F.row_number().over(word) == 1) & (F.col("total") > 0)
    found = stored(listed.withColumn("total", F.sum("count").over(everywhere)).select(
        "block", "place", "total", F.when(once, (F.crc32("key") % SYMBOLS).cast("int")).alias("symbol")), "word-counts")
    sizes = (found.where("symbol IS NOT NULL").groupBy("symbol")
             .agg(F.sum("total").alias("total"), F.count("*").alias("words")).toPandas())  # one row per symbol
    n, v = int(sizes["total"].sum()), int(sizes["words"].sum())
    whole = np.full(SYMBOLS, 0.5)  # what the shares of a symbol's words, and of one unknown word, are parts of
    whole[sizes["symbol"].to_numpy()] += sizes["total"].to_numpy() + 0.5 * sizes["words"].to_numpy()

    learning = rows.where("learnt")
    few = learning.select(F.slice("symbols", 1, STARTER_TOKENS).alias("symbols"), F.xxhash64("doc_id", "n_tokens").alias("h")).orderBy("h", "symbols").limit(STARTERS)
    model = _starting_states(few.select("symbols").toArrow().column(0).combine_chunks(), seed)
    for _ in range(PASSES if n else 0):
        model = _improved(model, learning)

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [log_likelihoods(model, symbols, sizes) - np.add.reduceat(np.log10(whole)[symbols], np.cumsum(sizes) - sizes)
                      for symbols, sizes in _batches(batch.column("symbols"))]
            yield batch.drop_columns("symbols").append_column("states_score", pa.array(np.concatenate(scores)))

    kept = rows.select("doc_id", "n_tokens", "block", "places", "times", "symbols")
    scored = kept.mapInArrow(forward, "doc_id long, n_tokens long, block long, places array<int>, times array<long>, states_score double")

    def log_count(known: pd.DataFrame) -> pd.Series:
        return np.log10(known["total"] + 0.5)

    sums = totals_per_row(scored, found.select("block", "place", "total"), {"n_known": ("long", lambda known: (known["total"] > 0).astype("int64")), "logs": ("double", log_count)})
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                       (F.col("logs") - F.col("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))).alias("base_score"),
                       (F.col("states_score") + F.col("logs")).alias("score"))
