"""Near-duplicate documents by MinHash signatures.

1. Every document becomes its set of distinct five-word shingles, reduced to
   128 minima of universal hashes (32 bands of 4) and a digest of the set.
2. Documents with equal sets form one class; only its smallest id goes on.
3. Documents that share a band are candidates. Two that are alone in a band are
   dropped when their signatures disagree; larger buckets stay whole, because a
   member unlike the bucket's smallest id may still match another member.
4. Connected candidates are compared on their full sets, so only true links
   remain. A large group is cut into blocks, and each pair of blocks is its own
   piece of work: no task holds a whole group, and no pair list is written.
5. The confirmed links give the final components.

Two documents at the threshold share no band once in about 200,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from logkiln.llm.blocks import BASE, INVERSE, byte_view, mixed, powers, row_blocks, stored
from logkiln.llm.components import components

WORDS = 5
BANDS, ROWS = 32, 4
#: Texts hashed at once, and documents and shingles compared in one block.
BLOCK_BYTES = 1 << 20
BLOCK_DOCS, BLOCK_SHINGLES = 400, 1_000_000

_random = np.random.default_rng(5)
_A = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_B = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
_PLACE = _random.integers(0, 1 << 63, WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles. ASCII letters
    are folded and words end at ASCII white space."""
    flat, offsets = byte_view(column)
    place = _PLACE if words == WORDS else mixed(np.arange(1, words + 2, dtype=np.uint64)) | np.uint64(1)
    for i, j in row_blocks(offsets, BLOCK_BYTES):
        at = offsets[i:j + 1] - offsets[i]
        text = flat[offsets[i]:offsets[j]]
        text = np.where((text >= 65) & (text <= 90), text + np.uint8(32), text)
        inside = ~((text == 32) | ((text >= 9) & (text <= 13)))
        n = len(text)
        fresh = np.zeros(n + 1, bool)
        fresh[at] = True
        starts = np.flatnonzero(inside & (fresh[:n] | ~np.concatenate(([False], inside[:-1]))[:n]))
        ends = np.flatnonzero(inside & (fresh[1:] | ~np.concatenate((inside[1:], [False]))[:n])) + 1
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), dtype=np.uint64)))
        word = mixed((total[ends] - total[starts]) * powers(INVERSE, n)[starts])
        first = np.searchsorted(starts, at)
        runs = len(word) - words + 1
        shingle = np.zeros(max(runs, 0), np.uint64)
        for k in range(words):
            shingle += word[k:k + len(shingle)] * place[k]
        shingle = mixed(shingle)
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= words:
                yield np.unique(shingle[lo:hi - words + 1])
            elif hi > lo:  # the whole short text is one shingle
                yield mixed((word[lo:hi] * place[:hi - lo]).sum(keepdims=True, dtype=np.uint64) + place[-1:] * np.uint64(hi - lo))
            else:
                yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash over a non-empty set."""
    least = np.full(len(_A), 0xFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), 1024):
        hashed = shingles[i:i + 1024] * _A[:, None]
        hashed += _B[:, None]
        np.minimum(least, hashed.min(1) >> np.uint64(32), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands, brief = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            if not len(found):
                for column in (digests, bands, brief):
                    column.append(None)
                continue
            least = signature(found)
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            pairs = least.reshape(BANDS, ROWS) * _PLACE[:ROWS]
            bands.append(mixed(pairs.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            brief.append(least.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(brief, pa.binary())],
            ["doc_id", "n_shingles", "digest", "bands", "brief"])


@F.pandas_udf(DoubleType())
def _agreement(x: pd.Series, y: pd.Series) -> pd.Series:
    """Share of equal minima in two brief signatures."""
    if not len(x):
        return pd.Series([], dtype="float64")
    a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (x, y))
    return pd.Series((a == b).mean(1))


def linked_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the lowest position that it is connected with, by pairs
    whose intersection is at least ``percent`` of their union."""
    n = np.array([len(s) for s in sets], np.int64)
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [0, 0 if 100 * shared >= percent * (n.sum() - shared) else 1]
    owner = np.repeat(np.arange(len(sets)), n)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    column = np.cumsum(np.concatenate(([0], every[1:] != every[:-1])))
    often = np.bincount(column) > 1  # a shingle of one set is in no intersection
    keep = often[column]
    owner, column = owner[keep], (np.cumsum(often) - 1)[column[keep]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for c in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (c, c + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - c] = 1
        shared += part @ part.T
    linked = 100 * shared.astype(np.int64) >= percent * (n[:, None] + n - shared.astype(np.int64))
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            reached = np.zeros(len(sets), bool)
            reached[i] = True
            edge = reached
            while edge.any():
                edge = linked[edge].any(0) & ~reached
                reached |= edge
            root[reached] = i
    return root.tolist()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(batch.schema.get_field_index("text")))], pa.binary())
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "shingles", sets)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest id reachable) and ``kept`` (true for that id). Texts without words
    (null, empty, blank) and rows without an id link with nothing and are kept.
    Rows that repeat an id count as that document and are kept or dropped
    together. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest binary, bands array<long>, brief binary"), "signatures")
    known = signed.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "classes")
    first = known.join(classes, ["digest", "doc_id"], "left_semi")

    banded = first.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    near = (banded.join(buckets.where("hub < last"), "band").where("doc_id > hub")
            .groupBy("doc_id", "hub").agg(F.max("n").alias("n")))
    brief = first.select("doc_id", "brief").dropDuplicates(["doc_id"])
    near = (near.join(brief, "doc_id").join(brief.select(F.col("doc_id").alias("hub"), F.col("brief").alias("other")), "hub")
            .where((F.col("n") > 2) | (_agreement("brief", "other") >= percent / 100 - 0.2)))
    groups = components(near.select("doc_id", "hub"))
    links = confirmed_links(texts, signed.select("doc_id", "n_shingles"), groups, percent)
    final = components(links)

    member = (signed.select("doc_id", "n_shingles", "digest")
              .join(classes.select("digest", F.col("doc_id").alias("first")), "digest", "left"))
    return (member.join(final.select(F.col("node").alias("first"), "root"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def confirmed_links(texts: DataFrame, sizes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Compare the documents of each candidate group on their full sets.

    A group of many documents or shingles is dealt into blocks, and every pair
    of blocks is compared by itself. Returns links that connect all documents
    that true links connect.
    """
    everyone = groups.select("node", "root").unionByName(
        groups.select(F.col("root").alias("node"), "root").distinct())
    sized = everyone.join(sizes.dropDuplicates(["doc_id"]), F.col("node") == F.col("doc_id"))
    per_group = sized.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / F.lit(BLOCK_DOCS)), F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))).cast("int").alias("blocks"))
    dealt = stored(sized.join(per_group, "root").select(
        "doc_id", "root", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), "n_shingles"), "candidates")
    load = dealt.agg(F.sum(F.col("n_shingles") * F.col("blocks"))).first()[0] or 0
    tasks = 1 + load // BLOCK_SHINGLES
    sets = (texts.join(dealt.hint("shuffle_hash"), "doc_id")
            .select("doc_id", "root", "block", "blocks", "text")
            .mapInArrow(_sets, "doc_id long, root long, block int, blocks int, shingles binary"))
    pairs = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "shingles")
             .withColumn("task", F.pmod(F.xxhash64("root", "x", "y"), F.lit(tasks))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in group.groupby(["root", "x", "y"], sort=False):
            part = part.drop_duplicates("doc_id").sort_values("doc_id")
            ids = part["doc_id"].to_numpy()
            if len(ids) > 1:
                roots = linked_groups([np.frombuffer(s, np.uint64) for s in part["shingles"]], percent)
                found += [(ids[i], ids[r]) for i, r in enumerate(roots) if r != i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return pairs.groupBy("task").applyInPandas(compare, "a long, b long")
