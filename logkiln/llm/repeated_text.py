"""Removing long passages that repeat anywhere in a corpus, byte for byte.

A byte goes when some string of ``length`` bytes that covers it also starts
elsewhere. Comparing all suffixes of a corpus would move every text many times,
so the work is narrowed first, without losing a match:

1. Each starting position belongs to the smallest hashed gram (128 bytes, or
   less for short strings) inside its string. Equal strings own equal grams, so only *segments* (neighbouring starts
   with one gram) whose gram occurs again can match.
2. Segments that are equal as a whole repeat in full; they are counted, not compared.
3. The rest, mostly the edges of shared passages, meet in shards by gram. A shard
   groups its suffixes by Larsson-Sadakane refinement and confirms their common
   prefixes with Kasai's walk.
4. A gram with more segments than fit one shard is dealt over several. Each part
   emits the sorted hashes of its strings, and parts are merged by binary search.

Passages can also be measured in words. Each text then stands for the string of
hashes of its neighbouring words, four bytes a pair, so that a number of words has
a fixed length, however short they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from logkiln.llm.blocks import BASE, INVERSE, byte_view, mixed, powers, row_blocks, stored

GRAM = 128
PAIR = 4
BLOCK_BYTES = 1 << 18
SHARD_BYTES = 1_500_000
#: Different segments of one gram that a shard takes.
PART_SEGMENTS = 2_500
#: Tasks that the copies of a very common passage are dealt over.
SPREAD = 200

_LETTER = np.random.default_rng(2).integers(0, 1 << 63, 256, np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


def segments(flat: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, first start, last start, gram hash, content hash) of each segment."""
    size = min(GRAM, 1 << (length // 2).bit_length() - 1)
    for i, j in row_blocks(offsets, BLOCK_BYTES):
        text = np.ascontiguousarray(flat[offsets[i]:offsets[j]])
        if len(text) < length:
            continue
        gram, step = _LETTER[text], 1
        while step < size:
            gram = gram[:-step] * np.uint64(BASE + 2 * step) + gram[step:]
            step *= 2
        gram = mixed(gram)
        least, span, window = (gram & ~_LOW) | np.arange(len(gram), dtype=np.uint64), 1, length - size + 1
        while span * 2 <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < window:
            least = np.minimum(least[:span - window], least[window - span:])
        owner = (least & _LOW).astype(np.int64)
        at = offsets[i:j + 1] - offsets[i]
        row = np.repeat(np.arange(j - i), np.diff(at))[:len(owner)]
        inside = np.arange(len(owner)) + length <= at[row + 1]
        same = inside[1:] & inside[:-1] & (owner[1:] == owner[:-1])
        firsts = np.flatnonzero(inside & ~np.concatenate(([False], same)))
        lasts = np.flatnonzero(inside & ~np.concatenate((same, [False])))
        whole = memoryview(text)
        for r, a, b, o in zip(row[firsts].tolist(), firsts.tolist(), lasts.tolist(), owner[firsts].tolist()):
            yield i + r, a - int(at[r]), b - int(at[r]), int(gram[o]), xxhash.xxh3_64_intdigest(whole[a:b + length], o - a)


def suffix_order(text: np.ndarray, length: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` (flags) whose ``length`` bytes seem to occur again, sorted so that
    equal strings are neighbours in the order of their position, and the number of
    each one's group. Suffixes are first ranked by a hash of an eighth of the
    length; each further round doubles the depth of the groups still open."""
    unit = -(-length // 8)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers(BASE, len(text)), dtype=np.uint64)))
    key = mixed((total[unit:] - total[:-unit]) * powers(INVERSE, len(text) - unit + 1))
    items, rank, reach, begun = np.arange(len(key)), np.zeros(len(text) + 1, np.uint64), unit, 0
    while True:
        by = np.argsort(key)
        items, key = items[by], key[by]
        again = np.concatenate(([False], key[1:] == key[:-1]))
        group = begun + np.cumsum(~again)
        rank[items] = group
        begun += len(items)
        open_ = again | np.concatenate((again[1:], [False]))
        items, group = items[open_], group[open_]
        if reach == length:
            by = np.lexsort((items, group))
            return items[by], group[by]
        shift = min(reach, length - reach)
        reach += shift
        fits = items + shift < len(rank)
        if reach == length:
            fits &= starts[items]
        items = items[fits]
        key = (rank[items] << np.uint64(32)) | rank[items + shift]


def repeated_starts(text: np.ndarray, begins: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """For segments of a shard's text, given by begin and number of starts: the
    class of each start, shared by equal strings of ``length`` bytes; classes of
    a single start are -1. Kasai's walk confirms every class byte for byte."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + counts, -1)
    order, group = suffix_order(text, length, np.cumsum(edges) > 0)
    before = np.full(len(text) + 1, -1)
    same = group[1:] == group[:-1]
    before[order[1:][same]] = order[:-1][same]
    eight = np.zeros(len(text) + 8, np.uint64)
    eight[:-8] = text
    for shift in (1, 2, 4):
        eight[:-shift] = (eight[:-shift] << np.uint64(8 * shift)) | eight[shift:]
    long = np.zeros(len(text) + 1, bool)
    by = np.argsort(-counts)
    begins, counts = begins[by], counts[by]
    known, last = np.zeros(len(begins), np.int64), np.full(len(begins), -5)
    for t in range(int(counts[0]) if len(counts) else 0):
        n = int(np.searchsorted(-counts, -t, "left"))
        here = begins[:n] + t
        there = before[here]
        # the prefix shared with the string before is one byte shorter than a step ago
        known[:n] = np.where(there == last[:n] + 1, np.maximum(known[:n] - 1, 0), 0)
        last[:n] = np.where(there >= 0, there, -5)
        todo = np.flatnonzero(there >= 0)
        while len(todo):
            reach = np.minimum(known[todo], length - 8)
            equal = eight[here[todo] + reach] == eight[there[todo] + reach]
            todo, reach = todo[equal], reach[equal] + 8
            known[todo] = reach
            todo = todo[reach < length]
        long[here] = (known[:n] >= length) & (there >= 0)
    joined = long[order]
    out = np.full(len(text), -1)
    out[order] = np.where(joined | np.concatenate((joined[1:], [False]))[:len(joined)], np.cumsum(~joined), -1)
    return out


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return zip(edge[::2].tolist(), (edge[1::2] - 1).tolist())


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    kept, cuts = [], []
    for text, found in zip(texts, spans):
        if text is None or found is None:
            kept.append(None)
            cuts.append(None)
            continue
        merged: list[list[int]] = []
        for a, b in sorted((s["first"], s["last"]) for s in found):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        edges = [0, *(x for m in merged for x in m), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        cuts.append([{"first": a, "last": b} for a, b in merged])
    return pd.DataFrame({"kept": kept, "spans": cuts})


def word_edges(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word: what stands between ASCII white space, and
    each Chinese or Japanese character, as these are written without spaces."""
    blank = (text == 32) | ((text >= 9) & (text <= 13))
    sign = (text >= 0xE3) & (text <= 0xE9)
    begins = np.concatenate(([True], blank))[:-1] | sign
    begins[3:] |= sign[:-3]
    begins &= ~blank
    return np.flatnonzero(begins), np.flatnonzero(~blank & np.append(blank | begins, True)[1:]) + 1


def word_pairs(text: bytes) -> bytes:
    """Hashes of each word with the next one and what stands between them."""
    flat = np.frombuffer(text, np.uint8)
    first, last = word_edges(flat)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((flat + np.uint64(1)) * powers(BASE, len(flat)), dtype=np.uint64)))
    pairs = mixed((total[last[1:]] - total[first[:-1]]) * powers(INVERSE, len(flat))[first[:-1]])
    return (pairs >> np.uint64(32)).astype(np.uint32).tobytes()


def _pairs(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: b"" if text is None else word_pairs(text))


def _cut_words(texts: pd.Series, spans: pd.Series, words: pd.Series) -> pd.DataFrame:
    """As ``_cut``, for spans of word pairs; only whole pairs count."""
    found = []
    for text, own, least in zip(texts, spans, words):
        if text is None or own is None:
            found.append(None)
            continue
        first, last = word_edges(np.frombuffer(text, np.uint8))
        pairs = [(-(-s["first"] // PAIR), s["last"] // PAIR) for s in own]
        found.append([{"first": int(first[a]), "last": int(last[b])} for a, b in pairs if b - a >= least - 1])
    return _cut(texts, pd.Series(found, dtype=object))


_SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))
_KEPT = StructType([StructField("kept", BinaryType()), StructField("spans", _SPANS)])
_cut_udf, _cut_words_udf, _pairs_udf = F.pandas_udf(_cut, _KEPT), F.pandas_udf(_cut_words, _KEPT), F.pandas_udf(_pairs, BinaryType())


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                    part_segments: int = PART_SEGMENTS, words: int | None = None) -> DataFrame:
    """``docs`` with two more columns: ``kept_bytes``, the UTF-8 bytes left when
    every byte inside a repeated string of ``length`` bytes is gone, and
    ``removed_spans``, the maximal removed byte ranges ``first`` (inclusive) to
    ``last`` (exclusive).

    Both copies of a passage go, also within one text, and overlaps count.
    Matches never cross texts. A null text is empty; texts under ``length`` bytes
    stay whole. Repeated ids and null ids are fine: a row's result depends on its
    text alone. ``length`` must be at least 64.

    With ``words`` (at least 17), the strings are all runs of that many whole words,
    whatever their length in bytes, and ``length`` has no effect.
    """
    docs = docs.drop("kept_bytes", "removed_spans")
    own = (F.coalesce(F.col(id_col).cast("long"), F.lit(-1)), F.xxhash64(F.col(text_col)))
    body = F.col(text_col).cast("binary")
    if words:
        length, body = PAIR * (words - 1), _pairs_udf(body)
    texts = docs.select(own[0].alias("d"), own[1].alias("t"), body.alias("body"))

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(segments(*byte_view(batch.column(2)), length))
            row, first, last, gram, content = zip(*found) if found else ((),) * 5
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                 pa.array(np.array(gram, np.uint64).view(np.int64)), pa.array(np.array(content, np.uint64).view(np.int64))],
                ["d", "t", "first", "last", "gram", "content"])

    cut = stored(texts.mapInArrow(cut_up, "d long, t long, first int, last int, gram long, content long"), "segments")
    one = F.xxhash64("d", "t", "first")
    kinds = stored(cut.groupBy("gram", "content").agg(F.count("*").alias("n"), F.min(one).alias("one")), "segment-kinds")
    grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    kinds = stored(kinds.join(grams, "gram").drop("all"), "repeated-kinds")
    # a passage that very many texts share is dealt over several tasks; at most SPREAD such passages exist
    many = 1 + (cut.count() // SPREAD)
    hot = [r.content for r in kinds.where(F.col("n") > many).select("content").distinct().collect()]
    deal = F.when(F.col("content").isin(hot), F.pmod(one, F.lit(SPREAD))).otherwise(0)
    dealt = F.when(F.col("content").isin(hot), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    marked = stored(cut.withColumn("deal", deal.cast("int")).join(kinds.withColumn("deal", F.explode(dealt)), ["gram", "content", "deal"]).select(
        "d", "t", "first", "last", "gram", "content", "n", F.ceil(F.col("kinds") / part_segments).cast("int").alias("parts"),
        ((F.col("kinds") > 1) & (F.col("one") == one)).alias("open")), "marked")
    equal = marked.where("n > 1").select("d", "t", "first", (F.col("last") + length).alias("last"))

    rest = marked.where("open").withColumn("part", F.pmod("content", "parts").cast("int"))
    size = rest.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    rest = rest.withColumn("shard", F.pmod(F.xxhash64("gram", "part"), F.lit(shards)))
    bodies = texts.join(rest.hint("shuffle_hash"), ["d", "t"]).select(
        "shard", "gram", "part", "parts", "d", "t", "first",
        F.expr(f"substring(body, first + 1, last - first + {length})").alias("body"))
    compared = stored(bodies.groupBy("shard").applyInPandas(
        lambda group: _compare_shard(group, length),
        "d long, t long, first int, last int, gram long, bucket int, part int, strings binary, places binary"), "compared")
    merged = (compared.where("strings IS NOT NULL").groupBy("gram", "bucket")
              .applyInPandas(lambda parts: _merge_parts(parts, length), "d long, t long, first int, last int"))
    spans = (equal.unionByName(compared.where("strings IS NULL").select("d", "t", "first", "last")).unionByName(merged)
             .groupBy("d", "t").agg(F.collect_set(F.struct("first", "last")).alias("found")))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), own[0].alias("d"), own[1].alias("t"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))
    joined = rows.join(spans.hint("shuffle_hash"), ["d", "t"], "left")
    found = F.when(F.col("found").isNotNull(), F.col("body")), F.col("found")
    cut_text = joined.withColumn("cut", _cut_words_udf(*found, F.lit(words)) if words else _cut_udf(*found))
    return cut_text.select("row.*", F.coalesce("cut.kept", "body").alias("kept_bytes"),
                           F.coalesce("cut.spans", F.array().cast(_SPANS)).alias("removed_spans"))


def _compare_shard(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of a shard's repeated strings; for grams dealt over several parts
    also the sorted hashes of all strings, in as many buckets as parts."""
    text = np.frombuffer(b"".join(group["body"]), np.uint8)
    sizes = group["body"].map(len).to_numpy()
    begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    classes = repeated_starts(text, begins, counts, length)
    d, t, first = (group[c].to_numpy() for c in ("d", "t", "first"))
    out = [(d[g], t[g], first[g] + a, first[g] + b + length, None, None, None, None, None)
           for g in range(len(group)) for a, b in _runs(classes[begins[g]:begins[g] + counts[g]] >= 0)]
    split = group["parts"].to_numpy() > 1
    if split.any():
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers(BASE, len(text)), dtype=np.uint64)))
        hashes = mixed((total[length:] - total[:-length]) * powers(INVERSE, len(text) - length + 1))
        for (gram, part, parts), rows in group[split].assign(g=np.flatnonzero(split)).groupby(["gram", "part", "parts"])["g"]:
            at = np.concatenate([np.arange(begins[g], begins[g] + counts[g]) for g in rows])
            owner = np.repeat(rows.to_numpy(), counts[rows])
            place = np.stack((d[owner], t[owner], np.where(classes[at] < 0, first[owner] + at - begins[owner], -1)), 1)
            strings, one = np.unique(hashes[at], return_index=True)
            bucket = (strings >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            for b in np.unique(bucket):
                mine = bucket == b
                out.append((None, None, None, None, gram, int(b), part, strings[mine].tobytes(), place[one[mine]].astype(np.int64).tobytes()))
    frame = pd.DataFrame(out, columns=["d", "t", "first", "last", "gram", "bucket", "part", "strings", "places"], dtype=object)
    return frame.astype({c: "Int64" for c in ("d", "t", "first", "last", "gram", "bucket", "part")})


def _merge_parts(parts: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of strings that were single in their part and occur in another one."""
    lists = [np.frombuffer(s, np.uint64) for s in parts["strings"]]
    every = np.sort(np.concatenate(lists))
    out = []
    for strings, places in zip(lists, parts["places"]):
        twice = np.searchsorted(every, strings, "right") - np.searchsorted(every, strings, "left") > 1
        place = np.frombuffer(places, np.int64).reshape(-1, 3)[twice]
        out.append(place[place[:, 2] >= 0])
    found = pd.DataFrame(np.concatenate(out), columns=["d", "t", "first"])
    return found.assign(last=found["first"] + length)
