"""Documents that contain benchmark passages.

A window is 13 consecutive words of an item (the whole item if shorter), seen as
its overlapping three-word shingles. Shingles are ordered by rarity in the corpus.
A document can only hold a window if it holds the window's rarest shingle, so that
prefix is joined first; length and position then fix where the item would lie, and
only there the other shingles are compared. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.blocks import stored
from logkiln.llm.words import words

WINDOW, SHINGLE = 13, 3


def _shingles(tokens: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by position."""
    places = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.lit(size), *(F.get(tokens, i + k) for k in range(size))))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a window)
    and ``item_ids`` (sorted strings: the items with occurring windows).

    Null or wordless texts and items have no windows. Repeated ids, repeated rows
    and items with equal texts are fine; a row's result depends on its text alone.
    Words are compared by 64-bit hashes of three at a time.
    """
    own = {"d": F.coalesce(F.col(id_col).cast("long"), F.lit(-1)), "t": F.xxhash64(text_col)}
    item_words = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("w")).where(
        F.size("w") > 0).withColumn("item", F.struct(F.coalesce("item", F.lit("")).alias("id"), F.xxhash64("w").alias("t")))
    item_words = item_words.withColumn("n", F.size("w")).withColumn("k", F.least("n", F.lit(SHINGLE)))
    sizes = sorted(r.k for r in item_words.select("k").distinct().collect())  # 1, 2 or 3
    shingles = None
    for k in sizes or [SHINGLE]:
        part = item_words.where(F.col("k") == k).select("item", "n", "k", F.posexplode(_shingles(F.col("w"), k)).alias("at", "g")).distinct()
        shingles = part if shingles is None else shingles.unionByName(part)
    shingles = stored(shingles, "item-shingles")

    wanted = stored(shingles.select("g").distinct(), "wanted-shingles")
    tokens = docs.select(*(c.alias(n) for n, c in own.items()), words(F.col(text_col)).alias("w")).withColumn("n_words", F.size("w"))
    wanted = wanted.withColumn("hit", F.lit(True))
    runs = None
    for k in sizes or [SHINGLE]:  # one pass unless there are items of one or two words
        zipped = F.arrays_zip(*(F.slice("w", i + 1, F.greatest("n_words", F.lit(1))).alias(f"w{i}") for i in range(k)))
        part = (tokens.select("d", "t", "n_words", F.posexplode(zipped).alias("pos", "s"))
                .select("d", "t", "n_words", "pos", F.when(F.col(f"s.w{k - 1}").isNotNull(), F.xxhash64(F.lit(k), *(f"s.w{i}" for i in range(k)))).alias("g"))
                .join(wanted, "g", "left").where("hit OR pos = 0"))
        runs = part if runs is None else runs.unionByName(part)
    runs = stored(runs, "shingle-hits")  # every text's first row also keeps its number of words
    counts = runs.where("pos = 0").groupBy("d", "t").agg(F.max("n_words").cast("long").alias("n_words"))
    hits = runs.where("hit").select("d", "t", "pos", "g")

    # the rarest shingle of each window, and where it lies in the item
    rarity = hits.groupBy("g").agg(F.count("*").alias("often"))
    ranked = shingles.join(rarity, "g")  # a shingle that no document holds rules its windows out
    span = F.least("n", F.lit(window)) - F.col("k") + 1  # shingles of a window
    covers = F.sequence(F.greatest(F.col("at") - span + 1, F.lit(0)), F.least("at", F.col("n") - F.col("k") + 1 - span))
    first = (ranked.select("item", F.explode(covers).alias("start"), "at", "g", "often", span.alias("span"))
             .groupBy("item", "start", "span").agg(F.count("*").alias("present"), F.min(F.struct("often", "at", "g")).alias("rarest"))
             .where(F.col("present") == F.col("span")).select("item", "rarest.at", "rarest.g").distinct())
    seeds = hits.join(first, "g").select("d", "t", "item", (F.col("pos") - F.col("at")).alias("shift")).distinct()

    expected = seeds.join(shingles, "item").select("d", "t", "item", "shift", "at", "n", "k", "g", (F.col("shift") + F.col("at")).alias("pos"))
    aligned = expected.join(hits.distinct(), ["d", "t", "pos", "g"]).groupBy("d", "t", "item", "shift", "n", "k").agg(
        F.sort_array(F.collect_set("at")).alias("ats"))
    whole = F.filter("ats", lambda a, i: F.get("ats", i + span - 1) == a + span - 1)
    found = (aligned.withColumn("starts", whole).where(F.size("starts") > 0)
             .select("d", "t", "item", F.array_distinct(F.flatten(F.transform("starts", lambda a: F.sequence(
                 a + F.col("shift"), a + F.col("shift") + F.least("n", F.lit(window)) - 1)))).alias("places")))
    per_doc = found.groupBy("d", "t").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
                                          F.sort_array(F.collect_set("item.id")).alias("item_ids"))
    rows = docs.drop("n_words", "n_hit", "item_ids")
    return (rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *(c.alias(n) for n, c in own.items()))
            .join(counts.join(per_doc, ["d", "t"], "left").hint("shuffle_hash"), ["d", "t"], "left")
            .select("row.*", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
