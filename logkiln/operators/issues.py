"""Whether a new error is known: earlier error messages with similar words.

Work is on distinct templates, whose number grows with the software that logs, not
with its lines. Each new message is compared with all earlier ones that share a word:
blocks of both meet in tasks, which keep only the best matches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.functions import patterns as P
from logkiln.operators.timeline import is_frame_line
from logkiln.storage import cut_lineage

#: New and earlier messages in a block (about).
NEW_BLOCK, KNOWN_BLOCK = 10_000, 50_000


def error_messages(records: DataFrame) -> DataFrame:
    """Parsed error lines (with their raw ``value``) with their template as ``message``,
    without the frames of stack traces."""
    errors = records.where(F.col("level").isin(*P.ERROR_LEVELS) & ~is_frame_line())
    return errors.withColumn("message", C.content_template("content"))


def _terms(messages: DataFrame, key: str) -> DataFrame:
    words = messages.select(key, F.explode(C.regex_tokens("message")).alias("word"))
    return words.groupBy(key, "word").agg(F.count("*").alias("n"))


def most_alike(new: DataFrame, known: DataFrame, top: int, new_blocks: int, known_blocks: int) -> DataFrame:
    """``new_id, known_id, similarity``: for each new vector the ``top`` known ones of
    greatest positive dot product in every block of known vectors.

    Both tables hold a vector's entries as ``id, word_id, weight``. Only these few rows
    leave a task, never all pairs that share a word.
    """
    def dealt(vectors: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        blocks = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return vectors.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, blocks)

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("word_id", kind="stable")
        ids, place = np.unique(held["id"].to_numpy(np.int64), return_inverse=True)
        words, weights = held["word_id"].to_numpy(np.int64), held["weight"].to_numpy(np.float64)
        asked = asked.sort_values("id", kind="stable")
        word, weight = asked["word_id"].to_numpy(np.int64), asked["weight"].to_numpy(np.float64)
        first, last = np.searchsorted(words, word, "left"), np.searchsorted(words, word, "right")
        messages, starts = np.unique(asked["id"].to_numpy(np.int64), return_index=True)
        found = []
        for message, a, b in zip(messages, starts, [*starts[1:], len(asked)]):
            score = np.zeros(len(ids))
            for i in range(a, b):  # a message has a word once
                score[place[first[i]:last[i]]] += weight[i] * weights[first[i]:last[i]]
            for _ in range(min(top, len(ids))):
                best = int(score.argmax())
                if score[best] <= 0:
                    break
                found.append((message, ids[best], score[best]))
                score[best] = 0
        return pd.DataFrame(found, columns=["new_id", "known_id", "similarity"])

    sides = (dealt(new, "new_block", new_blocks, "known_block", known_blocks), dealt(known, "known_block", known_blocks, "new_block", new_blocks))
    x, y = (side.groupBy("new_block", "known_block") for side in sides)
    return x.cogroup(y).applyInPandas(compare, "new_id long, known_id long, similarity double")


def known_issues(new: DataFrame, earlier: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` earlier messages most like each new one.

    ``new`` holds ``line_id, message``, ``earlier`` holds ``message``; repeated rows
    don't matter. Similarity is 1 for the same message, else the cosine of the word
    counts, weighted by how rare a word is among earlier messages. A message unlike all
    earlier ones gets one row with similarity 0 and no known message.
    """
    fresh = cut_lineage(new.groupBy("message").agg(F.count_distinct("line_id").alias("lines"))
                        .withColumn("new_id", F.monotonically_increasing_id()))
    known = cut_lineage(earlier.select("message").distinct().withColumn("known_id", F.monotonically_increasing_id()))
    known_terms = cut_lineage(_terms(known, "known_id"))
    rarity = cut_lineage(known_terms.groupBy("word").agg(F.count("*").alias("df")).withColumn("word_id", F.monotonically_increasing_id()))
    total = known.count()

    def unit_vectors(terms: DataFrame, key: str) -> DataFrame:
        weight = F.col("n") * F.ln(F.lit(total + 1.0) / (F.coalesce("df", F.lit(0)) + 1))
        weighted = cut_lineage(terms.join(rarity, "word", "left").select(key, "word_id", weight.alias("weight")).where("weight > 0"))
        norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
        return (weighted.where("word_id IS NOT NULL").join(norms, key)
                .select(F.col(key).alias("id"), "word_id", (F.col("weight") / F.col("norm")).alias("weight")))

    alike = most_alike(unit_vectors(_terms(fresh, "new_id"), "new_id"), unit_vectors(known_terms, "known_id"), top,
                       fresh.count() // NEW_BLOCK + 1, total // KNOWN_BLOCK + 1)
    same = fresh.join(known, "message").select("new_id", "known_id", F.lit(True).alias("same"))
    best = Window.partitionBy("new_id").orderBy(F.desc_nulls_last("same"), F.desc("similarity"), "known_id")
    ranked = (alike.join(same, ["new_id", "known_id"], "full")
              .withColumn("similarity", F.when(F.col("same"), 1.0).otherwise(F.least("similarity", F.lit(1.0))))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    named = ranked.join(known.withColumnRenamed("message", "known_message"), "known_id")
    return fresh.join(named, "new_id", "left").select(
        "message", F.coalesce("rank", F.lit(1)).alias("rank"), "lines", "known_message", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
