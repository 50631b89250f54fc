"""Why a message got its level: the word or component that speaks most for it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions import patterns as P
from logkiln.ml.levels import score
from logkiln.storage import cut_lineage


def label_reasons(model: PipelineModel, entries: DataFrame) -> DataFrame:
    """Each distinct ``component, content`` with its ``predicted_level``, that level's
    ``probability``, and what lowers it most when left out.

    ``kind`` is 'word' or 'component', ``reason`` the word or component as written, and
    ``drop`` the loss of probability; all three are NULL if nothing lowers it. Without a
    word, a message is its other words joined by blanks. Each word makes one more
    message to score, spread over all tasks.
    """
    asked = entries.select("component", "content").distinct().withColumn("asked", F.monotonically_increasing_id())
    scored = cut_lineage(score(model, cut_lineage(asked)).select(
        "asked", "component", "content", "predicted_level", F.col("prediction").cast("int").alias("level_index"),
        F.col("probability_of_prediction").alias("whole")))

    words = F.filter(F.split(F.coalesce("content", F.lit("")), P.WHITESPACE_CLASS + "+"), lambda w: w != "")
    split = scored.withColumn("words", words)
    without_word = (split.select("*", F.explode(F.array_distinct("words")).alias("reason"))
                    .select("asked", "level_index", "whole", F.lit("word").alias("kind"), "reason", "component",
                            F.array_join(F.filter("words", lambda w: w != F.col("reason")), " ").alias("content")))
    without_component = scored.where("component IS NOT NULL").select(
        "asked", "level_index", "whole", F.lit("component").alias("kind"), F.col("component").alias("reason"),
        F.lit(None).cast("string").alias("component"), "content")
    tried = model.transform(without_word.unionByName(without_component).repartition("asked", "reason"))
    drop = F.col("whole") - F.get(vector_to_array("probability"), F.col("level_index"))
    best = (tried.select("asked", "kind", "reason", drop.alias("drop")).where("drop > 0")
            .groupBy("asked").agg(F.max(F.struct("drop", "kind", "reason")).alias("best")))
    return scored.join(best, "asked", "left").select("component", "content", "predicted_level", F.col("whole").alias("probability"),
                                                     "best.kind", "best.reason", "best.drop")
