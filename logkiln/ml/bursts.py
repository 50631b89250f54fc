"""A random forest that learns the burst flag from lag and rolling features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.patterns import KEPT_LEVELS

FEATURES = ["prev_count", "prev_5_count", "rolling_mean", "rolling_stddev", "minute", "day", "month"]


def burst_pipeline(num_trees: int = 10, seed: int = 42) -> Pipeline:
    """Calendar parts of ``hour``, the seven features, then the forest
    (depth 5, 32 bins, Gini, bootstrap: Spark's defaults)."""
    calendar = SQLTransformer(statement="SELECT *, minute(hour) AS minute, dayofmonth(hour) AS day, "
                                        "month(hour) AS month, CAST(anomaly AS DOUBLE) AS _label FROM __THIS__")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="_label", featuresCol="features", numTrees=num_trees, seed=seed)
    return Pipeline(stages=[calendar, assemble, forest])


def fit_burst_model(train: DataFrame, num_trees: int = 10, seed: int = 42) -> PipelineModel:
    return burst_pipeline(num_trees, seed).fit(train)


#: What a forecast of an hour looks at: counts before it, its level and its calendar.
FORECAST_FEATURES = ["mean_before", "most_before", "before_1", "before_2", "before_3", "before_4", "before_5", "before_24"]


def fit_forecast_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    """A forest that gives the probability of a burst from earlier counts."""
    levels = ", ".join(f"CAST(level = '{x}' AS DOUBLE) AS is_{x}" for x in KEPT_LEVELS)
    # a label with two declared values: a short log may hold no burst
    calendar = SQLTransformer(statement=f"SELECT *, hour(hour) AS hour_of_day, weekday(hour) AS weekday, {levels} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[*FORECAST_FEATURES, "hour_of_day", "weekday", *(f"is_{x}" for x in KEPT_LEVELS)], outputCol="features")
    forest = RandomForestClassifier(labelCol="_label", featuresCol="features", numTrees=40, maxDepth=6, seed=seed)
    values = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}
    labeled = train.withColumn("_label", F.col("anomaly").cast("double").alias("_label", metadata=values)).orderBy("hour", "level")
    return Pipeline(stages=[calendar, assemble, forest]).fit(labeled)
