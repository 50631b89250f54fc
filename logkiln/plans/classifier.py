"""Level classifier jobs: train and evaluate, save and reload, label new
entries and raw logs, compare candidates, and tune regularisation.

Outputs live under the session's checkpoint folder, keyed by the input
location: the training table, reports, and every fitted model in its own
folder (never overwritten) with a ``latest`` pointer that scoring reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions import patterns as P
from logkiln.functions.columns import last_pairs
from logkiln.ml import levels, reasons
from logkiln.operators import evaluate, pairs, parse, profile
from logkiln.plans import inputs
from logkiln.sources import load_model, save_model
from logkiln.storage import cut_lineage, job_dir, latest_path, publish, record_run

KEY = ["file_id", "line_no"]
TEST_FRACTION = 0.2
SPLIT_SEED = 1234
#: Numeric keys with a feature of their own; all others share hashed ones.
OWN_KEYS = 100


def _root(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "level_classifier", tables_dir)


def eligible_lines(lines: DataFrame) -> DataFrame:
    """Kept lines whose content holds a key/value pair, each on a hash side."""
    kept = parse.kept_lines(lines, columns=["level", "component", "content"])
    kept = kept.where(F.col("content").rlike(P.PAIR_PATTERN))
    return evaluate.hash_split(kept, KEY, TEST_FRACTION, SPLIT_SEED)


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split training input, written once to the job folder and read back.

    Fitting makes several passes (term weights, indexes, regression
    iterations); reading a written table keeps each pass from re-parsing the
    raw logs and survives the loss of executors.
    """
    return publish(eligible_lines(inputs.log_lines(spark, tables_dir)), f"{_root(spark, tables_dir)}/input")


def with_words(train: DataFrame, labels: Sequence[str], extra_stop_words: Sequence[str] = ()) -> tuple[PipelineModel, DataFrame]:
    """The text stages of the level pipeline, and ``train`` after them with its labels.

    It is written once: the numeric keys, the term weights and the features are all
    taken from it, so no message is searched for words and pairs twice.
    """
    words = PipelineModel(stages=levels.feature_stages((), extra_stop_words=extra_stop_words)[:levels.TEXT_STAGES])
    return words, cut_lineage(words.transform(levels.with_label(train, labels)).drop("content", "component", "_tokens"))


def numeric_keys_of(train: DataFrame, limit: int = OWN_KEYS) -> tuple[list[str], bool]:
    """The ``limit`` most frequent numeric keys of the training rows, and whether
    there are others. Rows of :func:`with_words` bring their pairs along."""
    found = train.select(last_pairs("_pk", "_pv").alias("pairs")) if "_pk" in train.columns else pairs.with_pairs(train.select("content"))
    kv = pairs.explode_pairs(found, key=[])
    top = pairs.top_keys(pairs.numeric_pairs(kv, key=[]), limit + 1)
    keys = [r.key for r in top.orderBy("rank").collect()]
    return keys[:limit], len(keys) > limit


def fit_level_model(train: DataFrame, classifier=None, component_encoding: str = "index",
                    max_keys: int = OWN_KEYS, extra_stop_words: Sequence[str] = ()) -> PipelineModel:
    """Fit the whole level pipeline on ``train`` (level, component, content)."""
    labels = levels.level_labels(train)
    words, text = with_words(train.select("level", "component", "content"), labels, extra_stop_words)
    keys, others = numeric_keys_of(text, max_keys) if max_keys else ([], False)
    stages = levels.level_pipeline(keys, labels, classifier, component_encoding=component_encoding, other_keys=others,
                                   extra_stop_words=extra_stop_words).getStages()
    fitted = levels.fit_staged(Pipeline(stages=stages[levels.TEXT_STAGES:]), text, materialize_after=0)
    return PipelineModel(stages=[*words.stages, *fitted.stages])


def save_versioned(spark: SparkSession, model: PipelineModel, root: str, quality: DataFrame | None = None) -> str:
    """Save ``model`` in a new folder under ``root/models`` and record it as
    the latest model there. ``quality`` (a small table) is kept beside it."""
    path = f"{root}/models/run={uuid.uuid4().hex}"
    save_model(model, path)
    if quality is not None:
        quality.write.parquet(f"{path}-quality")
    record_run(spark, f"{root}/models", path)
    return path


def saved_version(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the last level model that the training job saved for these
    tables; trains one if none exists."""
    models = f"{_root(spark, tables_dir)}/models"
    if latest_path(spark, models) is None:
        level_classifier_job(spark, tables_dir)
    return latest_path(spark, models)


def latest_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The last saved level model for these tables; trains one if none exists."""
    return load_model(saved_version(spark, tables_dir))


def quality_of(spark: SparkSession, version: str) -> DataFrame:
    """Per-level held-out quality that was stored with a saved model."""
    return spark.read.parquet(f"{version}-quality")


def put_in_service(spark: SparkSession, root: str, version: str) -> None:
    """Record the model folder ``version`` as the one that scores new entries."""
    record_run(spark, f"{root}/in_service", version)


def model_in_service(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model put into service last; the last saved one before any was."""
    version = latest_path(spark, f"{_root(spark, tables_dir)}/in_service")
    return latest_model(spark, tables_dir) if version is None else load_model(version)


def level_metrics(pred: DataFrame) -> DataFrame:
    """Per level among test rows: test_rows, predicted_rows, precision,
    recall, F1, plus overall accuracy and the majority-class rate."""
    counts = evaluate.confusion_counts(pred)
    present = [r.level for r in counts.select("level").distinct().collect()]
    m = evaluate.class_metrics(counts, classes=sorted(present))
    total = counts.agg(F.sum("count")).scalar()
    correct = counts.where(F.col("level") == F.col("predicted_level")).agg(F.sum("count")).scalar()
    largest = counts.groupBy("level").agg(F.sum("count").alias("n")).agg(F.max("n")).scalar()
    return m.select("level", (F.col("tp") + F.col("fn")).alias("test_rows"),
                    (F.col("tp") + F.col("fp")).alias("predicted_rows"), "precision", "recall", "f1",
                    (F.coalesce(correct, F.lit(0)) / total).cast("double").alias("accuracy"),
                    (largest / total).cast("double").alias("majority_rate"))


def run_level_classifier(spark: SparkSession, lines: DataFrame, root: str, classifier=None,
                         component_encoding: str = "index", extra_stop_words: Sequence[str] = ()) -> DataFrame:
    """Train, evaluate and save the level classifier from raw ``lines``.

    Writes under ``root``: ``profile/`` (line count, level counts, content
    length statistics), ``confusion/`` (by actual level), ``metrics/`` and a
    new model folder with the same metrics, which goes into service. Returns the
    per-level metrics.
    """
    summary = publish(profile.level_summary(parse.parse_logs(lines).select("level", "content")),
                      f"{root}/profile/summary")
    for name, report in profile.summary_reports(summary).items():
        publish(report, f"{root}/profile/{name}")
    table = publish(eligible_lines(lines), f"{root}/input")
    model = fit_level_model(table.where(F.col("side") == "train"), classifier, component_encoding,
                            extra_stop_words=extra_stop_words)
    pred = model.transform(table.where(F.col("side") == "test")).select(*KEY, "level", "predicted_level")
    pred = publish(pred, f"{root}/test_predictions")
    publish(evaluate.confusion_by_actual(evaluate.confusion_counts(pred)), f"{root}/confusion")
    metrics = publish(level_metrics(pred), f"{root}/metrics")
    put_in_service(spark, root, save_versioned(spark, model, root, metrics))
    return metrics


def level_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate and save the level classifier; per-level test quality."""
    return run_level_classifier(spark, inputs.log_lines(spark, tables_dir), _root(spark, tables_dir))


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side lines labeled by the fitted model and by its reloaded copy."""
    root = _root(spark, tables_dir)
    table = training_table(spark, tables_dir)
    model = fit_level_model(table.where(F.col("side") == "train"))
    path = save_versioned(spark, model, f"{root}/trial")
    loaded = load_model(path)
    test = table.where(F.col("side") == "test").select(*KEY, "level", "component", "content")
    before = model.transform(test).select(*KEY, "level", F.col("predicted_level").alias("before"))
    after = loaded.transform(test).select(*KEY, F.col("predicted_level").alias("after"))
    return before.join(after, KEY).select(*KEY, "level", "before", "after")


def score_entries(model: PipelineModel, entries: DataFrame) -> DataFrame:
    """Label exported entries: tag is the component and message the content.
    One row per distinct entry_id with its level and that level's probability."""
    distinct = entries.select("entry_id", "tag", "message").distinct()
    feats = distinct.select("entry_id", F.col("tag").alias("component"), F.col("message").alias("content"))
    scored = levels.score(model, feats)
    return scored.select("entry_id", "predicted_level", F.col("probability_of_prediction").alias("probability"))


def level_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the exported entries with the model in service; the labels are
    written to the job folder and returned from there."""
    model = model_in_service(spark, tables_dir)
    labeled = score_entries(model, inputs.scoring_input(spark, tables_dir))
    return publish(labeled, f"{job_dir(spark, 'level_scoring', tables_dir)}/labeled")


def label_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each exported entry the word or component that speaks most for its label,
    by the model in service."""
    entries = inputs.scoring_input(spark, tables_dir).select(
        "entry_id", F.col("tag").alias("component"), F.col("message").alias("content")).distinct()
    found = cut_lineage(reasons.label_reasons(model_in_service(spark, tables_dir), entries)).alias("found")
    same = F.col("entries.component").eqNullSafe(F.col("found.component")) & F.col("entries.content").eqNullSafe(F.col("found.content"))
    return entries.alias("entries").join(found, same).select("entry_id", "predicted_level", "probability", "kind", "reason", "drop")


def label_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed line, any level, labeled by the saved model."""
    model = latest_model(spark, tables_dir)
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), levels=None,
                            columns=["level", "component", "content"])
    return model.transform(recs).select(*KEY, "level", "predicted_level")


def _split_features(spark: SparkSession, tables_dir: str):
    """Training table, fitted feature stages, and the featurized sides."""
    table = training_table(spark, tables_dir)
    labels = levels.level_labels(table.where(F.col("side") == "train"))
    _, text = with_words(table, labels)
    train = text.where(F.col("side") == "train")
    keys, others = numeric_keys_of(train)
    feats = levels.feature_stages(keys, other_keys=others)[levels.TEXT_STAGES:]
    fmodel = levels.fit_staged(Pipeline(stages=feats), train, materialize_after=0)
    root = _root(spark, tables_dir)
    cols = [*KEY, "level", "features", levels.LABEL]
    featured = publish(fmodel.transform(text).select(*cols, "side"), f"{root}/features")
    return featured.where(F.col("side") == "train"), featured.where(F.col("side") == "test"), labels


CANDIDATES = {
    "logreg_l2_0.1": dict(reg_param=0.1, elastic_net=0.0),
    "logreg_l2_0.01": dict(reg_param=0.01, elastic_net=0.0),
    "logreg_l2_1.0": dict(reg_param=1.0, elastic_net=0.0),
    "logreg_elasticnet_0.1": dict(reg_param=0.1, elastic_net=0.5),
}


def classifier_comparison(spark: SparkSession, tables_dir: str, candidates: dict | None = None) -> DataFrame:
    """Accuracy and macro F1 of each candidate on one shared split.

    Features are fitted once on the training side and shared; each candidate
    fits only its classifier.
    """
    candidates = candidates or CANDIDATES
    train, test, labels = _split_features(spark, tables_dir)
    rows = []
    for name, params in candidates.items():
        model = levels.logistic_regression(**params).fit(train)
        pred = model.transform(test)
        arr = F.array(*[F.lit(x) for x in labels])
        pred = pred.select("level", F.element_at(arr, (F.col("prediction") + 1).cast("int")).alias("predicted_level"))
        m = evaluate.class_metrics(evaluate.confusion_counts(pred), classes=labels)
        present = pred.select("level").distinct()
        macro_f1 = m.join(present, "level").agg(F.avg("f1")).scalar()
        acc = evaluate.accuracy(pred)
        rows.append(acc.select(F.lit(name).alias("candidate"), F.col("rows").alias("test_rows"), "accuracy",
                               F.coalesce(macro_f1, F.lit(0.0)).alias("macro_f1")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def level_classifier_tuning(spark: SparkSession, tables_dir: str, grid=(0.01, 0.1, 1.0), folds: int = 3) -> DataFrame:
    """Mean 3-fold cross-validated accuracy per L2 strength on the training
    side; the best (ties to the larger strength) is refitted on the whole
    training side and saved.

    Messages are split into words once, and a fold's features are fitted and written
    once for all strengths."""
    root, table = _root(spark, tables_dir), training_table(spark, tables_dir)
    train = table.where(F.col("side") == "train")
    labels = levels.level_labels(train)
    keys, others = numeric_keys_of(train)
    # a line's fold follows from its key, so no other line can move it
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), *KEY), F.lit(folds)).cast("int")
    stages = levels.level_pipeline(keys, labels, other_keys=others).getStages()
    words = PipelineModel(stages=stages[:levels.TEXT_STAGES])
    text = publish(words.transform(levels.with_label(train, labels).withColumn("fold", fold)), f"{root}/tuning_text")

    accuracy = {reg: [] for reg in grid}
    ev = MulticlassClassificationEvaluator(labelCol=levels.LABEL, predictionCol="prediction", metricName="accuracy")
    for k in range(folds):
        features = levels.fit_staged(Pipeline(stages=stages[levels.TEXT_STAGES:-2]), text.where(F.col("fold") != k), materialize_after=0)
        rows = publish(features.transform(text).select("features", levels.LABEL, "fold"), f"{root}/tuning_features")
        for reg in grid:
            model = levels.logistic_regression(reg_param=reg).fit(rows.where(F.col("fold") != k))
            accuracy[reg].append(ev.evaluate(model.transform(rows.where(F.col("fold") == k))))
    scores = [(float(reg), sum(found) / folds) for reg, found in accuracy.items()]
    best = max(scores, key=lambda t: (t[1], t[0]))
    final = levels.level_pipeline(keys, labels, levels.logistic_regression(reg_param=best[0]), other_keys=others).getStages()
    fitted = levels.fit_staged(Pipeline(stages=final[levels.TEXT_STAGES:]), text, materialize_after=0)
    save_versioned(spark, PipelineModel(stages=[*words.stages, *fitted.stages]), f"{root}/tuned")
    return spark.createDataFrame([(r, a, r == best[0]) for r, a in scores],
                                 "reg_param double, mean_accuracy double, chosen boolean")


def level_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line's classifier feature vector from the saved model's
    feature stages, in sparse form: size, indices and values."""
    model = latest_model(spark, tables_dir)
    feature_model = PipelineModel(stages=model.stages[:-2])
    recs = parse.kept_lines(inputs.log_lines(spark, tables_dir), columns=["level", "component", "content"])
    vec = feature_model.transform(recs)
    out = vec.select(*KEY, "level", F.unwrap_udt("features").alias("_s"))
    out = out.withColumn("_n", F.coalesce(F.col("_s.size"), F.size("_s.values")))
    idx = F.when(F.col("_s.type") == 1, F.sequence(F.lit(0), F.col("_n") - 1)).otherwise(F.col("_s.indices"))
    return out.select(*KEY, "level", F.col("_n").alias("size"), idx.alias("indices"),
                      F.col("_s.values").alias("values"))
