"""Batch jobs that write tables: typed ingest (full and incremental) and
burst detection with its forest.

Each job writes under a folder keyed by its input location, so a rerun over
the same input replaces its output instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logkiln.ml import bursts as forest
from logkiln.operators import evaluate, parse, repair, series
from logkiln.plans import inputs
from logkiln.sources import save_model
from logkiln.storage import cut_lineage, job_dir, latest_path, publish, read_latest, record_run

KEY = ["file_id", "line_no"]
TYPED_COLUMNS = ["file_id", "line_no", "device_id", "date", "time", "pid", "tid", "level", "component",
                 "content", "line_time"]


def typed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct lines with their parsed fields, plus ``_parsed`` and ``value``;
    parsed ones get device and time from their file.

    Every line is kept, so copies are removed on the raw row first: the
    shuffle moves ``(file_id, line_no, value)`` only, and each distinct line
    is parsed once afterwards.
    """
    recs = parse.parse_logs(parse.distinct_lines(lines.select(*KEY, "value")), keep_value=True)
    recs = recs.withColumn("_parsed", F.coalesce(F.col("level") != F.lit(""), F.lit(False)))
    return parse.with_line_time(recs, files)


def write_ingest(typed: DataFrame, out: str) -> DataFrame:
    """Publish parsed rows as ``out/table`` and the rest as ``out/quarantine``
    (new runs of each; readers see the latest). Lines are split into the two before
    their copies are removed, so each is shuffled and written once. Returns the table."""
    table = publish(typed.where(F.col("_parsed")).select(*TYPED_COLUMNS), f"{out}/table")
    publish(typed.where(~F.col("_parsed")).select(*KEY, "value"), f"{out}/quarantine")
    return table


def run_log_ingest(lines: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Parse all delivered lines into ``out/table``; NULL and unparsed lines go
    to ``out/quarantine`` with their raw value. A rerun replaces both."""
    return write_ingest(typed_lines(lines, files), out)


def log_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log table: one row per distinct parsed line with device and time."""
    out = job_dir(spark, "log_ingest", tables_dir)
    return run_log_ingest(inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir), out)


def run_log_repair(lines: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Restore lost device ids and capture years of files, and bring them into the
    typed table at ``out/table``. If there is none, the lines are ingested with the
    restored values at once. Returns the report by file. Without anything to restore,
    the table is not written again."""
    spark = files.sparkSession
    restored = cut_lineage(repair.restored_files(files))
    lost = files.select("file_id", "device_id", "capture_year").exceptAll(restored.select("file_id", "device_id", "capture_year"))
    if latest_path(spark, f"{out}/table") is None:
        write_ingest(repair.repaired_lines(typed_lines(lines, files), restored), out)
    elif not lost.isEmpty():
        publish(repair.repaired_lines(read_latest(spark, f"{out}/table"), restored), f"{out}/table")
    return repair.repair_report(parse.kept_lines(lines, None, ["date", "time"]), files, restored)


def log_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file its restored device and year, its lines, and how many of them
    got a time by it; the typed log table gets the same values."""
    out = job_dir(spark, "log_ingest", tables_dir)
    return run_log_repair(inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir), out)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_pending_files(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str) -> int:
    """One incremental run: ingest all delivered files that no earlier run
    completed, in one pass over ``lines``. Returns the number of files taken.

    Each run writes to a new folder and only then appends its files, with the
    folder of their table, to the progress log, so a run stopped before that is
    simply redone (its partial folder is never read) and the table is
    assembled from completed runs.
    """
    progress = _read_or_none(spark, f"{out}/progress")
    pending = files.select("file_id").distinct()
    if progress is not None:
        pending = pending.join(progress.select("file_id"), "file_id", "left_anti")
    run = f"{out}/runs/{uuid.uuid4().hex}"
    pending = publish(pending, f"{run}/files")
    taken = pending.count()
    if taken:
        write_ingest(typed_lines(lines.join(pending, "file_id", "left_semi"), files), run)
        done = pending.withColumn("table", F.lit(latest_path(spark, f"{run}/table")))
        done.write.mode("append").parquet(f"{out}/progress")
    return taken


def incremental_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the typed table up to date with all new files and return it."""
    out = job_dir(spark, "incremental_log_ingest", tables_dir)
    ingest_pending_files(spark, inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir), out)
    return read_incremental_table(spark, out)


def read_incremental_table(spark: SparkSession, out: str) -> DataFrame:
    """The typed table assembled from completed incremental runs (one path
    per completed run reaches the driver)."""
    tables = [r.table for r in spark.read.parquet(f"{out}/progress").select("table").distinct().collect()]
    return spark.read.parquet(*tables).select(*TYPED_COLUMNS)


def run_burst_detection(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str,
                        test_fraction: float = 0.2, seed: int = 42, slot_minutes: int = 60, window: int = 6,
                        multiplier: float | str = 0.5) -> DataFrame:
    """Flag bursts, train a ten-tree forest on ~80% of series rows and
    evaluate it on the rest.

    A burst is a slot of ``slot_minutes`` whose count exceeds the mean of ``window``
    rows by more than ``multiplier`` deviations.
    Writes ``features`` (the flagged series), ``predictions`` (test side),
    ``confusion`` (rows by prediction) and ``report`` (accuracy beside the
    majority-class rate); returns the test predictions.
    """
    counts = series.hourly_counts(parse.kept_lines(lines, columns=["date", "time", "level"]), files, minutes=slot_minutes)
    flags = publish(series.flag_bursts(counts, window=window, multiplier=multiplier).select(*series.BURST_COLUMNS), f"{out}/features")
    feats = evaluate.hash_split(flags, ["hour", "level"], test_fraction, seed)
    model = forest.fit_burst_model(feats.where(F.col("side") == "train"), seed=seed)
    pred = model.transform(feats.where(F.col("side") == "test"))
    pred = pred.select("hour", "level", "count", "anomaly", F.col("prediction").cast("int").alias("prediction"))
    pred = publish(pred, f"{out}/predictions")
    scored = pred.select(F.col("anomaly").alias("actual"), "prediction")
    publish(evaluate.binary_confusion_by_predicted(scored), f"{out}/confusion")
    hits = F.count(F.when(F.col("prediction") == F.col("anomaly"), 1))
    ones = F.count(F.when(F.col("anomaly") == 1, 1))
    n = F.count(F.lit(1))
    report = pred.agg(n.alias("test_rows"), (hits / n).alias("accuracy"),
                      (F.greatest(ones, n - ones) / n).alias("majority_rate"))
    publish(report, f"{out}/report")
    return pred


def burst_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side series rows with their burst flag and the forest's prediction."""
    out = job_dir(spark, "burst_detection", tables_dir)
    return run_burst_detection(spark, inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir), out)


LAGS = (1, 2, 3, 4, 5, 24)


def forecast_rows(counts: DataFrame) -> DataFrame:
    """Each level's series with the earlier counts a forecast may use.

    ``counts`` holds ``hour, level, count``. Returns ``hour, level, count, anomaly``
    (NULL where no burst can be judged) and the columns :data:`forest.FORECAST_FEATURES`,
    none of which looks at the row's own count. One row per level without a count
    stands for the hour after the last one.
    """
    counts = cut_lineage(counts)
    following = counts.agg(F.max("hour").alias("hour"), F.collect_set("level").alias("levels"))  # a handful of levels
    following = following.select("hour", F.explode("levels").alias("level"))
    ahead = following.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "level", F.lit(None).cast("long").alias("count"))
    rows = series.rolling_features(counts.select("hour", "level", "count").unionByName(ahead), ("hour",), ("level",), lags=LAGS)
    lags = [F.col("prev_count" if n == 1 else f"prev_{n}_count") for n in LAGS]
    five = F.filter(F.array(*lags[:5]), lambda x: x.isNotNull())
    mean = F.try_divide(F.aggregate(five, F.lit(0).cast("long"), lambda a, b: a + b), F.size(five))
    judged = F.when(F.col("count").isNotNull(), series.burst_flag())
    return rows.select("hour", "level", "count", judged.alias("anomaly"), F.coalesce(mean, F.lit(0.0)).alias("mean_before"),
                       F.coalesce(F.array_max(five), F.lit(0)).alias("most_before"),
                       *[F.coalesce(c, F.lit(0)).alias(f"before_{n}") for c, n in zip(lags, LAGS)])


def first_test_hour(rows: DataFrame, share: int = 80):
    """The hour after the earliest distinct hours that make up at least ``share``
    percent of all; None if there is none."""
    hours = cut_lineage(series.series_positions(rows.select("hour").distinct(), ["hour"]))
    return hours.where(F.col("pos") == -(-hours.count() * share // 100)).agg(F.min("hour")).first()[0]


def run_burst_forecast(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str, seed: int = 42) -> DataFrame:
    """Learn from the earlier hours which level's next hour will be a burst, and
    predict the later ones.

    Writes the model, ``predictions`` (the later hours), ``report`` (accuracy beside the
    majority-class rate) and ``forecast``: each level's probability of a burst in the
    hour after the last one. Returns the predictions.
    """
    from pyspark.ml.functions import vector_to_array

    counts = series.hourly_counts(parse.kept_lines(lines, columns=["date", "time", "level"]), files)
    rows = publish(forecast_rows(counts), f"{out}/features")
    known = rows.where("anomaly IS NOT NULL")
    since = F.lit(first_test_hour(known)).cast("timestamp_ntz")
    model = forest.fit_forecast_model(known.where(F.coalesce(F.col("hour") < since, F.lit(True))), seed)
    path = f"{out}/models/run={uuid.uuid4().hex}"
    save_model(model, path)
    record_run(spark, f"{out}/models", path)
    probability = vector_to_array("probability")[1]

    def predicted(df: DataFrame) -> DataFrame:
        return model.transform(df).select("hour", "level", "count", "anomaly", probability.alias("probability"),
                                          (probability > 0.5).cast("int").alias("prediction"))

    publish(predicted(rows.where("count IS NULL")).drop("count", "anomaly"), f"{out}/forecast")
    pred = publish(predicted(known.where(F.col("hour") >= since)), f"{out}/predictions")
    ones, n = F.count(F.when(F.col("anomaly") == 1, 1)), F.count("*")
    publish(pred.agg(n.alias("test_rows"), F.try_divide(F.count(F.when(F.col("prediction") == F.col("anomaly"), 1)), n).alias("accuracy"),
                     F.try_divide(F.greatest(ones, n - ones), n).alias("majority_rate")), f"{out}/report")
    return pred


def burst_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each later hour was a burst of its level, and its probability judged
    from earlier hours alone."""
    out = job_dir(spark, "burst_forecast", tables_dir)
    return run_burst_forecast(spark, inputs.log_lines(spark, tables_dir), inputs.log_files(spark, tables_dir), out)
