"""Where jobs keep their outputs, checkpoints and saved models.

Everything a job writes lives under one shared root: the folder the session
names in ``spark.checkpoint.dir`` (or has set with ``setCheckpointDir``). On
a cluster that must be a shared, fault-tolerant file system, so it is never
guessed. Only a local-mode session with neither gets a fresh private folder,
registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that "
            "every executor can reach before running jobs that write output")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logkiln-"))
    return spark.sparkContext.getCheckpointDir()


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for ``job`` run over the input identified by ``key``.

    Reruns over the same input land in the same folder, which is what makes
    a rerun replace its output instead of adding to it. The library version
    is part of the key, so saved models and stream checkpoints written by
    another version are never picked up.
    """
    from logkiln import __version__

    digest = hashlib.sha1(f"{key}|{__version__}".encode("utf-8")).hexdigest()[:16]
    return _join(work_root(spark), job, digest)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used."""
    return _join(work_root(spark), job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from there.

    A reliable checkpoint survives the loss of an executor, unlike a cached
    or locally checkpointed copy.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def publish(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as a new run of the table at ``base`` and return it.

    Each run goes to its own new folder ``base/run=<id>`` and is then
    recorded in the append-only log ``base/_commits``; readers take the
    latest committed run (:func:`read_latest`). A rerun therefore replaces
    the table for every reader, a run that stopped half-way is never seen,
    and no earlier file is ever removed.
    """
    spark = df.sparkSession
    path = _join(base, f"run={uuid.uuid4().hex}")
    df.write.parquet(path)
    _commit(spark, base, path)
    return spark.read.parquet(path)


def record_run(spark: SparkSession, base: str, path: str) -> None:
    """Record ``path`` (written by the caller, e.g. a saved model) as the
    latest run of ``base``."""
    _commit(spark, base, path)


def _commit(spark: SparkSession, base: str, path: str, batch: int | None = None) -> None:
    row = [(path, batch, time.time_ns())]
    spark.createDataFrame(row, "path string, batch long, at long").write.mode("append").parquet(
        _join(base, "_commits"))


def latest_path(spark: SparkSession, base: str) -> str | None:
    """The folder of the latest committed run of ``base``, or None."""
    try:
        commits = spark.read.parquet(_join(base, "_commits"))
    except AnalysisException:
        return None
    last = commits.orderBy(F.desc("at")).select("path").first()
    return None if last is None else last.path


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest committed run of the table at ``base``."""
    path = latest_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed run under {base}")
    return spark.read.parquet(path)


def commit_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one streaming micro-batch to a new attempt folder under
    ``base/batch=<id>`` and commit it. A replayed batch adds a newer attempt;
    readers keep the latest committed attempt of each batch."""
    path = _join(base, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    _commit(df.sparkSession, base, path, batch_id)


def committed_batches(spark: SparkSession, base: str, where: str | None = None) -> list[tuple[int, str]]:
    """(batch id, folder) of the latest committed attempt of each batch,
    optionally filtered by a condition on ``batch``."""
    try:
        commits = spark.read.parquet(_join(base, "_commits"))
    except AnalysisException:
        return []
    if where:
        commits = commits.where(where)
    latest = commits.groupBy("batch").agg(F.max_by("path", "at").alias("path"))
    return sorted((r.batch, r.path) for r in latest.collect())


def read_batches(spark: SparkSession, base: str, where: str | None = None) -> DataFrame | None:
    """Rows of the committed batches (with a ``batch`` column), or None when
    none has rows."""
    found = committed_batches(spark, base, where)
    if not found:
        return None
    try:
        return spark.read.option("basePath", base).parquet(*[p for _, p in found]).drop("attempt")
    except AnalysisException:
        return None  # every committed batch was empty: there is no file to read a schema from
