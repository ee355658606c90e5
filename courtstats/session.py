"""Spark session settings for the jobs, and shared folders taken from the session."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY, DEFAULT_BATCH, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "4m"
LINES_CONF = {  # for tables of game lines
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}
SMALL_FILES_CONF = {  # for trees of many small files
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def build_session(master: str | None = None, app_name: str = "courtstats",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the UI off.

    ``checkpoint_dir`` is only applied when the cluster has not named one; on a cluster it must be a
    shared folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    share_package_path(spark)
    if checkpoint_dir and not checkpoint_root(spark):
        set_checkpoint_root(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return value or None


def set_checkpoint_root(spark: SparkSession, path: str) -> None:
    """Name the checkpoint folder for this session (only where the cluster has not)."""
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, for written intermediate tables and streams.

    Raises when no checkpoint folder is set: a machine-local temporary folder would be lost with
    its executor on a cluster.
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read from there: computed once, without its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_text_batches(df: DataFrame) -> None:
    """Have this session hand rows to Python a few megabytes at a time, unless it has a size of its own.

    By default 10,000 rows go at once. With long texts, that is tens of megabytes in each of several buffers.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_KEY) == DEFAULT_BATCH:
        conf.set(BATCH_KEY, TEXT_BATCH)


def limit_line_parts(spark: SparkSession) -> None:
    """Have this session read and sort game lines in small parts, unless it has sizes of its own.

    Lines of a file are much alike, so a part takes ten to forty times its stored size in memory. With the default
    of 200 shuffled parts, each would grow with the table.
    """
    _set_where_unset(spark, LINES_CONF)


def group_small_files(spark: SparkSession) -> None:
    """Have this session list and read many small files in each task, unless it has sizes of its own.

    By default, a file counts as 4 MB more than it holds, so a task reads a few files only, and up to 10,000 tasks
    list them.
    """
    _set_where_unset(spark, SMALL_FILES_CONF)


def _set_where_unset(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, also set as the context's folder for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; name a shared folder for intermediate data")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def share_package_path(spark: SparkSession) -> None:
    """Let local Python workers import this package (clusters ship it with ``--py-files``)."""
    root = str(Path(__file__).resolve().parents[1])
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in parts:
        env["PYTHONPATH"] = os.pathsep.join(parts + [root])
