"""Session helpers: building a session, and the shared folder used for lineage cuts.

Iterative jobs (subtree pruning, graph walks) cut their lineage by writing a
table under the folder that the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage on a real cluster; it is read from the
session and only set here when a caller explicitly asks for it.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def build_session(master: str | None = None, app_name: str = "herdbook",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that joins are re-planned from runtime
    sizes and skewed shuffle partitions are split. ``checkpoint_dir`` is only
    applied when the session has none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, or None when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """Root of this library's scratch tables: a folder under the checkpoint dir."""
    base = configured_checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared "
            "storage so that intermediate tables survive the loss of an executor")
    return base.rstrip("/") + "/herdbook"


def new_run_id() -> str:
    """A run identifier that sorts by time and is unique across quick reruns."""
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%d_%H-%M")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one intermediate table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage of iterative plans (so a lost executor recomputes
    from the written table, not from the start) and lets later scans prune
    columns, which a checkpointed RDD cannot.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize_observed(df: DataFrame, name: str, keep: Column | None = None,
                         **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, also returning aggregate metrics computed during the write.

    The metrics (such as how many rows changed in an iteration) ride along
    with the write job, so a loop needs no extra job to decide whether to
    stop. They see every row of ``df``; ``keep`` then filters what is written.
    """
    observation = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()])
    if keep is not None:
        observed = observed.where(keep)
    written = materialize(observed, name)
    return written, observation.get


def discard(table: DataFrame) -> None:
    """Delete a table made by :func:`materialize` in this run, once nothing reads it any more."""
    spark = table.sparkSession
    for folder in {os.path.dirname(file) for file in table.inputFiles()}:
        if folder.split(":", 1)[-1].lstrip("/").startswith(shared_dir(spark).split(":", 1)[-1].lstrip("/") + "/"):
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any storage that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
