"""Session helpers: sensible defaults for the jobs and shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from the
# measured size of each shuffle (broadcasting a side only when it is proven
# small), coalesces small partitions and splits skewed ones, which is how hot
# keys such as placeholder teams are kept from landing in a single task.
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "matchcast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable job defaults to an existing session."""
    for key, value in JOB_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings of an already running session cannot change.
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in spark.checkpoint.dir.

    Jobs that cut lineage or stage intermediate tables write below this folder,
    so that lost executors can be replaced without recomputing from scratch.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/matchcast-{purpose}-{uuid.uuid4().hex}"


def settled(table: DataFrame, purpose: str) -> DataFrame:
    """A small table stored in scratch space, read from there by every later use.

    Files tell their size before a join is planned, so a small table is sent to the
    rows that it is joined to instead of shuffling them.
    """
    path = scratch_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
