"""Session helpers: a sensible local session and the shared scratch folder.

Jobs that write intermediate results (CSV round trips, exported reports, stream
checkpoints) place them under the cluster's checkpoint folder, which is named by
``spark.checkpoint.dir`` and must be visible to every executor.  Only a local-mode
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Scratch folders made by this process, for ``discard_scratch``.
_made: list[str] = []


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "quarry") -> SparkSession:
    """A local session with adaptive execution on, the web UI off and a short status history
    (the status listener keeps running without the UI, and a long session would pile up
    records of every past query)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "50")
        .config("spark.ui.retainedJobs", "100")
        .config("spark.ui.retainedStages", "100")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    A local-mode session with no such setting gets a fresh private folder; on a cluster
    the setting is required, because a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run of one job."""
    path = f"{checkpoint_root(spark).rstrip('/')}/quarry/{purpose}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new scratch folder and read them back.

    This cuts the lineage: lost executors cost only the running stage, and every later use
    sees the same rows.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard_scratch(spark: SparkSession) -> int:
    """Delete every scratch folder that this process has made; returns how many.

    Call it when no DataFrame of an earlier job is needed any more: results may read these folders.
    """
    jvm, removed = spark.sparkContext._jvm, 0
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed


def default_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used for explicit range repartitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
