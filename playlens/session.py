"""Session settings and the shared work folder.

Jobs that must write (sinks, stream checkpoints, lineage cuts) write under the
folder named by ``spark.checkpoint.dir``. On a cluster this is a shared file
system path set by the deployment; the library only reads it. A session that
runs in local mode with no such setting gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_settings(input_bytes: int, executor_cores_total: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Settings sized for an input of ``input_bytes`` on ``executor_cores_total`` cores.

    Scans read ``target_partition_bytes`` per task; the first shuffle of a job
    starts with enough partitions for that size per reducer (at least two
    waves of tasks, at most 100,000 so that map-output tracking stays small),
    and AQE coalesces small ones and splits skewed ones at run time. Joins
    broadcast only what AQE measures below 64 MB.
    """
    partitions = min(100_000, max(2 * executor_cores_total, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(32 << 20),
        # Stored HTML pages can be large: keep each Arrow batch handed to a page parser small.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    }


def build_session(master: str = "local[*]", app: str = "playlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a scratch folder of its
    own (registered as the context's checkpoint folder, since the setting
    itself cannot change once the session runs); a cluster session without it
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context adds one folder of its own under the folder it was given.
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running playlens jobs")
    path = tempfile.mkdtemp(prefix="playlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder.

    Every run writes into its own folder, so a run never replaces files that
    another run made.
    """
    base = shared_dir(spark).rstrip("/")
    return f"{base}/playlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    shared_dir(spark)
