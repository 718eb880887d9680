"""Session helpers: the shared work location and run-scoped folders.

Jobs that persist intermediate tables (lake builds, streaming checkpoints, graph
iterations) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  When that setting is absent the session must be a local
one (tests, a laptop); a fresh temporary folder is then taken and registered.  On a
cluster without the setting the job refuses to run rather than write to a
machine-local folder that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder, registering a local one only in local mode."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its work tables"
        )
    local = tempfile.mkdtemp(prefix="starmart-work-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a target, then return the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused by another run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Jobs started inside run with the given session settings; afterwards the earlier ones hold again."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet to the shared folder and read from there.

    Like a checkpoint this ends their lineage, but wide rows take a fraction of the space
    and later steps read only the columns they use.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def recommended_settings(
    input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20
) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions are chosen so each holds about ``target_partition_bytes`` of the
    input (never fewer than two waves of tasks); adaptive execution then coalesces
    small ones and splits skewed ones.  Scan splits stay at 256 MB so a task's input
    fits comfortably in executor memory, and the broadcast threshold stays at the
    size Spark can ship safely.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }
