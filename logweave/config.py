"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every logweave job relies on. Times in the logs are UTC, JSON
# payloads may repeat a key (the last one wins), and an overflowing sum is an
# error rather than a wrapped value. Writers that replace single partitions
# say so on the write itself.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Outputs have a folder for each batch; by default, each folder is listed by a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the parsers and writers depend on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets its own."""
    base = _checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-"))
        base = _checkpoint_dir(spark)
    return base


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs and checkpoints under the shared folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``; every
    executor and the driver can reach it. Only a local session without that
    setting gets a folder of its own, which is then also registered as the
    checkpoint folder.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for streams that keep their checkpoints in the shared folder.

    If that is a mounted folder, Spark's default way to commit a checkpoint file takes longer than
    most updates of a state partition. A plain rename replaces a file in one step there. Other file
    systems keep the default, as their renames may refuse to replace the file of a batch that runs again.
    """
    if not ensure_checkpoint_dir(spark).startswith("file:"):
        return {}
    package = "org.apache.spark.sql.execution.streaming.checkpointing"
    return {"spark.sql.streaming.checkpointFileManagerClass": f"{package}.FileSystemBasedCheckpointFileManager"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply settings for the duration of a block, then restore the old values.

    Streaming queries fix their shuffle partitions (the number of state
    partitions) when their checkpoint is created, so size them here for the
    data a job will see.
    """
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder.

    The rows are cached while the checkpoint is written, so the plan runs once
    rather than once for the action and again for the checkpoint files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
