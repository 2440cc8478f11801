"""Session helpers: the reliable checkpoint folder and scratch folders under it.

Lineage is cut by writing Parquet tables into the folder the cluster names in
``spark.checkpoint.dir`` (or the one already set on the SparkContext). Only a
local-mode session without that setting gets a temporary folder of its own;
on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class CheckpointDirMissing(RuntimeError):
    """Raised when neither the SparkContext nor the session names a checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it on the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise CheckpointDirMissing(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach "
                "(dense keys and stream state are written there)"
            )
        # A single-machine session: its own temporary folder is shared by all its tasks.
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salesmart-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, created: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame reading it.

    Used where a plan is evaluated by several consumers that must see the very
    same rows (range-partition bounds are sampled, so two evaluations of a
    range exchange may split rows differently), and to cut long lineage. A
    Parquet table is written in one job and read back column by column. The
    folder's path is appended to ``created`` when given, so its owner can
    remove it once nothing reads it.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "table")
    df.write.parquet(path)
    if created is not None:
        created.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_created(spark: SparkSession, created: list[str]) -> None:
    """Delete folders this process wrote with ``materialize`` and no longer reads."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    while created:
        path = jvm.org.apache.hadoop.fs.Path(created.pop())
        path.getFileSystem(conf).delete(path, True)
