"""Session helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def apply_settings(spark: SparkSession) -> None:
    """What every job expects of its session.

    All instants are UTC; text rendering and calendar fields read the session zone. When a
    JSON object repeats a key, the last value counts, as in most JSON readers.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A cluster must set it, since its machines share no local folders. Only a local
    session gets a private folder of its own when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="brume-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/brume-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once below the shared checkpoint folder and reads it back.

    Unlike a cache, the table outlives lost executors and is never matched by a later query.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
