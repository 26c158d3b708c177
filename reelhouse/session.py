"""Session helpers: sane defaults and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen rows, running aggregates) on local disk instead of
    # the executor heap, so large state does not pressure memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "reelhouse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for files that jobs write for themselves.

    This is the folder named by ``spark.checkpoint.dir``, or else the one the
    application set with ``setCheckpointDir``.  On a cluster every executor
    must reach it, so a missing setting is an error there.  Only a local
    session, whose executors are the same process, gets a fresh folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder on storage that all executors share")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="reelhouse-ckpt-"))
    return root or context.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's files."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts lineage like a reliable checkpoint, in one job (an eager
    checkpoint computes its plan twice unless cached), and the written
    table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
