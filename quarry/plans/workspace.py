"""Shared working folders for intermediate and round-trip data.

Jobs that must write before they can read (round trips, staged loads,
streaming checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the files and a lost
executor loses nothing. Only a local-mode session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for local sessions that lack one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root; nothing is created until written."""
    return f"{shared_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's shared checkpoint folder and cut its lineage.

    Use it after expensive steps of a long pipeline, so a lost executor only
    recomputes work done after the checkpoint, or to compute a small derived
    table once before it is inspected and reused.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
