"""Session helpers: shared working folders for jobs that write or checkpoint."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or land tables write below this folder, which on a
    cluster is shared storage every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="fareline-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fareline/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder where a job keeps its output for one folder of tables.

    It lies below the configured ``spark.checkpoint.dir`` and is the same in
    every session, so a later run replaces the output instead of adding a copy.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/fareline/{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"
