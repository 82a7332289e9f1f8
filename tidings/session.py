"""Where jobs keep their intermediate and output data.

Jobs that write (lakes, serving tables, reports, stream checkpoints) or cut
lineage with ``checkpoint()`` use the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh private folder, so tests and laptops work without configuration; a
cluster session without it is an error rather than a silent write to one
machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints of this session."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Connect) session: the server owns checkpointing
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidings-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work root for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
