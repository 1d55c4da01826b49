"""Where jobs write intermediate and output tables.

On a cluster, jobs write under the shared folder named by the session's
``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        base = os.path.dirname(current) if current else None
    if base:
        if base.startswith("file:"):
            base = base[len("file:"):]
        return base
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    base = tempfile.mkdtemp(prefix="taxomatch-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
