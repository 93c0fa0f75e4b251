"""Where jobs keep intermediate tables and fresh output folders.

Jobs that write files (sinks, restartable jobs, checkpoints of long plans)
keep them under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder is on shared storage, so every executor and a
restarted driver see the same files. The library never picks a local
temporary folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
