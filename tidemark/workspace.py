"""Working folders and databases for jobs that write intermediate or final tables.

Work goes under the folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage that every executor and the driver can reach.  Only a local-mode session without that
setting gets a fresh folder of its own.  Every call returns a new, unique folder, so runs never
clean up or overwrite each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root (created on first write)."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database whose tables live under a new shared folder; return its name."""
    name = f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{new_folder(spark, label)}'")
    return name
