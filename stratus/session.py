"""Session settings and the shared work folder.

Every job runs with the session time zone pinned to UTC: ``date_format``,
``to_date`` and timestamp casts follow the session zone, and the data model
keeps instants in UTC.

Jobs that must materialise intermediate results (streams, staged writes,
lineage cuts) write below ``spark.checkpoint.dir``, the shared folder a
cluster names for that purpose. Only a local-mode session without that
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and to JSON's usual reading of a repeated key: the last value wins."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    which is then registered as its checkpoint folder. A cluster session
    without it is an error: a machine-local folder is not visible to other
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="stratus-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/stratus/{name}-{uuid.uuid4().hex[:12]}"
