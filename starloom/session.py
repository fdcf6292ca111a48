"""Session settings the library relies on, and the shared work folder.

Staging conversions must fail loudly on bad text, so ANSI mode is on. Timestamps
in the exports carry no zone and are read as UTC. Folders the jobs write (table
versions, cleaned CSV, stream checkpoints) live under the cluster's shared
checkpoint folder, which is read from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Raises when the session names none: jobs must not fall back to a
    machine-local folder on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{shared_folder(spark)}/starloom/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/DataFrame checkpoints at the shared folder if not yet done."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_folder(spark)}/starloom/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
