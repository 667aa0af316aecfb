"""Session helpers: UTC pinning and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC.

    Staging renders timestamps as text, and the core exchanges UTC times, so
    every job runs with a UTC session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so every
    executor sees them and a lost executor never loses a written stage.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir adds a per-application subfolder; keep it, it is
        # still on the shared file system.
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object store prefix) before running jobs that write"
        )
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Where tables lie that jobs share: the folder in ``spark.ledgerlift.tables``.

    Without that setting they lie below the application's checkpoint folder,
    where the next application won't find them.
    """
    return (spark.conf.get("spark.ledgerlift.tables", None) or f"{checkpoint_root(spark)}/ledgerlift").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerlift/{job}-{uuid.uuid4().hex[:12]}"
