"""Session helpers: the UTC clock and fresh work folders in shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Business days are cut in UTC; every job runs with a UTC session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage that every executor sees. Only a
    local session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="wagerlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/wagerlake/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(name: str) -> str:
    """A new catalog table name for one run of one job."""
    return f"{name}_{uuid.uuid4().hex[:12]}"
