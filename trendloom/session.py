"""Helpers that read placement settings from the active Spark session.

Operators never depend on session settings for their results. The only
setting read here is where shared, cluster-visible scratch data may live:
``spark.checkpoint.dir``. When a local session has none, a folder under its
warehouse directory is used and set as the checkpoint directory. On a cluster
the setting is required, so that checkpoints and job outputs never land in a
folder that only one machine sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Cluster-visible folder for checkpoints and job stores."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    fallback = f"{warehouse.rstrip('/')}/_trendloom_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def fresh_store_root(spark: SparkSession, label: str) -> str:
    """A new, empty store location under the shared folder, one per call."""
    return f"{shared_dir(spark)}/stores/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    The package is zipped once per application on the Spark driver and added
    with ``addPyFile``; Spark copies it to each executor. Called before any
    grouped or mapped pandas function is planned.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    staging = tempfile.mkdtemp(prefix="trendloom-pyfiles-")
    archive = os.path.join(staging, "trendloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
