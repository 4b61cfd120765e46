"""Spark session settings the warehouse jobs are written for.

The jobs run on any session, but they are tuned for these settings:
UTC session time, ANSI casts, adaptive query execution with skew-join
splitting (a single client, product or delivery file may hold a large
share of all rows) and a reliable checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "lapsehouse",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on
    the SparkContext). Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without a shared checkpoint folder
    is a configuration error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="lapsehouse-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which warehouse tables are written.

    ``spark.lapsehouse.warehouse.dir`` wins; otherwise a ``warehouse``
    folder beside the session's checkpoints is used, which is shared
    storage on a cluster.
    """
    configured = spark.conf.get("spark.lapsehouse.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = ensure_checkpoint_dir(spark).rstrip("/")
    # The SparkContext appends a per-application folder; keep the warehouse
    # next to it so that it outlives a single application.
    return os.path.dirname(checkpoint) + "/lapsehouse-warehouse"
