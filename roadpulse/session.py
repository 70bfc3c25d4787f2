"""Spark session settings and the locations jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffles at run time (a dimension side is broadcast only when its measured
# size is under the threshold, otherwise the join stays sort-merge), splits
# skewed join partitions, and coalesces small shuffle partitions. Timestamps
# are wall-clock local time, so the session time zone is UTC.
SESSION_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.roadpulse.warehouse.dir"


def build_session(master: str = "local[*]", app: str = "roadpulse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with :data:`SESSION_CONFIG`; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_CONFIG)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_config(spark: SparkSession) -> None:
    """Set the runtime SQL settings of :data:`SESSION_CONFIG` on a session."""
    for k, v in SESSION_CONFIG.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this names a shared file system. Only when it is unset is a
    ``_checkpoints`` folder under the warehouse folder used instead, which is
    shared wherever the warehouse is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables jobs write: ``spark.roadpulse.warehouse.dir``,
    else a ``roadpulse`` folder under ``spark.sql.warehouse.dir``."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return os.path.join(base.rstrip("/"), "roadpulse")
