"""Spark session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins and partition counts from
# runtime sizes: it turns a join into a broadcast only when the measured side is
# small, splits skewed partitions (one client makes a tenth of all purchases) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of a job are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batch session windows merge a client's purchases map-side before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(master: str = "local[*]", app_name: str = "lakeshop", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus any overrides (dots as keys)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Every executor must be able to read what a job writes there, so a machine-local
    temporary folder is never used in its place.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_lake_dir(spark: SparkSession, purpose: str = "lake") -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/lakeshop/{purpose}-{uuid.uuid4().hex[:12]}"
