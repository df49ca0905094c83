"""Session settings and the shared folder used for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings a job of this library expects; applied by ``build_session`` and
# safe to apply to an existing session (all are runtime SQL settings).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fleetscope") -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh private folder; a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetscope jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetscope-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")
