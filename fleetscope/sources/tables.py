"""Reading the raw tables, and a per-run view of the derived ones.

A ``Catalog`` reads each raw table of a folder at most once per run and
memoises the derived DataFrames (samples, logs, requests), so a job that
needs the same derived table twice plans it once and Spark can reuse the
shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw tables of the telemetry fleet, one Parquet file or folder each.
RAW_TABLES = (
    "scrapes", "targets", "container_lines", "containers", "host_logs",
    "probes", "deploy_log", "images", "entities", "create_bodies",
)

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.parquet(path)


class Catalog:
    """Raw and derived tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        from fleetscope.session import apply_settings
        apply_settings(spark)
        self.spark = spark
        self.folder = folder
        self._raw: dict[str, DataFrame] = {}
        self.memo: dict[str, object] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.raw(name)
        raise AttributeError(name)

    @cached_property
    def samples(self) -> DataFrame:
        """Samples parsed from the scrape bodies.  Nothing is written, and a
        filter on ``metric`` applies before labels are parsed and shuffled."""
        from fleetscope.sources.scrapes import ingest_scrapes
        return ingest_scrapes(self.raw("scrapes"), self.raw("targets")).samples.withColumn("day", F.to_date("ts"))

    def samples_of(self, *metrics: str) -> DataFrame:
        """The samples of some metrics; lines of others are not parsed."""
        from fleetscope.sources.scrapes import ingest_scrapes
        return ingest_scrapes(self.raw("scrapes"), self.raw("targets"), metrics).samples.withColumn("day", F.to_date("ts"))

    def stored_samples_of(self, *metrics: str) -> DataFrame:
        """The samples of some metrics, written once for this run, for jobs that
        read them several times.

        Labels are read back from the series key, without empty ones.  Spark
        would have to sort the samples to take a map along, where it can hash them.
        """
        from fleetscope.functions.labels import labels_of_key
        from fleetscope.sources.sinks import run_path, write_table
        if metrics not in self.memo:
            self.memo[metrics] = write_table(self.samples_of(*metrics).drop("labels"), run_path(self.spark, "samples"))
        return self.memo[metrics].withColumn("labels", labels_of_key())

    @cached_property
    def scrape_rejects(self) -> DataFrame:
        from fleetscope.sources.scrapes import ingest_scrapes
        return ingest_scrapes(self.raw("scrapes"), self.raw("targets")).rejects.drop("pos")

    @cached_property
    def scrape_grid(self):
        from fleetscope.functions.grid import Grid
        return Grid.covering(self.raw("scrapes"), "ts")

    @cached_property
    def log_grid(self):
        """Grid over the event times of lines that carry a container label."""
        from fleetscope.functions.grid import Grid
        named = self.logs.filter(F.col("container").isNotNull() & (F.col("container") != ""))
        return Grid.covering(named, "ts")

    @cached_property
    def logs(self) -> DataFrame:
        from fleetscope.sources.container_logs import ingest_container_logs
        return ingest_container_logs(self.raw("container_lines"), self.raw("containers"))

    @cached_property
    def requests(self) -> DataFrame:
        from fleetscope.sources.access_logs import ingest_access_logs
        return ingest_access_logs(self.raw("container_lines"))

    @cached_property
    def deployments(self) -> DataFrame:
        from fleetscope.sources.deploy_log import ingest_deploy_log
        return ingest_deploy_log(self.raw("deploy_log"))
