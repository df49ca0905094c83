"""Writing result tables to the shared folder.

Day-partitioned tables are written with dynamic partition overwrite, so a
rerun replaces exactly the days it covers and leaves the others alone.
Rows are dealt out by day first, in parts of even size, so the number of files
follows the amount of data, and sorted, so readers can skip by the sort columns.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import shared_dir


def output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the table ``name`` derived from the data in ``folder`` is kept."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tables/{tag}/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A new place for a table that only the current run reads."""
    return f"{shared_dir(spark)}/runs/{uuid.uuid4().hex}/{name}"


def write_daily(df: DataFrame, path: str, day_col: str = "day", order: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` partitioned by ``day_col``, sorted by ``order`` within each
    file; return the stored table."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.hint("rebalance", day_col).sortWithinPartitions(day_col, *order).write.mode("overwrite").partitionBy(day_col).parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one Parquet table, replacing it; return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
