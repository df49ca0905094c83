"""Deployment history lines to typed deployment records.

A valid line is ``<yyyy-mm-ddTHH:MM:SSZ> DEPLOY <RESULT> key=value ...``
with a non-empty ``env``.  Anything else is dropped; a line written twice
on one host counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPLOY_COLUMNS = ["host", "line", "ts", "result", "env", "service", "image", "deploy_id"]

_LINE = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z) DEPLOY ([A-Za-z_]+)((?: +[A-Za-z_]+=\S*)*) *$"


def _kv(line: Column, key: str) -> Column:
    """Value of ``key=`` in the pairs part, null when absent or empty."""
    value = F.regexp_extract(line, r"(?:^| )" + key + r"=(\S*)", 1)
    return F.when(value != "", value)


def ingest_deploy_log(deploy_log: DataFrame) -> DataFrame:
    pairs = F.regexp_extract(F.col("line"), _LINE, 3)
    parsed = deploy_log.filter(F.col("line").rlike(_LINE)).select(
        "host",
        "line",
        F.try_to_timestamp(F.regexp_extract(F.col("line"), _LINE, 1), F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("ts"),
        F.regexp_extract(F.col("line"), _LINE, 2).alias("result"),
        F.lower(_kv(pairs, "env")).alias("env"),
        _kv(pairs, "service").alias("service"),
        _kv(pairs, "image").alias("image"),
        _kv(pairs, "deploy").try_cast("bigint").alias("deploy_id"),
    )
    return parsed.filter(F.col("env").isNotNull() & F.col("ts").isNotNull()).dropDuplicates(["host", "line"])
