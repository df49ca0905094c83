"""Proxy access records to the requests table.

An access record is a container line holding a JSON object with string
``time`` and ``uri`` and a numeric ``status``.  Records are typed in one
projection: time parsed from the proxy's ``dd/MMM/yyyy:HH:mm:ss Z`` form,
path and query split at the first '?', '-' read as null, and the upstream
time kept only when it is a single number (retries write a comma list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.sources.jsonfields import is_number, is_object, parse_json, string_field, typed_field

REQUEST_COLUMNS = [
    "req_id", "ts", "client_ip", "method", "path", "query", "status_code", "bytes_sent",
    "duration_s", "upstream_s", "upstream_addr",
]

PROXY_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def ingest_access_logs(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """The requests table of raw container lines.  Streams pass ``dedupe=False``
    and drop copies within their watermark."""
    v = F.col("_v")
    recs = (
        lines.withColumn("_v", parse_json(F.col("line")))
        .filter(is_object(v) & string_field(v, "time").isNotNull() & string_field(v, "uri").isNotNull() & is_number(v, "status"))
    )
    if dedupe:
        recs = recs.dropDuplicates(["line_id"])
    uri = string_field(v, "uri")
    upstream = typed_field(v, "upstream_response_time", "string")
    return recs.select(
        F.col("line_id").alias("req_id"),
        F.try_to_timestamp(string_field(v, "time"), F.lit(PROXY_TIME_FORMAT)).alias("ts"),
        dash_null(typed_field(v, "remote_addr", "string")).alias("client_ip"),
        dash_null(typed_field(v, "method", "string")).alias("method"),
        F.substring_index(uri, "?", 1).alias("path"),
        F.when(F.locate("?", uri) > 0, F.substring(uri, F.locate("?", uri) + 1, 1 << 30)).alias("query"),
        typed_field(v, "status", "int").alias("status_code"),
        typed_field(v, "bytes_sent", "bigint").alias("bytes_sent"),
        typed_field(v, "request_time", "double").alias("duration_s"),
        F.when(upstream.rlike(_NUMBER), upstream.try_cast("double")).alias("upstream_s"),
        dash_null(typed_field(v, "upstream_addr", "string")).alias("upstream_addr"),
    )
