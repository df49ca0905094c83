"""Plain host log files to the log table, unparsed, under static labels.

Syslog lines carry no year and no zone: the time prefix
(``Mon dd HH:MM:SS``) is read as UTC in the configured year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOST_LOG_COLUMNS = ["line_id", "ts", "job", "host", "filename", "series_key", "line"]

_PREFIX = r"^([A-Z][a-z]{2}) +(\d{1,2}) (\d{2}:\d{2}:\d{2})(?: |$)"


def ingest_host_logs(host_logs: DataFrame, year: int = 2024) -> DataFrame:
    line = F.col("line")
    stamp = F.concat_ws(
        " ", F.lit(str(year)), F.regexp_extract(line, _PREFIX, 1),
        F.lpad(F.regexp_extract(line, _PREFIX, 2), 2, "0"), F.regexp_extract(line, _PREFIX, 3),
    )
    ts = F.when(line.rlike(_PREFIX), F.try_to_timestamp(stamp, F.lit("yyyy MMM dd HH:mm:ss")))
    labels = F.create_map(F.lit("filename"), F.col("file_path"), F.lit("host"), F.col("host"), F.lit("job"), F.lit("syslog"))
    return host_logs.select(
        "line_id",
        ts.alias("ts"),
        F.lit("syslog").alias("job"),
        "host",
        F.col("file_path").alias("filename"),
        F.to_json(labels).alias("series_key"),
        "line",
    )
