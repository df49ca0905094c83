"""Container output to the log table.

One row per distinct ``line_id``.  Lines are labelled from the container
catalogue (``container``, ``image``, ``job='docker'``, and ``level`` when the
line is a JSON record with a level), parsed for ``level``/``message``/
``timestamp`` and stamped with event time.  Lines that are not JSON are kept
with null fields; the event time then falls back to the collection time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.sources.jsonfields import is_object, parse_json, string_field

LOG_COLUMNS = [
    "line_id", "ts", "ingest_ts", "container", "image", "job", "level", "message", "series_key", "line", "day",
]

# date, time, optional fraction, optional zone (Z or ±HH:MM / ±HHMM)
_ISO = r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(?:\.(\d+))?([Zz]|[+-]\d{2}:?\d{2})?$"
# RFC 3339: the zone is required and written Z, z or ±HH:MM
_RFC3339 = r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(?:\.(\d+))?([Zz]|[+-]\d{2}:\d{2})$"


def event_time(text: Column, strict: bool = False) -> Column:
    """An ISO-8601 / RFC 3339 date-time string as a timestamp, null when it is not one.

    Without ``strict`` a missing zone means UTC; with it the zone is
    required.  Fractions are cut to microseconds.
    """
    pat = _RFC3339 if strict else _ISO
    ok = text.rlike(pat)
    frac = F.rpad(F.substring(F.concat(F.regexp_extract(text, pat, 3), F.lit("000000")), 1, 6), 6, "0")
    zone = F.upper(F.regexp_extract(text, pat, 4))
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).when(
        F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2))
    ).otherwise(zone)
    s = F.concat_ws("", F.regexp_extract(text, pat, 1), F.lit(" "), F.regexp_extract(text, pat, 2), F.lit("."), frac, zone)
    return F.when(ok, F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def container_name(name: Column) -> Column:
    """Container name without one leading '/'."""
    return F.when(name.startswith("/"), F.substring(name, 2, 1 << 30)).otherwise(name)


def log_series_key(container: Column, image: Column, job: Column, level: Column) -> Column:
    """Compact JSON of the stream labels, keys ascending, null/empty omitted."""
    entries = F.array(
        F.struct(F.lit("container").alias("key"), container.alias("value")),
        F.struct(F.lit("image").alias("key"), image.alias("value")),
        F.struct(F.lit("job").alias("key"), job.alias("value")),
        F.struct(F.lit("level").alias("key"), level.alias("value")),
    )
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != F.lit("")))
    return F.to_json(F.map_from_entries(kept))


def parse_lines(lines: DataFrame, strict_time: bool = False) -> DataFrame:
    """Lines with ``level``, ``message``, event time ``ts`` and collection time
    ``ingest_ts``.  A job that reads few fields drops repeated deliveries after
    this, so that only those fields are shuffled."""
    v = F.col("_v")
    obj = is_object(v)
    event = event_time(F.when(obj, string_field(v, "timestamp")), strict_time)
    return lines.withColumn("_v", parse_json(F.col("line"))).select(
        "line_id", "container_id", "line", F.when(obj, string_field(v, "level")).alias("level"),
        F.when(obj, string_field(v, "message")).alias("message"), F.coalesce(event, F.col("ts")).alias("ts"), F.col("ts").alias("ingest_ts"))


def ingest_container_logs(lines: DataFrame, containers: DataFrame, strict_time: bool = False,
                          dedupe: bool = True) -> DataFrame:
    """The log table: one row per distinct line_id, columns ``LOG_COLUMNS``.

    ``dedupe=False`` leaves repeated deliveries in, for a stream that drops
    them within its event-time watermark instead of keeping every line_id
    in state forever.
    """
    meta = containers.select(
        "container_id",
        container_name(F.col("name")).alias("container"),
        F.col("image"),
    )
    parsed = parse_lines(lines.dropDuplicates(["line_id"]) if dedupe else lines, strict_time)
    parsed = parsed.join(meta, "container_id", "left").withColumn("job", F.lit("docker"))
    return parsed.select(
        "line_id", "ts", "ingest_ts", "container", "image", "job", "level", "message",
        log_series_key(F.col("container"), F.col("image"), F.col("job"), F.col("level")).alias("series_key"),
        "line",
        F.to_date("ts").alias("day"),
    )
