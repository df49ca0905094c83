"""Log and access-record jobs: ingest, search, volume, exports and the
request reports built straight from the proxy's access records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, floor_tick, micros, to_ts
from fleetscope.functions.labels import full_match, relabel, series_key, with_labels
from fleetscope.operators import containers as runs
from fleetscope.operators.nearest import match_nearest
from fleetscope.operators.requests import route_request, route_requests as route_request_rows, top_k_per_group
from fleetscope.sources.container_logs import container_name, ingest_container_logs, parse_lines
from fleetscope.sources.host_logs import ingest_host_logs as host_log_rows
from fleetscope.sources.jsonfields import parse_json, string_field
from fleetscope.sources.sinks import output_path, write_daily, write_table
from fleetscope.sources.access_logs import REQUEST_COLUMNS
from fleetscope.sources.tables import Catalog


def container_log_ingest_daily(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return write_daily(cat.logs, output_path(spark, folder, "logs")).select(
        "line_id", "ts", "ingest_ts", "container", "image", "job", "level", "message", "series_key", "line", "day")


def container_log_ingest_strict_time(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    logs = ingest_container_logs(cat.raw("container_lines"), cat.raw("containers"), strict_time=True)
    stored = write_daily(logs, output_path(spark, folder, "logs_strict_time"))
    return stored.select("line_id", "ts", "ingest_ts", "container", "level", "day")


def ingest_host_logs(spark: SparkSession, folder: str) -> DataFrame:
    return host_log_rows(Catalog(spark, folder).raw("host_logs"))


KILL = r"Out of memory: Killed process ([0-9]+) \(([^)]*)\)"
KERNEL = r"^[A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2} \S+ kernel(?:\[\d*\])?:"


def oom_kills(host_logs: DataFrame, memory: DataFrame, containers: DataFrame, step: int) -> DataFrame:
    """Kernel lines that report a process killed for lack of memory, with the
    memory use of the host at that time and its container that stopped next.

    ``memory`` has ``instance, ts, mem_pct``, a row per tick.
    """
    kills = host_logs.filter(F.col("line").rlike(KERNEL) & F.col("line").rlike(KILL)).select(
        "line_id", "host", "ts", F.regexp_extract("line", KILL, 1).alias("pid"), F.regexp_extract("line", KILL, 2).alias("process"),
        F.concat("host", F.lit(":9100")).alias("instance"), to_ts(floor_tick(micros("ts"), step)).alias("tick"))
    kills = kills.join(memory.select("instance", F.col("ts").alias("tick"), "mem_pct"), ["instance", "tick"], "left").drop("instance", "tick")
    stopped = containers.select("host", F.col("finished_at").alias("ts"), "container_id", container_name(F.col("name")).alias("container"))
    return match_nearest(kills, stopped, "host", "ts", prefer="container_id", after=True, name="stopped").select(
        "line_id", "host", "ts", "pid", "process", "mem_pct", "stopped.container_id", "stopped.container",
        ((micros(F.col("stopped.ts")) - micros("ts")) / F.lit(float(SECOND))).alias("stopped_after_s"))


def oom_kill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every out-of-memory kill on the hosts, beside what was going on there."""
    from fleetscope.plans.dashboards import MEMORY_METRICS, memory_usage

    cat = Catalog(spark, folder)
    memory = memory_usage(cat.samples_of(*MEMORY_METRICS), cat.scrape_grid)
    return oom_kills(host_log_rows(cat.raw("host_logs")), memory, cat.raw("containers"), cat.scrape_grid.step)


def access_logs_to_requests(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return write_table(cat.requests, output_path(spark, folder, "requests")).select(*REQUEST_COLUMNS)


def export_request_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON log record per request, in the application's record layout:
    base fields first, then the request fields, which override base fields
    of the same name.  Milliseconds are rounded half-up to two places."""
    cat = Catalog(spark, folder)
    r = cat.requests
    duration_ms = F.round(F.col("duration_s") * 1000.0, 2)
    record = F.struct(
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.lit("INFO").alias("level"),
        F.lit("request").alias("message"),
        F.lit("edge").alias("logger"),
        F.col("method").alias("method"),
        F.col("path").alias("path"),
        F.col("status_code").alias("status_code"),
        duration_ms.alias("duration_ms"),
        F.coalesce(F.col("client_ip"), F.lit("unknown")).alias("client_ip"),
    )
    return r.select("req_id", duration_ms.alias("duration_ms"),
                    F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))


# Base fields of an application log record, in output order.
BASE_LOG_FIELDS = ("timestamp", "level", "message", "logger", "service")


def export_json_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Application log records re-emitted as one JSON object per line.

    The base fields come first; fields found under ``extra`` (or request
    fields written at top level) are merged on top and win over a base field
    of the same name.  The event time is normalised to ISO-8601 UTC.
    Values keep their JSON type.  The lines are also written as text files by
    day in the shared folder.
    """
    cat = Catalog(spark, folder)
    logs = cat.logs.filter(F.col("level").isNotNull() | F.col("message").isNotNull())
    fields = "map<string,variant>"
    top, extra = (F.coalesce(m, F.create_map().cast(fields)) for m in (
        F.from_json("line", fields), F.from_json(F.get_json_object("line", "$.extra"), fields)))
    top = F.map_filter(top, lambda k, _: ~k.isin(*BASE_LOG_FIELDS, "extra"))
    base = F.map_from_arrays(
        F.array(*map(F.lit, BASE_LOG_FIELDS)),
        F.array(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").cast("variant"),
                *(string_field(parse_json(F.col("line")), name).cast("variant") for name in BASE_LOG_FIELDS[1:])))
    over = F.map_concat(F.map_filter(top, lambda k, _: ~F.array_contains(F.map_keys(extra), k)), extra)
    kept = F.map_filter(base, lambda k, v: v.isNotNull() & ~F.array_contains(F.map_keys(over), k))
    out = logs.select("line_id", "container", F.to_json(F.map_concat(kept, over)).alias("record"), "day")
    out.select("record", "day").write.mode("overwrite").partitionBy("day").text(output_path(spark, folder, "json_log_lines"))
    return out.drop("day")


def _matched_logs(logs: DataFrame, matchers, start=None, end=None) -> DataFrame:
    cond = F.lit(True)
    for name, op, value in matchers:
        v = F.coalesce(F.col(name), F.lit(""))
        cond = cond & ((v == F.lit(value)) if op == "=" else full_match(v, value) if op == "=~"
                       else (v != F.lit(value)) if op == "!=" else ~full_match(v, value))
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("day") >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp")) & (F.col("day") <= F.to_date(F.lit(end)))
    return logs.filter(cond)


DEFAULT_LOG_SEARCH = (("container", "=~", "shipapi-.*"), ("level", "=~", "(?i)error"))


def log_search(spark: SparkSession, folder: str, matchers=DEFAULT_LOG_SEARCH, start=None, end=None) -> DataFrame:
    """Label matchers over container, image, job and level, ANDed, plus an
    event-time range; the range also bounds ``day`` so stored tables prune."""
    logs = Catalog(spark, folder).logs
    return _matched_logs(logs, matchers, start, end).select("line_id", "ts", "container", "level", "message", "line")


def is_error_level(level: Column) -> Column:
    return F.coalesce(F.lower(F.trim(level)).isin("error", "critical"), F.lit(False))


def service_errors(logs: DataFrame) -> DataFrame:
    """Error lines with ``service``, the container name up to its first '-'."""
    return logs.filter(is_error_level(F.col("level"))).withColumn("service", F.substring_index("container", "-", 1))


def error_log_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Error messages of each service with runs of digits masked, how often and
    when they came, and the deployment after which each first appeared.

    Lines are counted by pattern and container before they are shuffled."""
    cat = Catalog(spark, folder)
    pattern = F.regexp_replace("message", "[0-9]+", "#")
    rows = service_errors(cat.logs).filter(F.col("message").isNotNull()).groupBy("service", pattern.alias("pattern"), "container").agg(
        F.count("*").alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    rows = rows.groupBy("service", "pattern").agg(
        F.sum("lines").alias("lines"), F.count("container").alias("containers"), F.min("first_ts").alias("ts"), F.max("last_ts").alias("last_ts"))
    deployed = cat.deployments.filter(F.col("deploy_id").isNotNull())
    return match_nearest(rows, deployed, "service", "ts", prefer="deploy_id", name="deployed").select(
        "service", "pattern", "lines", "containers", F.col("ts").alias("first_ts"), "last_ts", F.col("deployed.deploy_id").alias("deploy_id"))


# How container metadata become stream labels: source label, pattern for its
# whole value, replacement, target label.
RELABEL_RULES = (
    ("__meta_docker_container_name", "/(.*)", "$1", "container"),
    ("__meta_docker_container_image", "(.*)", "$1", "image"),
    ("", ".*", "docker", "job"),
)


def log_stream_inventory(spark: SparkSession, folder: str, rules=RELABEL_RULES) -> DataFrame:
    """The log streams that ``rules`` make of the containers, with their size.

    Lines are counted by container and level first; labels are worked out for
    those few rows."""
    cat = Catalog(spark, folder)
    lines = parse_lines(cat.raw("container_lines")).select(
        "line_id", "container_id", "level", "ts", F.octet_length("line").cast("long").alias("bytes")).dropDuplicates(["line_id"])
    totals = lambda n: [n.alias("lines"), F.sum("bytes").alias("bytes"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    counted = lines.withColumns({"first_ts": F.col("ts"), "last_ts": F.col("ts")}).groupBy("container_id", "level").agg(*totals(F.count("*")))
    meta = cat.raw("containers").select("container_id", F.create_map(
        F.lit("__meta_docker_container_name"), F.col("name"), F.lit("__meta_docker_container_image"), F.col("image")).alias("labels"))
    rows = counted.join(meta, "container_id", "left").withColumn("labels", F.coalesce("labels", F.create_map().cast("map<string,string>")))
    rows = relabel(rows, rules).withColumn("labels", F.map_filter("labels", lambda k, _: ~k.startswith("__")))
    key = series_key(F.when(F.coalesce("level", F.lit("")) != "", with_labels({"level": F.col("level")})).otherwise(F.col("labels")))
    return rows.groupBy(key.alias("series_key")).agg(*totals(F.sum("lines"))).select("series_key", "lines", "bytes", "first_ts", "last_ts")


def log_volume(logs: DataFrame, by: list[str]) -> DataFrame:
    out = logs.groupBy(*by, F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_error_level(F.col("level"))).alias("error_lines"),
    )
    return out.withColumn("error_share", F.col("error_lines") / F.col("lines"))


def log_volume_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return log_volume(Catalog(spark, folder).logs, ["container"]).select(
        "container", "minute", "lines", "error_lines", "error_share")


def correlate_logs_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Log counts per service and minute beside the mean request rate of
    the job of that name; both sides are aggregated to (service, minute)
    before the full outer join."""
    from fleetscope.plans.dashboards import SERVICE_METRICS, service_health

    cat = Catalog(spark, folder)
    named = cat.logs.filter(F.col("container").isNotNull()).withColumn(
        "service", F.substring_index("container", "-", 1))
    left = log_volume(named, ["service"]).select("service", "minute", F.col("lines").alias("log_lines"), "error_lines")
    health = service_health(cat.stored_samples_of(*SERVICE_METRICS), cat.scrape_grid).filter(F.col("request_rate").isNotNull())
    right = health.groupBy(F.col("job").alias("service"), F.date_trunc("minute", "ts").alias("minute")).agg(
        F.avg("request_rate").alias("mean_request_rate"))
    return left.join(right, ["service", "minute"], "full_outer").select(
        "service", "minute", "log_lines", "error_lines", "mean_request_rate")


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    return route_request_rows(Catalog(spark, folder).requests)


def _routed(cat: Catalog) -> DataFrame:
    backend, _ = route_request(F.col("path"))
    return cat.requests.filter(F.col("ts").isNotNull()).withColumn("backend", backend)


def _is_5xx(status: Column) -> Column:
    return status.between(500, 599)


# Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, p95 and p99 per backend and hour from a mergeable quantile
    summary (``percentile_approx``): partial summaries are built before the
    shuffle, so a hot backend never gathers its raw durations in one task."""
    r = _routed(Catalog(spark, folder)).filter(F.col("duration_s").isNotNull())
    agg = r.groupBy("backend", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_s", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select("backend", "hour", "requests",
                      F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"))


# log2 of the HyperLogLog sketch size; 2^14 registers give well under 1% error.
HLL_LG_K = 14


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client addresses per backend and hour from mergeable
    HyperLogLog sketches; small sets are held exactly inside the sketch."""
    r = _routed(Catalog(spark, folder))
    agg = r.groupBy("backend", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg("client_ip", HLL_LG_K).alias("_sketch"),
    )
    return agg.select("backend", "hour", "requests",
                      F.round(F.hll_sketch_estimate("_sketch")).cast("bigint").alias("clients"))


TOP_ENDPOINTS = 10


def top_endpoints(spark: SparkSession, folder: str, k: int = TOP_ENDPOINTS) -> DataFrame:
    """The ``k`` busiest paths of each hour.  Ranking is salted by path, so
    an hour with unboundedly many raw paths is ranked by many tasks."""
    r = Catalog(spark, folder).requests.filter(F.col("ts").isNotNull())
    per = r.groupBy(F.date_trunc("hour", "ts").alias("hour"), "path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(_is_5xx(F.col("status_code"))).alias("errors"))
    totals = per.groupBy("hour").agg(F.sum("requests").alias("_total"))
    top = top_k_per_group(per, ["hour"], [F.col("requests").desc(), F.col("path").asc()], k, salt_on="path")
    return top.join(totals, "hour").select(
        "hour", F.col("rank").cast("int").alias("rank"), "path", "requests", "errors",
        (F.col("requests") / F.col("_total")).alias("share"))


HEAVY_SHARE = 0.01


def heavy_clients(spark: SparkSession, folder: str, min_share: float = HEAVY_SHARE) -> DataFrame:
    r = Catalog(spark, folder).requests.filter(F.col("ts").isNotNull())
    per = r.groupBy(F.to_date("ts").alias("day"), "client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code").between(400, 599)).alias("errors"))
    totals = per.groupBy("day").agg(F.sum("requests").alias("_total"))
    return per.join(totals, "day").select(
        "day", "client_ip", "requests", "errors", (F.col("requests") / F.col("_total")).alias("share")
    ).filter(F.col("share") >= min_share)


BUCKET_S = 300


def backend_error_ratio(spark: SparkSession, folder: str, bucket_s: int = BUCKET_S) -> DataFrame:
    r = _routed(Catalog(spark, folder))
    b = bucket_s * SECOND
    bucket = to_ts(F.floor(micros("ts") / F.lit(b)).cast("long") * F.lit(b))
    agg = r.groupBy("backend", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_5xx(F.col("status_code"))).alias("errors"),
        F.avg("duration_s").alias("mean_duration_s"),
    )
    return agg.select("backend", "bucket", "requests", "errors",
                      (F.col("errors") / F.col("requests")).alias("error_ratio"), "mean_duration_s")


def request_latency_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50 and p99 per path and hour.

    Durations are first counted per distinct value (a partial aggregation
    that shrinks hot paths), then a running count per group finds the
    smallest value with at least ``q × n`` durations at or below it, in
    integer arithmetic.
    """
    r = Catalog(spark, folder).requests.filter(F.col("ts").isNotNull() & F.col("duration_s").isNotNull())
    key = ["path", "hour"]
    r = r.withColumn("hour", F.date_trunc("hour", "ts"))
    counts = r.groupBy(*key, "duration_s").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(_is_5xx(F.col("status_code"))).alias("_e"))
    w = Window.partitionBy(*key).orderBy("duration_s")
    cum = counts.select(
        *key, "duration_s", "_n", "_e",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(*key)).alias("_total"),
    )
    return cum.groupBy(*key).agg(
        F.sum("_n").alias("requests"),
        F.sum("_e").alias("errors"),
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * 50, F.col("duration_s"))).alias("p50_s"),
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * 99, F.col("duration_s"))).alias("p99_s"),
    ).select("path", "hour", "requests", "errors", "p50_s", "p99_s")


def container_restart_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every container run: how long it lasted, how soon it was replaced and the
    last error it logged, to find what keeps restarting."""
    cat = Catalog(spark, folder)
    return runs.restart_report(cat.raw("containers"), cat.raw("container_lines"), is_error_level)


def container_log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """When containers went silent for over five minutes, or their lines were held up."""
    cat = Catalog(spark, folder)
    return runs.log_gaps(cat.raw("container_lines"), cat.raw("containers"))


# Health checks go on when users are gone.
HEALTH_PATHS = ("/health", "/nginx-health")


def unusual_traffic(requests: DataFrame, bucket_s: int = BUCKET_S, history: int = 12, limit: float = 3.0) -> DataFrame:
    """Requests (``backend, ts``) per backend and bucket against the ``history``
    buckets before it; a bucket without requests counts as 0.

    Only counts are sorted by backend, never requests.
    """
    step = bucket_s * SECOND
    counts = requests.groupBy("backend", floor_tick(micros("ts"), step).alias("_b")).agg(F.count("*").alias("requests"))
    end = requests.select((F.max(floor_tick(micros("ts"), step)) + step).alias("end")).scalar()
    by_time = Window.partitionBy("backend").orderBy("_b")
    until = F.coalesce(F.lead("_b").over(by_time), end) - step
    filled = counts.withColumn("_until", until).select(
        "backend", "requests", F.posexplode(F.sequence("_b", "_until", F.lit(step))).alias("_gap", "_b")).select(
        "backend", "_b", F.when(F.col("_gap") == 0, F.col("requests")).otherwise(F.lit(0)).alias("requests"))
    past = by_time.rowsBetween(-history, -1)
    full = F.count("*").over(past) == history
    scored = filled.withColumn("expected", F.when(full, F.avg("requests").over(past))).withColumn(
        "_spread", F.greatest(F.stddev_samp("requests").over(past), F.lit(1.0)))
    score = (F.col("requests") - F.col("expected")) / F.col("_spread")
    return scored.select(
        "backend", to_ts(F.col("_b")).alias("bucket"), "requests", "expected", score.alias("score"),
        F.when(score < -limit, "drop").when(score > limit, "surge").otherwise("none").alias("anomaly"))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute stretches in which users of a backend vanish or pour in."""
    requests = Catalog(spark, folder).requests.where(F.col("ts").isNotNull() & ~F.coalesce(F.col("path").isin(*HEALTH_PATHS), F.lit(False)))
    return unusual_traffic(requests.select(route_request(F.col("path"))[0].alias("backend"), "ts"))
