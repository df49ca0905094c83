"""Metric jobs: scrape ingest, series algebra over samples, target health and
request metrics from access records.

Each job takes a session and the folder of raw tables and returns a
DataFrame; jobs that produce a stored table write it to the shared folder
first and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.grid import Grid, micros, to_ts
from fleetscope.functions.labels import series_key, with_labels
from fleetscope.operators import series as S
from fleetscope.operators.requests import latency_histogram, request_counter, request_increments
from fleetscope.sources.scrapes import ingest_scrapes
from fleetscope.sources.sinks import output_path, run_path, write_daily, write_table
from fleetscope.sources.tables import Catalog

VECTOR_COLUMNS = ["metric", "series_key", "ts", "value"]


def scrape_ingest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Samples (with target labels and ``up``) stored by UTC day; lines that
    do not parse are stored beside them with the reason."""
    cat = Catalog(spark, folder)
    found = ingest_scrapes(cat.raw("scrapes"), cat.raw("targets"), keep=lambda lines: write_table(lines, run_path(spark, "scrape_lines")))
    write_table(found.rejects.drop("pos"), output_path(spark, folder, "scrape_rejects"))
    stored = write_daily(found.samples.withColumn("day", F.to_date("ts")), output_path(spark, folder, "samples"), order=("metric", "series_key"))
    return stored.select("metric", "series_key", "labels", "ts", "value", "day")


def samples_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Samples by series and hour, kept when the raw ones expire.  The table is
    stored by hour, so a rerun replaces the hours it covers and no others."""
    rollup = S.hourly_rollup(Catalog(spark, folder).samples)
    return write_daily(rollup, output_path(spark, folder, "samples_hourly"), day_col="hour", order=("metric", "series_key")).select(*rollup.columns)


def counter_rate(spark: SparkSession, folder: str, metric: str = "http_requests_total", range_s: float = 300) -> DataFrame:
    cat = Catalog(spark, folder)
    return S.counter_rate(cat.samples_of(metric), cat.scrape_grid, range_s, metric=metric).select(*VECTOR_COLUMNS)


def instant_vector(spark: SparkSession, folder: str, metric: str | None = None, lookback_s: float = 300) -> DataFrame:
    cat = Catalog(spark, folder)
    return S.instant_vector(cat.samples, cat.scrape_grid, lookback_s, metric=metric).select(*VECTOR_COLUMNS)


# Families the exposition bodies declare as gauges.
GAUGE_METRICS = ["app_info", "status_configured_failure_rate"]
GAUGE_PATTERN = r"^(node_memory_.*|node_filesystem_.*_bytes|tsdb_.*)$"


def gauge_last_value(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    gauges = cat.samples.filter(F.col("metric").isin(*GAUGE_METRICS) | (
        F.col("metric").rlike(GAUGE_PATTERN) & ~F.col("metric").endswith("_total")))
    return S.gauge_last(gauges, cat.scrape_grid).select(*VECTOR_COLUMNS)


def histogram_quantile(spark: SparkSession, folder: str, q: float = 0.99) -> DataFrame:
    cat = Catalog(spark, folder)
    buckets = S.counter_rate(cat.samples_of("http_request_duration_seconds_bucket"), cat.scrape_grid, 300)
    return S.histogram_quantile(buckets, q)


def select_series(spark: SparkSession, folder: str, metric: str | None = "http_requests_total",
                  matchers=(("status_code", "=~", "5.."),)) -> DataFrame:
    cat = Catalog(spark, folder)
    return S.select_series(cat.samples_of(*[metric] if metric else []), metric, matchers).select(*VECTOR_COLUMNS)


def divide_vectors(spark: SparkSession, folder: str, numerator: str = "node_memory_MemAvailable_bytes",
                   denominator: str = "node_memory_MemTotal_bytes", matchers=()) -> DataFrame:
    cat = Catalog(spark, folder)
    num = S.instant_vector(S.select_series(cat.samples_of(numerator), numerator, matchers), cat.scrape_grid)
    den = S.instant_vector(S.select_series(cat.samples_of(denominator), denominator, matchers), cat.scrape_grid)
    return S.divide_vectors(num, den)


def series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return cat.samples.groupBy("metric", F.col("labels")["job"].alias("job")).agg(
        F.count_distinct("series_key").alias("series"),
        F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


PSEUDO_FS = r"^/(sys|proc|dev|host|etc)($|/)"
HEALTH_CHECK_PATH = "/nginx-health"


def drop_noise_series(spark: SparkSession, folder: str) -> DataFrame:
    """Samples without pseudo filesystems and requests without the proxy's
    own health checks, as one table told apart by ``kind``."""
    cat = Catalog(spark, folder)
    mount = F.col("labels")["mountpoint"]
    samples = cat.samples.filter(mount.isNull() | ~mount.rlike(PSEUDO_FS)).select(
        F.lit("sample").alias("kind"), "metric", F.col("series_key").alias("id"), "ts")
    reqs = cat.requests.filter(F.col("path").isNull() | (F.col("path") != HEALTH_CHECK_PATH)).select(
        F.lit("request").alias("kind"), F.lit(None).cast("string").alias("metric"),
        F.col("req_id").cast("string").alias("id"), "ts")
    return samples.unionByName(reqs)


DEFAULT_LABELS = {"environment": "production", "project": "fleet"}


def add_default_labels(spark: SparkSession, folder: str, defaults: dict[str, str] | None = None) -> DataFrame:
    cat = Catalog(spark, folder)
    defaults = DEFAULT_LABELS if defaults is None else defaults
    labels = F.col("labels")
    for name, value in defaults.items():
        present = F.coalesce(labels[name], F.lit("")) != ""
        labels = F.when(present, labels).otherwise(with_labels({name: F.lit(value)}, labels))
    out = cat.samples.withColumn("labels", labels)
    return out.select("metric", series_key("labels").alias("series_key"), "ts", "value")


def _scrape_ticks(cat: Catalog) -> DataFrame:
    grid = cat.scrape_grid
    scr = cat.raw("scrapes").dropDuplicates(["scrape_id"])
    return scr.select("scrape_id", "target_id", "ok", "ts", "duration_s", grid.tick(micros("ts")).alias("_t"))


def target_up_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every target at every tick: 1 when some scrape in the tick succeeded.

    Targets times ticks is the output itself; it is produced by exploding
    the grid per target (targets are a dimension), then a left join to the
    per-tick scrape outcome, which is aggregated before the join.
    """
    cat = Catalog(spark, folder)
    grid = cat.scrape_grid
    ok_ticks = _scrape_ticks(cat).groupBy("target_id", "_t").agg(F.max(F.col("ok").cast("int")).alias("_ok"))
    targets = cat.raw("targets").select("target_id", "job", "instance")
    every = targets.select("*", F.explode(F.sequence(F.lit(grid.start), F.lit(grid.end), F.lit(grid.step))).alias("_t")) \
        if grid.n_ticks else targets.select("*", F.lit(None).cast("long").alias("_t")).filter(F.lit(False))
    return every.join(ok_ticks, ["target_id", "_t"], "left").select(
        "target_id", "job", "instance", to_ts(F.col("_t")).alias("ts"),
        F.coalesce(F.col("_ok"), F.lit(0)).cast("double").alias("up"),
    )


def target_scrape_health(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    grid = cat.scrape_grid
    scr = _scrape_ticks(cat)
    agg = scr.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_distinct("_t").alias("_ticks"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
        F.max(F.when(F.col("ok"), F.col("ts"))).alias("last_ok_ts"),
        F.max_by("ok", F.struct("ts", "scrape_id")).alias("_last_ok"),
    )
    targets = cat.raw("targets").select("target_id", "job", "instance")
    j = targets.join(agg, "target_id", "left")
    return j.select(
        "target_id", "job", "instance",
        F.coalesce("scrapes", F.lit(0)).cast("bigint").alias("scrapes"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        (F.lit(grid.n_ticks) - F.coalesce("_ticks", F.lit(0))).cast("bigint").alias("missing_ticks"),
        "mean_duration_s", "max_duration_s", "last_ok_ts",
        F.when(F.col("_last_ok").isNull(), F.lit("unknown")).when(F.col("_last_ok"), F.lit("up"))
        .otherwise(F.lit("down")).alias("health"),
    )


def export_metrics_text(spark: SparkSession, folder: str) -> DataFrame:
    """The latest successful scrape of each target as exposition text.

    HELP and TYPE lines come from the families declared in the scraped
    bodies; samples are written ``name{labels} value`` with the scrape's own
    job and instance labels left out, as the target would expose them.
    """
    cat = Catalog(spark, folder)
    good = cat.raw("scrapes").filter(F.col("ok") & F.col("body").isNotNull())
    last = good.groupBy("target_id").agg(F.max("ts").alias("ts"))
    scr = good.join(last, ["target_id", "ts"], "left_semi")
    meta = (
        scr.select("target_id", F.explode(F.split("body", "\n")).alias("line"))
        .filter(F.col("line").rlike(r"^# (HELP|TYPE) "))
        .select("target_id",
                F.regexp_extract("line", r"^# (HELP|TYPE) (\S+)", 1).alias("kind"),
                F.regexp_extract("line", r"^# (HELP|TYPE) (\S+)", 2).alias("family"),
                F.regexp_extract("line", r"^# (?:HELP|TYPE) \S+ ?(.*)$", 1).alias("text"))
        .groupBy("target_id", "family").agg(
            F.max(F.when(F.col("kind") == "HELP", F.col("text"))).alias("help"),
            F.max(F.when(F.col("kind") == "TYPE", F.col("text"))).alias("type"))
    )
    samples = ingest_scrapes(scr, cat.raw("targets")).samples.filter(F.col("metric") != "up")
    latest = samples.groupBy("metric", "series_key").agg(
        F.max_by(F.struct("value", "labels"), "ts").alias("_l"))
    targets = cat.raw("targets").select("target_id", "job", "instance")
    keyed = latest.select(
        "metric", F.col("_l.value").alias("value"), F.col("_l.labels").alias("labels"),
        F.col("_l.labels")["job"].alias("job"), F.col("_l.labels")["instance"].alias("instance"),
    ).join(targets, ["job", "instance"])
    family = F.regexp_replace("metric", r"_(bucket|sum|count)$", "")
    own = F.map_filter(F.col("labels"), lambda k, v: ~k.isin("job", "instance") & (v != ""))
    static = cat.raw("targets").select("target_id", F.map_keys("labels").alias("_static"))
    keyed = keyed.join(static, "target_id").withColumn(
        "labels", F.map_filter(own, lambda k, v: ~F.array_contains(F.col("_static"), k)))
    escaped = lambda v: F.regexp_replace(F.regexp_replace(F.regexp_replace(v, r"\\", r"\\\\"), "\n", r"\\n"), '"', '\\\\"')
    pairs = F.array_join(F.transform(F.array_sort(F.map_entries("labels")),
                                     lambda e: F.concat(e["key"], F.lit('="'), escaped(e["value"]), F.lit('"'))), ",")
    value_text = F.when(F.isnan("value"), F.lit("NaN")).when(F.col("value") == float("inf"), F.lit("+Inf")) \
        .when(F.col("value") == float("-inf"), F.lit("-Inf")).otherwise(F.col("value").cast("string"))
    line = F.concat(F.col("metric"), F.when(F.size("labels") > 0, F.concat(F.lit("{"), pairs, F.lit("}"))).otherwise(F.lit("")),
                    F.lit(" "), value_text)
    # Buckets of one histogram series follow each other by rising bound.
    series = F.to_json(F.array_sort(F.map_entries(F.map_filter("labels", lambda k, _: k != "le"))))
    bound = F.when(F.col("labels")["le"] == "+Inf", F.lit(float("inf"))).otherwise(F.col("labels")["le"].try_cast("double"))
    rows = keyed.select("target_id", family.alias("family"), "metric", series.alias("series"), bound.alias("bound"), line.alias("line"))
    per_family = rows.groupBy("target_id", "family").agg(F.array_sort(F.collect_list(F.struct("metric", "series", "bound", "line"))).alias("_lines"))
    per_family = per_family.join(meta, ["target_id", "family"], "left")
    block = F.concat_ws(
        "\n",
        F.when(F.col("help").isNotNull(), F.concat(F.lit("# HELP "), F.col("family"), F.lit(" "), F.col("help"))),
        F.when(F.col("type").isNotNull(), F.concat(F.lit("# TYPE "), F.col("family"), F.lit(" "), F.col("type"))),
        F.array_join(F.transform("_lines", lambda e: e["line"]), "\n"),
    )
    docs = per_family.groupBy("target_id").agg(F.array_sort(F.collect_list(F.struct("family", block.alias("b")))).alias("_b"))
    return targets.join(docs, "target_id").select(
        "target_id", "job", "instance",
        F.concat(F.array_join(F.transform("_b", lambda e: e["b"]), "\n"), F.lit("\n")).alias("text"),
    )


LOG_RETENTION_DAYS = 30
SAMPLE_RETENTION_DAYS = 15


def apply_retention(spark: SparkSession, folder: str, as_of=None,
                    log_days: int = LOG_RETENTION_DAYS, sample_days: int = SAMPLE_RETENTION_DAYS) -> DataFrame:
    """Rows still inside their retention window; nothing is deleted.

    ``as_of`` defaults to the latest ts of each table (a scalar subquery).
    The range covers ``day`` too, so tables stored by day are pruned.
    """
    cat = Catalog(spark, folder)
    logs, samples = cat.logs, cat.samples

    def keep(df: DataFrame, days: int) -> DataFrame:
        cut = (df.select(F.max("ts")).scalar() if as_of is None else F.lit(as_of).cast("timestamp"))
        oldest = cut - F.expr(f"INTERVAL {days} DAYS")
        return df.filter((F.col("ts") >= oldest) & (F.col("day") >= F.to_date(oldest)))

    kept_logs = keep(logs, log_days).select(
        F.lit("logs").alias("kind"), F.col("line_id").alias("id"), F.lit(None).cast("string").alias("metric"),
        F.lit(None).cast("string").alias("series_key"), "ts")
    kept_samples = keep(samples, sample_days).select(
        F.lit("samples").alias("kind"), F.lit(None).cast("bigint").alias("id"), "metric", "series_key", "ts")
    return kept_logs.unionByName(kept_samples)


def request_metrics_from_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    reqs = cat.requests.filter(F.col("ts").isNotNull())
    grid = Grid.covering(reqs, "ts")
    increments = request_increments(reqs, grid)
    counters = request_counter(increments, grid)
    hist = latency_histogram(increments, grid)
    return counters.unionByName(hist).select(*VECTOR_COLUMNS)


def free_space_trend(samples: DataFrame) -> DataFrame:
    """Per series and hour: free bytes at the end, the slope of the least-squares
    line through all values, and how long until nothing is free at that pace."""
    value = F.col("value")
    finite = samples.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))).withColumn("hour", F.date_trunc("hour", "ts"))
    passed = (micros("ts") - micros("hour")) / 1e6
    slope = F.when(F.count("*") > 1, F.when(F.min(value) == F.max(value), 0.0).otherwise(F.regr_slope(value, passed)))
    hours = finite.groupBy("series_key", "hour").agg(
        F.any_value("labels").alias("labels"), F.count("*").alias("samples"), F.max_by("value", "ts").alias("free_bytes"), slope.alias("bytes_per_s"))
    return hours.select(
        "series_key", "hour", F.col("labels")["instance"].alias("instance"), F.col("labels")["mountpoint"].alias("mountpoint"),
        "samples", "free_bytes", "bytes_per_s", F.when(F.col("bytes_per_s") < 0, F.col("free_bytes") / -F.col("bytes_per_s")).alias("full_in_s"))


def disk_full_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When each file system will be full, by the trend of every hour."""
    samples = Catalog(spark, folder).samples_of("node_filesystem_avail_bytes")
    mount = F.col("labels")["mountpoint"]
    return free_space_trend(samples.where(mount.isNull() | ~mount.rlike(PSEUDO_FS)))
