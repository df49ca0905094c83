"""Live alerts: transitions of the rule pack, log silence and notifications.

One job follows the scrapes and one the container lines.  They share no state:
log silence carries no ``job`` label, and every critical alert has one, so
neither job's alerts mute or join those of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, Grid, ceil_tick, micros, to_ts
from fleetscope.operators import alerts as A
from fleetscope.operators import notify as N
from fleetscope.sources.container_logs import ingest_container_logs
from fleetscope.sources.scrapes import ingest_scrapes
from fleetscope.sources.sinks import output_path
from fleetscope.sources.tables import read_table
from fleetscope.streaming.logs import read_table_stream
from fleetscope.streaming.metrics import WATERMARK, recent_samples
from fleetscope.streaming.ticks import Carried, append_by_day, read_once, read_span, run_by_ticks

TRANSITION_SCHEMA = "alertname string, series_key string, ts timestamp, transition string, active_at timestamp"
TRANSITION_KEY = ["alertname", "series_key", "ts", "transition"]
ALERT_SCHEMA = "alertname string, severity string, series_key string, labels map<string,string>, ts timestamp, state string, active_at timestamp, value double"

ALERT_COLUMNS = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
MEMBER_SCHEMA = ("receiver string, group_key string, repeat_s bigint, alertname string, series_key string, severity string, "
                 "active_at timestamp, fired_at timestamp, resolved_at timestamp, value double")
MEMBER_COLUMNS = [c.split()[0] for c in MEMBER_SCHEMA.split(", ")]
OUTBOX_SCHEMA = ("receiver string, group_key string, ts timestamp, status string, firing bigint, resolved bigint, "
                 "alertname string, severity string, title string, body string")

# The longest range that a rule looks back over.
LONGEST_RANGE_S = 600
SILENCE_S = 300


def report(spark: SparkSession, alerts: DataFrame, grid: Grid, carried: Carried, root: str) -> None:
    """Store the alert rows of ``grid``, the changes they mean and the messages
    due.  Runs, and the alerts of notification groups that are still active, are
    carried to the next batch.

    An alert joins its group at its first firing tick at which no critical
    alert mutes it, and stays until it is resolved.
    """
    append_by_day(alerts.select(*ALERT_COLUMNS), f"{root}/alerts")
    previous = to_ts(F.lit(grid.start - grid.step))
    rows = read_span(spark, f"{root}/alerts", ALERT_SCHEMA, grid.start - grid.step, grid.end)
    runs = carried.keep("runs", A.follow_runs(rows, carried.read("runs", A.RUNS_SCHEMA), grid))
    append_by_day(A.transitions(runs, grid), f"{root}/transitions")

    heard = N.inhibit_alerts(A.with_run(rows, runs, grid.step)).filter("state = 'firing' and not muted")
    first = heard.groupBy("alertname", "series_key", "active_at").agg(
        F.min("ts").alias("ts"), F.min_by(F.struct("severity", "value"), "ts").alias("_at"))
    routed = N.route_alerts(first.select("alertname", "series_key", "active_at", "ts", "_at.severity", "_at.value"))
    new = routed.withColumnRenamed("ts", "fired_at").withColumn("resolved_at", F.lit(None).cast("timestamp")).select(*MEMBER_COLUMNS)
    known = N.unfinished(carried.read("members", MEMBER_SCHEMA), previous)
    run = ["alertname", "series_key", "active_at"]
    ended = runs.filter(F.col("last_ts") < to_ts(F.lit(grid.end))).select(
        *run, to_ts(micros("last_ts") + F.lit(grid.step)).alias("_ended"))
    members = carried.keep("members", known.unionByName(new.join(known, run, "left_anti")).join(ended, run, "left").withColumn(
        "resolved_at", F.coalesce("resolved_at", "_ended")).select(*MEMBER_COLUMNS))

    due = N.schedule_notifications(members, to_ts(F.lit(grid.end))).filter(F.col("ts") > previous)
    texts = N.render_annotations(members.withColumnRenamed("fired_at", "ts"))
    append_by_day(N.render_notifications(due, members, texts), f"{root}/outbox")


def start_metric_alerts(scrapes: DataFrame, targets: DataFrame, root: str, available_now: bool = True):
    """Start the nine rules that read samples over a stream of scrapes."""

    def store(batch: DataFrame) -> DataFrame:
        append_by_day(ingest_scrapes(batch, targets).samples, f"{root}/samples")
        return batch

    def evaluate(spark: SparkSession, grid: Grid, carried: Carried) -> None:
        alerts = A.metric_rules(recent_samples(spark, root, grid, LONGEST_RANGE_S), grid)
        report(spark, alerts, grid, carried, root)

    return run_by_ticks(scrapes, root, store, evaluate, available_now=available_now)


def start_silence_alerts(lines: DataFrame, containers: DataFrame, root: str, available_now: bool = True):
    """Start the silence rule over a stream of container lines.  Of the lines,
    only the ticks they belong to are stored."""

    def store(batch: DataFrame) -> DataFrame:
        logs = A.from_containers(ingest_container_logs(batch, containers, dedupe=False)).select("ts")
        append_by_day(logs.select(to_ts(ceil_tick(micros("ts"), 15 * SECOND)).alias("ts")).distinct(), f"{root}/heard")
        return logs

    def evaluate(spark: SparkSession, grid: Grid, carried: Carried) -> None:
        heard = read_span(spark, f"{root}/heard", "ts timestamp", grid.start - SILENCE_S * SECOND, grid.end)
        report(spark, A.silence(heard, grid), grid, carried, root)

    return run_by_ticks(lines, root, store, evaluate, available_now=available_now)


def follow_lines(spark: SparkSession, folder: str):
    root = output_path(spark, folder, "live_monitoring/silence")
    lines, containers = read_table_stream(spark, folder, "container_lines"), read_table(spark, folder, "containers")
    return root, start_silence_alerts(lines, containers, root)


def follow_alerts(spark: SparkSession, folder: str) -> list[str]:
    """Run both live alert jobs over what arrived since their last run.
    Returns the folders of their tables."""
    metrics = output_path(spark, folder, "live_monitoring/metrics")
    scrapes, targets = read_table_stream(spark, folder, "scrapes"), read_table(spark, folder, "targets")
    first = start_metric_alerts(scrapes, targets, metrics)
    silence, second = follow_lines(spark, folder)
    first.awaitTermination()
    second.awaitTermination()
    return [metrics, silence]


def _transitions(spark: SparkSession, roots: list[str]) -> DataFrame:
    parts = [read_once(spark, f"{root}/transitions", TRANSITION_SCHEMA, TRANSITION_KEY) for root in roots]
    return parts[0].unionByName(parts[1])


def _outbox(spark: SparkSession, roots: list[str]) -> DataFrame:
    parts = [read_once(spark, f"{root}/outbox", OUTBOX_SCHEMA, ["receiver", "group_key", "ts"]) for root in roots]
    return parts[0].unionByName(parts[1])


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every pending, firing and resolved transition up to the watermark."""
    return _transitions(spark, follow_alerts(spark, folder))


def stream_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Every message due up to the watermark."""
    return _outbox(spark, follow_alerts(spark, folder))


def live_alerting_chain(spark: SparkSession, folder: str) -> DataFrame:
    """What live monitoring saw and said, as one log: alert transitions and the
    messages sent about them."""
    roots = follow_alerts(spark, folder)
    seen = _transitions(spark, roots).select(
        "ts", F.lit("transition").alias("kind"), "alertname", F.col("transition").alias("status"),
        F.col("series_key").alias("subject"), F.lit(None).cast("string").alias("text"))
    said = _outbox(spark, roots).select(
        "ts", F.lit("message").alias("kind"), "alertname", "status", F.col("receiver").alias("subject"), F.col("body").alias("text"))
    return seen.unionByName(said)


def start_heard_ticks(lines: DataFrame, containers: DataFrame, root: str, available_now: bool = True):
    """Start storing the 15 s ticks at which containers were heard, as soon as
    their first line arrives.  Lines are counted per tick before the shuffle."""
    logs = A.from_containers(ingest_container_logs(lines, containers, dedupe=False))
    ticks = logs.select(to_ts(ceil_tick(micros("ts"), 15 * SECOND)).alias("ts")).withWatermark("ts", WATERMARK).groupBy("ts").count()
    writer = ticks.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
        lambda batch, _batch_id: append_by_day(batch.select("ts"), f"{root}/heard"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")).start()


def silent_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Every tick, up to the latest line, with five minutes of silence before it."""
    heard = read_once(spark, f"{root}/heard", "ts timestamp", ["ts"])
    return A.silent_ticks(heard, Grid.covering(heard)).select("ts", F.lit(True).alias("silent"))


def stream_no_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the lines that arrived since the last run; return every tick at
    which all containers had been silent for five minutes."""
    root = output_path(spark, folder, "live_heard")
    start_heard_ticks(read_table_stream(spark, folder, "container_lines"), read_table(spark, folder, "containers"), root).awaitTermination()
    return silent_so_far(spark, root)
