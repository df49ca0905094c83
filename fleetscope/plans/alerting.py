"""Alert jobs: the ten rules, the rule pack over history, episodes and the
notification chain (route, inhibit, group, annotate, schedule, render).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, Grid, micros, to_ts
from fleetscope.functions.labels import labels_of_key
from fleetscope.operators import alerts as A
from fleetscope.operators import notify as N
from fleetscope.operators.nearest import match_nearest
from fleetscope.plans.logs import service_errors
from fleetscope.sources.sinks import output_path, run_path, write_table
from fleetscope.sources.tables import Catalog

STATE_COLUMNS = ["ts", "state", "active_at", "value"]


def _label_cols(names) -> list[Column]:
    return [F.col("labels")[n].alias(n) for n in names]


def alert_service_down(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    a = A.service_down(cat.samples, cat.scrape_grid)
    return a.select("alertname", "series_key", *_label_cols(["job", "instance"]), *STATE_COLUMNS)


def alert_container_restarts(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    a = A.container_restarts(cat.samples, cat.scrape_grid)
    return a.select("alertname", "series_key", *_label_cols(["container", "instance"]), *STATE_COLUMNS)


def alert_high_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.high_error_rate(cat.samples, cat.scrape_grid).select("alertname", *_label_cols(["job"]), *STATE_COLUMNS)


def alert_critical_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.critical_error_rate(cat.samples, cat.scrape_grid).select("alertname", *_label_cols(["job"]), *STATE_COLUMNS)


def alert_status_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.status_error_rate(cat.samples, cat.scrape_grid).select("alertname", *_label_cols(["job"]), *STATE_COLUMNS)


def alert_high_error_rate_literal(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.high_error_rate_literal(cat.samples, cat.scrape_grid).select(
        "alertname", "series_key", *STATE_COLUMNS)


def alert_high_latency(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.high_latency(cat.samples, cat.scrape_grid).select(
        "alertname", "series_key", *_label_cols(["instance"]), *STATE_COLUMNS)


def alert_high_cpu(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.high_cpu(cat.samples, cat.scrape_grid).select("alertname", *_label_cols(["instance"]), *STATE_COLUMNS)


def alert_high_memory(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.high_memory(cat.samples, cat.scrape_grid).select(
        "alertname", "series_key", *_label_cols(["instance"]), *STATE_COLUMNS)


def alert_disk_low(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.disk_low(cat.samples, cat.scrape_grid).select(
        "alertname", "series_key", *_label_cols(["instance"]), *STATE_COLUMNS)


def alert_disk_critical(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.disk_critical(cat.samples, cat.scrape_grid).select(
        "alertname", "series_key", *_label_cols(["instance"]), *STATE_COLUMNS)


def alert_no_logs(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return A.no_logs(cat.logs, keep=_stored_ticks(cat)).select("alertname", *STATE_COLUMNS)


def _stored_ticks(cat: Catalog) -> Callable[[DataFrame], DataFrame]:
    """Stores the ticks with a log line for this run, so that the lines are parsed once."""
    def keep(ticks: DataFrame) -> DataFrame:
        cat.memo["heard"] = write_table(ticks, run_path(cat.spark, "heard"))
        return cat.memo["heard"]
    return keep


# --- history ---------------------------------------------------------------

def rule_pack_alerts(cat: Catalog) -> DataFrame:
    """The pack's alert rows with labels, stored for this run in the shared
    folder so that every later stage reads them instead of replanning the
    ten rules."""
    key = "_rule_pack"
    if key not in cat.memo:
        rows = A.rule_pack(cat.stored_samples_of(*A.TUNABLE_METRICS, "up"), cat.scrape_grid, cat.logs, _stored_ticks(cat))
        stored = write_table(rows.select(*A.ALERT_COLUMNS, "labels"), run_path(cat.spark, "alerts"))
        cat.memo[key] = stored
    return cat.memo[key]


def alert_rule_pack_history(spark: SparkSession, folder: str) -> DataFrame:
    rows = rule_pack_alerts(Catalog(spark, folder)).select(*A.ALERT_COLUMNS)
    return write_table(rows, output_path(spark, folder, "alerts"))


def _last_tick(cat: Catalog) -> Column:
    """Final grid tick of each rule: the log grid for the silence rule, the
    scrape grid for all others."""
    return F.when(
        F.col("alertname") == A.NO_LOGS.alertname, to_ts(F.lit(cat.log_grid.end))
    ).otherwise(to_ts(F.lit(cat.scrape_grid.end)))


def _episodes(cat: Catalog) -> DataFrame:
    alerts = rule_pack_alerts(cat)
    # The stored ticks have the bounds of the lines, which would have to be parsed again.
    cat.log_grid = Grid.covering(cat.memo["heard"])
    return A.episodes(alerts, _last_tick(cat), cat.scrape_grid.step)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return _episodes(Catalog(spark, folder))


def alert_episode_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.episode_stats(_episodes(Catalog(spark, folder)))


def route_alerts(spark: SparkSession, folder: str) -> DataFrame:
    routed = N.route_alerts(rule_pack_alerts(Catalog(spark, folder)))
    return routed.select("alertname", "series_key", "ts", "receiver", "repeat_s", "group_wait_s",
                         "group_interval_s", "group_key")


def inhibit_alerts(spark: SparkSession, folder: str, equal=("job",)) -> DataFrame:
    out = N.inhibit_alerts(rule_pack_alerts(Catalog(spark, folder)), equal)
    return out.select("alertname", "series_key", "ts", "state", "muted")


def group_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return N.group_alerts(N.route_alerts(rule_pack_alerts(Catalog(spark, folder))))


def render_annotations(spark: SparkSession, folder: str) -> DataFrame:
    out = N.render_annotations(rule_pack_alerts(Catalog(spark, folder)))
    return out.select("alertname", "series_key", "ts", "value_text", "summary", "description")


def _members(cat: Catalog) -> DataFrame:
    alerts = rule_pack_alerts(cat)
    return N.notification_members(_episodes(cat), N.inhibit_alerts(alerts))


def _horizon(cat: Catalog) -> Column:
    """End of the evaluated history: the later of the two grids' last ticks."""
    return to_ts(F.lit(max(cat.scrape_grid.end, cat.log_grid.end)))


def schedule_notifications(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return N.schedule_notifications(_members(cat), _horizon(cat)).drop("members")


def render_notifications(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    members = _members(cat)
    sends = N.schedule_notifications(members, _horizon(cat))
    return N.render_notifications(sends, members, N.render_annotations(rule_pack_alerts(cat)))


def notification_outbox_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain over the alert history, stored as the outbox table."""
    out = render_notifications(spark, folder)
    return write_table(out, output_path(spark, folder, "notification_outbox"))


def incident_deploy_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Latest deployment of the alerted job at or before each episode became
    active."""
    cat = Catalog(spark, folder)
    eps = _episodes(cat).select(
        "alertname", "series_key", "active_at", labels_of_key("series_key")["job"].alias("service"), F.col("active_at").alias("ts"))
    matched = match_nearest(eps, cat.deployments, "service", "ts", prefer="deploy_id", name="_m")
    return matched.select(
        "alertname", "series_key", "active_at",
        F.col("_m.deploy_id").alias("deploy_id"), F.col("_m.ts").alias("deploy_ts"),
        F.col("_m.result").alias("result"), F.col("_m.image").alias("image"),
        ((micros("active_at") - micros(F.col("_m.ts"))) / F.lit(float(SECOND))).alias("seconds_before"),
    )


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """The post-mortem record: every incident of a job with its alerts, the error
    lines its containers wrote meanwhile, and the deployment before it."""
    cat = Catalog(spark, folder)
    found = write_table(A.incidents(_episodes(cat)), run_path(spark, "incidents")).withColumnRenamed("job", "service").withColumn("ts", F.col("started_at"))
    # Incidents of a job never overlap, so a line belongs to the last one begun or to none.
    errors = service_errors(cat.logs).groupBy("service", "ts").agg(F.count("*").alias("lines"))
    inside = match_nearest(errors, found.select("service", "ts", "ended_at"), "service", "ts", prefer="ended_at", name="incident").where(
        F.col("incident").isNotNull() & (F.col("incident.ended_at").isNull() | (F.col("ts") < F.col("incident.ended_at"))))
    counted = inside.groupBy("service", F.col("incident.ts").alias("ts")).agg(F.sum("lines").alias("error_lines"))
    named = F.col("service") != ""
    return match_nearest(found.join(counted, ["service", "ts"], "left"), cat.deployments, "service", "ts", prefer="deploy_id", name="deployed").select(
        F.col("service").alias("job"), "started_at", "ended_at", "severity", "alerts", "episodes",
        F.when(named, F.coalesce("error_lines", F.lit(0))).otherwise(F.lit(0)).alias("error_lines"),
        F.when(named, F.col("deployed.deploy_id")).alias("deploy_id"), F.when(named, F.col("deployed.ts")).alias("deploy_ts"))


THRESHOLD_FACTORS = (0.8, 1.0, 1.2)
HOLD_FACTORS = (0.5, 1.0, 2.0)


def alert_threshold_backtest(spark: SparkSession, folder: str, threshold_factors=THRESHOLD_FACTORS, hold_factors=HOLD_FACTORS) -> DataFrame:
    """How often each tunable rule would have fired over the stored history."""
    cat = Catalog(spark, folder)
    return A.backtest(A.tunable_vectors(cat.stored_samples_of(*A.TUNABLE_METRICS), cat.scrape_grid), cat.scrape_grid.step, threshold_factors, hold_factors)
