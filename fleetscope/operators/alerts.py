"""Alert rules over stored samples and logs.

A rule is a condition vector (one row per identity and grid tick where the
condition holds) plus a hold time.  ``alert_states`` turns condition rows
into pending/firing states: consecutive condition ticks of one identity form
a run, ``active_at`` is the run's first tick, and a row fires once it is at
least ``hold`` past it.  Runs are found with the gaps-and-islands trick
(``tick / step - row_number`` is constant along a run), so the whole state
machine is two window passes over one shuffle by identity.

The ten rules of the standard pack are below; ``rule_pack`` unions them
into one alert table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, Grid, ceil_tick, micros, to_ts
from fleetscope.functions.labels import full_match, labels_of_key, matches_all, series_key, with_labels
from fleetscope.operators.series import counter_rate, divide_vectors, histogram_quantile, instant_vector, safe_divide

# Metrics that the rules with a tunable limit read.
TUNABLE_METRICS = (
    "container_restarts_total", "http_requests_total", "http_request_duration_seconds_bucket", "node_cpu_seconds_total",
    "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes", "node_filesystem_avail_bytes", "node_filesystem_size_bytes",
)
ALERT_COLUMNS = ["alertname", "severity", "series_key", "ts", "state", "active_at", "value"]


@dataclass(frozen=True)
class Rule:
    alertname: str
    severity: str
    hold_s: int
    measure: str  # what ``value`` measures
    limit: float  # the condition holds beyond this value
    below: bool = False  # ... or under it
    unit: str = ""


SERVICE_DOWN = Rule("ServiceDown", "critical", 60, "scrape success", 1, below=True)
CONTAINER_RESTARTS = Rule("ContainerRestartingFrequently", "critical", 300, "restart rate", 0.05, unit="/s")
HIGH_ERROR_RATE = Rule("HighErrorRate", "warning", 120, "5xx share", 5, unit="%")
CRITICAL_ERROR_RATE = Rule("CriticalErrorRate", "critical", 60, "5xx share", 25, unit="%")
HIGH_LATENCY = Rule("HighLatency", "warning", 180, "p99 latency", 2, unit="s")
HIGH_CPU = Rule("HighCPUUsage", "warning", 300, "CPU use", 80, unit="%")
HIGH_MEMORY = Rule("HighMemoryUsage", "warning", 300, "available memory", 10, below=True, unit="%")
DISK_LOW = Rule("DiskSpaceLow", "warning", 300, "free root disk", 25, below=True, unit="%")
DISK_CRITICAL = Rule("DiskSpaceCritical", "critical", 60, "free root disk", 10, below=True, unit="%")
NO_LOGS = Rule("NoLogsReceived", "warning", 300, "log silence", 0)
RULES = (SERVICE_DOWN, CONTAINER_RESTARTS, HIGH_ERROR_RATE, CRITICAL_ERROR_RATE, HIGH_LATENCY,
         HIGH_CPU, HIGH_MEMORY, DISK_LOW, DISK_CRITICAL, NO_LOGS)


def alert_states(cond: DataFrame, rule: Rule, step: int) -> DataFrame:
    """Pending/firing rows of one rule from its condition rows, which have
    ``labels`` (result labels), ``ts`` (a tick) and ``value``."""
    return run_states(cond.select("labels", "ts", "value", *_rule_columns(rule)), step)


def _rule_columns(rule: Rule) -> list[Column]:
    return [F.lit(rule.alertname).alias("alertname"), F.lit(rule.severity).alias("severity"),
            F.lit(rule.hold_s * SECOND).cast("long").alias("_hold")]


def conditions(vector: DataFrame, *rules: Rule) -> DataFrame:
    """Rows of a labelled vector beyond the limit of each rule.  Rules on one
    vector share its computation."""
    hits = F.array(*[F.when(_passes(F.col("value"), r), F.struct(*_rule_columns(r))) for r in rules])
    return vector.select("labels", "ts", "value", F.inline(F.array_compact(hits)))


def run_states(cond: DataFrame, step: int) -> DataFrame:
    """Pending/firing rows from the condition rows of any number of rules.

    The identity is the labels plus alertname and severity (rule labels
    win); rows keep ``labels`` for callers that report single labels.
    """
    ident = with_labels({"alertname": F.col("alertname"), "severity": F.col("severity")}, "labels")
    c = cond.withColumn("labels", ident).withColumn("series_key", series_key("labels"))
    by_id = Window.partitionBy("series_key").orderBy("ts")
    c = c.withColumn("_run", (micros("ts") / F.lit(step)).cast("long") - F.row_number().over(by_id))
    run = Window.partitionBy("series_key", "_run")
    c = c.withColumn("active_at", F.min("ts").over(run))
    held = micros("ts") - micros("active_at") >= F.col("_hold")
    return c.select(
        "alertname", "severity", "series_key", "labels", "ts",
        F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
        "active_at",
        F.col("value").cast("double").alias("value"),
    )


def _with_labels(vec: DataFrame) -> DataFrame:
    return vec.withColumn("labels", labels_of_key("series_key"))


def _passes(value: Column, rule: Rule) -> Column:
    ok = F.coalesce(~F.isnan(value), F.lit(False))
    return ok & (value < rule.limit if rule.below else value > rule.limit)


# --- the rules ---------------------------------------------------------------

def down(samples: DataFrame, grid: Grid) -> DataFrame:
    """Targets whose last scrape failed."""
    return _with_labels(instant_vector(samples, grid, 300, metric="up").filter(F.col("value") == 0))


def service_down(samples: DataFrame, grid: Grid, rule: Rule = SERVICE_DOWN) -> DataFrame:
    return alert_states(down(samples, grid), rule, grid.step)


def restart_rate(samples: DataFrame, grid: Grid) -> DataFrame:
    return _with_labels(counter_rate(samples, grid, 600, metric="container_restarts_total"))


def container_restarts(samples: DataFrame, grid: Grid, rule: Rule = CONTAINER_RESTARTS) -> DataFrame:
    return run_states(conditions(restart_rate(samples, grid), rule), grid.step)


def error_share(samples: DataFrame, grid: Grid, metric: str = "http_requests_total", status_label: str = "status_code") -> DataFrame:
    """Per job and tick: 100 × 5xx rate / all rate; NaN on a zero denominator."""
    rate = _with_labels(counter_rate(samples, grid, 300, metric=metric))
    is5xx = full_match(F.coalesce(F.col("labels")[status_label], F.lit("")), "5..")
    agg = rate.groupBy(F.coalesce(F.col("labels")["job"], F.lit("")).alias("job"), "ts").agg(
        F.sum(F.when(is5xx, F.col("value")).otherwise(F.lit(0.0))).alias("_err"),
        F.sum("value").alias("_all"),
    )
    return agg.select("job", "ts", (F.lit(100.0) * safe_divide(F.col("_err"), F.col("_all"))).alias("value"))


def labelled(vector: DataFrame, name: str) -> DataFrame:
    """A vector by one column, with that column as its label."""
    return vector.select(F.create_map(F.lit(name), F.col(name)).alias("labels"), "ts", "value")


def job_error_rate(samples: DataFrame, grid: Grid, rule: Rule,
                   metric: str = "http_requests_total", status_label: str = "status_code") -> DataFrame:
    share = labelled(error_share(samples, grid, metric, status_label), "job")
    return run_states(conditions(share, rule), grid.step)


def high_error_rate(samples: DataFrame, grid: Grid) -> DataFrame:
    return job_error_rate(samples, grid, HIGH_ERROR_RATE)


def critical_error_rate(samples: DataFrame, grid: Grid) -> DataFrame:
    return job_error_rate(samples, grid, CRITICAL_ERROR_RATE)


def status_error_rate(samples: DataFrame, grid: Grid) -> DataFrame:
    return job_error_rate(samples, grid, HIGH_ERROR_RATE, "status_requests_total", "status")


def high_error_rate_literal(samples: DataFrame, grid: Grid, rule: Rule = HIGH_ERROR_RATE) -> DataFrame:
    """Each 5xx series divided by the matching series of all rates: itself."""
    rate = _with_labels(counter_rate(samples, grid, 300, metric="http_requests_total"))
    num = rate.filter(matches_all([("status_code", "=~", "5..")]))
    share = divide_vectors(num, rate).withColumn("value", F.col("value") * 100.0)
    cond = _with_labels(share.filter(_passes(F.col("value"), rule)))
    return alert_states(cond, rule, grid.step)


def latency(samples: DataFrame, grid: Grid, q: float = 0.99) -> DataFrame:
    buckets = counter_rate(samples, grid, 300, metric="http_request_duration_seconds_bucket")
    return _with_labels(histogram_quantile(buckets, q))


def high_latency(samples: DataFrame, grid: Grid, rule: Rule = HIGH_LATENCY, q: float = 0.99) -> DataFrame:
    return run_states(conditions(latency(samples, grid, q), rule), grid.step)


def cpu_usage(samples: DataFrame, grid: Grid) -> DataFrame:
    """Per instance and tick: 100 × (1 − mean idle rate of its CPUs)."""
    rate = _with_labels(counter_rate(samples, grid, 300, metric="node_cpu_seconds_total"))
    idle = rate.filter(F.col("labels")["mode"] == "idle")
    return idle.groupBy(F.coalesce(F.col("labels")["instance"], F.lit("")).alias("instance"), "ts").agg(
        (F.lit(100.0) * (F.lit(1.0) - F.avg("value"))).alias("value")
    )


def high_cpu(samples: DataFrame, grid: Grid, rule: Rule = HIGH_CPU) -> DataFrame:
    return run_states(conditions(labelled(cpu_usage(samples, grid), "instance"), rule), grid.step)


def ratio_percent(samples: DataFrame, grid: Grid, num_metric: str, den_metric: str, matchers=()) -> DataFrame:
    """100 × num / den of instant values on equal labels, per tick."""
    num = instant_vector(samples.filter(F.col("metric") == num_metric).filter(matches_all(matchers)), grid, 300)
    den = instant_vector(samples.filter(F.col("metric") == den_metric).filter(matches_all(matchers)), grid, 300)
    return divide_vectors(num, den).withColumn("value", F.col("value") * 100.0)


def free_memory(samples: DataFrame, grid: Grid) -> DataFrame:
    return _with_labels(ratio_percent(samples, grid, "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"))


def high_memory(samples: DataFrame, grid: Grid, rule: Rule = HIGH_MEMORY) -> DataFrame:
    return run_states(conditions(free_memory(samples, grid), rule), grid.step)


ROOT_FS = [("mountpoint", "=", "/")]


def free_disk(samples: DataFrame, grid: Grid) -> DataFrame:
    return _with_labels(ratio_percent(samples, grid, "node_filesystem_avail_bytes", "node_filesystem_size_bytes", ROOT_FS))


def disk_low(samples: DataFrame, grid: Grid) -> DataFrame:
    return run_states(conditions(free_disk(samples, grid), DISK_LOW), grid.step)


def disk_critical(samples: DataFrame, grid: Grid) -> DataFrame:
    return run_states(conditions(free_disk(samples, grid), DISK_CRITICAL), grid.step)


def silent_ticks(logs: DataFrame, grid: Grid, window_s: int = 300) -> DataFrame:
    """Grid ticks with no log line in ``(t - window, t]``.

    Each line covers the ticks in ``[ts, ts + window)``; a covered tick is
    one that some line reaches.  Lines are first reduced to their distinct
    tick (map-side), so the anti join works on at most one row per tick.
    """
    w = window_s * SECOND
    tick_of = F.ceil(micros("ts") / F.lit(grid.step)).cast("long") * F.lit(grid.step)
    hit = logs.select(tick_of.alias("_t")).distinct()
    first = F.col("_t")
    last = F.col("_t") + F.lit(((w - 1) // grid.step) * grid.step)
    # a line at tick-aligned time u reaches ticks u .. u + w - step; a line just after a
    # tick reaches ticks up to its tick + w - step as well, since ts > tick - step.
    covered = hit.select(F.explode(grid.ticks_between(first, last)).alias("_t")).distinct()
    ticks = grid.frame(logs.sparkSession, "_ts").select(micros("_ts").alias("_t"))
    return ticks.join(covered, "_t", "left_anti").select(to_ts(F.col("_t")).alias("ts"))


def from_containers(logs: DataFrame) -> DataFrame:
    """Log lines that carry a container label."""
    return logs.filter(F.col("container").isNotNull() & (F.col("container") != ""))


def heard_ticks(lines: DataFrame, step: int) -> DataFrame:
    """The ticks that lines belong to, each once.  Silence is the same for them as for the lines."""
    return lines.select(to_ts(ceil_tick(micros("ts"), step)).alias("ts")).distinct()


def no_logs(logs: DataFrame, rule: Rule = NO_LOGS, step: int = 15 * SECOND,
            keep: Callable[[DataFrame], DataFrame] = lambda ticks: ticks) -> DataFrame:
    """Fleet-wide silence: no container line in the trailing five minutes.

    The ticks with a line are read for the bounds of the grid and again for its
    gaps.  A ``keep`` that stores them and returns them as stored saves
    parsing the lines twice.
    """
    heard = keep(heard_ticks(from_containers(logs), step))
    return silence(heard, Grid.covering(heard, "ts", step), rule)


def silence(lines: DataFrame, grid: Grid, rule: Rule = NO_LOGS) -> DataFrame:
    """Alert rows of the ticks of ``grid`` that no line of ``lines`` reaches."""
    cond = silent_ticks(lines, grid).select(
        F.create_map().cast("map<string,string>").alias("labels"), "ts", F.lit(1.0).alias("value")
    )
    return alert_states(cond, rule, grid.step)


def rule_pack(samples: DataFrame, grid: Grid, logs: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda ticks: ticks) -> DataFrame:
    """All ten rules, one alert table (``ALERT_COLUMNS`` plus ``labels``).
    ``keep`` is that of ``no_logs``."""
    return metric_rules(samples, grid).unionByName(no_logs(logs, step=grid.step, keep=keep))


def metric_rules(samples: DataFrame, grid: Grid) -> DataFrame:
    """The nine rules of the pack that read samples.  Each vector is computed
    once, and one pass finds the runs of all rules."""
    return run_states(reduce(DataFrame.unionByName, [conditions(v, *rules) for v, rules in rule_vectors(samples, grid)]), grid.step)


def rule_vectors(samples: DataFrame, grid: Grid) -> list[tuple[DataFrame, tuple[Rule, ...]]]:
    """Each measured vector with the rules that limit it."""
    return [(down(samples, grid), (SERVICE_DOWN,)), *tunable_vectors(samples, grid)]


def tunable_vectors(samples: DataFrame, grid: Grid) -> list[tuple[DataFrame, tuple[Rule, ...]]]:
    """The vectors whose rules have a limit that can be tuned."""
    return [
        (restart_rate(samples, grid), (CONTAINER_RESTARTS,)),
        (labelled(error_share(samples, grid), "job"), (HIGH_ERROR_RATE, CRITICAL_ERROR_RATE)),
        (latency(samples, grid), (HIGH_LATENCY,)),
        (labelled(cpu_usage(samples, grid), "instance"), (HIGH_CPU,)),
        (free_memory(samples, grid), (HIGH_MEMORY,)),
        (free_disk(samples, grid), (DISK_LOW, DISK_CRITICAL)),
    ]


def backtest(vectors: list[tuple[DataFrame, tuple[Rule, ...]]], step: int, threshold_factors, hold_factors) -> DataFrame:
    """How often each rule would have fired with other limits and hold times.

    A vector is computed once; its condition rows are copied for each limit.  A
    hold time does not change the runs of true conditions, only from which tick
    on they fire, so all hold times are read off one row per run.
    """
    copies, settings = [], []
    for vector, rules in vectors:
        scaled = []
        for rule in rules:
            for factor in threshold_factors:
                scaled.append(replace(rule, alertname=f"{rule.alertname} {factor!r}", limit=rule.limit * factor))
                settings += [(rule.alertname, scaled[-1].alertname, float(factor), float(hold), -int(-rule.hold_s * hold * SECOND // step) * step) for hold in hold_factors]
        copies.append(conditions(vector, *scaled))
    runs = run_states(reduce(DataFrame.unionByName, copies), step).groupBy("alertname", "series_key", "active_at").agg(F.max("ts").alias("last_ts"))
    tried = runs.sparkSession.createDataFrame(settings, "rule string, alertname string, threshold_factor double, hold_factor double, wait long")
    firing = F.floor((micros("last_ts") - micros("active_at") - F.col("wait")) / F.lit(step)) + 1
    fired = tried.join(runs, "alertname", "left").withColumn("ticks", firing).withColumn("fires", F.coalesce(F.col("ticks") > 0, F.lit(False)))
    return fired.groupBy(F.col("rule").alias("alertname"), "threshold_factor", "hold_factor").agg(
        F.count_if("fires").alias("episodes"), F.count_distinct(F.when(F.col("fires"), F.col("series_key"))).alias("series"),
        (F.coalesce(F.sum(F.when(F.col("fires"), F.col("ticks"))), F.lit(0)) * F.lit(step // SECOND)).cast("long").alias("firing_s"))


RUNS_SCHEMA = "alertname string, series_key string, active_at timestamp, last_ts timestamp, new boolean, fired boolean"


def follow_runs(alerts: DataFrame, before: DataFrame, grid: Grid) -> DataFrame:
    """Runs of condition ticks in ``grid``, joined to those left open before it.

    ``alerts`` has the alert rows of ``grid`` alone, ``before`` the result of
    this function for the grid that ended one step earlier.  ``new`` tells that
    a run began in this grid, ``fired`` that it fired before it.  A run that
    was open and does not go on is kept with its old ``last_ts``.
    """
    start = to_ts(F.lit(grid.start))
    previous = to_ts(F.lit(grid.start - grid.step))
    runs = alerts.groupBy("alertname", "series_key", F.col("active_at").alias("_from")).agg(F.max("ts").alias("_to"))
    open_runs = before.filter(F.col("last_ts") == previous).select(
        "alertname", "series_key", start.alias("_from"), "active_at",
        (F.col("fired") | (fires_at(grid.step) <= F.col("last_ts"))).alias("fired"))
    return runs.join(open_runs, ["alertname", "series_key", "_from"], "full").select(
        "alertname", "series_key",
        F.coalesce("active_at", "_from").alias("active_at"),
        F.coalesce("_to", previous).alias("last_ts"),
        F.col("active_at").isNull().alias("new"),
        F.coalesce("fired", F.lit(False)).alias("fired"),
    )


def with_run(alerts: DataFrame, runs: DataFrame, step: int) -> DataFrame:
    """Alert rows of one grid with the start and state of their whole run."""
    of_run = runs.select("alertname", "series_key", "active_at", "last_ts")
    rows = alerts.drop("active_at", "state").join(of_run, ["alertname", "series_key"])
    state = F.when(F.col("ts") >= fires_at(step), F.lit("firing")).otherwise(F.lit("pending"))
    return rows.filter(F.col("ts").between(F.col("active_at"), F.col("last_ts"))).withColumn("state", state).drop("last_ts")


def fires_at(step: int) -> Column:
    """First tick at which a run has lasted as long as its rule asks."""
    holds = F.create_map(*[F.lit(x) for r in RULES for x in (r.alertname, -(-r.hold_s * SECOND // step) * step)])
    return to_ts(micros("active_at") + holds[F.col("alertname")])


def transitions(runs: DataFrame, grid: Grid) -> DataFrame:
    """What changed in ``grid``: ``pending`` where a run begins, ``firing`` once
    it has held long enough, ``resolved`` one step after its last tick if a
    tick of the grid lacks the condition."""
    fire = fires_at(grid.step)
    changes = F.array(
        F.when(F.col("new"), F.struct(F.col("active_at").alias("ts"), F.lit("pending").alias("transition"))),
        F.when(~F.col("fired") & (fire <= F.col("last_ts")), F.struct(fire.alias("ts"), F.lit("firing").alias("transition"))),
        F.when(F.col("last_ts") < to_ts(F.lit(grid.end)), F.struct(
            to_ts(micros("last_ts") + F.lit(grid.step)).alias("ts"), F.lit("resolved").alias("transition"))),
    )
    return runs.select("alertname", "series_key", "active_at", F.inline(F.array_compact(changes))).select(
        "alertname", "series_key", "ts", "transition", "active_at")


def episodes(alerts: DataFrame, last_tick: Column, step: int = 15 * SECOND) -> DataFrame:
    """One row per run of an identity that fired at least once.

    ``last_tick`` is the final tick of the evaluation grid (a literal): a
    run still true there has not resolved.
    """
    runs = alerts.groupBy("alertname", "severity", "series_key", "active_at").agg(
        F.min(F.when(F.col("state") == "firing", F.col("ts"))).alias("fired_at"),
        F.max("ts").alias("last_ts"),
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("max_value"),
    )
    resolved = F.when(F.col("last_ts") != last_tick, to_ts(micros("last_ts") + F.lit(step)))
    return runs.filter(F.col("fired_at").isNotNull()).select(
        "alertname", "severity", "series_key", "active_at", "fired_at", "last_ts",
        resolved.alias("resolved_at"), "max_value",
    )


def incidents(eps: DataFrame) -> DataFrame:
    """Episodes of one job that overlap or touch, directly or through others, as one row:
    ``job, started_at, ended_at, severity, alerts, episodes``.

    In order of their start, an episode opens a new incident if all before it
    ended earlier.  An open episode never ends, and so neither does its incident.
    """
    never = F.lit("9999-12-31").cast("timestamp")
    rows = eps.select(F.coalesce(labels_of_key("series_key")["job"], F.lit("")).alias("job"), "alertname", "severity", "active_at",
                      F.coalesce("resolved_at", never).alias("until"))
    before = Window.partitionBy("job").orderBy("active_at", "until")
    reached = F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("opens", F.coalesce(F.col("active_at") > reached, F.lit(True)))
    rows = rows.withColumn("incident", F.count_if("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("job", "incident").agg(
        F.min("active_at").alias("started_at"), F.max("until").alias("until"), F.min("severity").alias("severity"),
        F.array_sort(F.collect_set("alertname")).alias("alerts"), F.count("*").alias("episodes"),
    ).select("job", "started_at", F.when(F.col("until") < never, F.col("until")).alias("ended_at"), "severity", "alerts", "episodes")


def episode_stats(eps: DataFrame) -> DataFrame:
    firing_s = F.when(
        F.col("resolved_at").isNotNull(), (micros("resolved_at") - micros("fired_at")) / F.lit(float(SECOND))
    )
    return (
        eps.withColumn("_fs", firing_s)
        .groupBy("alertname", "severity")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count(F.when(F.col("resolved_at").isNull(), F.lit(1))).alias("open"),
            F.count_distinct("series_key").alias("distinct_series"),
            F.avg("_fs").alias("mean_firing_s"),
            F.max("_fs").alias("max_firing_s"),
            F.sum("_fs").alias("total_firing_s"),
        )
    )
