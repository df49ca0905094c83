"""Alert state machine and notification timers on small built inputs."""

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, Grid
from fleetscope.operators.alerts import RULES, Rule, alert_states, from_containers, no_logs, silence
from fleetscope.sources.sinks import write_table

T0 = 1_699_999_995  # seconds, an epoch multiple of 15


def at(sec):
    return datetime.fromtimestamp(T0 + sec, tz=timezone.utc).replace(tzinfo=None)


def test_alert_states_pending_then_firing_and_gap_restarts(spark):
    ticks = [0, 15, 30, 45, 90, 105]
    cond = spark.createDataFrame(
        [({"job": "api"}, at(t), 1.0) for t in ticks] + [({"job": "db"}, at(0), 2.0)],
        "labels map<string,string>, ts timestamp, value double",
    )
    rows = alert_states(cond, Rule("TestRule", "warning", 30, "load", 0), 15 * SECOND).collect()
    api = sorted((r.ts, r.state, r.active_at) for r in rows if r.labels["job"] == "api")
    assert [(t, s) for t, s, _ in api] == [
        (at(0), "pending"), (at(15), "pending"), (at(30), "firing"), (at(45), "firing"),
        (at(90), "pending"), (at(105), "pending"),
    ]
    assert {a for _, _, a in api[:4]} == {at(0)} and {a for _, _, a in api[4:]} == {at(90)}
    db = [r for r in rows if r.labels["job"] == "db"]
    assert len(db) == 1 and db[0].state == "pending"
    assert all(r.alertname == "TestRule" and r.labels["severity"] == "warning" for r in rows)


def test_silence_parses_the_log_lines_once(spark, tmp_path):
    line = "container string, ts timestamp"
    heard = [("api", at(3)), ("api", at(3)), ("db", at(15)), ("", at(400)), (None, at(500)), ("api", at(1200))]
    for name, rows in {"lines": heard, "untimed": [*heard, ("api", None)], "unnamed": [(None, at(0))], "none": []}.items():
        spark.createDataFrame(rows, line).write.parquet(f"{tmp_path}/{name}")
        logs = spark.read.parquet(f"{tmp_path}/{name}")
        named = from_containers(logs)
        want = silence(named, Grid.covering(named)).drop("labels").collect()
        found = no_logs(logs, keep=lambda ticks: write_table(ticks, f"{tmp_path}/{name}_heard"))
        assert sorted(found.drop("labels").collect()) == sorted(want) and bool(want) == (name == "lines")
        assert all(f"/{name}_heard/" in file for file in found.inputFiles())
