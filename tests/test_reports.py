"""Reports over incidents, deployments, log patterns, streams and memory kills,
against hand-worked cases and plain Python.  All telemetry is made up."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND
from fleetscope.functions.labels import relabel, series_key
from fleetscope.operators import alerts as A
from fleetscope.operators import series as S
from fleetscope.plans import alerting, logs
from fleetscope.sources.scrapes import ingest_scrapes

START = datetime(2024, 3, 4)
at = lambda seconds: None if seconds is None else START + timedelta(seconds=seconds)
plain = lambda row: tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)


def test_incidents_merge_overlapping_touching_nested_and_open_episodes(spark):
    rows = [  # job, alert, severity, start, end
        ("api", "A", "warning", 0, 100), ("api", "B", "warning", 100, 160), ("api", "A", "critical", 10, 20), ("api", "C", "warning", 175, 200),
        ("api", "A", "warning", 300, None), ("api", "B", "warning", 900, 905), (None, "N", "warning", 5, 6), ("web", "A", "warning", 0, 15), ("web", "A", "warning", 30, 45)]
    eps = spark.createDataFrame([(a, s, json.dumps({"job": j} if j else {"x": "y"}), at(b), at(e)) for j, a, s, b, e in rows],
                                "alertname string, severity string, series_key string, active_at timestamp, resolved_at timestamp")
    found = sorted(plain(r) for r in A.incidents(eps).collect())
    assert found == [
        ("", at(5), at(6), "warning", ["N"], 1), ("api", at(0), at(160), "critical", ["A", "B"], 3), ("api", at(175), at(200), "warning", ["C"], 1),
        ("api", at(300), None, "warning", ["A", "B"], 2), ("web", at(0), at(15), "warning", ["A"], 1), ("web", at(30), at(45), "warning", ["A"], 1)]


def tables(spark, folder, **rows):
    schemas = {
        "container_lines": "line_id long, container_id string, ts timestamp, stream string, line string",
        "containers": "container_id string, name string, image string, host string, started_at timestamp, finished_at timestamp",
        "deploy_log": "line_id long, host string, line string"}
    for name, schema in schemas.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def deployment(second, service, number):
    return (number, "h", f"{at(second):%Y-%m-%dT%H:%M:%SZ} DEPLOY SUCCESS env=prod service={service} image=i:{number} deploy={number}")


def test_incident_report_counts_errors_inside_incidents(spark, tmp_path, monkeypatch):
    error = json.dumps({"level": "ERROR", "message": "m"})
    folder = tables(
        spark, tmp_path, containers=[("c", "/api-1", "i", "h", START, None)], deploy_log=[deployment(5, "api", 1), deployment(10, "api", 2), deployment(11, "api", 3)],
        container_lines=[(i, "c", at(s), "stdout", error) for i, s in enumerate([9, 10, 10, 59, 60, 99, 100, 500])] + [(90, "c", at(20), "stdout", '{"level":"INFO"}')])
    eps = spark.createDataFrame([("A", "warning", json.dumps({"job": j} if j else {}), at(b), at(e)) for j, b, e in [("api", 10, 60), ("api", 100, None), (None, 0, 900)]],
                                "alertname string, severity string, series_key string, active_at timestamp, resolved_at timestamp")
    monkeypatch.setattr(alerting, "_episodes", lambda cat: eps)
    found = sorted(plain(r)[:3] + plain(r)[6:] for r in alerting.incident_report(spark, folder).collect())
    assert found == [("", at(0), at(900), 0, None, None), ("api", at(10), at(60), 3, 2, at(10)), ("api", at(100), None, 2, 3, at(11))]


def test_error_patterns_add_up_to_the_error_lines(spark, tmp_path):
    lines = [("c1", 0, "error", "id 12 of 7"), ("c1", 5, "Critical", "id 3 of 45"), ("c2", 9, "ERROR", "id 1 of ٣"), ("zz", 3, "error", "id 9 of 9"),
             ("c2", 1, "info", "id 1 of 1"), ("c1", 2, "error", None), ("c1", 20, " error ", "é 5")]
    rows = [(i, c, at(s), "stdout", json.dumps({"level": lv} | ({"message": m} if m is not None else {}), ensure_ascii=False)) for i, (c, s, lv, m) in enumerate(lines)]
    folder = tables(spark, tmp_path, container_lines=rows + rows[:2], containers=[("c1", "/api-1", "i", "h", START, None), ("c2", "api-2", "i", "h", START, None)],
                    deploy_log=[deployment(0, "api", 4), deployment(0, "api", 9), deployment(10, "api", 5)])
    found = sorted((plain(r) for r in logs.error_log_patterns(spark, folder).collect()), key=str)
    assert found == sorted([
        ("api", "id # of #", 2, 1, at(0), at(5), 9), ("api", "id # of ٣", 1, 1, at(9), at(9), 9), ("api", "é #", 1, 1, at(20), at(20), 5),
        (None, "id # of #", 1, 0, at(3), at(3), None)], key=str)


def test_relabel_rules_see_earlier_results(spark):
    rules = [("name", "/(.*)-([0-9]+)", "$1", "service"), ("service", "api", "core", "team"), ("name", "x", "y", "never"), ("missing", "", "none", "gap"),
             ("service", "(?:api)", "", "name"), ("text", "a.b", "newline", "text")]
    rows = spark.createDataFrame([(1, {"name": "/api-12", "text": "a\nb"}), (2, {"name": "web", "text": "ab"}), (3, {})], "id int, labels map<string,string>")
    found = {r.id: json.loads(r.k) for r in relabel(rows, rules).select("id", series_key("labels").alias("k")).collect()}
    assert found == {1: {"service": "api", "team": "core", "gap": "none", "text": "newline"}, 2: {"name": "web", "text": "ab", "gap": "none"}, 3: {"gap": "none"}}


def test_log_streams_add_up_to_the_lines(spark, tmp_path):
    rows = [(1, "c1", at(0), "stdout", '{"level":"info"}'), (2, "c1", at(5), "stdout", "é"), (3, "c2", at(1), "stdout", "x"), (4, "gone", at(2), "stdout", '{"level":""}')]
    folder = tables(spark, tmp_path, container_lines=[*rows, rows[1]], containers=[("c1", "/a-1", "i:1", "h", START, None), ("c2", "b-1", "i:1", "h", START, None)])
    found = sorted(plain(r) for r in logs.log_stream_inventory(spark, folder).collect())
    assert found == [
        ('{"container":"a-1","image":"i:1","job":"docker","level":"info"}', 1, 16, at(0), at(0)), ('{"container":"a-1","image":"i:1","job":"docker"}', 1, 2, at(5), at(5)),
        ('{"image":"i:1","job":"docker"}', 1, 1, at(1), at(1)), ('{"job":"docker"}', 1, 12, at(2), at(2))]
    only = logs.log_stream_inventory(spark, folder, rules=[("__meta_docker_container_image", "i:(.*)", "v$1", "version")]).collect()
    assert sorted((r.series_key, r.lines) for r in only) == [('{"level":"info","version":"v1"}', 1), ('{"version":"v1"}', 2), ("{}", 1)]


def test_hourly_increases_add_up_to_the_whole(spark):
    rng = random.Random(1)
    values = [rng.choice([float(rng.randrange(100)), float("nan")]) for _ in range(400)]
    rows = [("x_total", "{}", at(60 * i + (7200 if i > 200 else 0)), v) for i, v in enumerate(values)] + [("gauge", "{}", at(0), 3.0), ("gauge", "{}", at(9), 1.0)]
    found = S.hourly_rollup(spark.createDataFrame(rows, "metric string, series_key string, ts timestamp, value double")).collect()
    kept = [v for v in values if v == v]
    whole = sum(b if b < a else b - a for a, b in zip(kept, kept[1:]))
    assert sum(r.increase for r in found if r.metric == "x_total") == pytest.approx(whole)
    assert sum(r.samples for r in found if r.metric == "x_total") == len(kept)
    gauge = next(r for r in found if r.metric == "gauge")
    assert (gauge.min_value, gauge.max_value, gauge.mean_value, gauge.last_value, gauge.increase) == (1.0, 3.0, 2.0, 1.0, None)


def test_backtest_equals_running_each_setting(spark):
    rng = random.Random(8)
    step, rule = 15 * SECOND, A.Rule("R", "warning", 40, "x", 50)
    values = {k: [rng.choice([30, 45, 55, 70]) + rng.random() for _ in range(60)] for k in "ab"}
    vector = spark.createDataFrame([({"job": k}, at(15 * i), v) for k, vs in values.items() for i, v in enumerate(vs)], "labels map<string,string>, ts timestamp, value double")
    found = {(r.threshold_factor, r.hold_factor): (r.episodes, r.series, r.firing_s) for r in A.backtest([(vector, (rule,))], step, (0.8, 1.0, 9.0), (0.5, 1.0, 2.0)).collect()}
    want = {}
    for threshold in (0.8, 1.0, 9.0):
        for hold in (0.5, 1.0, 2.0):
            episodes, series, firing = 0, set(), 0
            for k, vs in values.items():
                run = 0
                for v in vs:
                    run = run + 1 if v > 50 * threshold else 0
                    if run and (run - 1) * 15 >= 40 * hold:
                        firing += 15
                        if (run - 2) * 15 < 40 * hold or run == 1:
                            episodes, series = episodes + 1, series | {k}
            want[threshold, hold] = (episodes, len(series), firing)
    assert found == want


def test_memory_kills_meet_the_next_stopped_container(spark):
    kill = "Out of memory: Killed process 77 (py (x)) total-vm:1kB"
    rows = [(1, "h", at(10), f"Mar  4 00:00:10 h kernel: [1.2] {kill}"), (2, "h", None, f"Mar 34 00:00:10 h kernel[1]: {kill}"), (3, "h", at(99), f"Mar  4 00:01:39 h kernel: {kill}"),
            (4, "h", at(10), f"Mar  4 00:00:10 h app[3]: kernel: {kill}"), (5, "h", at(10), "Mar  4 00:00:10 h kernel: oom-kill:task=py"), (6, "g", at(10), f"Mar  4 00:00:10 g kernel: {kill}")]
    host_logs = spark.createDataFrame(rows, "line_id long, host string, ts timestamp, line string")
    memory = spark.createDataFrame([("h:9100", at(0), 91.5), ("h:9100", at(15), 5.0)], "instance string, ts timestamp, mem_pct double")
    containers = spark.createDataFrame([("b", "/web", "h", at(12)), ("a", "api", "h", at(12)), ("c", "/x", "h", at(9)), ("d", "/y", "h", None), ("e", "/z", "g", at(5))],
                                       "container_id string, name string, host string, finished_at timestamp")
    found = {r.line_id: tuple(r)[3:] for r in logs.oom_kills(host_logs, memory, containers, 15 * SECOND).collect()}
    gone = (None, None, None)
    assert found == {1: ("77", "py (x", 91.5, "a", "api", 2.0), 2: ("77", "py (x", None, *gone), 3: ("77", "py (x", None, *gone), 6: ("77", "py (x", None, *gone)}


def test_samples_of_some_metrics_equal_the_filtered_whole(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    wanted = ("up", "http_requests_total", "node_cpu_seconds_total")
    rows = lambda df: df.filter(F.col("metric").isin(*wanted)).select("metric", "series_key", "ts", "value")
    some, whole = rows(ingest_scrapes(read("scrapes"), read("targets"), wanted).samples), rows(ingest_scrapes(read("scrapes"), read("targets")).samples)
    assert some.count() == whole.count() > 0 and some.exceptAll(whole).isEmpty()
