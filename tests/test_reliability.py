"""Container runs, silent containers, traffic and disk forecasts against plain
loops over small made-up rows."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fleetscope.operators.containers import log_gaps, restart_report
from fleetscope.plans.logs import is_error_level, unusual_traffic
from fleetscope.plans.metrics import free_space_trend

START = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)


def at(s):
    return None if s is None else START + dt.timedelta(seconds=s)


def after(ts):
    return None if ts is None else (ts.replace(tzinfo=dt.timezone.utc) - START).total_seconds()


def line(i, container, s, event=None, level="INFO", message="m"):
    text = "plain" if event is None else f'{{"timestamp": "{at(event).isoformat()}", "level": "{level}", "message": "{message}"}}'
    return (i, container, at(s), text)


LINE = "line_id long, container_id string, ts timestamp, line string"
CONTAINER = "container_id string, host string, name string, started_at timestamp, finished_at timestamp"


def test_gaps_of_silence_and_of_shipping(spark):
    lines = [
        line(1, "a", 0), line(2, "a", 300), line(3, "a", 601), line(4, "a", 1000, 400), line(4, "a", 1000, 400), line(5, "a", 1000, 601),
        line(6, "a", 3000), line(7, "x", 100), line(8, "b", 1500), line(9, "b", 1990), line(10, "a", 4000, 3999), line(11, "c", 10),
    ]
    containers = [
        ("a", "h", "/api", at(-50), None), ("b", "h", "web", at(1400), at(1900)), ("c", "h", "job", at(50), at(351)),
        ("d", "h", "idle", at(100), at(9000)), ("e", "h", "gone", at(-900), at(-500)),
    ]
    found = log_gaps(spark.createDataFrame(lines, LINE), spark.createDataFrame(containers, CONTAINER)).collect()
    rows = {(r.container_id, after(r.gap_start), after(r.gap_end), r.late_lines, r.stopped) for r in found}
    assert rows == {
        ("a", 300, 601, 1, False), ("a", 601, 1000, 0, False), ("a", 1000, 3000, 0, False), ("a", 3000, 4000, 1, False),
        ("b", 1500, 1900, 0, True),  # its line at 1990 came after its end
        ("c", 50, 351, 0, True), ("d", 100, 4000, 0, False), ("x", 100, 4000, 0, False),
    }
    assert len(found) == len(rows) and {r.container for r in found if r.container_id in "ax"} == {"api", None}
    assert log_gaps(spark.createDataFrame([], LINE), spark.createDataFrame(containers, CONTAINER)).count() == 0


def test_runs_follow_each_other(spark):
    containers = [("a", "h", "/api", at(0), at(100)), ("b", "h", "api", at(90), at(400)), ("c", "h", "api", at(690), at(700)),
                  ("d", "h", "api", at(690), None), ("e", "other", "api", at(0), None)]
    lines = [line(1, "a", 5, 5, "error", "old"), line(2, "a", 6, 4, "ERROR", "older"), line(3, "a", 7, 5, "ERROR", "tie"),
             line(3, "a", 7, 5, "ERROR", "tie"), line(4, "a", 8), line(5, "b", 95)]
    found = restart_report(spark.createDataFrame(containers, CONTAINER), spark.createDataFrame(lines, LINE), is_error_level)
    rows = {r.container_id: tuple(r)[3:9] + (after(r.last_error_ts), r.last_error) for r in found.collect()}
    assert rows == {
        "a": (1, 100.0, -10.0, 0, 4, 3, 5, "tie"), "b": (2, 310.0, 290.0, 1, 1, 0, None, None),
        "c": (3, 10.0, -10.0, 2, 0, 0, None, None), "d": (4, None, None, 2, 0, 0, None, None), "e": (1, None, None, 0, 0, 0, None, None),
    }


def test_traffic_against_the_hour_before(spark):
    # Backend a falls silent for two buckets and comes back; one without name has a single request.
    counts = [5, 6, 5, 7, 6, 5, 6, 7, 5, 6, 5, 6, 6, 0, 0, 40, 6]
    rows = [("a", at(300 * b + k)) for b, n in enumerate(counts) for k in range(n)] + [(None, at(300 * 14))]
    found = unusual_traffic(spark.createDataFrame(rows, "backend string, ts timestamp")).collect()
    own = sorted((r for r in found if r.backend == "a"), key=lambda r: r.bucket)
    assert [r.requests for r in own] == counts and [r.requests for r in found if r.backend is None] == [1, 0, 0]
    for i, r in enumerate(own):
        past = counts[i - 12 : i] if i >= 12 else None
        want = None if past is None else (counts[i] - statistics.mean(past)) / max(statistics.stdev(past), 1)
        assert r.score == (want if want is None else pytest.approx(want))
    assert [r.anomaly for r in own[12:]] == ["none", "drop", "none", "surge", "none"]


def test_disks_that_fill_up(spark):
    values = {"falls": [1000, 900, 850, 700], "even": [5e11 + 0.1] * 7, "single": [3], "odd": [float("nan"), 10, float("inf"), 20]}
    rows = [(k, {"mountpoint": k}, at(60 * i), float(v)) for k, vs in values.items() for i, v in enumerate(vs)]
    found = {r.series_key: r for r in free_space_trend(
        spark.createDataFrame(rows, "series_key string, labels map<string,string>, ts timestamp, value double").repartition(5)).collect()}
    slope = statistics.linear_regression([0, 60, 120, 180], values["falls"]).slope
    assert found["falls"].bytes_per_s == pytest.approx(slope) and found["falls"].full_in_s == pytest.approx(700 / -slope)
    assert (found["even"].bytes_per_s, found["even"].full_in_s, found["single"].bytes_per_s) == (0, None, None)
    assert found["odd"].samples == 2 and found["odd"].bytes_per_s == pytest.approx(10 / 120) and found["odd"].mountpoint == "odd"
