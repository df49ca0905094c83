"""Rates, instant values and quantiles against brute-force evaluation."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, Grid
from fleetscope.operators import series as S

T0 = 1_699_999_995 * SECOND  # an epoch multiple of 15 s


def ts(us):
    return datetime.fromtimestamp(us / SECOND, tz=timezone.utc)


def samples_df(spark, rows):
    return spark.createDataFrame(
        [(m, k, ts(u), float(v)) for m, k, u, v in rows],
        "metric string, series_key string, ts timestamp, value double",
    )


def brute_rate(points, t, r):
    """Extrapolated per-second increase over (t - r, t] of sorted (us, value)."""
    inside = [(u, v) for u, v in points if t - r < u <= t and not math.isnan(v)]
    if len(inside) < 2:
        return None
    resets = sum(a[1] for a, b in zip(inside, inside[1:]) if b[1] < a[1])
    (t1, v1), (t2, v2) = inside[0], inside[-1]
    delta = v2 - v1 + resets
    span = (t2 - t1) / SECOND
    gap = span / (len(inside) - 1)
    left = (t1 - (t - r)) / SECOND
    right = (t - t2) / SECOND
    if left >= 1.1 * gap:
        left = gap / 2
    if right >= 1.1 * gap:
        right = gap / 2
    if delta > 0 and v1 >= 0:
        left = min(left, span * v1 / delta)
    return delta * (span + left + right) / span / (r / SECOND)


def test_counter_rate_matches_brute_force(spark):
    # a counter with a reset, an irregular gap and a NaN sample
    pts = [(T0 + i * 15 * SECOND + (3 * SECOND if i % 4 == 1 else 0), v) for i, v in enumerate(
        [0, 5, 9, 20, 2, 8, float("nan"), 15, 30, 31, 31, 40])]
    pts += [(T0 + 400 * SECOND, 41.0)]
    rows = [("c_total", '{"a":"1"}', u, v) for u, v in pts]
    grid = Grid(T0, T0 + 420 * SECOND, 15 * SECOND)
    r = 60 * SECOND
    got = {
        int(row.ts.timestamp() * SECOND): row.value
        for row in S.counter_rate(samples_df(spark, rows), grid, 60).collect()
    }
    want = {}
    for t in range(grid.start, grid.end + 1, grid.step):
        v = brute_rate(sorted(pts), t, r)
        if v is not None:
            want[t] = v
    assert got.keys() == want.keys()
    for t in want:
        assert math.isclose(got[t], want[t], rel_tol=1e-9, abs_tol=1e-12), t


def test_rates_hold_no_table_of_ticks(spark):
    # Grouping by tick would keep every tick of a task's series in memory.
    rows = [("c_total", "{}", T0 + i * 15 * SECOND, i) for i in range(9)]
    rates = S.counter_rate(samples_df(spark, rows), Grid(T0, T0 + 120 * SECOND), 60)
    assert "Aggregate" not in rates._jdf.queryExecution().optimizedPlan().toString()
    assert rates.count() == 8


def test_instant_vector_looks_back_five_minutes(spark):
    rows = [("g", "{}", T0 + 5 * SECOND, 1.0), ("g", "{}", T0 + 20 * SECOND, 2.0)]
    grid = Grid(T0, T0 + 360 * SECOND, 15 * SECOND)
    got = {int(r.ts.timestamp()) - T0 // SECOND: r.value
           for r in S.instant_vector(samples_df(spark, rows), grid, 300).collect()}
    want = {}
    for t in range(0, 361, 15):
        valid = [v for u, v in [(5, 1.0), (20, 2.0)] if t - 300 < u <= t]
        if valid:
            want[t] = valid[-1]
    assert got == want


def test_histogram_quantile_interpolates(spark):
    buckets = [("0.1", 10.0), ("0.5", 30.0), ("1", 40.0), ("+Inf", 40.0)]
    rows = [("h_bucket", '{"job":"api","le":"%s"}' % le, T0, c) for le, c in buckets]
    df = spark.createDataFrame([(m, k, ts(u), v) for m, k, u, v in rows],
                               "metric string, series_key string, ts timestamp, value double")
    out = S.histogram_quantile(df, 0.5).collect()
    assert len(out) == 1
    # rank 20 falls in (0.1, 0.5] holding counts 10..30
    assert math.isclose(out[0].value, 0.1 + 0.4 * (20 - 10) / (30 - 10))
    top = S.histogram_quantile(df, 1.0).collect()[0].value
    assert math.isclose(top, 1.0)


def test_histogram_quantile_without_inf_bucket_is_nan(spark):
    rows = [("h_bucket", '{"le":"0.1"}', T0, 1.0), ("h_bucket", '{"le":"1"}', T0, 2.0)]
    df = samples_df(spark, rows)
    assert math.isnan(S.histogram_quantile(df, 0.9).collect()[0].value)


def test_histogram_quantile_leaves_out_series_without_a_bound(spark, tmp_path):
    bounds = ['"job":"api","le":"1"', '"job":"api","le":"+Inf"', '"job":"api"', '"job":"api","le":"wide"', '"job":"db"', '"job":"db","le":""']
    rows = [("h_bucket", "{%s}" % labels, T0 + i * 15 * SECOND, i) for labels in bounds for i in range(3)]
    samples_df(spark, rows).write.parquet(f"{tmp_path}/samples")
    rates = S.counter_rate(spark.read.parquet(f"{tmp_path}/samples"), Grid(T0, T0 + 30 * SECOND), 60)
    found = S.histogram_quantile(rates, 0.5)
    assert {(r.series_key, r.value) for r in found.collect()} == {('{"job":"api"}', 0.5)}
    # Labels are parsed for the rates only, not for each sample before them.
    below = found._jdf.queryExecution().optimizedPlan().toString().rpartition("Window")[2]
    assert "Relation" in below and "from_json" not in below


def test_divide_vectors_on_equal_labels(spark):
    num = samples_df(spark, [("a", '{"i":"x"}', T0, 1.0), ("a", '{"i":"y"}', T0, 0.0)])
    den = samples_df(spark, [("b", '{"i":"x"}', T0, 4.0), ("b", '{"i":"y"}', T0, 0.0), ("b", '{"i":"z"}', T0, 1.0)])
    got = {r.series_key: r.value for r in S.divide_vectors(num, den).collect()}
    assert got['{"i":"x"}'] == 0.25
    assert math.isnan(got['{"i":"y"}'])
    assert '{"i":"z"}' not in got


def test_select_series_matchers(spark):
    df = spark.createDataFrame(
        [("m", {"status_code": "500"}), ("m", {"status_code": "200"}), ("m", {})],
        "metric string, labels map<string,string>",
    )
    got = S.select_series(df, "m", [("status_code", "=~", "5..")]).select(F.col("labels")["status_code"]).collect()
    assert [r[0] for r in got] == ["500"]
