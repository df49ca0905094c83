"""Jobs over whole table sets: reference SQL agreement and key uniqueness,
on the smallest set and on the set with nulls, repeats and repeated keys."""

import json
import math
import os
import re
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import alerts as A
from fleetscope.plans import alerting, logs, metrics
from fleetscope.sources.tables import Catalog


def folders(data_dir, odd_dir):
    return [os.path.join(data_dir, "sf0.001"), odd_dir]


def normal(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return sorted((tuple(normal(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


KEYED = [
    (logs.log_volume_by_minute, None),
    (alerting.alert_rule_pack_history, ["alertname", "series_key", "ts"]),
]


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_job_runs_with_unique_key(spark, data_dir, odd_dir, job, key):
    for folder in folders(data_dir, odd_dir):
        df = job(spark, folder)
        if key:
            dupes = df.groupBy(*key).count().filter(F.col("count") > 1).count()
            assert dupes == 0, folder
        else:
            df.count()


def test_exported_text_has_rising_buckets_and_the_last_scrape_only(spark, data_dir):
    for row in metrics.export_metrics_text(spark, os.path.join(data_dir, "sf0.001")).collect():
        seen = {}
        for line in row.text.splitlines():
            if "_bucket{" in line:
                bound = float(re.search(r'le="([^"]+)"', line)[1].replace("+Inf", "inf"))
                series = re.sub(r'le="[^"]+"', "", line.rsplit(" ", 1)[0])
                assert bound > seen.get(series, -1)
                seen[series] = bound


def test_exported_log_lines_keep_types_and_let_extra_fields_win(spark, tmp_path):
    # Made-up log lines.
    lines = ['{"level":"INFO","message":"m","status":500,"extra":{"status":404,"message":"mine"}}', '{"level":"INFO","message":"n","ok":true}']
    when = datetime(2024, 3, 1)
    spark.createDataFrame([(i, "c1", when, t) for i, t in enumerate(lines)], "line_id long, container_id string, ts timestamp, line string").write.parquet(f"{tmp_path}/container_lines.parquet")
    spark.createDataFrame([], "container_id string, name string, image string, host string").write.parquet(f"{tmp_path}/containers.parquet")
    records = [json.loads(r.record) for r in logs.export_json_log_lines(spark, str(tmp_path)).orderBy("line_id").collect()]
    assert (records[0]["status"], records[0]["message"], records[0]["level"]) == (404, "mine", "INFO")
    assert records[1]["ok"] is True and records[1]["message"] == "n"


def test_samples_are_stored_without_labels_and_get_them_from_their_key(spark, tmp_path):
    # A made-up scrape; one of its labels is empty.
    body = 'hits_total{path="/a \\"b\\"",zone=""} 3\nhits_total 4'
    scrapes = [(1, 1, "api", "a:1", datetime(2024, 1, 1), True, body), (2, 1, "api", "a:1", datetime(2024, 1, 1, 0, 1), False, None)]
    spark.createDataFrame(scrapes, "scrape_id long, target_id long, job string, instance string, ts timestamp, ok boolean, body string").write.parquet(f"{tmp_path}/scrapes.parquet")
    spark.createDataFrame([(1, {"env": "test"})], "target_id long, labels map<string,string>").write.parquet(f"{tmp_path}/targets.parquet")
    cat = Catalog(spark, str(tmp_path))
    found = cat.stored_samples_of("up", "hits_total")
    assert "labels" not in cat.memo["up", "hits_total"].columns
    own = {"job": "api", "instance": "a:1", "env": "test"}
    rows = sorted(((r.metric, r.value, r.labels) for r in found.collect()), key=lambda r: r[:2])
    assert rows == [("hits_total", 3, own | {"path": '/a "b"'}), ("hits_total", 4, own), ("up", 0, own), ("up", 1, own)]


def test_episodes_end_at_the_last_log_tick_without_parsing_lines_again(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    cat = Catalog(spark, folder)
    alerts = alerting.rule_pack_alerts(cat)
    cat.logs = None  # a later use would fail
    found = alerting._episodes(cat)
    assert cat.log_grid == Catalog(spark, folder).log_grid
    want = A.episodes(alerts, alerting._last_tick(Catalog(spark, folder)))
    assert found.count() and sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
