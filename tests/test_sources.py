"""Parsing of scrape bodies, deployment lines and proxy access records."""

from datetime import datetime, timezone

from fleetscope.sources.deploy_log import ingest_deploy_log
from fleetscope.sources.scrapes import ingest_scrapes
from fleetscope.sources.sinks import write_table

TS = datetime(2024, 3, 1, 12, 0, 0, tzinfo=timezone.utc)

# A made-up exposition body with comments, a label escape, an explicit
# timestamp, a clashing label and two malformed lines.
BODY = "\n".join([
    "# HELP http_requests_total Requests.",
    "# TYPE http_requests_total counter",
    'http_requests_total{method="GET",status_code="200"} 10',
    'http_requests_total{method="GET",status_code="500",job="inner"} 2',
    'weird{path="a\\"b"} NaN',
    "node_load1 0.5 1709294400000",
    "this is not a sample",
    'bad_labels{oops} 1',
    "",
])


def test_ingest_scrapes_labels_rejects_and_up(spark):
    scrapes = spark.createDataFrame(
        [(1, 7, "api", "h:8001", TS, True, 0.1, BODY),
         (1, 7, "api", "h:8001", TS, True, 0.1, BODY),  # a re-delivered copy
         (2, 7, "api", "h:8001", TS.replace(second=15), False, 0.0, None)],
        "scrape_id bigint, target_id bigint, job string, instance string, ts timestamp, ok boolean, "
        "duration_s double, body string",
    )
    targets = spark.createDataFrame(
        [(7, "api", "h:8001", {"env": "prod", "job": "ignored"}, TS)],
        "target_id bigint, job string, instance string, labels map<string,string>, added_at timestamp",
    )
    out = ingest_scrapes(scrapes, targets)
    rows = out.samples.collect()
    by_metric = {}
    for r in rows:
        by_metric.setdefault(r.metric, []).append(r)
    assert len(by_metric["http_requests_total"]) == 2
    err = [r for r in by_metric["http_requests_total"] if r.labels["status_code"] == "500"][0]
    assert err.labels["job"] == "api" and err.labels["exported_job"] == "inner" and err.labels["env"] == "prod"
    assert by_metric["weird"][0].labels["path"] == 'a"b'
    assert by_metric["weird"][0].value != by_metric["weird"][0].value  # NaN
    assert by_metric["node_load1"][0].ts.replace(tzinfo=timezone.utc) == datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)
    assert sorted(r.value for r in by_metric["up"]) == [0.0, 1.0]
    assert sorted(r.reason for r in out.rejects.collect()) == ["bad labels", "unparsable line"]


def test_ingest_deploy_log_drops_malformed_and_repeats(spark):
    lines = [
        (1, "web1", "2024-03-01T10:00:00Z DEPLOY SUCCESS env=PROD service=api image=api:1 deploy=11"),
        (2, "web1", "2024-03-01T10:00:00Z DEPLOY SUCCESS env=PROD service=api image=api:1 deploy=11"),
        (3, "web1", "2024-03-01T11:00:00Z DEPLOY FAILED env=staging"),
        (4, "web1", "DEPLOY SUCCESS env=prod"),
        (5, "web1", "2024-03-01T12:00:00Z DEPLOY SUCCESS env= service=api"),
        (6, "web1", ""),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, host string, line string")
    got = sorted((r.env, r.result, r.service, r.image, r.deploy_id) for r in ingest_deploy_log(df).collect())
    assert got == [("prod", "SUCCESS", "api", "api:1", 11), ("staging", "FAILED", None, None, None)]


def test_odd_lines_are_rejected_or_renamed_one_by_one(spark):
    # A made-up body: a clash with a taken name, a repeated label, a timestamp out of range.
    body = 'a{job="x",exported_job="y"} 1\nb{k="1",k="2"} 1\nc 1 99999999999999999999\nd 1 9999999999999999\ne 5'
    scrapes = spark.createDataFrame(
        [(1, 7, "api", "h", TS, True, 0.1, body)],
        "scrape_id bigint, target_id bigint, job string, instance string, ts timestamp, ok boolean, duration_s double, body string")
    targets = spark.createDataFrame([(7, {"env": "prod"})], "target_id bigint, labels map<string,string>")
    out = ingest_scrapes(scrapes, targets)
    samples = {r.metric: r.labels for r in out.samples.collect()}
    assert set(samples) == {"up", "a", "e"}
    assert samples["a"] == {"job": "api", "instance": "h", "env": "prod", "exported_job": "y", "exported_exported_job": "x"}
    assert sorted(r.reason for r in out.rejects.collect()) == ["bad timestamp", "bad timestamp", "repeated label"]


def test_braces_blanks_and_escapes_in_lines(spark):
    # Made-up lines: braces inside labels and values, tabs, spaces and line ends.
    good = {'a{p="/x/{id}"} 5': ("/x/{id}", 5.0), 'b{p="}"}\t6 \r': ("}", 6.0), 'c{p="q\\\\n"}  7': ("q\\n", 7.0), "d\t8\t": (None, 8.0), "e{} 9": (None, 9.0)}
    bad = {'f{p="1"} 5}': "bad value", 'g{p="1"}} 5': "unparsable line", "h 1}": "bad value", 'i{p="1"} 5 6 7': "unparsable line"}
    scrapes = spark.createDataFrame(
        [(1, 7, "api", "h", TS, True, 0.1, "\n".join([*good, *bad]))],
        "scrape_id bigint, target_id bigint, job string, instance string, ts timestamp, ok boolean, duration_s double, body string")
    targets = spark.createDataFrame([(7, {"env": "prod"})], "target_id bigint, labels map<string,string>")
    out = ingest_scrapes(scrapes, targets)
    assert {r.metric: (r.labels.get("p"), r.value) for r in out.samples.collect() if r.metric != "up"} == {k[0]: v for k, v in good.items()}
    assert {r.line: r.reason for r in out.rejects.collect()} == bad


def test_samples_and_rejects_share_the_stored_lines(spark, tmp_path):
    scrapes = spark.createDataFrame(
        [(1, 7, "api", "h:8001", TS, True, 0.1, BODY)],
        "scrape_id bigint, target_id bigint, job string, instance string, ts timestamp, ok boolean, duration_s double, body string")
    targets = spark.createDataFrame([(7, {"env": "prod"})], "target_id bigint, labels map<string,string>")
    out = ingest_scrapes(scrapes, targets, keep=lambda lines: write_table(lines, f"{tmp_path}/lines"))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (out.samples, out.rejects)]
    assert not any("posexplode" in plan for plan in plans)  # no body is split again
    plain = ingest_scrapes(scrapes, targets)
    assert sorted(map(str, out.samples.collect())) == sorted(map(str, plain.samples.collect()))
    assert sorted(map(str, out.rejects.collect())) == sorted(map(str, plain.rejects.collect()))
