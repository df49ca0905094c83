"""Scrape archives to samples.

Each successful scrape carries an exposition-format body.  Its lines are
exploded on the executors and parsed with JVM regular expressions; lines
that do not parse go to a rejects table with a reason.  Every scrape also
yields the synthetic ``up`` series (1 when the scrape succeeded, else 0).

Labels of a sample are its scraped labels, the static labels of its target
and the scrape's ``job`` and ``instance``.  A scraped label that clashes
with one of those is kept as ``exported_<name>``; a static ``job`` or
``instance`` never overrides the target's own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.labels import series_key

# metric name, optional {labels}, value, optional integer millisecond timestamp
_NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
# Possessive, so that a long line is read once
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_LINE = r"^(" + _NAME + r")(?:\{((?:[^\"}\\]++|" + _QUOTED + r")*+)\})?[ \t]+(\S+)(?:[ \t]+(-?[0-9]+))?[ \t]*$"
_PAIR = r"[a-zA-Z_][a-zA-Z0-9_]*[ \t]*=[ \t]*" + _QUOTED
_LABELS_OK = r"^[ \t]*(?:" + _PAIR + r"[ \t]*(?:,[ \t]*" + _PAIR + r"[ \t]*)*,?[ \t]*)?$"
_PAIR_EXTRACT = r'([a-zA-Z_][a-zA-Z0-9_]*)[ \t]*=[ \t]*"((?:[^"\\]|\\.)*)"'
_VALUE_OK = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Ii]nf|Infinity)$|^(?:NaN|nan)$"

# Explicit timestamps beyond the year 9999 are rejected.
LAST_MILLI = 253402300799999

SAMPLE_COLUMNS = ["metric", "series_key", "labels", "ts", "value"]


@dataclass
class ScrapeIngest:
    samples: DataFrame  # metric, series_key, labels, ts, value
    arrived: DataFrame  # the same before copies of a series' instant collapse; works on a stream
    rejects: DataFrame  # scrape_id, pos (line number in the body), line, reason


def unescape_label_value(col):
    """Decode the exposition escapes \\\\, \\" and \\n."""
    hold = "\u0001"
    c = F.regexp_replace(col, r"\\\\", hold)
    c = F.regexp_replace(c, r'\\"', '"')
    c = F.regexp_replace(c, r"\\n", "\n")
    return F.when(F.contains(col, F.lit("\\")), F.regexp_replace(c, hold, "\\\\")).otherwise(col)


def _parse_value(col):
    return (
        F.when(col.rlike(r"^\+?([Ii]nf|Infinity)$"), F.lit(float("inf")))
        .when(col.rlike(r"^-([Ii]nf|Infinity)$"), F.lit(float("-inf")))
        .when(col.rlike(r"^(NaN|nan)$"), F.lit(float("nan")))
        .otherwise(col.try_cast("double"))
    )



def free_names(names: Column, static: Column) -> Column:
    """Scraped label names with those of the target's own labels renamed:
    ``exported_`` goes in front until the name is free."""
    own = F.array_union(F.array(F.lit("job"), F.lit("instance")), static)
    taken = F.array_union(own, names)
    tries = lambda name: F.transform(F.sequence(F.lit(1), F.size(taken) + 1), lambda n: F.concat(F.repeat(F.lit("exported_"), n), name))
    renamed = F.transform(names, lambda name: F.when(
        F.array_contains(own, name), F.filter(tries(name), lambda free: ~F.array_contains(taken, free))[0]).otherwise(name))
    return F.when(F.arrays_overlap(own, names), renamed).otherwise(names)


def target_static_labels(targets: DataFrame) -> DataFrame:
    """target_id with its static labels minus job and instance."""
    return targets.select(
        "target_id",
        F.map_filter("labels", lambda k, v: ~k.isin("job", "instance")).alias("static"),
    )


def line_metric(line: Column) -> Column:
    """What stands before the labels or the value: the metric name, if the line is valid."""
    return F.substring_index(F.substring_index(F.substring_index(line, "{", 1), " ", 1), "\t", 1)


def cut_lines(lines: DataFrame) -> DataFrame:
    """Add ``metric, lbl, raw_value, raw_ts``, cut from ``line``; the metric is
    empty if the line is not valid.

    One pattern checks a line, then plain string functions cut it at its closing
    brace.  The pattern itself cuts only lines with several of these.
    """
    head, tail = F.substring_index("line", "}", 1), F.substring_index("line", "}", -1)
    lines = lines.withColumn("_name", line_metric(F.col("line"))).withColumn("_labelled", F.startswith("line", F.concat("_name", F.lit("{"))))
    lines = lines.withColumn("_plain", ~F.col("_labelled") | (F.octet_length("line") == F.octet_length(head) + F.octet_length(tail) + 1))
    after_name = F.substr("line", F.length("_name") + 1)
    rest = F.btrim(F.when(F.col("_labelled"), tail).otherwise(after_name), F.lit(" \t\r"))
    lines = lines.withColumn("_rest", F.when(F.col("_plain"), rest))
    value = F.substring_index(F.substring_index("_rest", " ", 1), "\t", 1)
    time = F.when(value == F.col("_rest"), "").otherwise(F.substring_index(F.substring_index("_rest", " ", -1), "\t", -1))
    cut = lambda plain, group: F.when(F.col("_plain"), plain).otherwise(F.regexp_extract("line", _LINE, group))
    return lines.select(
        *[c for c in lines.columns if not c.startswith("_")],
        F.when(F.col("line").rlike(_LINE), F.col("_name")).otherwise("").alias("metric"),
        cut(F.when(F.col("_labelled"), F.substr(head, F.length("_name") + 2)).otherwise(""), 2).alias("lbl"),
        cut(value, 3).alias("raw_value"), cut(time, 4).alias("raw_ts"))


def ingest_scrapes(
    scrapes: DataFrame, targets: DataFrame, metrics: tuple[str, ...] = (), keep: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> ScrapeIngest:
    """Samples and rejected lines; with ``metrics``, other lines are not parsed at all.

    A job that needs both passes a ``keep`` that stores the parsed lines and
    returns them as stored, so that they are parsed once.
    """
    # Re-delivered scrapes share a scrape_id and are identical.  They are not
    # deduplicated up front (that would shuffle every body): their samples
    # collapse in the per-series, per-instant reduction below, and their
    # rejects are deduplicated by (scrape_id, line position).
    scr = scrapes.join(target_static_labels(targets), "target_id", "left")
    scr = scr.withColumn("static", F.coalesce("static", F.create_map().cast("map<string,string>")))
    own = F.create_map(F.lit("job"), F.col("job"), F.lit("instance"), F.col("instance"))

    up = scr.filter(F.lit(not metrics or "up" in metrics)).select(
        F.lit("up").alias("metric"),
        F.map_concat("static", own).alias("labels"),
        "ts",
        F.when(F.col("ok"), 1.0).otherwise(0.0).alias("value"),
    )

    lines = (
        scr.filter(F.col("ok") & F.col("body").isNotNull())
        .select("scrape_id", "ts", "job", "instance", "static", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
        .withColumn("line", F.when(F.endswith("line", F.lit("\r")), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line")))
        .filter((F.trim("line") != "") & ~F.col("line").startswith("#"))
        .filter(line_metric(F.col("line")).isin(*metrics) if metrics else F.lit(True))
        .transform(cut_lines)
        .withColumn("names", free_names(F.expr(f"regexp_extract_all(lbl, '{_sql(_PAIR_EXTRACT)}', 1)"), F.map_keys("static")))
        .withColumn(
            "reason",
            F.when(F.col("metric") == "", F.lit("unparsable line"))
            .when(~F.col("lbl").rlike(_LABELS_OK), F.lit("bad labels"))
            .when(F.size("names") > F.size(F.array_distinct("names")), F.lit("repeated label"))
            .when(~F.col("raw_value").rlike(_VALUE_OK), F.lit("bad value"))
            .when((F.col("raw_ts") != "") & ~F.coalesce(F.col("raw_ts").try_cast("long").between(-LAST_MILLI, LAST_MILLI), F.lit(False)),
                  F.lit("bad timestamp")),
        )
    )
    # Filters stop at a generator.  Otherwise Spark would copy the parsing into
    # each filter on its results and parse every line several times.
    lines = lines.select("scrape_id", "pos", "line", "ts", "job", "instance", "static", F.inline(F.array(
        F.struct("metric", "lbl", "names", "raw_value", "raw_ts", "reason"))))
    lines = keep(lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
    rejects = (
        lines.filter(F.col("reason").isNotNull())
        .dropDuplicates(["scrape_id", "pos"])
        .select("scrape_id", "pos", "line", "reason")
    )

    good = lines.filter(F.col("reason").isNull())
    values = F.expr(f"regexp_extract_all(lbl, '{_sql(_PAIR_EXTRACT)}', 2)")
    values = F.when(F.contains("lbl", F.lit("\\")), F.transform(values, unescape_label_value)).otherwise(values)
    scraped = F.map_from_arrays("names", values)
    samples = good.select(
        "metric",
        F.map_concat(scraped, "static", own).alias("labels"),
        F.when(F.col("raw_ts") != "", F.timestamp_millis(F.col("raw_ts").try_cast("long"))).otherwise(F.col("ts")).alias("ts"),
        _parse_value(F.col("raw_value")).alias("value"),
    )
    all_samples = samples.unionByName(up).withColumn("series_key", series_key("labels"))
    return ScrapeIngest(one_per_instant(all_samples), all_samples.select(*SAMPLE_COLUMNS), rejects)


def one_per_instant(samples: DataFrame) -> DataFrame:
    """One row per series and instant; among equal instants the larger value wins."""
    return samples.groupBy("metric", "series_key", "ts").agg(
        F.any_value("labels").alias("labels"), F.max("value").alias("value")
    ).select(*SAMPLE_COLUMNS)


def _sql(pattern: str) -> str:
    """A regex as the body of a SQL string literal."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")
