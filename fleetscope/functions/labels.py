"""Label maps, series keys and label matchers as Column expressions.

A series is identified by ``(metric, series_key)``, where ``series_key`` is
the label map without empty values, keys ascending, as compact JSON.  Spark
can neither join on nor ``distinct`` a map, so every labelled table carries
the key as a string.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS_TYPE = "map<string,string>"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def non_empty(labels) -> Column:
    return F.map_filter(_c(labels), lambda k, v: v.isNotNull() & (v != F.lit("")))


def series_key(labels="labels") -> Column:
    """Compact JSON of the non-empty labels, keys ascending."""
    entries = F.sort_array(F.map_entries(non_empty(labels)))
    return F.to_json(F.map_from_entries(F.coalesce(entries, F.array().cast(f"array<struct<key:string,value:string>>"))))


def labels_of_key(key="series_key") -> Column:
    return F.from_json(_c(key), LABELS_TYPE)


def label(name: str, labels="labels") -> Column:
    """A label's value, the empty string when absent."""
    return F.coalesce(F.element_at(_c(labels), F.lit(name)), F.lit(""))


def drop_labels(names: Iterable[str], labels="labels") -> Column:
    names = list(names)
    return F.map_filter(_c(labels), lambda k, v: ~k.isin(names))


def keep_labels(names: Iterable[str], labels="labels") -> Column:
    names = list(names)
    return F.map_filter(_c(labels), lambda k, v: k.isin(names))


def with_labels(extra: Mapping[str, str | Column], labels="labels") -> Column:
    """Set labels (overwriting same-named ones)."""
    if not extra:
        return _c(labels)
    base = F.map_filter(_c(labels), lambda k, v: ~k.isin(list(extra)))
    pairs = []
    for k, v in extra.items():
        pairs += [F.lit(k), v if isinstance(v, Column) else F.lit(v)]
    return F.map_concat(base, F.create_map(*pairs))


def full_match(value: Column, pattern: str) -> Column:
    """Regex that must match the whole value (anchored, dot matches newline)."""
    return value.rlike(r"\A(?s:" + pattern + r")\z")


def matcher(labels, name: str, op: str, value: str) -> Column:
    """One label matcher: ``=``, ``!=``, ``=~`` or ``!~``; a missing label is ''."""
    v = label(name, labels)
    if op == "=":
        return v == F.lit(value)
    if op == "!=":
        return v != F.lit(value)
    if op == "=~":
        return full_match(v, value)
    if op == "!~":
        return ~full_match(v, value)
    raise ValueError(f"unknown matcher operator {op!r}")


def matches_all(matchers, labels="labels") -> Column:
    """AND of matchers given as (name, op, value) triples; true when empty."""
    cond = F.lit(True)
    for name, op, value in matchers or ():
        cond = cond & matcher(labels, name, op, value)
    return cond


def relabel(rows: DataFrame, rules: Iterable[tuple[str, str, str, str]], labels: str = "labels") -> DataFrame:
    """``rows`` with their label map changed by an ordered list of rules.

    A rule is ``(source, pattern, replacement, target)``.  Where the pattern matches
    the whole value of the source label (absent reads as ''), the target label
    becomes the replacement, in which ``$1`` stands for the first group; an empty
    one removes the label.  Later rules see what earlier ones made.
    """
    for source, pattern, replacement, target in rules:
        value = label(source, labels)
        made = F.when(full_match(value, pattern), F.regexp_replace(value, r"\A(?s:" + pattern + r")\z", replacement))
        rows = rows.withColumn("_made", made).withColumn(
            labels, F.when(F.col("_made").isNull(), F.col(labels)).otherwise(non_empty(with_labels({target: F.col("_made")}, labels)))).drop("_made")
    return rows
