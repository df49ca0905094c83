"""Series algebra over sample tables: instant and range vectors, rates,
carried-forward gauges, histogram quantiles and vector division.

Input samples have ``metric, series_key, ts, value`` (and usually
``labels``).  Results are vectors: one row per series and grid tick, with
``ts`` the tick.  Every operator partitions by series, so the shuffle key is
``(metric, series_key)`` and the work spreads over all series.

Each sample is copied to the ticks from its own time to the next sample's.
For a range it takes along the readings that the range can hold, so ticks
are neither joined to samples nor grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, Grid, micros, to_ts
from fleetscope.functions.labels import drop_labels, labels_of_key, matches_all, series_key

SERIES = ["metric", "series_key"]


def _by_metric(samples: DataFrame, metric: str | list[str] | None) -> DataFrame:
    if metric is None:
        return samples
    if isinstance(metric, str):
        return samples.filter(F.col("metric") == metric)
    return samples.filter(F.col("metric").isin(list(metric)))


def select_series(samples: DataFrame, metric: str | None = None, matchers=()) -> DataFrame:
    """Rows of one metric (or all) whose labels pass every matcher.

    Matchers are ``(label, op, value)`` with op ``=``, ``!=``, ``=~`` or ``!~``;
    a regex must match the whole value and a missing label is ''.
    """
    out = _by_metric(samples, metric)
    if matchers:
        out = out.filter(matches_all(matchers, "labels"))
    return out


def instant_vector(samples: DataFrame, grid: Grid, lookback_s: float = 300, metric=None) -> DataFrame:
    """Latest sample of each series in ``(t - lookback, t]`` at every tick.

    Each sample is valid from its own time until the next sample of the
    series or the end of the lookback, whichever comes first; it is copied
    to the grid ticks inside that interval.  Values are kept as they are,
    NaN included.
    """
    lookback = int(lookback_s * SECOND)
    s = _by_metric(samples, metric).withColumn("_us", micros("ts"))
    w = Window.partitionBy(*SERIES).orderBy("_us")
    s = s.withColumn("_next", F.lead("_us").over(w))
    until = F.least(F.coalesce(F.col("_next"), F.lit(2**62)), F.col("_us") + F.lit(lookback)) - F.lit(1)
    cols = [c for c in ("labels",) if c in samples.columns]
    return (
        s.select(*SERIES, *cols, "value", F.explode(grid.ticks_between(F.col("_us"), until)).alias("_t"))
        .select(*SERIES, *cols, to_ts(F.col("_t")).alias("ts"), "value")
    )


def gauge_last(samples: DataFrame, grid: Grid, metric=None) -> DataFrame:
    """Last set value of every series, carried forward to each tick from its
    first sample on, however old (no lookback)."""
    s = _by_metric(samples, metric).withColumn("_us", micros("ts"))
    w = Window.partitionBy(*SERIES).orderBy("_us")
    s = s.withColumn("_next", F.lead("_us").over(w))
    until = F.coalesce(F.col("_next") - F.lit(1), F.lit(grid.end))
    return s.select(*SERIES, "value", F.explode(grid.ticks_between(F.col("_us"), until)).alias("_t")).select(
        *SERIES, to_ts(F.col("_t")).alias("ts"), "value"
    )


def counter_rate(samples: DataFrame, grid: Grid, range_s: float = 300, metric=None) -> DataFrame:
    """Per-second increase of each counter series over ``(t - range, t]``.

    With fewer than two samples in range there is no row.  Otherwise
    ``delta = last - first`` plus the earlier value at every drop between two
    samples inside the range (a counter reset), extrapolated towards the
    range edges: an edge further than 1.1 average gaps away is moved to half a
    gap, and the start is never extrapolated below zero.  NaN samples are
    skipped.
    """
    r = int(range_s * SECOND)
    s = (
        _by_metric(samples, metric)
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .select(*SERIES, micros("ts").alias("_us"), "value")
    )
    w = Window.partitionBy(*SERIES).orderBy("_us")
    s = s.withColumn("_fell", F.col("value") < F.lag("value").over(w)).withColumn("_next", F.lead("_us").over(w))
    # What a tick sees is among the readings that its last sample sees.  So each
    # sample goes to the ticks up to the next one, and no tick has to be grouped.
    seen = w.rangeBetween(1 - r, 0)
    s = s.withColumn("_seen", F.collect_list(F.struct(F.col("_us").alias("us"), "value")).over(seen)).withColumn("_fell", F.max("_fell").over(seen))
    until = F.least(F.coalesce(F.col("_next"), F.lit(2**62)), F.col("_us") + F.lit(r)) - F.lit(1)
    ticks = s.select(*SERIES, "_seen", "_fell", F.explode(grid.ticks_between(F.col("_us"), until)).alias("_t"))
    ranges = ticks.withColumn("_r", F.filter("_seen", lambda x: x["us"] > F.col("_t") - F.lit(r)))
    return _rate_in_order(ranges, r, F.when(F.col("_fell"), _resets("_r")).otherwise(F.lit(0.0)))


def _resets(readings: str) -> Column:
    """The sum of the earlier values at every drop between two readings."""
    return F.aggregate(
        readings, F.struct(F.lit(None).cast("double").alias("before"), F.lit(0.0).alias("resets")),
        lambda done, x: F.struct(
            x["value"].alias("before"),
            (done["resets"] + F.when(x["value"] < done["before"], done["before"]).otherwise(F.lit(0.0))).alias("resets")),
        lambda done: done["resets"])


def rate_of_ranges(ranges: DataFrame, range_s: float = 300) -> DataFrame:
    """``counter_rate`` of ranges that are worked out already: the tick ``_t`` sees
    ``n`` readings from ``t1, v1`` to ``t2, v2`` (times in microseconds), and
    ``resets`` is the sum of the readings before each drop among them."""
    return ranges.select(*SERIES, to_ts(F.col("_t")).alias("ts"), _extrapolated_rate(int(range_s * SECOND)))


def _rate_in_order(ranges: DataFrame, range_us: int, resets: Column) -> DataFrame:
    """Rates from the readings ``_r`` that the tick ``_t`` sees, in order of time."""
    first, last = F.element_at("_r", 1), F.element_at("_r", -1)
    return rate_of_ranges(ranges.filter(F.size("_r") >= 2).select(
        *SERIES, "_t", F.size("_r").alias("n"), first["us"].alias("t1"), last["us"].alias("t2"),
        first["value"].alias("v1"), last["value"].alias("v2"), resets.alias("resets"),
    ), range_us / SECOND)


def _extrapolated_rate(range_us: int) -> Column:
    sec = float(SECOND)
    delta = F.col("v2") - F.col("v1") + F.col("resets")
    span = (F.col("t2") - F.col("t1")) / sec
    gap = span / (F.col("n") - 1)
    left0 = (F.col("t1") - (F.col("_t") - F.lit(range_us))) / sec
    right0 = (F.col("_t") - F.col("t2")) / sec
    left1 = F.when(left0 >= gap * 1.1, gap / 2).otherwise(left0)
    right1 = F.when(right0 >= gap * 1.1, gap / 2).otherwise(right0)
    left = F.when((delta > 0) & (F.col("v1") >= 0), F.least(left1, span * F.col("v1") / delta)).otherwise(left1)
    return (delta * ((span + left + right1) / span) / F.lit(range_us / sec)).alias("value")


def with_labels_from_key(df: DataFrame) -> DataFrame:
    """Add the ``labels`` map back from ``series_key`` (after a reduction)."""
    if "labels" in df.columns:
        return df
    return df.withColumn("labels", labels_of_key("series_key"))


def safe_divide(num: Column, den: Column) -> Column:
    """IEEE division: ``0/0`` is NaN and ``x/0`` is ±Inf (ANSI mode would raise)."""
    return (
        F.when(den != 0, num / den)
        .when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def divide_vectors(left: DataFrame, right: DataFrame) -> DataFrame:
    """Divide two vectors series by series on equal labels and tick.

    Both sides carry ``series_key`` without the metric name, so matching
    series meet on ``(series_key, ts)``; unmatched rows vanish.  Each side is
    one row per series and tick by construction (an instant vector).
    """
    l = left.select("series_key", "ts", F.col("value").alias("_n"))
    r = right.select("series_key", "ts", F.col("value").alias("_d"))
    return l.join(r, ["series_key", "ts"], "inner").select("series_key", "ts", safe_divide(F.col("_n"), F.col("_d")).alias("value"))


def histogram_quantile(bucket_rates: DataFrame, q: float = 0.99, group_labels: list[str] | None = None) -> DataFrame:
    """Quantile ``q`` interpolated from cumulative bucket rates at each tick.

    Buckets are grouped by every label but ``le`` (or only ``group_labels``
    when given, summing the buckets of each ``le`` first).  Counts are made
    monotone by a running maximum.  NaN without a ``+Inf`` bucket, with
    fewer than two buckets or a zero total; a rank in the ``+Inf`` bucket
    gives the largest finite bound.
    """
    if not 0 < q <= 1:
        raise ValueError("q must be in (0, 1]")
    v = with_labels_from_key(bucket_rates)
    le = F.col("labels")["le"]
    v = v.withColumn("_le", F.when(le.isin("+Inf", "Inf", "+inf", "inf"), F.lit(float("inf"))).otherwise(le.try_cast("double")))
    if group_labels is None:
        # A filter on the bound would move down to the samples, and the labels of each
        # would be parsed there as well.  The list leaves out what has no bound.
        bucket = F.when(F.col("_le").isNotNull(), F.struct(F.col("_le").alias("le"), F.col("value").alias("c")))
        v = v.withColumn("_key", series_key(drop_labels(["le"], "labels")))
        grouped = v.groupBy("_key", "ts").agg(F.collect_list(bucket).alias("b")).filter(F.size("b") > 0)
    else:
        v = v.filter(F.col("_le").isNotNull())
        keep = [F.coalesce(F.col("labels")[g], F.lit("")).alias(g) for g in group_labels]
        v = v.groupBy(*keep, "ts", "_le").agg(F.sum("value").alias("value"))
        pairs = []
        for g in group_labels:
            pairs += [F.lit(g), F.col(g)]
        v = v.withColumn("_key", series_key(F.create_map(*pairs)))
        grouped = v.groupBy("_key", "ts").agg(F.collect_list(F.struct(F.col("_le").alias("le"), F.col("value").alias("c"))).alias("b"))
    return bucket_quantile(grouped, q).select(F.col("_key").alias("series_key"), "ts", "value")


def bucket_quantile(grouped: DataFrame, q: float, buckets: str = "b") -> DataFrame:
    """Add ``value``, the quantile of an array of ``struct(le, c)`` buckets.

    One fold over the buckets sorted by bound keeps the running maximum of
    the counts (so they are monotone) and stops at the first bucket whose
    count reaches the rank, remembering the bucket before it.  The whole
    quantile is one compact expression, so it stays small even where the
    optimizer copies it into a pushed-down filter.
    """
    b = F.array_sort(F.col(buckets))
    total = F.array_max(F.transform(b, lambda x: x["c"]))
    n = F.size(b)
    has_inf = F.element_at(b, -1)["le"] == F.lit(float("inf"))
    rank = F.lit(q) * total
    none = F.lit(None).cast("double")
    init = F.struct(
        F.lit(float("-inf")).alias("m"), F.lit(0.0).alias("ple"), F.lit(0.0).alias("pc"),
        none.alias("hle"), none.alias("hc"), F.lit(0.0).alias("lo"), F.lit(0.0).alias("bel"),
    )

    def step(acc, x):
        m = F.greatest(acc["m"], x["c"])
        hit = acc["hle"].isNull() & (m >= rank)
        return F.struct(
            m.alias("m"), x["le"].alias("ple"), m.alias("pc"),
            F.when(hit, x["le"]).otherwise(acc["hle"]).alias("hle"),
            F.when(hit, m).otherwise(acc["hc"]).alias("hc"),
            F.when(hit, acc["ple"]).otherwise(acc["lo"]).alias("lo"),
            F.when(hit, acc["pc"]).otherwise(acc["bel"]).alias("bel"),
        )

    def finish(acc):
        interp = acc["lo"] + (acc["hle"] - acc["lo"]) * safe_divide(rank - acc["bel"], acc["hc"] - acc["bel"])
        finite_max = F.element_at(b, F.greatest(n - 1, F.lit(1)))["le"]
        return (
            F.when(~has_inf | (n < 2) | (total <= 0) | total.isNull() | F.isnan(total), F.lit(float("nan")))
            .when(acc["hle"] == F.lit(float("inf")), finite_max)
            .otherwise(interp)
        )

    return grouped.withColumn("value", F.aggregate(b, init, step, finish))


COUNTER_NAME = r"_(total|bucket|sum|count)$"


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """One row per series and hour: ``samples``, the least, largest, mean and last
    value, and for counters the ``increase``, a reset counting from zero.

    The rise from a series' previous sample belongs to the hour of the later one.
    Inside an hour it is found among the hour's samples, over the border from the
    last value of the hour before, so no task sees a whole series.  NaN is left out.
    """
    key = [*SERIES, "hour"]
    rise = lambda now, earlier: F.when(now < earlier, now).otherwise(now - earlier)
    s = samples.filter(F.col("value").isNotNull() & ~F.isnan("value")).select(*SERIES, F.date_trunc("hour", "ts").alias("hour"), "ts", "value")
    s = s.withColumn("_rise", rise(F.col("value"), F.lag("value").over(Window.partitionBy(*key).orderBy("ts"))))
    hours = s.groupBy(*key).agg(
        F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.max_by("value", "ts").alias("last_value"), F.min_by("value", "ts").alias("_first"), F.coalesce(F.sum("_rise"), F.lit(0.0)).alias("_inside"))
    carried = F.lag("last_value").over(Window.partitionBy(*SERIES).orderBy("hour"))
    increase = F.col("_inside") + F.coalesce(rise(F.col("_first"), carried), F.lit(0.0))
    return hours.withColumn("increase", F.when(F.col("metric").rlike(COUNTER_NAME), increase)).drop("_first", "_inside")
