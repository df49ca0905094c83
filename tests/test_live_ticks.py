"""Live metric and alert jobs: input that arrives in parts, with a stop after
each part and some of it delivered twice, gives what the history jobs give."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, Grid
from fleetscope.operators import alerts as A
from fleetscope.operators.series import counter_rate

KEY = ["metric", "series_key", "ts"]


def _values(df, until=None):
    rows = df.filter(F.col("ts") <= until) if until else df
    return {(r.metric, r.series_key, r.ts): r.value for r in rows.select(*KEY, "value").collect()}


def test_transitions_of_a_run_over_three_grids(spark):
    rule, step = A.SERVICE_DOWN, 15 * SECOND  # holds for 60 s
    labels = F.create_map(F.lit("job"), F.lit("api"))
    before, got = spark.createDataFrame([], A.RUNS_SCHEMA), []
    # down from tick 2 to tick 7, and at tick 9 alone; the grids end at ticks 3, 7 and 11
    for first, last, down in ((0, 3, (2, 3)), (4, 7, (4, 5, 6, 7)), (8, 11, (9,))):
        grid = Grid(first * step, last * step, step)
        cond = spark.createDataFrame([(t,) for t in down], "t long").select(
            labels.alias("labels"), F.timestamp_micros(F.col("t") * step).alias("ts"), F.lit(0.0).alias("value"))
        before = A.follow_runs(A.alert_states(cond, rule, step), before, grid)
        got += [(int(r.ts.timestamp()) // 15, r.transition, int(r.active_at.timestamp()) // 15)
                for r in A.transitions(before, grid).collect()]
    assert sorted(got) == [(2, "pending", 2), (6, "firing", 2), (8, "resolved", 2), (9, "pending", 9), (10, "resolved", 9)]
