"""Evaluation grids: ticks at epoch multiples of a step.

An event belongs to the first tick at or after it.  A grid is three
integers (microseconds), so it can be planned into expressions without
collecting any table; only ``Grid.covering`` runs one small aggregate to
find the bounds of a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND = 1_000_000
DEFAULT_STEP = 15 * SECOND


def micros(col) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def ceil_tick(us: Column, step: int) -> Column:
    """The tick at or after a microsecond instant."""
    return F.ceil(us / F.lit(step)).cast("long") * F.lit(step)


def floor_tick(us: Column, step: int) -> Column:
    """The tick at or before a microsecond instant."""
    return F.floor(us / F.lit(step)).cast("long") * F.lit(step)


def to_ts(us: Column) -> Column:
    return F.timestamp_micros(us)


@dataclass(frozen=True)
class Grid:
    start: int  # first tick, microseconds
    end: int  # last tick, included
    step: int = DEFAULT_STEP

    @staticmethod
    def covering(df: DataFrame, col: str = "ts", step: int = DEFAULT_STEP) -> "Grid":
        """From the tick at or after the earliest value to the tick at or after the latest."""
        row = df.agg(F.min(micros(col)).alias("lo"), F.max(micros(col)).alias("hi")).first()
        if row is None or row["lo"] is None:
            return Grid(0, -step, step)
        lo, hi = int(row["lo"]), int(row["hi"])
        return Grid(-(-lo // step) * step, -(-hi // step) * step, step)

    @property
    def n_ticks(self) -> int:
        return max(0, (self.end - self.start) // self.step + 1)

    def tick(self, us: Column) -> Column:
        return ceil_tick(us, self.step)

    def ticks_between(self, lo_us: Column, hi_us: Column) -> Column:
        """Array of grid ticks in [lo, hi] (microseconds), clipped to the grid; empty if none."""
        first = F.greatest(ceil_tick(lo_us, self.step), F.lit(self.start))
        last = F.least(floor_tick(hi_us, self.step), F.lit(self.end))
        return F.when(first <= last, F.sequence(first, last, F.lit(self.step))).otherwise(
            F.array().cast("array<long>")
        )

    def frame(self, spark, name: str = "ts") -> DataFrame:
        """The ticks as a distributed one-column table (timestamps)."""
        if self.n_ticks == 0:
            return spark.range(0).select(to_ts(F.col("id")).alias(name))
        return spark.range(self.start, self.end + 1, self.step).select(to_ts(F.col("id")).alias(name))
