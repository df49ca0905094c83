"""Sharding along a Hilbert curve over document metadata.

Each metadata column is quantised to a few bits by its own quantiles, the
cells of that grid are ordered along a Hilbert curve, and the ordered rows are
cut into runs of equal length.  Neighbours on the curve are close in every
dimension, so a file of consecutive rows covers a small box and readers can
skip it by the minimum and maximum of several columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parts into which the rows of a grid cell are dealt, so that a cell that
# holds most of the table is still ordered by many tasks.
SALTS = 256


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates.

    Walks from the most significant bit down, undoing the reflections and
    axis exchanges of the curve, then Gray-decodes the interleaved bits.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            upper = (x[i] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    position = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            position = position << 1 | (x[i] >> level & 1)
    return position


def as_number(column: Column, kind: T.DataType, shared: int) -> Column:
    """An order-preserving double: numbers as they are, times as seconds, and
    other values by the six bytes of text after the first ``shared``."""
    if isinstance(kind, (T.NumericType, T.BooleanType)):
        return column.cast("double")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("double")
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column.cast("string"), "UTF-8"), shared + 1, 6)), 12, "0"), 16, 10).cast("double")


def shard_rows(docs: DataFrame, dimensions: list[str], id_col: str = "doc_id", shards: int = 16, bits: int = 4) -> DataFrame:
    """``docs`` with ``curve`` (position of the row's grid cell), ``shard``
    (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards are consecutive runs of the curve order whose row counts differ by
    at most one.  Rows of one cell are ordered by a hash of the id, then the
    id.  Null metadata counts as the lowest value; rows with equal ids are
    placed one after the other in any order.  Columns of ``docs`` named like
    an added one are replaced.  An empty table gives an empty result.  Select the
    columns to be carried before the call: they are shuffled once.
    """
    kinds = {f.name: f.dataType for f in docs.schema}
    bounds = docs.agg(*(F.min(F.col(d).cast("string")).alias(f"a{i}") for i, d in enumerate(dimensions)),
                      *(F.max(F.col(d).cast("string")).alias(f"b{i}") for i, d in enumerate(dimensions))).first()
    numbers = []
    for i, d in enumerate(dimensions):
        low, high = ((bounds[f"{side}{i}"] or "").encode() for side in "ab")
        shared = next((k for k, (p, q) in enumerate(zip(low, high)) if p != q), min(len(low), len(high)))
        numbers.append(as_number(F.col(d), kinds[d], shared))
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = docs.agg(*(F.percentile_approx(n, steps, 10_000).alias(f"c{i}") for i, n in enumerate(numbers))).first()
    axes = [f"axis{i}" for i in range(len(dimensions))]
    quantised = [
        sum((F.when(n >= F.lit(c), 1).otherwise(0) for c in sorted(set(cuts[i] or []))), F.lit(0)).alias(axes[i])
        for i, n in enumerate(numbers)]
    keep = [c for c in docs.columns if c not in ("curve", "shard", "slot")]
    rows = docs.select(F.struct(*keep).alias("row"), F.struct(*quantised).alias("cell"), F.pmod(F.xxhash64(id_col), F.lit(SALTS)).alias("salt"))

    @F.pandas_udf("long")
    def on_curve(cell: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_positions(cell.to_numpy(), bits))

    # At most 2 ** (bits * dimensions) cells, however many rows there are.
    lots = rows.groupBy("cell", "salt").agg(F.count("*").alias("n"))
    cells = lots.groupBy("cell").agg(F.sum("n").alias("n")).withColumn("curve", on_curve("cell"))
    along = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.select("cell", "curve", (F.sum("n").over(along) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("cell").orderBy("salt").rowsBetween(Window.unboundedPreceding, 0)
    lots = lots.select("cell", "salt", (F.sum("n").over(within) - F.col("n")).alias("ahead")).join(cells, "cell").select(
        "cell", "salt", "curve", "total", (F.col("before") + F.col("ahead")).alias("first"))
    order = Window.partitionBy("cell", "salt").orderBy(F.col("row").getField(id_col))
    ranked = rows.join(lots, ["cell", "salt"]).withColumn("rank", F.col("first") + F.row_number().over(order) - 1)
    return ranked.withColumn("shard", F.expr(f"rank * {shards} div total")).select(
        "row.*", "curve", F.col("shard").cast("int").alias("shard"),
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the rows of each shard in curve order, in files of at most about
    ``rows_per_file`` rows, below one folder per shard."""
    piece = F.floor(F.col("slot") / rows_per_file)
    sharded.repartition("shard", piece).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
