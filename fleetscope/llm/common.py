"""Helpers shared by the text operators: stored intermediates, bounded Arrow
slices and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import shared_dir

# Text bytes a Python worker handles at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    This cuts lineage: a lost executor costs no recomputation, and a result
    that several later steps need is computed once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """At most ``rows`` rows in an Arrow batch of the jobs run inside the block,
    for tables whose single rows are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def slices(batch: pa.RecordBatch, sizes: list[int], limit: int) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows whose sizes add up to about ``limit``."""
    first = held = 0
    for row, size in enumerate(sizes):
        if row > first and held + size > limit:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if len(sizes) > first:
        yield batch.slice(first)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes, so that memory does
    not depend on how long the texts are."""
    for batch in batches:
        yield from slices(batch, pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist(), limit)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two columns of one orderable type, a link per row in either
    direction; rows with a null end or equal ends are ignored.  Returns
    ``node, component``.  Alternates the large-star and small-star steps: each
    hangs a node's neighbours on its smallest neighbour, until every component
    is a star.  Steps are stored tables, so links never reach the driver and
    a hub node is only ever pre-aggregated or joined.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a != b).distinct(), "links")
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == mark or seen[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        mark = seen
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = stored(small.union(low.select("u", "low")).distinct(), "links")
