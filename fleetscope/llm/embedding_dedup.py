"""Near-duplicate embeddings through Euclidean p-stable hashing.

Normalised vectors are projected on random Gaussian directions, the shifted
projections are cut into cells of one width, and the cells of several
projections together name a bucket.  Vectors that share a bucket in any of
several tables become candidates if the signs of enough projections agree, and
the exact cosine decides.  The signs travel with each bucket entry, so that
unrelated vectors in a crowded bucket are told apart where they meet and no
row is written for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import connected_components, stored

# With these, a pair at cosine 0.93 shares a bucket in one of the tables with
# a chance of 0.997, and a pair at 0.95 with 0.9998.
TABLES, PROJECTIONS, WIDTH = 32, 14, 2.5
# Signs kept of each vector.
SIGNS = 64


def most_unlike_signs(threshold: float) -> int:
    """Differing signs that a pair at cosine ``threshold`` stays within: each
    differs with a chance of angle / pi, and five standard deviations are left."""
    chance = math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    return math.ceil(SIGNS * chance + 5 * math.sqrt(SIGNS * chance * (1 - chance)))


def bucket_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, tables: int, projections: int, width: float, seed: int) -> DataFrame:
    """Each row with its vector, norm, content digest, a bucket per table and the
    signs of further projections.  A vector that is null, empty, zero or not
    finite has no norm, no bucket and no signs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple] = {}
        for batch in batches:
            norms, buckets, signs = [], [], []
            for values in batch.column(2):
                x = np.array([np.nan if v is None else v for v in values.as_py() or []], np.float64)
                norm = float(np.sqrt(x @ x))
                if not (np.isfinite(norm) and norm > 0):
                    norms.append(None)
                    buckets.append(None)
                    signs.append(None)
                    continue
                if len(x) not in planes:
                    rng = np.random.default_rng([seed, len(x)])
                    planes[len(x)] = (
                        rng.standard_normal((len(x), tables * projections)), rng.uniform(0, width, tables * projections),
                        rng.integers(1, 1 << 62, (tables, projections), np.int64) | 1, rng.integers(0, 1 << 62, tables, np.int64),
                        rng.standard_normal((len(x), SIGNS)))
                axes, shift, mix, base, sides = planes[len(x)]
                cells = np.floor((x / norm @ axes + shift) / width).astype(np.int64).reshape(tables, projections)
                norms.append(norm)
                buckets.append((cells * mix).sum(1) + base)
                signs.append(int(np.packbits(x @ sides > 0).view(np.int64)[0]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms, pa.float64()), pa.array(buckets, pa.list_(pa.int64())), pa.array(signs, pa.int64())],
                ["id", "label", "vector", "norm", "buckets", "signs"])

    narrow = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).alias("vector"))
    rows = narrow.mapInArrow(run, f"id long, label string, vector {narrow.schema['vector'].dataType.simpleString()}, norm double, buckets array<long>, signs long")
    return rows.withColumn("digest", F.when(F.col("norm").isNotNull(), F.sha2(F.to_json(F.struct("label", "vector")), 256)))


def candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: the classes that share a label and a bucket and differ in few signs."""
    posts = classes.select("rep", "label", "signs", F.posexplode("buckets").alias("table", "bucket")).select(
        "rep", "signs", F.xxhash64("label", "table", "bucket").alias("place"))
    return posts.alias("l").join(posts.alias("r"), F.expr(
        f"l.place = r.place AND l.rep < r.rep AND bit_count(l.signs ^ r.signs) <= {most_unlike_signs(threshold)}")).select(
        F.col("l.rep").alias("a"), F.col("r.rep").alias("b")).distinct()


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93,
    tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH, seed: int = 7,
) -> DataFrame:
    """Links and component of every vector: ``id, n_links, component``.

    Two vectors link if their labels are equal and not null and their cosine,
    in double precision, is at least ``threshold``.  ``n_links`` counts linked
    rows; ``component`` is the smallest id reachable over links, the row's own
    included.  Equal vectors of one label form a class first; only classes are
    compared, so copies cost nothing.  Null, empty, zero or non-finite vectors
    and rows without label link with nothing, and neither do vectors of
    unequal length.  Ids are taken as unique; other columns are ignored.
    """
    rows = stored(bucket_rows(vectors, id_col, vector_col, label_col, tables, projections, width, seed), "vectors")
    able = rows.where("norm IS NOT NULL AND label IS NOT NULL AND id IS NOT NULL")
    classes = stored(able.groupBy("digest").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.any_value("label").alias("label"),
        F.any_value("vector").alias("vector"), F.any_value("norm").alias("norm"), F.any_value("buckets").alias("buckets"),
        F.any_value("signs").alias("signs")), "classes")
    found = candidate_pairs(classes, threshold)
    side = lambda name: classes.select(F.col("rep").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("label", "vector", "norm", "copies")))
    dot = F.aggregate(F.zip_with("vector_a", "vector_b", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)
    pairs = stored(found.join(side("a"), "a").join(side("b"), "b").where(
        (F.col("label_a") == F.col("label_b")) & (F.size("vector_a") == F.size("vector_b")) & (dot / (F.col("norm_a") * F.col("norm_b")) >= threshold),
    ).select("a", "b", "copies_a", "copies_b"), "pairs")
    counts = pairs.select(F.col("a").alias("rep"), F.col("copies_b").alias("n")).union(
        pairs.select("b", "copies_a")).groupBy("rep").agg(F.sum("n").alias("n"))
    named = classes.select("digest", "rep", "copies").join(counts, "rep", "left").join(
        connected_components(pairs.select("a", "b")).withColumnRenamed("node", "rep"), "rep", "left").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    known = F.when(F.col("label").isNotNull() & F.col("id").isNotNull(), F.col("digest"))
    return rows.select("id", known.alias("digest")).join(named, "digest", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
