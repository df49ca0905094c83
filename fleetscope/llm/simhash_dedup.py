"""SimHash near-duplicates through an inverted index on byte positions.

A 64-bit fingerprint has eight byte positions.  Two fingerprints that differ
in at most ``d`` bits agree in at least ``8 - d`` whole bytes.  The index
posts each distinct fingerprint under small sets of positions, chosen so that
any pair with enough equal bytes meets in at least one list.  A pair that
meets is tallied over all eight positions, kept only with the guaranteed
number of equal bytes, and then verified by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import connected_components, stored, text_slices

BYTES = 8
SEED = 42


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text: lower-case A-Z, split at ASCII white space, hash
    every run of ``shingle`` words (all words if there are fewer) with XXH64,
    and set each bit that more than half of the hashes have.  No word: 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    runs = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist())
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in runs), np.uint64, len(words) - span + 1)
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            prints = np.array([text_fingerprint(t, shingle) for t in part.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, fingerprint long")


def position_sets(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any ``matches`` equal positions hold one.

    From four equal bytes on, triples suffice: with the positions in three
    classes, take every triple inside a class, and every pair of a class with
    one position of the next class.  That is 20 triples of the 56.
    """
    if matches < 4:
        return [(p,) for p in range(BYTES)]
    group = [p % 3 for p in range(BYTES)]

    def taken(triple: tuple[int, ...]) -> bool:
        kinds = [group[p] for p in triple]
        return len(set(kinds)) == 1 or any(kinds.count(k) == 2 and kinds.count((k + 1) % 3) == 1 for k in range(3))

    return [t for t in combinations(range(BYTES), 3) if taken(t)]


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


def linked_fingerprints(classes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a, b`` of class ids whose fingerprints differ in at most
    ``max_distance`` bits.  ``classes`` holds ``fingerprint, rep``, a row for
    each distinct fingerprint.  Every pair comes from one posting list only."""
    if not 0 <= max_distance < BYTES:
        raise ValueError("max_distance must be from 0 to 7")
    matches = BYTES - max_distance
    sets = position_sets(matches)
    masks = [_mask(s) for s in sets]
    posts = F.array(*(F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)))
    postings = classes.where("rep IS NOT NULL").select("rep", "fingerprint", F.inline(posts))
    left, right = postings.alias("l"), postings.alias("r")
    differ = "(l.fingerprint ^ r.fingerprint)"
    tally = " + ".join(f"if(({differ} & {_mask((p,))}L) = 0, 1, 0)" for p in range(BYTES))
    first_list = " AND ".join(f"(l.list <= {i} OR ({differ} & {m}L) != 0)" for i, m in enumerate(masks[:-1]))
    return left.join(
        right,
        F.expr("l.list = r.list AND l.part = r.part AND l.rep < r.rep")
        & F.expr(f"{tally} >= {matches}") & F.expr(f"bit_count({differ}) <= {max_distance}") & F.expr(first_list),
    ).select(F.col("l.rep").alias("a"), F.col("r.rep").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Near-duplicate class of every row: ``id, fingerprint, component``.

    ``component`` is the smallest id that can be reached over links of at most
    ``max_distance`` differing bits.  Equal fingerprints are one class before
    any pair is formed, so copies never multiply.  Null or wordless texts have
    the fingerprint 0 and link like any other.  Repeated rows stay repeated.  A
    row without id gets its group's smallest id, or null if no row has one.
    Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("rep"))
    components = connected_components(linked_fingerprints(classes, max_distance))
    named = classes.join(components, classes.rep == components.node, "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
