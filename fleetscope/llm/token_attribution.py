"""Token counts for the parts of a document.

A document is encoded once, as a whole, because parts encoded on their own
would give other tokens at their edges.  The tokens' offsets are then joined
with the intervals of the parts (fields, sections, lines), both in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.byte_bpe import character_classes, encode_texts, read_ranks, token_lengths
from fleetscope.llm.common import text_slices

RULES = ("first", "share")


def lines_of(text: Column) -> Column:
    """The lines of a text, each with its line end, as parts of a document."""
    return F.split(text, r"(?<=\n)")


def attribute(token_edges: np.ndarray, part_edges: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each part.  A token over a boundary goes to the part that has
    its first byte, or is shared out by the bytes that each part has of it."""
    if rule == "first":
        return np.diff(np.searchsorted(token_edges[:-1], part_edges)).astype(np.float64)
    return np.diff(np.interp(part_edges, token_edges, np.arange(len(token_edges))))


def part_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", parts_col: str = "parts", rule: str = "first") -> DataFrame:
    """``id, part, n_bytes, n_tokens`` for every part of every document.

    ``parts`` is an array of texts that make up the document when joined.  The
    counts of its parts add up to the document's tokens.  Null parts are empty
    and empty parts have no tokens; a document without parts gives no row;
    repeated rows stay repeated.  Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = read_ranks(ranks_path)
    tables = docs.sparkSession.sparkContext.broadcast((ranks, token_lengths(ranks), character_classes(), {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            parts = [[p or "" for p in row or []] for row in batch.column(2).to_pylist()]
            _, ends, offsets = encode_texts(["".join(p) for p in parts], *tables.value)
            keys, places, sizes, counts = [], [], [], []
            for key, row, first, last in zip(batch.column(1).to_pylist(), parts, offsets, offsets[1:]):
                bytes_of = np.fromiter((len(p.encode()) for p in row), np.int64, len(row))
                edges = np.append(0, np.cumsum(bytes_of))
                keys.extend([key] * len(row))
                places.append(np.arange(len(row)))
                sizes.append(bytes_of)
                counts.append(attribute(np.append(0, ends[first:last]), edges, rule))
            joined = [np.concatenate(c) if c else np.empty(0) for c in (places, sizes, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), *(pa.array(c).cast(t) for c, t in zip(joined, (pa.int32(), pa.int64(), pa.float64())))],
                ["id", "part", "n_bytes", "n_tokens"])

    size = F.array_join(F.col(parts_col), "")
    narrow = docs.select(size.alias("whole"), F.col(id_col).cast("long").alias("id"), F.col(parts_col).cast("array<string>").alias("parts"))
    return narrow.mapInArrow(run, "id long, part int, n_bytes long, n_tokens double")
