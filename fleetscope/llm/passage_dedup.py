"""Passages that near-duplicate a passage of an earlier document, found with
compact windows.

A document is its sequence of word shingles.  Under one min-hash function all
subsequences whose smallest hash sits at the same position form a compact
window: any subsequence that begins between ``left`` and ``centre`` and ends
between ``centre`` and ``right`` has that signature.  The windows are the nodes
of a Cartesian tree over the hashes, and only those long enough to hold a
passage are kept, about two per passage length of text.

Documents are joined by signature, each with the earliest one that has it, so a
passage in n documents gives n - 1 links.  Where enough hash functions agree,
the windows of both texts are joined again where they stand, and the texts
around overlapping windows are compared.

That earliest document may hold only an excerpt, too short to count, of what
two later ones share.  So where all signatures of a stretch occur in other
documents too, and the stretch is not yet known as a copy, its runs of words are
joined as they are: an exactly repeated passage is always found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import stored, text_slices

WORD = re.compile(r"\S+")
# Odd multipliers, one for each min-hash function.
HASHES = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
POSITION = np.uint64((1 << 24) - 1)
# Shingles handled at once in a very long text.
SEGMENT = 1 << 20


def shingle_hashes(words: list[str], size: int) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    single = np.fromiter(map(digest, words), np.uint64, len(words))
    count = max(len(words) - size + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = (mixed ^ single[i : i + count]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def run_hashes(hashes: np.ndarray, words: int, shingle: int) -> np.ndarray:
    """A hash of every run of ``words`` words, from those of its shingles."""
    count = max(len(hashes) - (words - shingle), 0)
    mixed = np.zeros(count, np.uint64)
    for i in (*range(0, words - shingle, shingle), words - shingle):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def compact_windows(hashes: np.ndarray, least: int) -> tuple[list[int], list[int], list[int]]:
    """``left, centre, right`` of every compact window of at least ``least``
    elements.  Of equal hashes the first counts as the smallest."""
    if len(hashes) < least:
        return [], [], []
    low = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < least:
        step = min(span, least - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    # The smallest element of each stretch of that length: exactly the tree's
    # nodes with a large enough subtree, and so all their ancestors too.
    low = low[np.append(True, low[1:] != low[:-1])]
    centre = (low & POSITION).astype(np.int64).tolist()
    values, left, right, open_nodes = low.tolist(), [], [len(hashes) - 1] * len(low), []
    for i, value in enumerate(values):
        while open_nodes and values[open_nodes[-1]] > value:
            right[open_nodes.pop()] = centre[i] - 1
        left.append(centre[open_nodes[-1]] + 1 if open_nodes else 0)
        open_nodes.append(i)
    return left, centre, right


def text_windows(hashes: np.ndarray, least: int) -> np.ndarray:
    """Compact windows of one text under all hash functions, one per row:
    signature, left, centre and right in shingle positions.  The lowest two
    bits of a signature name its function."""
    found = [np.empty((0, 4), np.int64)]
    for first in range(0, max(len(hashes) - least + 1, 0), SEGMENT):
        piece = hashes[first : first + SEGMENT + least - 1]
        for function, mix in enumerate(HASHES):
            mixed = piece * mix
            mixed ^= mixed >> np.uint64(29)
            left, centre, right = (np.array(side, np.int64) for side in compact_windows(mixed, least))
            signature = (mixed[centre].view(np.int64) & ~3) | function
            found.append(np.column_stack((signature, left + first, centre + first, right + first)))
    return np.concatenate(found)


def signatures(docs: DataFrame, words: int, shingle: int) -> DataFrame:
    """``id, signature``: the different signatures of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            found = [
                np.unique(text_windows(shingle_hashes((text or "").lower().split(), shingle), words - shingle + 1)[:, 0])
                for text in part.column(1).to_pylist()]
            ids = np.repeat(part.column(0).to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(found))], ["id", "signature"])

    return docs.mapInArrow(run, "id long, signature long")


def shared_runs(windows: np.ndarray, shared: np.ndarray, count: int, reach: int) -> np.ndarray:
    """For each of ``count`` runs of ``reach + 1`` shingles, whether its
    signatures under all hash functions are among ``shared``."""
    _, left, centre, right = windows[np.isin(windows[:, 0], shared)].T
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.maximum(left, centre - reach), 1)
    np.add.at(change, np.minimum(centre, right - reach) + 1, -1)
    return np.cumsum(change[:-1]) == len(HASHES)


def shared_windows(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Pairs of windows with equal signature: function, left, centre, right,
    and left, right and centre of the other window, of which the first is taken."""
    theirs = theirs[np.unique(theirs[:, 0], return_index=True)[1]]
    at = np.minimum(np.searchsorted(theirs[:, 0], mine[:, 0]), len(theirs) - 1)
    same = theirs[at, 0] == mine[:, 0]
    return np.column_stack((mine[same, 0] & 3, mine[same, 1:], theirs[at[same]][:, [1, 3, 2]]))


def among(values: np.ndarray, others: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in ``others``; both are positions in ``mark``,
    which is all false before and after."""
    mark[others] = True
    found = mark[values]
    mark[others] = False
    return found


def jaccard(passage: np.ndarray, stretch: np.ndarray, mark: np.ndarray) -> float:
    """Similarity of a set of shingles to a stretch of text, which is first cut
    back to where it begins and ends with one of them."""
    hit = np.flatnonzero(among(stretch, passage, mark))
    if not len(hit):
        return 0.0
    stretch = np.unique(stretch[hit[0] : hit[-1] + 1])
    match = np.count_nonzero(among(stretch, passage, mark))
    return match / (len(passage) + len(stretch) - match)


def common_passages(
    text: str, other: tuple[np.ndarray, np.ndarray], words: int, shingle: int, similarity: float, agree: int,
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Character spans of ``text`` that near-duplicate a passage of another
    text, given as its shingle hashes and its windows, and those that repeat
    one exactly.

    An anchor is a pair of windows with equal signature.  It counts if windows
    of ``agree`` hash functions overlap it on both sides.  Around its centre,
    runs of shingles that also occur in the other window are joined over short
    gaps; the stretch is taken if it has enough words and its shingles reach
    the Jaccard similarity to the other text around the same anchor, else the
    unbroken run around the centre if that does.
    """
    places = [m.span() for m in WORD.finditer(text)]
    mine, theirs = shingle_hashes(text.lower().split(), shingle), other[0]
    table = shared_windows(text_windows(mine, words - shingle + 1), other[1])
    # Shingles by number, so that sets of them are marks in one array.
    distinct, number = np.unique(np.concatenate((mine, theirs)), return_inverse=True)
    numbers, other_numbers, mark = number[: len(mine)], number[len(mine) :], np.zeros(len(distinct), bool)
    spans: list[tuple[int, int]] = []
    for _, left, centre, right, other_left, other_right, other_centre in table[np.argsort(table[:, 1] - table[:, 3], kind="stable")].tolist():
        if any(a <= centre <= b - shingle for a, b in spans):
            continue
        near = (table[:, 1] <= right) & (table[:, 3] >= left) & (table[:, 4] <= other_right) & (table[:, 5] >= other_left)
        if len(set(table[near, 0].tolist())) < agree:
            continue
        window, source = numbers[left : right + 1], other_numbers[other_left : other_right + 1]
        shared = np.flatnonzero(among(window, source, mark))
        if not len(shared):
            continue
        for gap in (2 * shingle, 1):
            breaks = np.flatnonzero(np.diff(shared) > gap)
            at = np.searchsorted(shared[breaks], centre - left) if len(breaks) else 0
            low = shared[breaks[at - 1] + 1] if at else shared[0]
            high = shared[breaks[at]] if at < len(breaks) else shared[-1]
            if high - low + shingle < words:
                continue
            passage = np.unique(window[low : high + 1])
            # Where the passage stands in the other text if no words were added
            # there, then with room for added words.  A second copy close by
            # must not count against the first.
            start = other_centre - other_left - (centre - left - low)
            if any(
                jaccard(passage, source[max(start - room, 0) : max(start + high - low + room + 1, 0)], mark) >= similarity
                for room in (0, 2 * shingle, high - low)
            ):
                spans.append((int(left + low), int(left + high + shingle)))
                break
    same = np.isin(run_hashes(mine, words, shingle), run_hashes(theirs, words, shingle))
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False)).reshape(-1, 2)
    exact = [(a, b + words - 1) for a, b in edges.tolist()]
    return tuple([(places[a][0], places[b - 1][1]) for a, b in found] for found in (spans, exact))


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 50, shingle: int = 5, similarity: float = 0.8, agree: int = 2,
) -> DataFrame:
    """``id, spans``: for each document that has any, the character spans
    (start, end exclusive; merged, in order) that near-duplicate a passage of a
    document with a smaller id, each with ``others``, the ids of the earlier
    documents that it, or a part merged into it, was found in.

    Passages have at least ``words`` words, compared without regard to case or
    spacing, and a Jaccard similarity of at least ``similarity`` over shingles
    of ``shingle`` words.  The occurrence in the smallest id is never reported,
    so removing all spans keeps one copy.  Repeats inside one document are left
    alone.  Null and short texts have no passages; rows without id take no part;
    rows that share an id are compared with other ids only.  Other columns are
    ignored.

    Exact repeats are always found; those with changed words are found if
    windows of ``agree`` hash functions lead to the same earlier document.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    windows = stored(signatures(texts, words, shingle), "signatures")
    first = windows.groupBy("signature").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("last > other")
    shared = stored(windows.join(first, "signature").select("id", "signature", "other"), "shared")
    functions = F.bit_count(F.bit_or(F.expr("shiftleft(1, cast(signature & 3 as int))")))
    pairs = shared.where("id > other").groupBy("id", "other").agg(functions.alias("functions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ready = None, None
        for part in text_slices(batches, 1):
            keys, starts, ends, others, exact = [], [], [], [], []
            for key, text, name, other in zip(*(part.column(i).to_pylist() for i in range(4))):
                if known != (name, other):
                    hashes = shingle_hashes(other.lower().split(), shingle)
                    known, ready = (name, other), (hashes, text_windows(hashes, words - shingle + 1))
                for same, spans in enumerate(common_passages(text, ready, words, shingle, similarity, agree)):
                    for start, end in spans:
                        keys.append(key)
                        starts.append(start)
                        ends.append(end)
                        others.append(name)
                        exact.append(same == 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(others, pa.int64()), pa.array(exact, pa.bool_())],
                ["id", "start", "end", "other", "exact"])

    def open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            found = [np.empty((0, 4), np.int64)]
            for key, text, held, copied in zip(*(part.column(i).to_pylist() for i in range(4))):
                hashes = shingle_hashes(text.lower().split(), shingle)
                count = max(len(hashes) - (words - shingle), 0)
                wanted = shared_runs(text_windows(hashes, words - shingle + 1), np.array(held), count, words - shingle)
                if not wanted.any():
                    continue
                places = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
                start, end = places[:count, 0], places[words - 1 :, 1]
                for span in copied or []:
                    wanted[np.searchsorted(start, span["start"]) : np.searchsorted(end, span["end"], "right")] = False
                runs = run_hashes(hashes, words, shingle).view(np.int64)
                found.append(np.column_stack((np.full(count, key), start, end, runs))[wanted])
            ids, starts, ends, runs = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(runs)], ["id", "start", "end", "run"])

    # Both joins deal the same texts by id, so they are shuffled once.
    held = pairs.where(F.col("functions") >= agree).alias("p").join(texts.alias("t"), F.expr("p.id = t.id")).select("p.id", "t.text", "p.other")
    both = held.alias("h").join(texts.alias("o"), F.expr("h.other = o.id")).select("h.id", "h.text", "h.other", F.col("o.text").alias("other_text"))
    spans = stored(both.mapInArrow(run, "id long, start int, end int, other long, exact boolean"), "passages")

    # A run that an earlier text is known to have needs no row: that text, or
    # the one it has the run from, gives the row.
    copied = spans.where("exact").groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("copied"))
    held = shared.groupBy("id").agg(F.collect_set("signature").alias("held"), functions.alias("functions")).where(F.col("functions") == len(HASHES))
    runs = stored(
        texts.where("text IS NOT NULL").join(held.join(copied, "id", "left"), "id").select("id", "text", "held", "copied")
        .mapInArrow(open_runs, "id long, start int, end int, run long"), "runs")
    first = runs.groupBy("run").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("last > other")
    spans = spans.select("id", "start", "end", "other").union(runs.join(first, "run").where("id > other").select("id", "start", "end", "other"))
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end", "other"))), F.array().cast("array<struct<start:int,end:int,others:array<long>>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1).end >= s.start),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, s.end).alias("end"),
                F.array_union(F.element_at(done, -1).others, F.array(s.other)).alias("others"))))
        ).otherwise(F.concat(done, F.array(F.struct(s.start.alias("start"), s.end.alias("end"), F.array(s.other).alias("others"))))))
    return spans.groupBy("id").agg(merged.alias("spans"))


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of ``repeated_passages`` cut out of their texts;
    all rows and columns stay."""
    edges = F.concat(F.array(F.lit(0)), F.col("_spans.end")), F.concat(F.col("_spans.start"), F.array(F.length(text_col)))
    rest = F.array_join(F.zip_with(*edges, lambda a, b: F.substring(F.col(text_col), a + 1, b - a)), "")
    found = passages.select(F.col("id").alias("_id"), F.col("spans").alias("_spans"))
    return docs.join(found, docs[id_col] == found["_id"], "left").withColumn(
        text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(rest)).select(*docs.columns)
