"""Collocations by set-oriented phrase mining.

Word occurrences are a stored relation, sorted by piece (the words between two
punctuation marks) and position.  Occurrences of longer phrases come from
joining occurrences of one piece at adjacent positions.  The phrases are
counted over all documents, and only occurrences of frequent phrases are
extended again.

The relation is stored as one row for each stretch of a document.  Both sides of
a join are then in the same row and sorted, so a merge needs no shuffle; only
phrases with their counts are shuffled.  Frequent phrases go back to the
occurrences as a bitmap of fixed size.  It lets every frequent phrase through;
what passes by accident falls out at the next count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import arrow_rows, slices, stored, text_slices

BLANKS = b" \t"
PIECE_ENDS = b".,;:!?\n\v\f\r"
# Words of a document that one row of the relation counts.
RUN_WORDS = 1 << 16
# Words that a Python worker handles at once.
SLICE_WORDS = 1 << 18
# Bits of a bitmap of frequent phrases: 4 MB.
FILTER_BITS = 25

_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)] = 1
_KIND[list(PIECE_ENDS)] = 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and piece number of every word, and the words with A-Z in lower case."""
    texts = pc.fill_null(texts, "")
    bounds = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)))
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    kind = _KIND[data]
    letter = kind == 0
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first & letter)
    rows = np.searchsorted(bounds, starts, "right") - 1
    pieces = np.cumsum(kind == 2)[starts] + rows
    offsets = np.append(np.cumsum(letter)[starts] - 1, letter.sum()).astype(np.int32)
    return rows, pieces.astype(np.int32), pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[letter]]))


def occurrences(docs: DataFrame, text_col: str, lang_col: str, overlap: int) -> DataFrame:
    """``lang, own, pieces, sizes, words``: for the words of a stretch of a document
    the number of their piece and their length, as packed integers, and their
    text without anything between.  The first ``own`` words belong to the row; up
    to ``overlap`` more are copies of the words that follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            rows, pieces, words = split_words(part.column(1))
            bounds = np.frombuffer(words.buffers()[1], np.int32)
            sizes, text = np.diff(bounds), memoryview(words.buffers()[2])
            ends = np.searchsorted(rows, np.arange(part.num_rows), "right").tolist()
            cuts = [(row, min(RUN_WORDS, end - at), at, min(at + RUN_WORDS + overlap, end))
                    for row, (first, end) in enumerate(zip([0, *ends], ends)) for at in range(first, end, RUN_WORDS)]
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array([c[0] for c in cuts], pa.int64())), pa.array([c[1] for c in cuts], pa.int64()),
                *(pa.array([column[a:b].tobytes() for *_, a, b in cuts], pa.binary()) for column in (pieces, sizes)),
                pa.array([bytes(text[bounds[a]:bounds[b]]) for *_, a, b in cuts], pa.binary())], ["lang", "own", "pieces", "sizes", "words"])

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "lang string, own long, pieces binary, sizes binary, words binary")


def _hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def _extended(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word; the product wraps at 64 bits."""
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + following


def phrase_counts(found: DataFrame, length: int, frequent: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, f`` for the phrases of ``length`` words whose shorter phrases
    all pass the bitmaps ``frequent``, one for each shorter length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, whole.column(1).to_pylist(), SLICE_WORDS)):
            joined = [b"".join(v.as_buffer() for v in column) for column in batch.columns[2:]]
            pieces, bounds = np.frombuffer(joined[0], np.int32), np.cumsum(np.frombuffer(b"\0\0\0\0" + joined[1], np.int32), dtype=np.int32)
            words = pa.StringArray.from_buffers(len(pieces), pa.py_buffer(bounds), pa.py_buffer(joined[2]))
            sizes = pc.binary_length(batch.column(2)).to_numpy() // 4
            row = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            coded, lang = words.dictionary_encode(), batch.column(0).dictionary_encode()
            word = coded.indices.to_numpy().astype(np.int64)
            code = lang.indices.to_numpy().astype(np.int64)[row] << 32 | word
            value = _hashes(coded.dictionary.to_pylist())[word]
            hashes = _extended(_hashes(lang.dictionary.to_pylist())[lang.indices.to_numpy()][row], value)
            next_to = (row[1:] == row[:-1]) & (pieces[1:] == pieces[:-1])
            alive = np.ones(len(row), bool)
            for size, bitmap in enumerate(frequent, 1):
                alive &= (bitmap[hashes >> np.uint64(70 - FILTER_BITS)] >> (hashes >> np.uint64(64 - FILTER_BITS) & np.uint64(63)) & np.uint64(1)).astype(bool)
                # Occurrences at adjacent positions of a piece make one that is a word longer.
                alive = np.append(alive[:-1] & alive[1:] & next_to, False)
                at = np.flatnonzero(alive)
                dense = np.unique(code[at], return_inverse=True)[1]
                code, longer = np.zeros_like(code), np.zeros_like(hashes)
                code[at] = dense << 32 | word[at + size]
                longer[at] = _extended(hashes[at], value[at + size])
                hashes = longer
            at = np.flatnonzero(alive & (place < batch.column(1).to_numpy()[row]))
            first, counts = np.unique(code[at], return_index=True, return_counts=True)[1:]
            at = at[first]
            phrase = pc.binary_join_element_wise(*(words.take(pa.array(at + i)) for i in range(length)), " ")
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[at])), phrase, pa.array(counts.astype(np.int64))], ["lang", "phrase", "f"])

    return found.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def phrase_bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase in ``lang, phrase``; always 2 ** FILTER_BITS bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _hashes(batch.column(0).to_pylist())
            words = [p.split(" ") for p in batch.column(1).to_pylist()]
            for i in range(max(map(len, words), default=0)):
                hashes = _extended(hashes, _hashes([w[i] for w in words]))
            bit = np.uint64(1) << (hashes >> np.uint64(64 - FILTER_BITS) & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((hashes >> np.uint64(70 - FILTER_BITS)).astype(np.int64)), pa.array(bit.view(np.int64))], ["slot", "bits"])

    rows = phrases.select("lang", "phrase").mapInArrow(run, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bitmap[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)), exact for counts up to 10^15."""
    wide = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def _part(first: int, count: int, length: int) -> Column:
    """Words ``first`` to ``first + count - 1`` of a phrase of ``length`` words."""
    return F.substring_index(F.substring_index("phrase", " ", first + count), " ", -count) if first + count < length else F.substring_index("phrase", " ", -count)


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, min_count: int = 10, absorb_percent: int = 50, top: int = 2000,
) -> DataFrame:
    """The strongest phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to ``longest`` words of one piece and occurs at least
    ``min_count`` times (``a``).  Its score compares that with the counts ``l``
    and ``r`` of its parts at the weakest cut.  A phrase is left out if a longer
    frequent phrase holds it in ``absorb_percent`` of its occurrences or more.
    ``n`` counts the words of the language.  A-Z count as lower case; a missing
    language is ``und``; null and empty texts have no words.  Repeated rows count
    each time; other columns are ignored.
    """
    found = stored(occurrences(docs, text_col, lang_col, longest - 1), "occurrences")
    levels, bitmaps = {}, []
    for length in range(1, longest + 1):
        with arrow_rows(docs.sparkSession, 1000):
            levels[length] = stored(phrase_counts(found, length, bitmaps).where(F.col("f") >= min_count), "phrases")
        if length < longest:
            bitmaps = [*bitmaps, phrase_bitmap(levels[length])]

    kept = []
    for length in range(2, longest + 1):
        rows = levels[length].withColumnRenamed("f", "a")
        for cut in range(1, length):
            for side, first, count in (("l", 0, cut), ("r", cut, length - cut)):
                rows = rows.withColumn("part", _part(first, count, length)).join(levels[count].toDF("lang", "part", f"{side}{cut}"), ["lang", "part"])
        holders = [levels[more].select("lang", _part(first, length, more).alias("phrase"), "f")
                   for more in range(length + 1, longest + 1) for first in range(more - length + 1)]
        if holders:
            most = reduce(DataFrame.union, holders).groupBy("lang", "phrase").agg(F.max("f").alias("most"))
            rows = rows.join(most, ["lang", "phrase"], "left").where(F.col("most").isNull() | (F.col("most") * 100 < F.col("a") * absorb_percent))
        weakest = F.array_min(F.array(*[
            F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
            for k in range(1, length)]))
        kept.append(rows.select("lang", "phrase", "a", weakest.alias("weakest")).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")
    best = reduce(DataFrame.union, kept).withColumn("rank", rank).where(F.col("rank") <= top)
    totals = found.groupBy("lang").agg(F.sum("own").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
