"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut where the usual byte-level BPE split pattern would cut them:
contractions ('s 't 're 've 'm 'll 'd), letters, digits and other characters
with an optional blank in front, and white space, whose last character goes
with the word after it.  No regular expression runs.  Characters are mapped to
classes, and a scan over the classes finds the cuts: reading a character takes
the splitter from any state to the state named by that character, so a
composition of transitions is its last member and the scan is a shift by one.

Each distinct slice is merged once and then looked up.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import text_slices

LETTER, NUMBER, OTHER, SPACE = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Merged slices a worker remembers; at the limit it starts afresh.
MEMO_SIZE = 300_000
# From this many bytes on, a slice is merged with a heap.
LONG_SLICE = 200
NO_RANK = 1 << 62
# Text bytes encoded at once; the work space is many times as large.
ENCODE_BYTES = 1 << 19
# Texts decoded at once.
DECODE_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens, one with its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_lengths(ranks: dict[bytes, int]) -> np.ndarray:
    """Bytes of each token, by id."""
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return lengths


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    classes[WHITE_SPACE] = SPACE
    return classes


def cuts(codes: np.ndarray, heads: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where slices start in ``codes``, the code points of several texts one
    after the other; ``heads`` are the positions at which a text starts."""
    size = len(codes)
    kind = classes[codes]
    head = np.zeros(size + 3, bool)
    head[heads] = head[size:] = True
    before = np.empty(size, np.uint8)
    before[0], before[1:] = 255, kind[:-1]
    before[head[:size]] = 255
    after = np.full(size, SPACE, np.uint8)
    after[:-1] = kind[1:]
    after[head[1 : size + 1]] = SPACE
    start = (kind != before) | ((kind == SPACE) & (after != SPACE))
    blank = np.zeros(size, bool)
    blank[1:] = codes[:-1] == 0x20
    start &= ~(blank & (kind != SPACE) & (before != 255))
    quote = np.flatnonzero(start & (codes == 0x27))
    quote = quote[~head[quote + 1]]
    one, two = codes[quote + 1], np.append(codes, [0, 0])[quote + 2]
    two = np.where(head[quote + 2], 0, two)
    short = np.isin(one, [ord(c) for c in "stmd"])
    double = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    short, double = quote[short], quote[double]
    start[np.concatenate((short, double)) + 1] = False
    ends = np.concatenate((short + 2, double + 3))
    start[ends[ends < size]] = True
    return np.flatnonzero(start)


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one slice: merge the neighbours of lowest rank, leftmost
    first, until no two neighbours form a token."""
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    if len(piece) >= LONG_SLICE:
        return merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i : i + 2], NO_RANK) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) != NO_RANK:
        i = pairs.index(least)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
    return tuple(ranks[p] for p in parts)


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges for slices of any length, in n log n steps."""
    end = list(range(1, len(piece) + 1))
    previous = list(range(-1, len(piece) - 1))
    queue = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i : i + 2] in ranks]
    heapify(queue)
    while queue:
        _, i, stop = heappop(queue)
        middle = end[i]
        if middle in (0, len(piece)) or end[middle] != stop:
            continue  # one side has been merged since
        end[i], end[middle] = stop, 0
        if stop < len(piece):
            previous[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heappush(queue, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[previous[i] : stop])) is not None:
            heappush(queue, (rank, previous[i], stop))
    ids, i = [], 0
    while i < len(piece):
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return tuple(ids)


def encode_texts(texts: list[str], ranks: dict, lengths: np.ndarray, classes: np.ndarray, memo: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in one array, the end of each token in its text's
    UTF-8 bytes, and the number of tokens before each text and after the last."""
    line = "".join(texts)
    if not line:
        return np.empty(0, np.int32), np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    heads = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))))
    starts = cuts(codes, heads[heads < len(codes)], classes)
    width = np.ones(len(codes), np.int64)
    for limit in (0x80, 0x800, 0x10000):
        width += codes >= limit
    at = np.concatenate(([0], np.cumsum(width)))
    data, edges = line.encode(), at[np.append(starts, len(codes))].tolist()
    pieces = [data[a:b] for a, b in zip(edges, edges[1:])]
    if len(memo) > MEMO_SIZE:
        memo.clear()
    for piece in set(pieces) - memo.keys():
        memo[piece] = merge(piece, ranks)
    tokens = list(map(memo.__getitem__, pieces))
    ids = np.fromiter(chain.from_iterable(tokens), np.int32)
    before = np.concatenate(([0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))))
    offsets = before[np.searchsorted(starts, heads)]
    ends = np.cumsum(lengths[ids]) - np.repeat(at[heads[:-1]], np.diff(offsets))
    return ids, ends.astype(np.int32), offsets


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, ends``: the token ids of every text and where each token ends
    in the text's UTF-8 bytes.  Null and empty texts have no tokens.  Texts are
    encoded whole; special tokens are ordinary text.  Other columns of
    ``docs`` are ignored, repeated rows stay repeated."""
    ranks = read_ranks(ranks_path)
    # Fixed by the vocabulary; the last entry is each worker's own memory.
    tables = docs.sparkSession.sparkContext.broadcast((ranks, token_lengths(ranks), character_classes(), {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, ENCODE_BYTES):
            ids, ends, offsets = encode_texts([t or "" for t in part.column(1).to_pylist()], *tables.value)
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x)) for x in (ids, ends)]
            yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["id", "ids", "ends"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "bytes", keep_ids: bool = False) -> DataFrame:
    """``encoded`` with the bytes that its ids stand for, in place of the ids
    or, with ``keep_ids``, beside them; null ids give null.  An id outside the
    vocabulary fails the job."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_path).items()})
    columns = [c for c in encoded.columns if c not in (ids_col, bytes_col)]
    others = [*columns, ids_col] if keep_ids else columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            for first in range(0, len(batch), DECODE_ROWS):
                part = batch.slice(first, DECODE_ROWS)
                lists = part.column(part.schema.get_field_index(ids_col))
                texts = [None if ids is None else b"".join(map(token, ids.values.to_numpy().tolist())) for ids in lists]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(others))), pa.array(texts, pa.binary())], [*others, bytes_col])

    schema = encoded.select(*others).withColumn(bytes_col, F.lit(b"")).schema
    return encoded.select(*columns, ids_col).mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document: what
    two tokenizer runs must agree on, without keeping the ids."""
    encoded = encode(docs, ranks_path).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return decode(encoded, ranks_path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))
