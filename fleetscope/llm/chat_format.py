"""Chat formatting by columnar byte assembly.

A conversation becomes ``<|turn|>role<|text|>content<|end|>\\n`` for each of
its turns.  A batch of turns is laid out at once: the lengths of all segments
give their offsets in the output, and markers, roles and contents are
scattered to these places in one preallocated buffer, which becomes the Arrow
column without another copy.

Control strings inside roles and contents get a backslash after their first
character (one more if they have some already), so the markers stay unique and
every text can be read back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Starts of control strings of this and other common chat templates:
# <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(\||/?s>|/?INST\])"
ESCAPE, ESCAPED = r"([<\[])(\\*)" + CONTROL, re.compile(r"([<\[])\\(\\*)" + CONTROL)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def scatter(out: np.ndarray, places: np.ndarray, texts: pa.Array) -> None:
    """Copy each text of an Arrow column to its place in ``out``."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] > offsets[0]:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        shift = np.repeat(places - (offsets[:-1] - offsets[0]), np.diff(offsets))
        out[np.arange(len(data)) + shift] = data


def assemble(turns: pa.RecordBatch, learned: str) -> pa.RecordBatch:
    """Formatted text and loss mask of whole conversations, given as their
    turns in order: ``conversation, role, text``."""
    texts = [pc.replace_substring_regex(pc.fill_null(turns.column(i), ""), ESCAPE, r"\1\\\2\3") for i in (1, 2)]
    markers = [np.frombuffer(m.encode(), np.uint8) for m in (TURN, TEXT, END)]
    sizes, chars = (
        np.stack([np.full(len(turns), len(markers[0])), count(texts[0]), np.full(len(turns), len(markers[1])), count(texts[1]),
                  np.full(len(turns), len(markers[2]))], axis=1).astype(np.int64)
        for count in (pc.binary_length, pc.utf8_length))
    places = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    out = np.empty(int(sizes.sum()), np.uint8)
    for column, marker in zip((0, 2, 4), markers):
        out[places[:, column, None] + np.arange(len(marker))] = marker
    scatter(out, places[:, 1], texts[0])
    scatter(out, places[:, 3], texts[1])

    names = turns.column(0).to_pylist()
    heads = np.flatnonzero([i == 0 or names[i] != names[i - 1] for i in range(len(names))])
    edges = np.append(places[heads, 0], len(out))
    formatted = pa.LargeStringArray.from_buffers(len(heads), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out))
    begins = (np.cumsum(chars) - chars.ravel()).reshape(chars.shape)
    begins -= np.repeat(begins[heads, 0], np.diff(np.append(heads, len(names))))[:, None]
    taught = np.flatnonzero(pc.fill_null(pc.equal(turns.column(1), learned), False).to_numpy(zero_copy_only=False))
    groups = pa.array(np.searchsorted(taught, np.append(heads, len(names))), pa.int32())
    spans = [pa.ListArray.from_arrays(groups, pa.array(x)) for x in (begins[taught, 3], begins[taught, 3] + chars[taught, 3])]
    return pa.RecordBatch.from_arrays(
        [turns.column(0).take(pa.array(heads)), formatted.cast(pa.string()), *spans], ["conversation", "formatted", "loss_starts", "loss_ends"])


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted turns so that no conversation is spread over batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        names = batch.column(0).to_pylist()
        last = len(names) - 1
        while last and names[last - 1] == names[-1]:
            last -= 1
        if held and (last or names[0] != held[-1].column(0)[0].as_py()):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learned: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conversation, formatted, loss_starts,
    loss_ends``.

    The loss mask gives the spans, in characters of ``formatted``, of the
    contents of turns whose role is ``learned``.  Turns are ordered by
    ``turn_col``, nulls first; ties by role, then text.  Repeated rows are turns
    of their own.  Null roles and texts are empty; rows without id form one
    conversation.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_conversations(batches):
            yield assemble(batch.select([0, 2, 3]), learned)

    rows = turns.select(
        F.col(id_col).cast("long").alias("conversation"), F.col(turn_col).alias("turn"),
        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    return rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text").mapInArrow(
        run, "conversation long, formatted string, loss_starts array<long>, loss_ends array<long>")


def read_chats(formatted: DataFrame) -> DataFrame:
    """The inverse of ``format_chats``: ``conversation, turns, loss,
    formatted_chars``, with each turn's role and text, and the texts under the
    loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, loss, sizes = [], [], []
            for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                pairs = (turn[len(TURN) :].split(TEXT) for turn in text.split(END)[:-1])
                turns.append([{"role": unescape(role), "text": unescape(content)} for role, content in pairs])
                loss.append([unescape(text[a:b]) for a, b in zip(starts, ends)])
                sizes.append(len(text))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, kind), pa.array(loss, pa.list_(pa.string())), pa.array(sizes, pa.int64())],
                ["conversation", "turns", "loss", "formatted_chars"])

    return formatted.mapInArrow(run, "conversation long, turns array<struct<role string, text string>>, loss array<string>, formatted_chars long")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return for each what must
    equal its source: turns, and text under the loss mask, as digests."""
    back = read_chats(format_chats(turns))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    taught = F.array_join("loss", "")
    return back.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(taught).cast("long").alias("loss_chars"), F.sha2(taught, 256).alias("loss_sha256"), "formatted_chars")
