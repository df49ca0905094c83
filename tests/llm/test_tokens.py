"""Byte-level BPE against an independent tokenizer, and token attribution."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.llm import byte_bpe, token_attribution
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = byte_bpe.read_ranks(byte_bpe.rank_file())
OTHER = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
TABLES = (RANKS, byte_bpe.token_lengths(RANKS), byte_bpe.character_classes())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'srevmdlt1aé漢🙂! "), st.characters(exclude_categories=["Cs"]))), max_size=5))
def test_ids_equal_those_of_another_tokenizer(texts):
    ids, ends, offsets = byte_bpe.encode_texts(texts, *TABLES, {})
    for text, first, last in zip(texts, offsets, offsets[1:]):
        assert ids[first:last].tolist() == OTHER.encode_ordinary(text)
        assert (ends[last - 1] if last > first else 0) == len(text.encode())


def test_long_slices_are_merged_alike():
    rng = np.random.default_rng(1)
    for letters in ("ab", "aeinrst", "x"):
        text = "".join(rng.choice(list(letters), 3000))
        assert byte_bpe.encode_texts([text], *TABLES, {})[0].tolist() == OTHER.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark, odd_docs):
    encoded = byte_bpe.encode(odd_docs, byte_bpe.rank_file())
    for keep in (False, True):
        back = byte_bpe.decode(encoded.select("id", "ids"), byte_bpe.rank_file(), keep_ids=keep)
        assert ("ids" in back.columns) == keep
        found = sorted((r.id is None, r.id or 0, bytes(r.bytes)) for r in back.collect())
        assert found == sorted((r.doc_id is None, r.doc_id or 0, (r.text or "").encode()) for r in odd_docs.collect())
    assert byte_bpe.encode(odd_docs.limit(0), byte_bpe.rank_file()).count() == 0


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_parts_share_the_tokens_of_their_document(spark, odd_docs, rule):
    docs = odd_docs.where("doc_id IS NOT NULL").distinct().withColumn("parts", token_attribution.lines_of(F.col("text")))
    docs = docs.union(spark.createDataFrame([(99, "", "", 0.0, ["un", None, "", "believ", "able"])], "doc_id long, text string, id string, word double, parts array<string>"))
    found = token_attribution.part_tokens(docs, byte_bpe.rank_file(), rule=rule).groupBy("id").agg(F.sum("n_tokens"), F.sum("n_bytes"))
    sums = {r[0]: r[1:] for r in found.collect()}
    for row in docs.collect():
        text = "".join(p or "" for p in row.parts or [])
        if row.parts:
            assert sums[row.doc_id] == pytest.approx((len(OTHER.encode_ordinary(text)), len(text.encode())))


def test_a_token_over_a_boundary():
    assert token_attribution.attribute(np.array([0, 4, 6]), np.array([0, 3, 6]), "first").tolist() == [1, 1]
    assert token_attribution.attribute(np.array([0, 4, 6]), np.array([0, 3, 6]), "share").tolist() == [0.75, 1.25]
