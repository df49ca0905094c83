"""Phrase mining against a count of every phrase in plain Python."""

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetscope.llm import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def counted(rows, longest, min_count, absorb_percent, top):
    """The same result from phrase counts held in memory."""
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if a >= min_count}
        most = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    most[p[i:i + size]] = max(most[p[i:i + size]], a)
        best = []
        for p, a in frequent.items():
            if len(p) == 1 or (most[p] and 100 * most[p] >= absorb_percent * a):
                continue
            score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def rows_of(spark, rows, **options):
    docs = spark.createDataFrame([(t, lang, 1, "w1") for t, lang in rows], "text string, lang string, n int, w1 string")
    return sorted(tuple(r) for r in collocations.collocations(docs, **options).collect())


@pytest.fixture(scope="module")
def prose():
    # Made up for the tests: few words, so that phrases repeat and overlap.
    rng = np.random.default_rng(3)
    words = ["a", "A", "b", "Bé", "c", "É", "é", "dd", " x"]
    ends = [" ", " ", " ", "\t ", ", ", ".\n", " ", "  "]
    texts = ["".join(words[rng.integers(len(words))] + ends[rng.integers(len(ends))] for _ in range(rng.integers(1, 80))) for _ in range(60)]
    return [(t, ["en", "fr", None, "und"][i % 4]) for i, t in enumerate(texts)] + [(None, "en"), ("", "xx"), (" \t . , ", None), (texts[0], "en")]


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 7), (2, 2000)])
def test_equals_counting_every_phrase(spark, prose, longest, top):
    options = dict(longest=longest, min_count=3, absorb_percent=50, top=top)
    assert rows_of(spark, prose, **options) == counted(prose, **options)


def test_a_long_piece_is_cut_without_losing_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RUN_WORDS", 5)
    rows = [("a b c d " * 40, "en"), ("a b c d", "en"), ("x " * 11, "en")]
    options = dict(longest=3, min_count=2, absorb_percent=50, top=100)
    assert rows_of(spark, rows, **options) == counted(rows, **options)


def test_scores_are_exact_beyond_64_bits(spark):
    wide = spark.createDataFrame([(3_000_000_019, 3_000_000_021, 3_000_000_023)], "a long, l long, r long")
    a, left, right = wide.first()
    assert wide.select(collocations._score(wide.a, wide.l, wide.r)).first()[0] == 1_000_000 * a * a // (left * right)


def test_no_documents(spark):
    assert rows_of(spark, []) == []
