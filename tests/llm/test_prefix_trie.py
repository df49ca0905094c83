"""The prefix trie against rebuilt conversations held in memory."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from fleetscope.llm import jobs, prefix_trie


def brute(rows):
    """The trie by rebuilding every conversation as a list of (role, text)."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(role, text) for _, _, role, text in sorted(turns)] for c, turns in own.items()}
    nodes = defaultdict(lambda: {"members": [], "ends": [], "children": set()})
    for conv in sorted(own):
        head = zlib.crc32(str(conv).encode()) % 4
        turns = tuple(own.get(conv - conv % 20, [])[:head] + own[conv][head:])
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]]["members"].append(conv)
            if depth:
                nodes[turns[:depth - 1]]["children"].add(turns[:depth])
        nodes[turns]["ends"].append(conv)
    below = {}
    for prefix in sorted(nodes, key=len, reverse=True):
        node = nodes[prefix]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        below[prefix] = (sum(below[c][0] for c in node["children"]) or 1, sum(below[c][1] for c in node["children"]) + (len(node["members"]) - 1) * words)
    return sorted((n["members"][0], len(p), nodes[p[:-1]]["members"][0] if p else -1, len(n["members"]), len(n["children"]), *below[p],
                   hashlib.sha256(",".join(map(str, n["ends"])).encode()).hexdigest()) for p, n in nodes.items())


def trie(spark, rows, folder):
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS depth", "1 AS ref").write.parquet(f"{folder}/conversations.parquet")
    return sorted(tuple(-1 if v is None else v for v in r) for r in jobs.conversation_trie(spark, str(folder)).collect())


@pytest.fixture(scope="module")
def chats():
    # Made up for the tests: few different turns, so that many prefixes meet.
    rng = np.random.default_rng(2)
    texts = ["", None, "a b", "b\n c\td", "é 🙂", " "]
    rows = [(conv, turn, ["user", "assistant", None][rng.integers(3)], texts[rng.integers(len(texts))])
            for conv in range(3, 90) for turn in range(rng.integers(1, 9)) if conv != 40]
    return rows + [(95, None, "user", "first"), (95, 0, "user", "second"), (96, 1, "user", "twice"), (96, 1, "user", "twice")]


def test_equals_rebuilt_conversations(spark, chats, tmp_path):
    assert trie(spark, chats, tmp_path) == brute(chats)


def test_long_conversations_are_split(spark, monkeypatch, tmp_path):
    # Made up for the tests: each conversation leaves the one before it a turn later.
    monkeypatch.setattr(prefix_trie, "BLOCK", 4)
    split = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(split, "false")
    rows = [(c * 20, turn, "user", f"t{turn}" if turn < c * 3 else f"c{c} t{turn}") for c in range(9) for turn in range(60)]
    try:
        assert trie(spark, rows, tmp_path) == brute(rows)
    finally:
        spark.conf.set(split, "true")


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(tuple(-1 if v is None else v for v in r) for r in jobs.conversation_trie(spark, folder).collect()) == brute(rows)


def test_unequal_turns_with_one_fingerprint_are_hashed_again(spark, monkeypatch, chats, tmp_path):
    # Bases that forget all turns but their number make every prefix of one length collide.
    real, seeds = np.random.default_rng, []

    class Flat:
        def integers(self, *_):
            return [0, 0]

    def rng(seed):
        seeds.append(seed)
        return Flat() if seed == 0 else real(seed)

    monkeypatch.setattr(prefix_trie, "inverse", lambda base, k, prime: pow(base, -k, prime) if base else 1)
    monkeypatch.setattr(prefix_trie.np.random, "default_rng", rng)
    assert trie(spark, chats[:60], tmp_path) == brute(chats[:60])
    assert seeds == [0, 1]


def test_no_conversations(spark, tmp_path):
    assert trie(spark, [], tmp_path) == []


def test_powers():
    found = prefix_trie.powers((5, 7), np.array([0, 1, 2, 1000]))
    assert [f.tolist() for f in found] == [[pow(b, e, p) for e in (0, 1, 2, 1000)] for b, p in zip((5, 7), prefix_trie.PRIMES)]
