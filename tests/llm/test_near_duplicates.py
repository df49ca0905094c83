"""Near-duplicate operators against comparison of all pairs."""

import re
from itertools import combinations

import numpy as np
import xxhash

from fleetscope.llm import common, embedding_dedup, passage_dedup, simhash_dedup


def components(nodes, links):
    """Smallest reachable node of every node."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 5000, n)]


def test_components_of_chains_hubs_and_odd_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (7, None), (3, 2), (2, 3)]
    found = {r.node: r.component for r in common.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_position_sets_meet_every_guaranteed_match():
    for matches in range(1, 9):
        sets = simhash_dedup.position_sets(matches)
        assert all(any(set(s) <= set(equal) for s in sets) for equal in combinations(range(8), matches))


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_classes_equal_those_of_all_pairs(spark, odd_docs):
    rng = np.random.default_rng(3)
    base = words(rng, 300)
    texts = [" ".join(base[:i] + ["Changed"] + base[i + 1 :]) for i in range(0, 300, 10)] + [" ".join(words(rng, 40)) for _ in range(20)]
    docs = odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL").union(
        spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    expected = components(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4])
    found = simhash_dedup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.id: (r.fingerprint % (1 << 64), r.component) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 32))
    rows = [(i, (centres[i % 8] + rng.normal(0, 0.2, 32)).tolist(), "ab"[i % 3 == 0]) for i in range(160)]
    rows += [(200 + k, rows[0][1], rows[0][2]) for k in range(3)] + [(210, rows[0][1], None)]
    rows += [(220, None, "a"), (221, [0.0] * 32, "a"), (222, [float("nan")] * 32, "a"), (223, [], "a"), (224, [None, 1.0], "a")]
    vectors = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label and (i < 220)}
    label = {r[0]: r[2] for r in rows}
    links = [(a, b) for a, b in combinations(vectors, 2) if label[a] == label[b] and vectors[a] @ vectors[b] >= 0.93]
    expected = components([r[0] for r in rows], links)
    count = {i: sum(i in link for link in links) for i in expected}
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r.id: (r.n_links, r.component) for r in found} == {i: (count[i], expected[i]) for i in expected}
    assert len(links) > 100


def test_compact_windows_hold_every_long_stretch():
    hashes = np.random.default_rng(5).integers(0, 1 << 40, 120).astype(np.uint64) << np.uint64(24)
    found = list(zip(*passage_dedup.compact_windows(hashes, 10)))
    for a in range(120):
        for b in range(a + 9, 120):
            at = a + int(hashes[a : b + 1].argmin())
            assert sum(left <= a <= centre == at <= b <= right for left, centre, right in found) == 1


def test_repeated_passages_are_found_and_cut_once(spark, odd_docs):
    rng = np.random.default_rng(6)
    passage, near = words(rng, 80), None
    near = passage[:40] + ["other"] + passage[41:]
    short = words(rng, 30)
    parts = [[passage], [passage], [near], [short], [short], []]
    texts = {i: [words(rng, 100), *p, words(rng, 60)] for i, p in enumerate(parts, 500)}
    docs = odd_docs.select("doc_id", "text").where("length(text) < 4000 OR text IS NULL").union(spark.createDataFrame(
        [(i, " ".join(" ".join(p) for p in t)) for i, t in texts.items()], "doc_id long, text string"))
    found = passage_dedup.repeated_passages(docs)
    assert {r.id: [s.others for s in r.spans] for r in found.collect()} == {501: [[500]], 502: [[500]]}
    rest = {r.doc_id: r.text for r in passage_dedup.remove_passages(docs, found).collect()}
    assert len(rest) == docs.select("doc_id").distinct().count()
    for i, text in texts.items():
        kept = [text[0], text[-1]] if i in (501, 502) else text
        assert rest[i].split() == [w for p in kept for w in p]


def test_a_passage_is_found_in_a_text_that_has_it_twice():
    rng = np.random.default_rng(7)
    for _ in range(60):
        passage = words(rng, 60)
        twice = [*words(rng, 80), *passage, *words(rng, 30), *passage, *words(rng, 80)]
        before, after = words(rng, 70), words(rng, 70)
        hashes = passage_dedup.shingle_hashes(twice, 5)
        text = " ".join([*before, *passage, *after])
        found = passage_dedup.common_passages(text, (hashes, passage_dedup.text_windows(hashes, 46)), 50, 5, 0.8, 2)
        assert [[text[a:b].split() for a, b in spans] for spans in found] == [[passage], [passage]]


def test_a_passage_is_found_behind_earlier_excerpts(spark):
    rng = np.random.default_rng(8)
    texts, passages = [], {}
    for k in range(0, 300, 5):
        passage = words(rng, 60)
        # Two excerpts too short to count, then the passage three times.
        for held in (passage[:40], passage[20:], passage, passage, passage):
            texts.append(" ".join([*words(rng, 70), *held, *words(rng, 70)]))
        passages |= {k + 3: passage, k + 4: passage}
    found = passage_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: [texts[r.id][s.start : s.end].split() for s in r.spans] for r in found} == {i: [p] for i, p in passages.items()}
    # Links lead to earlier documents with the whole passage, never to an excerpt.
    assert all(s.others and set(s.others) <= set(range(r.id // 5 * 5 + 2, r.id)) for r in found for s in r.spans)
