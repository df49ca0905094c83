"""URL rules by hand, model weights by brute force, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pytest

from fleetscope.llm import url_filter
from fleetscope.llm.url_filter import BEGIN, END, ORDER, Rule

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow")]
# Made up for the tests.
JUDGED = [
    ("http://a.org/x?y#z", "a.org", "/x", "org/"), ("https://WWW.Example.ORG/es/1", "www.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"), ("http://example.org/en/2", "example.org", "/en/2", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"), ("http://a.org", "a.org", "", None), ("http://a.org?p=/x", "a.org", "", None),
    ("http://a.com/FR/", "a.com", "/FR/", None), ("http://É.com/fr/#a", "É.com", "/fr/", "com/fr/"), ("a.org/x", "", "", None), ("", "", "", None),
    (None, "", "", None), ("x?u=ftp://b.org/\n/y", "b.org", "/\n/y", "org/"), ("http://a.org:80/x", "a.org:80", "/x", None),
]


def judged(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS rule")
    return {r.id: r for r in url_filter.judge_urls(pages, rules).collect()}


def test_longest_rule_of_host_and_path(spark):
    found = judged(spark, [u for u, *_ in JUDGED], RULES)
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(JUDGED))] == [tuple(rest) for _, *rest in JUDGED]
    assert all(r.verdict in ("allow", "block") for r in found.values())
    assert found[1].verdict == "block" and found[0].verdict == "allow" and found[11].verdict == "allow"


def test_weights_equal_smoothed_counts(spark):
    # Made up for the tests: accepted and rejected texts over few letters.
    texts = {"allow": ["abab", "aba", "b", ""], "block": ["bbbb", "ab🙂"]}
    runs = lambda t: [(BEGIN * ORDER + t + END)[i:i + ORDER + 1] for i in range(len(t) + 1)]
    counts = {kind: Counter(g for t in ts for g in runs(t)) for kind, ts in texts.items()}

    def likelihood(gram, kind):
        share = 1 / 256
        for k in range(ORDER + 1):
            after = Counter()
            for g, n in counts[kind].items():
                if g[ORDER - k:ORDER] == gram[ORDER - k:ORDER]:
                    after[g[-1]] += n
            if after:
                share = (after[gram[-1]] + len(after) * share) / (after.total() + len(after))
        return share

    both = sorted(set(counts["allow"]) | set(counts["block"]) | {"zzzzz"})
    rows = spark.createDataFrame([(g, counts["allow"][g], counts["block"][g]) for g in both], "gram string, allow long, block long")
    found = {r.gram: r.weight for r in url_filter.gram_weights(rows).collect()}
    assert found == {g: pytest.approx(math.log(likelihood(g, "allow") / likelihood(g, "block"))) for g in both}


def test_grams_of_a_text(spark):
    row = spark.createDataFrame([("a🙂",), ("",)], "t string").select(url_filter.grams(url_filter.F.col("t")).alias("g")).collect()
    assert [r.g for r in row] == [[BEGIN * 4 + "a", BEGIN * 3 + "a🙂", BEGIN * 2 + "a🙂" + END], [BEGIN * 4 + END]]


def test_unlisted_urls_follow_the_listed_ones(spark):
    # Made up for the tests: wanted and unwanted URLs differ in their words only.
    rng = np.random.default_rng(5)
    words = {"allow": ["news", "library", "garden", "history"], "block": ["casino", "pills", "winbig", "bonus"]}
    urls = [(f"http://{'good' if kind == 'allow' else 'bad'}.{top}/{'-'.join(rng.choice(words[kind], 3))}/{rng.integers(999)}", kind, top)
            for _ in range(300) for kind in words for top in ("org", "net")]
    rules = [Rule("good.org", "/", "allow"), Rule("bad.org", "/", "block")]
    found = judged(spark, [u.replace("good.net", "site.net").replace("bad.net", "site.net") for u, *_ in urls], rules)
    unlisted = [(found[i].verdict, kind) for i, (_, kind, top) in enumerate(urls) if top == "net"]
    assert sum(a == b for a, b in unlisted) / len(unlisted) > 0.97


def test_cut_lies_between_both_kinds(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "step int, allow boolean")
    assert url_filter.calibrated_cut(rows((-10, False), (-2, False), (8, True), (9, True))) == 3
    assert url_filter.calibrated_cut(rows((5, True), (7, True))) == 0


def test_repeated_rows_and_no_rows(spark):
    assert len(judged(spark, ["http://a.net/"] * 3, RULES)) == 3
    assert judged(spark, [], RULES) == {}
