"""URL filtering by listed rules and, where none fits, by how a URL is spelled.

Two variable-order Markov models of characters are built from the URLs that the
rules accept and reject.  A URL without a rule is judged by the difference of
its log-likelihoods under both models, divided by its length.  The cut between
accepted and rejected URLs is calibrated on URLs kept out of the models.

A model is a table of counted character runs over all URLs.  The probability
of a character blends the counts after its longest known context with those
after ever shorter ones (Witten-Bell smoothing), so that each context counts
as far as it has been seen.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import stored

# Characters of context; a gram is a context and the character after it.
ORDER = 4
BEGIN, END = "\u0002", "\u0003"
# Share of a character that no context has seen.
UNSEEN = 1 / 256
# One in so many ruled URLs calibrates the cut instead of training the models.
HELD_OUT = 5
# Scores are compared in steps of a thousandth, at most so many from 0.
STEPS = 4000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str  # allow or block


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, without query and fragment;
    both are empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule for a host, one of its parent
    domains, and the start of the path; null if none fits.  Of equally long rules
    that with the longer host wins."""
    tests = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)]
    return F.coalesce(*tests, F.lit(None).cast("struct<rule:string,verdict:string>"))


def grams(text: Column) -> Column:
    """Every character of a text and the end mark, each with ``ORDER`` characters before it."""
    letters = F.concat(F.array(*[F.lit(BEGIN)] * ORDER), F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "")), F.array(F.lit(END)))
    return F.transform(F.sequence(F.lit(1), F.size(letters) - ORDER), lambda first: F.array_join(F.slice(letters, first, ORDER + 1), ""))


def gram_weights(counts: DataFrame) -> DataFrame:
    """``gram, weight``: log-likelihood of the last character of a gram among
    accepted URLs minus that among rejected ones.

    ``counts`` has ``gram, allow, block``, its occurrences in both, perhaps 0.
    """
    endings = F.array(*[F.struct(F.lit(k).alias("k"), F.right("gram", F.lit(k + 1)).alias("ending")) for k in range(ORDER + 1)])
    parts = counts.select("gram", "allow", "block", F.inline(endings))
    seen = parts.groupBy("k", "ending").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    seen = seen.withColumn("context", F.expr("substring(ending, 1, k)"))
    contexts = seen.groupBy("k", "context").agg(*[
        total for c in ("allow", "block") for total in (F.sum(c).alias(f"{c}_all"), F.count_if(F.col(c) > 0).alias(f"{c}_kinds"))])
    known = seen.join(contexts, ["k", "context"]).drop("context")
    orders = parts.select("gram", "k", "ending").join(known, ["k", "ending"]).groupBy("gram").agg(
        F.array_sort(F.collect_list(F.struct("k", *[c for c in known.columns if c not in ("k", "ending")]))).alias("orders"))

    def likelihood(c: str) -> Column:
        blend = lambda shorter, o: F.when(o[f"{c}_all"] > 0, (o[c] + o[f"{c}_kinds"] * shorter) / (o[f"{c}_all"] + o[f"{c}_kinds"])).otherwise(shorter)
        return F.log(F.aggregate("orders", F.lit(UNSEEN), blend))

    return orders.select("gram", (likelihood("allow") - likelihood("block")).alias("weight"))


def calibrated_cut(scored: DataFrame) -> int:
    """The step from which on URLs are accepted, from ``step, allow`` (a boolean)
    of held-out URLs: the middle of the steps that part both kinds best."""
    rows = sorted(scored.groupBy("step").agg(F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")).collect())
    good, bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not good or not bad:
        return 0
    cuts, below_good, below_bad = [], 0, 0
    for row, after in zip(rows, [*rows[1:], None]):
        below_good, below_bad = below_good + row.good, below_bad + row.bad
        if after:
            cuts.append((below_bad * good - below_good * bad, row.step + 1, after.step))
    best = max((c[0] for c in cuts), default=0)
    first = next((c for c in cuts if c[0] == best), (0, 0, 0))
    return (first[1] + first[2]) // 2


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, else
    that of the models.  ``score`` is the mean log-likelihood difference a
    character; null for a null URL, which is allowed unless a rule says otherwise.
    Without accepted or without rejected URLs to learn from, the models accept
    scores from 0 on.  Repeated rows stay; each URL trains the models once.
    Other columns are ignored.
    """
    url = F.col("url")
    host, path = host_and_path(url)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url")).select("id", "url", host.alias("host"), path.alias("path"))
    known = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict, training = F.col("verdict"), F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) != 0
    urls = stored(rows.where("url IS NOT NULL").select("url", known["verdict"].alias("verdict")).distinct(), "urls")
    found = urls.select("url", *[F.coalesce(training & (verdict == v), F.lit(False)).cast("int").alias(v) for v in ("allow", "block")], F.explode(grams(url)).alias("gram"))
    counts = stored(found.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "grams")
    weights = stored(gram_weights(counts), "weights")
    scores = found.select("url", "gram").join(weights, "gram").groupBy("url").agg(F.avg("weight").alias("score"))
    step = F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.round(F.col("score") * 1000))).cast("int")
    scores = stored(scores.withColumn("step", step), "scores")
    cut = calibrated_cut(scores.join(urls.where(~training & verdict.isNotNull()), "url").select("step", (verdict == "allow").alias("allow")))
    by_model = F.when(F.col("step") < cut, "block").otherwise("allow")
    return rows.join(scores, "url", "left").withColumn("known", known).select(
        "id", "host", "path", "known.rule", F.coalesce("known.verdict", by_model).alias("verdict"), "score")
