"""The prefix trie of conversations that start from shared openings.

A conversation is rebuilt from the first turns of its base conversation and its
own later turns.  No rebuilt text is ever made.  Each turn refers to a stored
distinct turn, and a sequence of turns has a fingerprint: a polynomial of the
references.  Fingerprints form a monoid, so that of an opening and that of the
turns behind it combine into that of the whole.

Prefixes with one fingerprint are a node of the trie.  A node is accepted only
if all its members agree in the stored turn they end with and in the node they
come from; else everything is hashed again with another base.

The smallest conversation of a node names it.  Nodes with one name form a chain
downwards.  Totals below a node are running sums along its chain, to which the
chains that branch off add theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import stored

# Primes below 2^31: products of two residues fit in a long.
PRIMES = (2_147_483_647, 2_147_483_629)
WORD = r"[^\x20\x09-\x0D]+"
# Nodes of a chain that are summed in one task.
BLOCK = 4096
NO_IDS = hashlib.sha256(b"").hexdigest()


def powers(bases: tuple[int, int], exponents: np.ndarray) -> list[np.ndarray]:
    """``base ** exponent`` for both primes."""
    found = []
    for base, prime in zip(bases, PRIMES):
        out, square, left = np.ones(len(exponents), np.int64), base, exponents.copy()
        while left.any():
            out = np.where(left & 1, out * square % prime, out)
            square, left = square * square % prime, left >> 1
        found.append(out)
    return found


def inverse(base: int, exponent: int, prime: int) -> int:
    """What undoes a product with ``base ** exponent``."""
    return pow(base, -exponent, prime)


def numbered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, part, line, ref, words``: turns in order, with the reference of
    their distinct content.  ``part`` splits long conversations over tasks."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), content.alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ordered = rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "content").select(
        "conv_id", "content", "words", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
    lines = stored(ordered, "turns")
    contents = stored(lines.groupBy("content").agg(F.min("line").alias("ref")), "contents")
    return stored(lines.join(contents, "content").select("conv_id", "part", "line", "ref", "words"), "turns")


def own_prefixes(lines: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """``conv_id, at, a, b, a_before, b_before, ref, words``: for turn ``at`` (from 1)
    the fingerprint of the conversation up to it, and without it."""

    @F.pandas_udf("a long, b long")
    def scaled(a: pd.Series, b: pd.Series, exponent: pd.Series) -> pd.DataFrame:
        by = powers(bases, exponent.to_numpy(np.int64))
        return pd.DataFrame({"a": a.to_numpy() * by[0] % PRIMES[0], "b": b.to_numpy() * by[1] % PRIMES[1]})

    stretch = Window.partitionBy("conv_id", "part").orderBy("line")
    mixed = F.xxhash64("ref")
    terms = lines.withColumn("at", F.row_number().over(stretch).cast("long")).withColumn(
        "term", scaled(F.pmod(mixed, F.lit(PRIMES[0])), F.pmod(F.shiftright(mixed, 31), F.lit(PRIMES[1])), "at"))
    so_far = lambda x, p: F.sum(f"term.{x}").over(stretch.rowsBetween(Window.unboundedPreceding, 0)) % F.lit(p)
    local = terms.select("conv_id", "part", "at", "ref", "words", "line", so_far("a", PRIMES[0]).alias("a"), so_far("b", PRIMES[1]).alias("b"))
    local = stored(local.select("*", *[F.lag(x, 1, 0).over(stretch).alias(f"{x}_before") for x in "ab"]), "prefixes")

    # What precedes a stretch: only one that continues a conversation has any, so at most one in each part.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = local.groupBy("conv_id", "part").agg(F.max("at").alias("n"), F.max_by("a", "at").alias("a"), F.max_by("b", "at").alias("b"))
    stretches = stretches.withColumn("skip", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("moved", scaled("a", "b", "skip"))
    before = stretches.select("conv_id", "part", "skip", *[(F.sum(f"moved.{x}").over(earlier) % F.lit(p)).alias(f"{x}0") for x, p in zip("ab", PRIMES)])
    before = before.where("skip > 0").withColumn("by", scaled(F.lit(1), F.lit(1), "skip"))
    whole = lambda x, name, p: F.when(F.col("skip").isNull(), F.col(name)).otherwise((F.col(f"{x}0") + F.col(name) * F.col(f"by.{x}")) % F.lit(p)).alias(name)
    return local.join(F.broadcast(before), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("at") + F.coalesce("skip", F.lit(0))).alias("at"), "ref", "words",
        *[whole(x, name, p) for x, p in zip("ab", PRIMES) for name in (x, f"{x}_before")])


def rebuilt_prefixes(own: DataFrame, base: Column, head: Column, longest_head: int, bases: tuple[int, int]) -> DataFrame:
    """Every prefix of every rebuilt conversation:
    ``conv_id, depth, print, parent, ref, words, last``."""
    opening = F.array_sort(F.collect_list(F.when(F.col("at") <= longest_head, F.struct("at", "a", "b", "a_before", "b_before", "ref", "words"))))
    convs = stored(own.groupBy("conv_id").agg(F.max("at").alias("n"), opening.alias("opening")), "conversations")
    plan = convs.select("*", base.alias("base"), F.least(head, F.lit(longest_head)).cast("int").alias("head")).join(
        convs.select(F.col("conv_id").alias("base"), F.col("opening").alias("shared")), "base", "left")
    plan = plan.withColumn("kept", F.least("head", F.coalesce(F.size("shared"), F.lit(0)))).select(
        "conv_id", "head", "kept", (F.col("kept") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("depth"),
        F.when(F.col("kept") > 0, F.slice("shared", F.lit(1), F.col("kept"))).alias("shared"),
        F.get("opening", F.col("head") - 1).alias("skipped"))
    plan = stored(plan.withColumn("joint", F.get("shared", F.col("kept") - 1)), "plan")

    printed = lambda a, b: F.shiftleft(a, 31) + b
    nothing = F.lit(0).cast("long")

    def behind_opening(name: str, x: str, base_of: int, prime: int) -> Column:
        """The own turns after the skipped ones, moved up to the opening, and the opening."""
        back = F.array(*[F.lit(inverse(base_of, k, prime)) for k in range(longest_head + 1)])
        turns = F.pmod(F.col(name) - F.coalesce(f"skipped.{x}", nothing), F.lit(prime))
        return (F.coalesce(f"joint.{x}", nothing) + turns * F.get(back, F.col("head") - F.col("kept"))) % F.lit(prime)

    both = [behind_opening(f"{x}{suffix}", x, b, p) for suffix in ("", "_before") for x, b, p in zip("ab", bases, PRIMES)]
    later = own.join(plan.withColumnRenamed("depth", "full"), "conv_id").where("at > head").withColumn("depth", F.col("at") - F.col("head") + F.col("kept")).select(
        "conv_id", "depth", printed(*both[:2]).alias("print"), printed(*both[2:]).alias("parent"), "ref", "words", F.expr("depth = full").alias("last"))
    opened = plan.select("conv_id", "depth", F.explode("shared").alias("s")).select(
        "conv_id", "s.at", printed(F.col("s.a"), F.col("s.b")), printed(F.col("s.a_before"), F.col("s.b_before")), "s.ref", "s.words", F.expr("s.at = depth"))
    roots = plan.select("conv_id", nothing, nothing, nothing, nothing, nothing, F.expr("depth = 0"))
    return stored(later.union(opened).union(roots), "members")


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation ids that end at each node.

    Ids are sorted and written out in many tasks; only the finished text of a
    node passes through one hash, piece by piece.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["ids"] = rows["conv_id"].astype(str)
            yield rows.groupby(["depth", "print"], sort=False).agg(first=("conv_id", "first"), ids=("ids", ",".join)).reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for rows in batches:
            done = []
            for depth, mark, ids in zip(rows["depth"], rows["print"], rows["ids"]):
                if (depth, mark) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, mark), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "print", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "print", "ends_sha256"])

    order = ["depth", "print", "conv_id"]
    pieces = members.where("last").select(*order).orderBy(*order).mapInPandas(written, "depth long, print long, first long, ids string")
    return pieces.repartition("depth", "print").sortWithinPartitions("depth", "print", "first").mapInPandas(hashed, "depth long, print long, ends_sha256 string")


def chain_totals(chains: DataFrame, sums: list[str]) -> DataFrame:
    """``chains`` with each of ``sums`` added up over all chains that hang below.

    ``up`` is the chain that one hangs on.  Every round doubles the distance
    that sums and pointers reach, so rounds grow with the logarithm of the depth.
    """
    while not chains.where("up IS NOT NULL").isEmpty():
        below = chains.where("up IS NOT NULL").groupBy(F.col("up").alias("conv_id")).agg(*[F.sum(c).alias(f"{c}_below") for c in sums])
        above = chains.select(F.col("conv_id").alias("up"), F.col("up").alias("further"))
        chains = stored(chains.join(below, "conv_id", "left").join(above, "up", "left").select(
            "conv_id", F.col("further").alias("up"), *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in sums]), "chains")
    return chains.drop("up")


def prefix_trie(
    turns: DataFrame, base: Column, head: Column, longest_head: int, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations.

    A conversation has the first ``head`` turns (at most ``longest_head``) of
    conversation ``base``, then its own turns after its first ``head``.  Both are
    expressions on ``conv_id``.  A base with fewer turns gives what it has, an
    absent one nothing.

    Returns ``conv_id, depth`` (the key: smallest member and length of the
    prefix), ``parent_conv_id``, ``n_convs``, ``n_children``, and over the subtree
    ``n_leaves`` and ``saved_tokens`` (words of turns that members share, counted
    for all members but one), and ``ends_sha256`` of the ids that end there.

    Turns without a number come first; of equal numbers the order is by role,
    then by a digest of the content.  Repeated rows are turns of their own.  Null
    roles and texts are empty; rows without ``conv_id`` are left out; an empty table
    has no nodes.  Other columns are ignored.
    """
    lines = numbered_turns(turns, conv_col, turn_col, role_col, text_col)
    for seed in count():
        bases = tuple(int(b) for b in np.random.default_rng(seed).integers(1 << 20, 1 << 30, 2))
        members = rebuilt_prefixes(own_prefixes(lines, bases), base, head, longest_head, bases)
        nodes = stored(members.groupBy("depth", "print").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"), F.min("parent").alias("parent"),
            ((F.min("ref") == F.max("ref")) & (F.min("parent") == F.max("parent"))).alias("equal")), "nodes")
        if nodes.where(~F.col("equal")).isEmpty():
            break

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = stored(nodes.join(parents, ["depth", "parent"], "left").select(
        "conv_id", "depth", "print", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "tree")
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = stored(tree.withColumn("leaves", (F.col("n_children") == 0).cast("long")), "tree")

    sums = ["leaves", "saved"]
    tops = stored(tree.groupBy("conv_id").agg(F.min("depth").alias("top"), F.min_by("parent_conv_id", "depth").alias("up"), *[F.sum(c).alias(c) for c in sums]), "chains")
    branches = tops.select("conv_id", "up", "top").where("up IS NOT NULL").join(chain_totals(tops.drop("top"), sums), "conv_id").groupBy(
        F.col("up").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(*[F.sum(c).alias(f"{c}_off") for c in sums])
    rows = tree.join(branches, ["conv_id", "depth"], "left").withColumn("block", F.floor(F.col("depth") / BLOCK))
    rows = rows.select("*", *[(F.col(c) + F.coalesce(f"{c}_off", F.lit(0))).alias(f"{c}_here") for c in sums])
    down = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    rows = stored(rows.select("*", *[F.sum(f"{c}_here").over(down).alias(f"{c}_down") for c in sums]), "tree")
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(f"{c}_here").alias(c) for c in sums])
    blocks = blocks.select("conv_id", "block", *[F.sum(c).over(deeper).alias(f"{c}_deeper") for c in sums]).where("leaves_deeper IS NOT NULL")
    total = lambda c: F.col(f"{c}_down") + F.coalesce(f"{c}_deeper", F.lit(0))
    return rows.join(blocks, ["conv_id", "block"], "left").join(id_digests(members), ["depth", "print"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", total("leaves").alias("n_leaves"), total("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
