"""Benchmark decontamination as a prefix-filtered set join, in Spark SQL only.

Benchmark items are cut into windows of consecutive words.  A document can
only contain a window if it contains the window's rarest word, so that word
is the only part of the window that takes part in the join.  Its place in the
document fixes where the window would start; a window that would begin before
the text or end after it is dropped, and the rest are compared word by word.

A bitmap of fixed size, read before the join, keeps words that no window needs
out of the shuffle.  It may let other words through, which the join then drops,
so its size bears on speed only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import stored

# Words are made of letters a-z, digits and everything beyond ASCII; this
# matches what stands between them.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Longs in the bitmap of wanted words: 4 million bits, half a megabyte.
BITMAP_LONGS = 1 << 16


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``item, span``: every run of ``width`` words of an item; an item with
    fewer words, but not none, is one window."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("span")).distinct()


def word_bitmap(words: DataFrame) -> DataFrame:
    """One row with one array of longs, in which every ``word`` has set its bit."""
    masks = words.select(place_in_bitmap(F.xxhash64("word")).alias("at"), F.expr("shiftleft(1L, cast(xxhash64(word) & 63 AS int))").alias("mask"))
    empty = words.sparkSession.range(BITMAP_LONGS).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("mask"))
    longs = masks.union(empty).groupBy("at").agg(F.bit_or("mask").alias("mask"))
    return longs.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "mask"))), lambda x: x.mask).alias("bits"))


def place_in_bitmap(hashed: Column) -> Column:
    return F.pmod(F.shiftright(hashed, 6), F.lit(BITMAP_LONGS)).cast("int")


def may_be_in(bitmap: DataFrame) -> Column:
    """Whether ``word`` has its bit set: always true for the words of the bitmap."""
    hashed = F.xxhash64("word")
    return F.getbit(F.get(bitmap.scalar(), place_in_bitmap(hashed)), hashed.bitwiseAND(F.lit(63)).cast("int")) == 1


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", width: int = 10,
) -> DataFrame:
    """Benchmark words in every document: ``id, n_words, n_hit, items, spans``.

    A-Z are lower-cased; words are runs of letters a-z, digits and non-ASCII
    characters.  ``spans`` holds the occurrences as word positions (start, end,
    from 0, end exclusive), ``items`` the ids (as strings, sorted) of the items
    they come from, ``n_hit`` the number of words inside any of them.  Null
    texts have no words.  Every row of ``docs`` gives one row, equal ones too.
    Items without id still mark words but are not listed.  Other columns are
    ignored.
    """
    # An empty last word stands for the document itself, so documents without
    # any occurrence keep their row.  The outer forms of explode keep Spark from
    # adding a filter that would split every text a second time.
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"),
        F.concat(F.coalesce(words_of(F.col(text_col)), F.array().cast("array<string>")), F.array(F.lit(""))).alias("words"))
    windows = item_windows(items, item_id_col, item_text_col, width)

    vocabulary = stored(windows.select(F.explode("span").alias("word")).distinct(), "vocabulary")
    uses = texts.select(F.explode_outer("words").alias("word")).where(may_be_in(word_bitmap(vocabulary))).groupBy("word").agg(F.count("*").alias("uses"))
    rarest = windows.select("span", F.posexplode("span").alias("at", "word")).distinct().join(
        vocabulary.join(uses, "word", "left"), "word").groupBy("span").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "at")).alias("least"))
    probes = stored(windows.join(rarest, "span").where("least.uses > 0").select("item", "span", "least.word", "least.at"), "probes")

    # Only the words around a place travel with it.  The row of the document
    # itself gets a key of its own, which no word equals, so these rows spread.
    is_text = F.col("word") == ""
    first = F.greatest(F.col("place") - (width - 1), F.lit(0))
    places = texts.select("id", "content", "words", F.posexplode_outer("words").alias("place", "word")).where(
        is_text | may_be_in(word_bitmap(probes.select("word").distinct()))).select(
        "id", "content", "place", F.when(is_text, F.concat(F.lit(" "), F.xxhash64("id", "content"))).otherwise(F.col("word")).alias("word"),
        F.when(is_text, F.col("place")).alias("n_words"), (F.col("place") - first).alias("before"),
        F.when(~is_text, F.slice("words", first + 1, F.lit(2 * width - 1))).alias("near"))
    same = F.expr("before >= at AND slice(near, greatest(before - at, 0) + 1, size(span)) = span")
    found = places.join(probes, "word", "left").where(F.col("n_words").isNotNull() | same).select(
        "id", "content", "n_words", "item", F.when(F.col("span").isNotNull(), F.struct(
            (F.col("place") - F.col("at")).alias("start"), (F.col("place") - F.col("at") + F.size("span")).alias("end"))).alias("spot"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda done, s: F.struct(
            (done.hit + F.greatest(F.lit(0), s.end - F.greatest(s.start, done.reach))).alias("hit"),
            F.greatest(done.reach, s.end).alias("reach")),
        lambda done: done.hit)
    return found.groupBy("id", "content").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set("spot")).alias("spans"), F.count("n_words").alias("copies"),
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("id", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), "items", "spans")
