"""The text operators applied to whole tables, one function per result.

Each takes ``(spark, folder)``; the folder holds ``documents``, ``embeddings``
and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (
    byte_bpe, collocations, decontamination, embedding_dedup, hilbert_sharding, language_id, passage_dedup, prefix_trie, simhash_dedup,
    token_attribution, url_filter,
)
from fleetscope.sources.tables import read_table

# Domains and sections that are known to be wanted or unwanted.
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of every vector."""
    found = embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"), threshold=0.93)
    return found.select(
        F.col("id").alias("vec_id"), F.col("n_links").cast("long").alias("n_links"), F.col("component").alias("component_id"),
        F.expr("id = component").alias("kept"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, encoded in its document."""
    docs = read_table(spark, folder, "documents").select("doc_id", token_attribution.lines_of(F.col("text")).alias("parts"))
    return token_attribution.part_tokens(docs, byte_bpe.rank_file()).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards along a curve over language, source and length."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    return hilbert_sharding.shard_rows(docs, ["lang", "source", "n_chars"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model that has not seen a third of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.predict(docs, language_id.train(docs.where(~held_out)))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return passage_dedup.repeated_passages(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), width=10)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), F.expr("n_hit > 0").alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return byte_bpe.token_digests(read_table(spark, folder, "documents"), byte_bpe.rank_file())


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.collocations(read_table(spark, folder, "documents"), longest=3, min_count=10, absorb_percent=50, top=2000)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is wanted, by its URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of the conversations, each opened with up to three turns
    of the first conversation of its twenty."""
    head = F.crc32(F.encode(F.col("conv_id").cast("string"), "UTF-8")) % 4
    return prefix_trie.prefix_trie(read_table(spark, folder, "conversations"), F.expr("conv_id - conv_id % 20"), head, longest_head=3)
