"""The corpus operators applied to a folder of tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm import (
    conversation_trie, decontamination, fuzzy_hash, html_extraction, line_dedup, near_duplicates, packing, quality,
    secrets, sharding, token_alignment, url_filter,
)
from tallgrass.sources.tables import read_table


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in passages of ``benchmark`` items, and which items.

    A passage is ten consecutive words of an item, or a shorter item as a whole.
    ``n_near`` counts windows whose words stand close together but not word for word.
    """
    found = decontamination.find_test_passages(
        spark, read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform(
        F.coalesce("phrases", F.expr("array()")), lambda m: F.coalesce(m["item_id"], F.lit("")))))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), decontamination.hit_words(F.col("phrases")).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce(F.size("phrases"), F.lit(0)) > 0).alias("contaminated"),
        F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the credentials in its text, counted and listed as ``kind:start:end``."""
    found = secrets.with_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def sharded_documents(spark: SparkSession, folder: str, n_shards: int = 24, seed: int = 0) -> DataFrame:
    """Shuffle all documents into shards; return each one's place and a checksum of its stored text.

    ``grown_shard`` is the document's shard if there were one more.
    """
    written = sharding.shuffle_into_shards(
        spark, read_table(spark, folder, "documents"), "doc_id", F.octet_length("text"), n_shards, seed)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("doc_id"), n_shards + 1, seed).alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row for each piece, with a checksum of its ids.

    ``ranks_path`` names the tokenizer's rank file, by default the one in ``$TOKENIZER_DIR``.
    """
    ranks = packing.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.pack(spark, read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return packing.piece_digests(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, compare it with its half-replaced version and with the next document."""
    return fuzzy_hash.compare_with_edits(fuzzy_hash.with_next(spark, read_table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Score every document's quality; ``predicted`` is 1 from a score of ``least`` on.

    The model learns from labelled documents that are not held out.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(documents, read_table(spark, folder, "labels"))
    return quality.with_quality(documents, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its class of near duplicates and how many documents it is similar to."""
    return near_duplicates.near_duplicates(spark, read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "class_id", "n_links")


#: Hosts and paths whose pages are wanted or unwanted whatever their address looks like.
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that fits, and the verdict of the rule or the model."""
    return url_filter.judge_urls(spark, read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return html_extraction.extract_text(spark, read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of 40 characters or more that five documents share; return counts and a hash of each text left."""
    kept = line_dedup.drop_shared_lines(spark, read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def conversation_trie_nodes(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node of the conversations' prefix trie, with a hash of the conversations that end there."""
    trie = conversation_trie.prefix_trie(spark, turns, conversations)
    nothing = F.sha2(F.lit(""), 256)
    return trie.nodes.join(conversation_trie.end_digests(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align two tokenizers on every document; return sizes, a hash of the groups and how usual the links are.

    ``tokenizers`` is the folder of the tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    alignments = token_alignment.align(spark, read_table(spark, folder, "documents").select("doc_id", "text"), token_alignment.Tokenizers(*files))
    return token_alignment.summaries(spark, alignments)
