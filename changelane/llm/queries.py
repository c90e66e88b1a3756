"""Jobs over a folder of tables: each reads ``documents`` or ``pages`` whole and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.llm import decontamination, hash_tree_sharding, html_rendering, jaccard_join
from changelane.llm import quality_rules, sentencepiece_codec, suffix_dedup, surrogates, toxicity
from changelane.llm import url_templates
from changelane.sources.tables import read_table

SHARDS = 16
MODEL = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page: page_id, text."""
    return html_rendering.extract_text(read_table(spark, folder, "pages").select("page_id", "html"))


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similarity_classes(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the round trip and parity checks."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode(docs, tokenizer_path()).drop("text", "decoded")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with its nearest examples as evidence."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.score(docs, toxicity.fit(docs, known)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"), "neighbours", "terms")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page by its url. Pages end in the number of their document, whose labels tell
    whether the page is worth keeping."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    number = F.regexp_extract(url_templates.path_of(F.col("url")), r"/(\d{1,18})[^/]*/?$", 1)
    linked = pages.select("page_id", number.try_cast("long").alias("doc_id"))
    return url_templates.judge(pages, linked.join(labels, "doc_id").select("page_id", "good"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard once there is one more."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    docs = read_table(spark, folder, "documents").select(
        "doc_id", size.alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).cast("long").alias("text_crc32"))
    tree = hash_tree_sharding.even_tree(SHARDS)
    placed = hash_tree_sharding.assign(docs, "doc_id", tree, hash_tree_sharding.with_new_shard(tree, SHARDS))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return hash_tree_sharding.number_slots(placed, "doc_id", parts).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark passage in a document."""
    return decontamination.find_passages(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, key="changelane")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    return suffix_dedup.remove_repeats(read_table(spark, folder, "documents")).drop("kept")
