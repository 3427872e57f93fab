"""Corpus jobs over a folder of tables: ``(spark, root) -> DataFrame``.

``root`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    language_id,
    packing,
    personal_data,
    repeated_text,
    secret_scan,
    sharding,
    simhash,
    web_archive,
)
from wakeline.sources.tables import read_table

SHINGLE_WORDS = 4
FINGERPRINT_DISTANCE = 4
SEQUENCE_TOKENS = 2048


def tokenizer_json(spark: SparkSession, folder: str | None = None) -> str:
    """The byte-level BPE tokenizer's JSON, from ``folder`` or else TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a quarter of all, by hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learned_languages(spark: SparkSession, root: str) -> language_id.LanguageFilters:
    """Language filters learned from the labelled documents that aren't held out."""
    labelled = read_table(spark, root, "documents").where(~held_out("doc_id"))
    return language_id.learn_languages(labelled, "text", "lang", "doc_id")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    found = language_id.identify_language(F.col("text"), learned_languages(spark, root), spark)
    return (read_table(spark, root, "documents").select("doc_id", held_out("doc_id").alias("held_out"),
                                                        found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _spans(docs: DataFrame, spans: Column, kinds: list[str]) -> DataFrame:
    """Counts, checksum and list of the spans found in each document.

    ``kinds`` are the kinds counted; the checksum covers the certain spans.
    """
    found = docs.select("doc_id", spans.alias("found"))
    certain = F.filter("found", lambda s: s["certain"])
    return found.select(
        "doc_id", *[personal_data.of_kind(certain, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(personal_data.span_list(certain), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found")).alias("spans"))


def scan_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as spans of code points."""
    return _spans(read_table(spark, root, "documents"), personal_data.find_personal_data("text"),
                  ["email", "ip", "card", "phone"])


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as spans of code points."""
    return _spans(read_table(spark, root, "documents"), secret_scan.find_secrets("text"),
                  ["assign", "access", "hex"])


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint, component_id."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, root, "documents"), "doc_id", "text", SHINGLE_WORDS, FINGERPRINT_DISTANCE)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archives = web_archive.write_archives(read_table(spark, root, "pages"), "page_id", "url", "html")
    return web_archive.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_contaminated(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, coverage."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), "doc_id", "text",
                                      read_table(spark, root, "benchmark"), "item_id", "text")


def group_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(read_table(spark, root, "documents"), "doc_id", "text")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return (read_table(spark, root, "pages").select("page_id", "url", html_text.extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack_sequences(read_table(spark, root, "documents"), "doc_id", "text", tokenizer_json(spark),
                                  SEQUENCE_TOKENS)


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of what is left."""
    left = repeated_text.remove_repeated_text(read_table(spark, root, "documents"), "doc_id", "text")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
