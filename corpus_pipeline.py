"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All stages but the
last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import decontaminate, exact_dedup, jobs, language_id, packing, simhash
from wakeline.llm.tables import saved
from wakeline.sources.tables import read_table

# Texts of which a smaller share of letter trigrams is known in any language
# aren't prose of a language the corpus has.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are in none of the languages learned from the labelled documents."""
    found = language_id.identify_language(F.col("row.text"), jobs.learned_languages(spark, root), spark)
    return (docs.select(F.struct("*").alias("row")).withColumn("found", found)
            .where((F.col("found.language") != language_id.UNDETERMINED)
                   & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("row.*"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that of the smallest doc_id.

    Null ids come last. Rows are told apart by a number of their own, so a
    repeated or null doc_id never drops or keeps another row. They are saved
    with it because a second scan could number them differently.
    """
    rows = saved(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    keyed = rows.select(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number").alias("key"),
                        "row.text")
    groups = simhash.near_duplicate_groups(keyed, "key", "text", jobs.SHINGLE_WORDS, jobs.FINGERPRINT_DISTANCE)
    copies = groups.where("doc_id <> component_id").select("doc_id.number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_benchmark(docs, "text", read_table(spark, root, "benchmark"), "item_id", "text")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack_sequences(docs, "doc_id", "text", jobs.tokenizer_json(spark), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
