"""Exact de-duplication that shuffles only what a Bloom filter cannot clear.

The first pass sets two cells for every text in one hashed bit field and notes
the cells that more than one row has set. The second pass looks every text up:
if one of its cells was set once only, no other row has that text, and the row
passes straight through. The few others are grouped by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import saved

# Bits of the field. It takes at most 2**28 / 8 bytes = 32 MiB to broadcast,
# whatever the input; on tables of more than some 10**8 rows more bits mean
# fewer rows to shuffle.
FILTER_BITS = 1 << 28
SEEDS = (1, 2)


def _cell(digest: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits))


def _repeated_cells(digests: DataFrame, bits: int) -> DataFrame:
    """Bitmaps of the cells that several rows set: (bucket, bitmap)."""
    cells = digests.select(F.explode(F.array(*[_cell(F.col("text_sha256"), s, bits) for s in SEEDS])).alias("cell"))
    return (cells.groupBy("cell").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")))


def _flagged(rows: DataFrame, digests: DataFrame, bits: int) -> DataFrame:
    """``rows`` with ``_repeated``: whether another row of ``digests`` may have the same text."""
    bitmaps = saved(_repeated_cells(digests, bits), "repeated-cells")
    found = rows
    for seed in SEEDS:
        cell = _cell(F.col("text_sha256"), seed, bits)
        position = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(f"_bitmap{seed}", (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
        is_set = F.getbit(byte.cast("long"), (position % 8).cast("int")) == 1
        field = bitmaps.select(F.col("bucket").alias(f"_bucket{seed}"), F.col("bitmap").alias(f"_bitmap{seed}"))
        found = (found.join(F.broadcast(field), F.bitmap_bucket_number(cell) == F.col(f"_bucket{seed}"), "left")
                 .withColumn(f"_set{seed}", F.coalesce(is_set, F.lit(False)))
                 .drop(f"_bucket{seed}", f"_bitmap{seed}"))
    sets = [f"_set{seed}" for seed in SEEDS]
    return found.withColumn("_repeated", F.expr(" AND ".join(sets))).drop(*sets)


def duplicate_groups(docs: DataFrame, doc_id: str, text: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256) for every row. The
    row with the largest ``doc_id`` stays. Null texts count as empty. Rows that
    repeat both id and text are all marked as kept, since nothing tells them
    apart; a null id never stays beside another.
    """
    digests = saved(docs.select(
        F.col(doc_id).alias("doc_id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256")),
        "text-digests")
    flagged = saved(_flagged(digests, digests, filter_bits), "flagged-texts")
    once = flagged.where("NOT _repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    candidates = flagged.where("_repeated").drop("_repeated")
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    several = candidates.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return once.unionByName(several).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, doc_id: str, text: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest ``doc_id``.

    Rows whose text is unique are never shuffled. Of the others each task
    first keeps its own best row, so a text repeated everywhere costs one row
    for each task.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"),
                       F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    flagged = _flagged(rows, saved(rows.select("text_sha256"), "text-digests"), filter_bits)
    latest = F.struct(F.col("doc_id").isNotNull(), "doc_id")
    best = flagged.where("_repeated").groupBy("text_sha256").agg(F.max_by("row", latest).alias("row"))
    return flagged.where("NOT _repeated").select("row.*").unionByName(best.select("row.*"))
