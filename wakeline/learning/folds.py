"""Stratified k-fold assignment.

Within each class, vessels are shuffled by a seeded 64-bit hash of their id
and dealt round-robin into k folds, so fold sizes within a class differ by
at most one and the assignment depends only on the ids, the seed and k --
never on partitioning. Ranking is done inside hash-prefix buckets plus
bucket offsets, so a class holding most vessels is still ranked in many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.ordering import position_in_group

HASH_BUCKET_BITS = 10


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = 42, key: str = "ship",
                     label: str = "label") -> DataFrame:
    """``(key, label, fold)`` for every labelled row, fold in 0..k-1."""
    hashed = labelled.select(key, label).withColumn("_h", F.xxhash64(F.col(key), F.lit(seed)))
    hashed = hashed.withColumn("_bucket", F.shiftrightunsigned("_h", 64 - HASH_BUCKET_BITS))
    ranked = position_in_group(hashed, [label], "_bucket", ["_h", key], out="_pos")
    return ranked.select(key, label, (F.col("_pos") % k).cast("int").alias("fold"))
