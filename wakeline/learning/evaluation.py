"""Model-free evaluation operators over tables of scores and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.stats import argmax_index


def argmax_class(scores: DataFrame, prob: str = "prob") -> DataFrame:
    """Add ``pred_code`` (largest probability, lowest code on ties) and ``p_max``."""
    return scores.withColumns({"pred_code": argmax_index(prob), "p_max": F.array_max(prob)})


def ensemble_average(scores: DataFrame, n_classes: int, key: str = "ship",
                     prob: str = "prob") -> DataFrame:
    """Mean class probabilities over all score rows of a key, then the argmax.

    One aggregate of ``n_classes`` averages, which combines map-side.
    """
    avg = scores.groupBy(key).agg(
        F.array(*[F.avg(F.col(prob)[i]) for i in range(n_classes)]).alias(prob))
    return avg.withColumn("pred_code", argmax_index(prob))


def confusion_counts(scored: DataFrame, n_classes: int, label: str = "label",
                     pred: str = "pred_code") -> DataFrame:
    """Vessels per (label, pred_code) for all code pairs, zero counts included."""
    counts = scored.groupBy(label, pred).agg(F.count(F.lit(1)).alias("vessels"))
    codes = F.sequence(F.lit(0), F.lit(n_classes - 1))
    spark = scored.sparkSession
    grid = (spark.range(1).select(F.explode(codes).alias(label))
            .select(label, F.explode(codes).alias(pred)))
    grid = grid.select(F.col(label).cast("int").alias(label), F.col(pred).cast("int").alias(pred))
    return (grid.join(counts, [label, pred], "left")
            .select(label, pred, F.coalesce("vessels", F.lit(0)).cast("long").alias("vessels")))


def macro_f1(scored: DataFrame, fold: str = "fold", label: str = "label",
             pred: str = "pred_code") -> DataFrame:
    """Unweighted mean of per-class F1, per fold and (fold null) over all rows.

    A class counts when it appears as a label or a prediction among the
    row's vessels; F1 = 2 tp / (2 tp + fp + fn).
    """
    counts = scored.groupBy(fold, label, pred).agg(F.count(F.lit(1)).alias("n"))
    both = counts.unionByName(
        counts.groupBy(label, pred).agg(F.sum("n").alias("n"))
        .withColumn(fold, F.lit(None).cast(counts.schema[fold].dataType)))
    hit = F.col(label) == F.col(pred)
    per_class = both.select(fold, F.inline(F.array(
        F.struct(F.col(label).alias("cls"), F.when(hit, F.col("n")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("fp"), F.when(~hit, F.col("n")).otherwise(0).alias("fn")),
        F.struct(F.col(pred).alias("cls"), F.lit(0).cast("long").alias("tp"),
                 F.when(~hit, F.col("n")).otherwise(0).alias("fp"), F.lit(0).cast("long").alias("fn")))))
    f1 = per_class.groupBy(fold, "cls").agg(
        (2 * F.sum("tp") / (2 * F.sum("tp") + F.sum("fp") + F.sum("fn"))).alias("f1"),
        (F.sum("tp") + F.sum("fn")).alias("n"))
    # Every vessel is a true positive or a false negative of its own class.
    return f1.groupBy(fold).agg(F.sum("n").cast("long").alias("n"), F.avg("f1").alias("macro_f1"))
