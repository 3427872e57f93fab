"""Vessel labels: first reports, class codes and class shares.

A vessel's label is the fishing method of its first valid report in track
order. Classes are numbered by their smallest ship id, so codes do not
depend on listing order and any number of classes is allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.aggregates import FIRST_POINT_COLUMNS, first_point_block

FIRST_POINT_OUTPUT = ["ship", "lat", "lon", "v", "d", "time", "type", "src_file", "line_no"]


def vessel_first_point(reports: DataFrame) -> DataFrame:
    """One row per ship: its first valid report (smallest src_file, then line_no)."""
    agg = reports.groupBy("ship").agg(first_point_block()["_first"].alias("_first"))
    return agg.select("ship", *[F.col(f"_first.{c}").alias(c) for c in FIRST_POINT_COLUMNS])


def vessel_labels(first_points: DataFrame) -> DataFrame:
    """(ship, type) of labelled vessels."""
    return first_points.where(F.col("type").isNotNull()).select("ship", "type")


def encode_labels(labels: DataFrame) -> DataFrame:
    """One row per class: ``label`` 0, 1, ... in order of ``first_ship``."""
    classes = labels.groupBy("type").agg(
        F.min("ship").alias("first_ship"), F.count(F.lit(1)).alias("vessels"))
    # One row per class: ordering them in a single window is bounded by the
    # number of classes, not by the data.
    order = Window.orderBy("first_ship", "type")
    return classes.select(
        "type", (F.row_number().over(order) - 1).cast("int").alias("label"),
        "first_ship", "vessels")


def label_vessels(labels: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the class code to (ship, type) rows."""
    return labels.join(classes.select("type", "label"), "type", "left")


def decode_labels(coded: DataFrame, classes: DataFrame, code_col: str = "pred_code",
                  name_col: str = "pred") -> DataFrame:
    """Add the class name of ``code_col``; null when no class has that code."""
    names = classes.select(F.col("label").alias(code_col), F.col("type").alias(name_col))
    return coded.join(names, code_col, "left")


def class_share(labels: DataFrame, col: str = "type") -> DataFrame:
    """Share of each class among labelled vessels, ranked largest first."""
    counts = labels.groupBy(col).agg(F.count(F.lit(1)).alias("vessels"))
    everything = Window.partitionBy()
    rank = Window.orderBy(F.desc("vessels"), F.col(col))
    return counts.select(
        col, "vessels",
        (F.col("vessels") / F.sum("vessels").over(everything)).alias("share"),
        F.row_number().over(rank).cast("int").alias("rank"))


def label_consistency(valid: DataFrame) -> DataFrame:
    """Training vessels whose valid reports carry two or more distinct labels."""
    per_type = valid.where(F.col("type").isNotNull()).groupBy("ship", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("src_file", "line_no")).alias("first_line"))
    per_ship = per_type.groupBy("ship").agg(
        F.min_by("type", "first_line").alias("first_type"),
        F.sort_array(F.collect_list("type")).alias("types"),
        F.sum("rows").alias("rows_all"),
        F.min_by("rows", "first_line").alias("rows_first"))
    return (per_ship.where(F.size("types") >= 2)
            .select("ship", "first_type", "types",
                    (F.col("rows_all") - F.col("rows_first")).alias("rows_other")))
