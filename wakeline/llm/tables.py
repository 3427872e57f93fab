"""Intermediate tables and row numbers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import new_work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This computes an expensive or reused step once, and a lost executor costs
    no more than rereading the table.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, group: str, order: list[str], rank: str, buckets: int = 1024) -> DataFrame:
    """Add ``rank``, numbering the rows of each ``group`` from 0 without gaps.

    A group may hold most of the table, so it is cut into hash ``buckets`` of
    its ``order`` columns. Rows are numbered inside a bucket and shifted by the
    sizes of the buckets before it. ``order`` must tell all rows apart for the
    numbers to be repeatable; ``df`` is read twice and should be a saved table.
    """
    cut = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (cut.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (cut.withColumn("_row", F.row_number().over(inside) - 1)
            .join(shifts, [group, "_bucket"])
            .withColumn(rank, (F.col("_row") + F.col("_shift")).cast("long"))
            .drop("_bucket", "_row", "_shift"))
