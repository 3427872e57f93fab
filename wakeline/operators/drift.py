"""How differently a column is distributed in two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each column's values are ranked in this many ranges of about equal size.
RANGES = 128


def value_counts(rows: DataFrame, columns: Sequence[str], first: str) -> DataFrame:
    """(name, value, a, b): how often each value occurs where ``first`` holds and elsewhere."""
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    return (rows.select(F.expr(first).alias("_first"), F.inline(pairs)).where("value IS NOT NULL")
            .groupBy("name", "value").agg(F.count_if("_first").alias("a"), F.count_if(~F.col("_first")).alias("b")))


def distribution_distance(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(name, a, b, ks) for each of ``columns``: the two numbers of values and the
    largest difference between the two shares of values up to any point.

    ``counts`` comes from ``value_counts`` and is read several times, so it
    should be a written table. Approximate quantiles cut the values of a column
    into ranges, whose totals shift the running counts inside them; the result
    is exact and no task ranks a whole column. ``ks`` is null if either number is 0.
    """
    marks = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    cuts = counts.groupBy("name").agg(F.percentile_approx("value", marks, 10 * RANGES).alias("cuts"))
    placed = (counts.join(F.broadcast(cuts), "name")  # one row for each column
              .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts"))
    before = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("name")
    totals = placed.groupBy("name", "range").agg(F.sum("a").alias("_a"), F.sum("b").alias("_b")).select(
        "name", "range", *[F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)).alias(f"{s}_before") for s in "ab"],
        *[F.sum(f"_{s}").over(whole).alias(f"{s}_all") for s in "ab"])
    inside = Window.partitionBy("name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {s: (F.col(f"{s}_before") + F.sum(s).over(inside)) / F.nullif(F.col(f"{s}_all"), F.lit(0)) for s in "ab"}
    found = (placed.join(totals, ["name", "range"])
             .select("name", "a_all", "b_all", F.abs(share["a"] - share["b"]).alias("gap"))
             .groupBy("name").agg(F.max("a_all").alias("a"), F.max("b_all").alias("b"), F.max("gap").alias("ks")))
    names = counts.sparkSession.createDataFrame([(c,) for c in columns], "name string")
    return names.join(found, "name", "left").select(
        "name", *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for s in "ab"], "ks")
