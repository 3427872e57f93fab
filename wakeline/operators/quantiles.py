"""Exact per-group percentiles, also of groups that hold a large share of all rows.

A group of ordinary size is one row of a plain aggregation. Sorting a group's
raw values in one task does not survive a very large group, so those go through
a distributed selection: values are first counted per
(group, column, value), which combines map-side; the distinct values are
bucketed by magnitude, bucket totals give each bucket's starting rank, and a
running count inside each bucket gives every distinct value its rank range.
The order statistics either side of each percentile are then picked out by
an ordinary aggregate. Tasks hold one bucket of distinct values at most.

Percentiles interpolate linearly between order statistics: with n values
sorted ascending and h = (n - 1) p, the result is
v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.stats import nan_to_null
from wakeline.session import new_work_path

QUARTILES = (0.25, 0.5, 0.75)

# Groups of at most this many rows are held whole by one aggregation buffer.
GROUP_ROWS = 10_000

# Bucket width per column for the rank search, in the column's units: one
# degree for coordinates, 100 km for Mercator metres, one unit otherwise.
BUCKET_WIDTH = {"x": 1e5, "y": 1e5}


def quantile_name(column: str, p: float) -> str:
    return f"{column}_{round(p * 100)}"


def _stack(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return (df.select(key, F.inline(pairs))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def _ranked(df: DataFrame, columns: Sequence[str], key: str,
            widths: Mapping[str, float] | None) -> DataFrame:
    """Distinct values per (key, col) with ``n`` and the 0-based rank range [lo, hi)."""
    widths = {**BUCKET_WIDTH, **(widths or {})}
    width = F.lit(1.0)
    for c, w in widths.items():
        width = F.when(F.col("col") == c, F.lit(float(w))).otherwise(width)

    # The bucket is never null (values are neither null nor NaN, widths are
    # positive constants). Saying so keeps the join below from adding a null
    # check under one of the two reads of the value counts, so both reads
    # share one exchange.
    counts = (_stack(df, key, columns).groupBy(key, "col", "value")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("bucket", F.coalesce(F.floor(F.col("value") / width).cast("long"),
                                               F.lit(0).cast("long"))))

    per_col = Window.partitionBy(key, "col")
    buckets = (counts.groupBy(key, "col", "bucket").agg(F.sum("cnt").alias("bcnt"))
               .select(key, "col", "bucket",
                       F.coalesce(F.sum("bcnt").over(per_col.orderBy("bucket").rowsBetween(
                           Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
                       F.sum("bcnt").over(per_col).alias("n")))

    in_bucket = Window.partitionBy(key, "col", "bucket").orderBy("value")
    return (counts.join(buckets, [key, "col", "bucket"])
            .withColumn("hi", F.col("start") + F.sum("cnt").over(
                in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("lo", F.col("hi") - F.col("cnt")))


def _pick(p: float, when: Column | None = None) -> tuple[Column, Column]:
    """The values at ranks floor((n - 1) p) and the next one, over rows matching ``when``."""
    h = (F.col("n") - 1) * F.lit(float(p))
    r0 = F.floor(h)
    r1 = F.least(r0 + 1, F.col("n") - 1)
    # A value covers 0-based ranks lo .. hi - 1.
    c0 = (F.col("lo") <= r0) & (r0 < F.col("hi"))
    c1 = (F.col("lo") <= r1) & (r1 < F.col("hi"))
    if when is not None:
        c0, c1 = when & c0, when & c1
    return F.max(F.when(c0, F.col("value"))), F.max(F.when(c1, F.col("value")))


def _interpolate(n: Column, p: float, v0: Column, v1: Column) -> Column:
    h = (n - 1) * F.lit(float(p))
    return v0 + (h - F.floor(h)) * (v1 - v0)


def exact_quantiles_long(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES,
                         key: str = "ship", widths: Mapping[str, float] | None = None) -> DataFrame:
    """One row per (key, col) with ``n`` and one column ``q{i}`` per probability."""
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        v0, v1 = _pick(p)
        aggs += [v0.alias(f"_v0_{i}"), v1.alias(f"_v1_{i}")]
    picked = _ranked(df, columns, key, widths).groupBy(key, "col").agg(*aggs)
    return picked.select(key, "col", "n", *[
        _interpolate(F.col("n"), p, F.col(f"_v0_{i}"), F.col(f"_v1_{i}")).alias(f"q{i}")
        for i, p in enumerate(probs)])


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES,
                    key: str = "ship", wanted: Sequence[str] | None = None,
                    widths: Mapping[str, float] | None = None, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per key with ``{column}_{100p}`` columns (e.g. ``lat_25``).

    ``wanted`` limits and orders the output columns; a key with no values in
    a column gets null there. Keys with no value in any column are absent, and
    so are null keys. The few keys with more than ``group_rows`` rows are
    written as a table, so that joins with it are planned by its true size,
    and take the way of ``selected_quantiles``.
    """
    spark, path = df.sparkSession, new_work_path(df.sparkSession, "large-groups")
    df.groupBy(key).count().where(F.col("count") > group_rows).select(key).write.parquet(path)
    large = spark.read.schema(df.select(key).schema).parquet(path)
    names = [(c, i, quantile_name(c, p)) for c in columns for i, p in enumerate(probs)]
    if wanted is not None:
        by_name = {name: (c, i, name) for c, i, name in names}
        names = [by_name[name] for name in wanted]
    levels = F.array(*[F.lit(float(p)) for p in probs])
    per_column = [F.percentile(nan_to_null(F.col(c).cast("double")), levels).alias(f"_{c}")
                  for c in dict.fromkeys(c for c, _, _ in names)]
    whole = (df.where(F.col(key).isNotNull()).join(large, key, "left_anti").groupBy(key).agg(*per_column)
             .select(key, *[F.col(f"_{c}")[i].alias(name) for c, i, name in names])
             .where(F.coalesce(*[name for *_, name in names]).isNotNull()))
    return whole.unionByName(selected_quantiles(df.join(large, key, "left_semi"), columns, probs, key, wanted, widths))


def selected_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES,
                       key: str = "ship", wanted: Sequence[str] | None = None,
                       widths: Mapping[str, float] | None = None) -> DataFrame:
    """The same as ``exact_quantiles`` by distributed selection for every key.

    The picks of every column are one aggregation by key, which combines
    map-side, so the wide row needs no second shuffle.
    """
    names = [(c, p, quantile_name(c, p)) for c in columns for p in probs]
    if wanted is not None:
        by_name = {n: (c, p) for c, p, n in names}
        names = [(by_name[n][0], by_name[n][1], n) for n in wanted]
    used = list(dict.fromkeys(c for c, _, _ in names))
    aggs = [F.max(F.when(F.col("col") == c, F.col("n"))).alias(f"_n_{j}") for j, c in enumerate(used)]
    for k, (c, p, _) in enumerate(names):
        v0, v1 = _pick(p, F.col("col") == c)
        aggs += [v0.alias(f"_v0_{k}"), v1.alias(f"_v1_{k}")]
    picked = _ranked(df, used, key, widths).groupBy(key).agg(*aggs)
    return picked.select(key, *[
        _interpolate(F.col(f"_n_{used.index(c)}"), p, F.col(f"_v0_{k}"), F.col(f"_v1_{k}")).alias(n)
        for k, (c, p, n) in enumerate(names)])
