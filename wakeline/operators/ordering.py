"""Track order without one task per vessel.

A vessel's track is its rows in (file, line) order. A plain
``Window.partitionBy(vessel)`` sends a whole vessel to one task, and one id
may carry a large share of all rows (a fleet-level beacon id, one huge file).
Here the window is split into chunks of at most ``chunk_lines`` consecutive
lines of one file, so no task holds more than one chunk of a vessel. A small
summary row per chunk (its row count and last row) is ordered per vessel and
joined back, which gives every row its global position and its predecessor
across chunk and file boundaries exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_CHUNK = 1 << 16


def order_tracks(df: DataFrame, carry: Sequence[str] = (), key: str = "ship",
                 file_col: str = "src_file", line_col: str = "line_no",
                 seq_col: str = "seq", chunk_lines: int = LINE_CHUNK) -> DataFrame:
    """Add ``seq`` (1-based track position) and ``prev_<c>`` for ``c`` in ``carry``.

    ``prev_<c>`` is ``c`` of the previous row of the same ``key`` in
    (``file_col``, ``line_col``) order, null on the first row. Rows must be
    unique in (``key``, ``file_col``, ``line_col``).
    """
    carry = list(carry)
    chunk = "_chunk"
    part = [key, file_col, chunk]
    df = df.withColumn(chunk, F.floor((F.col(line_col) - 1) / F.lit(chunk_lines)).cast("long"))

    within = Window.partitionBy(*part).orderBy(line_col)
    rows = df.withColumn("_rn", F.row_number().over(within))
    for c in carry:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(within))

    # One row per chunk, combined map-side, then ordered per vessel. Each column has an
    # aggregate of its own, since structs can't be combined without sorting the input.
    across = Window.partitionBy(key).orderBy(file_col, chunk)
    summary = df.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), *[F.max_by(c, line_col).alias(f"_last_{c}") for c in carry])
    summary_cols = [*part, F.coalesce(
        F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset")]
    if carry:
        summary_cols.append(F.lag(F.struct(*[F.col(f"_last_{c}").alias(c) for c in carry])).over(across)
                            .alias("_prev_last"))
    summary = summary.select(*summary_cols)

    out = rows.join(summary, part, "inner").withColumn(seq_col, F.col("_offset") + F.col("_rn"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")))
    drop = [chunk, "_rn", "_offset", *[f"_lag_{c}" for c in carry]]
    if carry:
        drop.append("_prev_last")
    return out.drop(*drop)


def position_in_group(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str],
                      out: str = "pos") -> DataFrame:
    """0-based position of each row within ``group``, ordered by (``bucket``, ``order``).

    The same split as ``order_tracks``: rows are ranked inside each
    (group, bucket) and bucket sizes give the offsets, so a group holding a
    large share of all rows is spread over its buckets.
    """
    group, order = list(group), list(order)
    part = [*group, bucket]
    within = Window.partitionBy(*part).orderBy(*order)
    counts = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(*group).orderBy(bucket)
    offsets = counts.select(*part, F.coalesce(
        F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ranked = df.withColumn("_rn", F.row_number().over(within))
    return (ranked.join(offsets, part, "inner")
            .withColumn(out, F.col("_offset") + F.col("_rn") - 1)
            .drop("_rn", "_offset"))


def running_sum(df: DataFrame, value: str, out: str, key: str = "ship", seq_col: str = "seq",
                chunk_rows: int = LINE_CHUNK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one in ``seq`` order.

    ``seq`` must be a dense 1-based track position (see ``order_tracks``).
    Rows are summed inside chunks of ``chunk_rows`` positions and chunk
    totals give the offsets, as in ``order_tracks``.
    """
    chunk = "_rchunk"
    df = df.withColumn(chunk, F.floor((F.col(seq_col) - 1) / F.lit(chunk_rows)).cast("long"))
    within = (Window.partitionBy(key, chunk).orderBy(seq_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = df.groupBy(key, chunk).agg(F.sum(value).alias("_total"))
    across = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, chunk, F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_offset"))
    return (df.withColumn("_run", F.sum(value).over(within))
            .join(offsets, [key, chunk], "inner")
            .withColumn(out, F.col("_offset") + F.col("_run"))
            .drop(chunk, "_run", "_offset"))
