"""Data-quality checks on landed tracks and the landed file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.cleaning import dedupe_reports, with_report_time
from wakeline.operators.steps import ordered_motion
from wakeline.functions.stats import nan_to_null

QUALITY_COLUMNS = ["ship", "lines", "loaded_twice", "bad_time", "steps", "falling", "same_time",
                   "beacon_repeats", "null_v", "null_d", "zero_fix"]


def track_quality(points: DataFrame, tracks: DataFrame | None = None) -> DataFrame:
    """Per-vessel counts of lines, repeated loads, bad times and track defects.

    ``tracks`` may be an ordered track table of the same points (valid
    reports with ``prev_*`` columns); without it the tracks are ordered
    here. Every count is 0, never null, for a vessel with nothing to count.
    """
    lines = with_report_time(dedupe_reports(points)).withColumns(
        {"v": nan_to_null("v"), "d": nan_to_null("d")})
    load = lines.groupBy("ship").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copies") - 1).alias("loaded_twice"),
        F.count(F.when(F.col("ts").isNull(), F.lit(1))).alias("bad_time"))

    valid = tracks if tracks is not None else lines.where(F.col("ts").isNotNull()).drop("copies")
    steps = ordered_motion(valid, extra=("time",))
    same = (F.col("lat").eqNullSafe(F.col("prev_lat")) & F.col("lon").eqNullSafe(F.col("prev_lon"))
            & F.col("v").eqNullSafe(F.col("prev_v")) & F.col("d").eqNullSafe(F.col("prev_d"))
            & F.col("time").eqNullSafe(F.col("prev_time")))
    has_prev = F.col("prev_ts").isNotNull()
    track = steps.groupBy("ship").agg(
        F.count(F.when(has_prev, F.lit(1))).alias("steps"),
        F.count(F.when(has_prev & (F.col("ts") < F.col("prev_ts")), F.lit(1))).alias("falling"),
        F.count(F.when(has_prev & (F.col("ts") == F.col("prev_ts")), F.lit(1))).alias("same_time"),
        F.count(F.when(has_prev & same, F.lit(1))).alias("beacon_repeats"),
        F.count(F.when(F.col("v").isNull(), F.lit(1))).alias("null_v"),
        F.count(F.when(F.col("d").isNull(), F.lit(1))).alias("null_d"),
        F.count(F.when((F.col("lat") == 0) & (F.col("lon") == 0), F.lit(1))).alias("zero_fix"))
    out = load.join(track, "ship", "left")
    return out.select("ship", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in QUALITY_COLUMNS[1:]])


def file_audit(listing: DataFrame, points: DataFrame) -> DataFrame:
    """Reconcile the file listing with the rows loaded from each file.

    One row per listed path plus one per loaded ``src_file`` that is not
    listed. ``status`` is the first that applies: unlisted, junk (not a
    ``.csv`` name or no vessel id), empty (no rows), mismatch (a row's ship
    differs from the listed one), ok.
    """
    per_line = points.groupBy("src_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ship").alias("s_min"),
        F.max("ship").alias("s_max"), F.min("split").alias("src_split"))
    per_file = per_line.groupBy("src_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_lines"),
        F.min("s_min").alias("s_min"), F.max("s_max").alias("s_max"),
        F.min("src_split").alias("src_split"))
    joined = listing.select("path", "split", "ship").join(
        per_file, listing["path"] == per_file["src_file"], "full_outer")
    unlisted = F.col("path").isNull()
    status = (F.when(unlisted, F.lit("unlisted"))
              .when(~F.col("path").endswith(".csv") | F.col("ship").isNull(), F.lit("junk"))
              .when(F.col("rows").isNull(), F.lit("empty"))
              .when((F.col("s_min") != F.col("ship")) | (F.col("s_max") != F.col("ship")), F.lit("mismatch"))
              .otherwise(F.lit("ok")))
    return joined.select(
        F.coalesce("path", "src_file").alias("path"),
        F.when(unlisted, F.col("src_split")).otherwise(F.col("split")).alias("split"),
        F.when(unlisted, F.col("s_min")).otherwise(F.col("ship")).alias("ship"),
        status.alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long").alias("distinct_lines"))
