"""Track segments: a vessel's track cut where it is clearly not one voyage.

A new segment starts at a vessel's first report, after a gap longer than
``gap_seconds``, and wherever time falls (a late row or another beacon's
track under the same id). Segment numbers are a running count of those
breaks in track order; each segment is then summarised by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.timeparse import seconds_between
from wakeline.operators.ordering import running_sum
from wakeline.operators.steps import ordered_motion

DEFAULT_GAP_SECONDS = 2 * 3600

SEGMENT_COLUMNS = ["ship", "segment", "first_seq", "last_seq", "reports", "start_ts", "end_ts",
                   "duration_seconds", "path_length", "v_mean", "lat_min", "lat_max", "lon_min", "lon_max"]


def segment_reports(tracks: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Valid reports with ``segment`` (1, 2, ... per vessel) and the step length inside it."""
    steps = ordered_motion(tracks)
    dt = seconds_between(F.col("prev_ts"), F.col("ts"))
    brk = (F.when(F.col("prev_ts").isNull(), 1).when(dt > gap_seconds, 1).when(dt < 0, 1).otherwise(0))
    step_len = F.sqrt((F.col("lon") - F.col("prev_lon")) ** 2 + (F.col("lat") - F.col("prev_lat")) ** 2)
    # The length comes before the running count, whose shuffle then needs no earlier positions.
    steps = steps.withColumns({"_break": brk, "step_len": F.when(brk == 0, step_len)})
    return running_sum(steps, "_break", "segment")


def track_segments(tracks: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per (vessel, segment) with its extent, duration, path length and mean speed."""
    seg = segment_reports(tracks, gap_seconds)
    out = seg.groupBy("ship", "segment").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("reports"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.coalesce(F.sum("step_len"), F.lit(0.0)).alias("path_length"),
        F.avg("v").alias("v_mean"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))
    out = out.withColumn("duration_seconds", seconds_between(F.col("start_ts"), F.col("end_ts")))
    return out.select(*SEGMENT_COLUMNS)
