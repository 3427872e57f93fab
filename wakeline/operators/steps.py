"""Per-step motion: the change from a vessel's previous valid report.

Steps never cross vessels and follow track order (file, then line), whatever
the physical row order. Heading is treated as a plain number, so 350 then 10
is a change of -340. Time deltas stay signed: late rows give negative
seconds, repeated times give 0, and any rate over a 0 or missing delta is
null rather than infinite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.projection import mercator_x, mercator_y
from wakeline.functions.stats import guard_zero, safe_div
from wakeline.functions.timeparse import seconds_between
from wakeline.operators.ordering import order_tracks

# Columns whose previous value a step needs.
MOTION_COLUMNS = ["lon", "lat", "v", "d", "ts"]
DIFF_COLUMNS = ["lon", "lat", "v", "d"]
PLANAR_DIFF_COLUMNS = ["x", "y", "d", "v", "lon", "lat"]


def with_xy(df: DataFrame) -> DataFrame:
    """Add Mercator ``x``, ``y`` in metres from ``lon``, ``lat``."""
    return df.withColumn("x", mercator_x("lon")).withColumn("y", mercator_y("lat"))


TRACK_CARRY = MOTION_COLUMNS + ["time"]


def ordered_motion(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid reports with ``seq`` and the previous report's motion columns.

    ``extra`` names further columns whose previous value is wanted. A table
    that already carries them (see ``track_table``) is returned as it is.
    """
    wanted = MOTION_COLUMNS + list(extra)
    if "seq" in valid.columns and all(f"prev_{c}" in valid.columns for c in wanted):
        return valid
    base = valid.drop("seq", *[c for c in valid.columns if c.startswith("prev_")])
    return order_tracks(base, carry=wanted)


def track_table(reports: DataFrame) -> DataFrame:
    """Valid reports in track order with each report's predecessor values.

    Adds ``seq`` and ``prev_<c>`` for lon, lat, v, d, ts and time. Written
    once, it lets every step and feature job run as a scan and an
    aggregation, with no ordering work of its own.
    """
    return order_tracks(reports, carry=TRACK_CARRY)


def _diff(c: str) -> Column:
    return F.col(c) - F.col(f"prev_{c}")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def step_columns_geo(df: DataFrame) -> DataFrame:
    """Degree-based step metrics on rows that carry ``prev_*`` columns.

    Flags are 0, never null, on a vessel's first report, so shares of them
    divide by the number of reports.
    """
    df = df.withColumns({f"diff_{c}": _diff(c) for c in DIFF_COLUMNS})
    df = df.withColumn("time_seconds", seconds_between(F.col("prev_ts"), F.col("ts")))
    dt = F.col("time_seconds")
    dis = F.sqrt(F.col("diff_lon") ** 2 + F.col("diff_lat") ** 2)
    cols = {
        "diff_dis": dis,
        "diff_lon_over_lat": F.col("diff_lon") / guard_zero("diff_lat"),
        "diff_dis_time_seconds": safe_div(dis, dt),
    }
    for c in DIFF_COLUMNS:
        cols[f"diff_{c}_time_seconds"] = safe_div(F.abs(F.col(f"diff_{c}")), dt)
    for c in DIFF_COLUMNS:
        cols[f"diff_{c}_zero"] = _flag(F.col(f"diff_{c}") == 0)
    for c in DIFF_COLUMNS:
        cols[f"diff_{c}_pos"] = _flag(F.col(f"diff_{c}") > 0)
    return df.withColumns(cols)


def step_columns_planar(df: DataFrame) -> DataFrame:
    """Metre-based step metrics, null on a vessel's first report.

    Adds ``x``, ``y``, their differences, ``dis`` and the no-change and
    increase flags; on the first report (no predecessor) every one is null,
    so shares of them divide by the number of steps.
    """
    df = df.withColumns({
        "x": mercator_x("lon"), "y": mercator_y("lat"),
        "prev_x": mercator_x("prev_lon"), "prev_y": mercator_y("prev_lat"),
    })
    df = df.withColumns({f"diff_{c}": _diff(c) for c in PLANAR_DIFF_COLUMNS})
    is_step = F.col("prev_ts").isNotNull()
    cols = {"dis": F.sqrt(F.col("diff_x") ** 2 + F.col("diff_y") ** 2)}
    for c in ("x", "y"):
        cols[f"{c}_pos"] = F.when(is_step, _flag(F.col(f"diff_{c}") > 0))
    for c in ("x", "y", "v", "d", "lon", "lat"):
        cols[f"{c}_zero"] = F.when(is_step, _flag(F.col(f"diff_{c}") == 0))
    return df.withColumns(cols)


def step_table_geo(valid: DataFrame) -> DataFrame:
    """Every valid report with its degree-based step metrics."""
    return step_columns_geo(ordered_motion(valid))
