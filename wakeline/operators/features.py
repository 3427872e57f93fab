"""Vessel feature tables: every track reduced to one row.

``features_geo`` works in degrees; ``features_planar`` adds Mercator metres.
Each is one ordered pass over the valid reports (see ``ordering``), one fused
per-vessel aggregation, one exact-quantile selection over value counts, and
a join of those two one-row-per-vessel results.

The input is the parsed, de-duplicated report table
(``cleaning.parsed_reports``); track positions are computed here, once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators import aggregates as A
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.steps import ordered_motion, step_columns_geo, step_columns_planar, with_xy

GEO_QUANTILES = ["lon_25", "lon_50", "lon_75", "lat_25", "lat_50", "lat_75", "v_50", "v_75", "d_75"]
PLANAR_QUANTILES = ["x_25", "x_50", "x_75", "y_25", "y_50", "y_75",
                    "v_25", "v_50", "v_75", "d_50", "d_75"]

FIRST_POINT = ["ship", "lat", "lon", "v", "d", "time", "type"]

# The degree-based feature table, in output order (76 columns).
GEO_COLUMNS = FIRST_POINT + [
    "lat_max", "lat_min", "lat_mean", "lat_std", "lat_skew", "lat_sum", "lat_count",
    "lon_max", "lon_min", "lon_mean", "lon_std", "lon_skew", "lon_sum",
    "v_max", "v_min", "v_mean", "v_std", "v_skew", "v_sum",
    "d_max", "d_min", "d_mean", "d_std", "d_skew", "d_sum",
    *GEO_QUANTILES,
    "lon_lat_cov", "lon_lat_corr",
    "lat_max_lat_min", "lon_max_lat_min", "lon_max_lon_min", "lat_max_lon_min",
    "lat_lon_slope", "lat_lon_area",
    "mode_hour", "day_nunique", "dif_time", "dif_second",
    "diff_dis_mean", "diff_dis_max",
    "diff_lon_over_lat_mean", "diff_lon_over_lat_max", "diff_lon_over_lat_min",
    "diff_dis_time_seconds_mean", "diff_dis_time_seconds_min",
    "diff_lon_time_seconds_mean", "diff_lon_time_seconds_min",
    "diff_lat_time_seconds_mean", "diff_lat_time_seconds_min",
    "diff_v_time_seconds_mean", "diff_v_time_seconds_min",
    "diff_d_time_seconds_mean", "diff_d_time_seconds_min",
    "diff_lon_zero_mean", "diff_lat_zero_mean", "diff_v_zero_mean", "diff_d_zero_mean",
    "diff_lon_pos_mean", "diff_lat_pos_mean", "diff_v_pos_mean", "diff_d_pos_mean",
]

# The metre-based feature table, in output order (77 columns).
PLANAR_COLUMNS = FIRST_POINT + ["x", "y"] + [
    "x_max", "x_min", "x_mean", "x_std", "x_skew", "x_count",
    "y_max", "y_min", "y_mean", "y_skew",
    "v_mean", "v_std", "v_skew", "d_mean", "d_std", "d_sum",
    "lat_max", "lat_min", "lat_mean", "lat_std", "lat_skew", "lat_sum",
    "lon_max", "lon_min", "lon_mean", "lon_skew",
    *PLANAR_QUANTILES,
    "xy_cov", "xy_corr", "lon_lat_cov", "lon_lat_corr",
    "x_max_x_min", "y_max_y_min", "y_max_x_min", "x_max_y_min", "slope", "area",
    "lat_max_lat_min", "lon_max_lat_min", "lon_max_lon_min", "lat_max_lon_min",
    "lat_lon_slope", "lat_lon_area",
    "mode_hour", "day_nunique", "dif_time", "dif_second",
    "dis_mean", "dis_max", "dis_min",
    "x_pos_mean", "y_pos_mean", "x_zero_mean", "y_zero_mean",
    "v_zero_mean", "d_zero_mean", "lon_zero_mean", "lat_zero_mean",
]

# The 36 degree-based model inputs, in order.
GEO_MODEL_INPUTS = [
    "lat", "lon", "lat_max", "lat_min", "lat_skew", "lat_sum", "lon_max", "lon_min",
    "lon_std", "lon_skew", "v_std", "v_skew", "d_std", "lon_25", "lon_50", "lon_75",
    "lat_25", "lat_50", "lat_75", "v_50", "v_75", "lat_max_lat_min", "lon_max_lat_min",
    "lat_max_lon_min", "lat_lon_slope", "dif_second", "diff_dis_mean",
    "diff_lon_over_lat_mean", "diff_lat_time_seconds_min", "diff_v_time_seconds_mean",
    "diff_d_time_seconds_mean", "diff_lon_zero_mean", "diff_lat_zero_mean",
    "diff_v_zero_mean", "diff_d_zero_mean", "diff_lat_pos_mean",
]

# Columns of the metre-based table that are not model inputs.
PLANAR_NON_INPUTS = ["ship", "type", "time", "dif_time"]
PLANAR_MODEL_INPUTS = [c for c in PLANAR_COLUMNS if c not in PLANAR_NON_INPUTS]


def _first_point(agg: DataFrame) -> DataFrame:
    return agg.withColumns({c: F.col(f"_first.{c}") for c in FIRST_POINT if c != "ship"})


def _assemble(agg: DataFrame, quantiles: DataFrame, derived: Sequence[dict], columns: Sequence[str]) -> DataFrame:
    out = _first_point(agg).join(quantiles, "ship", "left")
    for block in derived:
        out = out.withColumns(block)
    return out.select(*columns)


def features_geo(valid: DataFrame) -> DataFrame:
    """The 76-column degree-based vessel table from valid reports."""
    steps = step_columns_geo(ordered_motion(valid))
    agg = A.aggregate(steps, [
        A.first_point_block(),
        A.group_stats(["lat"], ["max", "min", "mean", "std", "skew", "sum", "count"]),
        A.group_stats(["lon", "v", "d"], ["max", "min", "mean", "std", "skew", "sum"]),
        A.cov_corr_block({"lon_lat": ("lat", "lon")}),
        A.time_block(),
        A.step_distance_block(),
        A.step_ratio_block(),
        A.step_rate_block(),
        A.step_flag_block(),
    ])
    quantiles = exact_quantiles(valid, ["lon", "lat", "v", "d"], wanted=GEO_QUANTILES)
    return _assemble(agg, quantiles, [A.bbox_derived(), A.time_derived()], GEO_COLUMNS)


def features_planar(valid: DataFrame) -> DataFrame:
    """The 77-column metre-based vessel table from valid reports."""
    steps = step_columns_planar(ordered_motion(valid))
    agg = A.aggregate(steps, [
        A.first_point_block(FIRST_POINT[1:] + ["src_file", "line_no", "x", "y"]),
        A.group_stats(["x"], ["max", "min", "mean", "std", "skew", "count"]),
        A.group_stats(["y"], ["max", "min", "mean", "skew"]),
        A.group_stats(["v"], ["mean", "std", "skew"]),
        A.group_stats(["d"], ["mean", "std", "sum"]),
        A.group_stats(["lat"], ["max", "min", "mean", "std", "skew", "sum"]),
        A.group_stats(["lon"], ["max", "min", "mean", "skew"]),
        A.cov_corr_block({"xy": ("x", "y"), "lon_lat": ("lat", "lon")}),
        A.time_block(),
        A.planar_distance_block(),
        A.planar_flag_block(),
    ])
    agg = agg.withColumns({"x": F.col("_first.x"), "y": F.col("_first.y")})
    quantiles = exact_quantiles(with_xy(valid), ["x", "y", "v", "d"], wanted=PLANAR_QUANTILES)
    return _assemble(agg, quantiles,
                     [A.bbox_planar_derived(), A.bbox_derived(), A.time_derived()],
                     PLANAR_COLUMNS)


def attach_feature_block(vessels: DataFrame, block: DataFrame, key: str = "ship") -> DataFrame:
    """Left join of a one-row-per-vessel block, matched by key only.

    Every vessel of ``vessels`` is kept once; vessels absent from the block
    get nulls in its columns.
    """
    extra = [c for c in block.columns if c != key]
    return vessels.join(block.select(key, *extra), key, "left")
