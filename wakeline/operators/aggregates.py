"""Per-vessel aggregate blocks.

Each block is a mapping from output name to an aggregate ``Column`` over a
step table (valid reports with step columns). Blocks are merged and
evaluated in a single ``groupBy(ship).agg(...)``: every expression here is
algebraic (sums, counts, extremes, moments, bit masks), so the aggregation
combines map-side and a vessel holding a large share of all rows costs no
more than any other. Derived blocks are plain column arithmetic on the
aggregated names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wakeline.functions.stats import (adjusted_skewness, argmax_index, guard_zero, nan_to_null, sample_corr,
                                      sample_cov)
from wakeline.functions.timeparse import seconds_between

Block = dict[str, Column]

# Aggregates available to ``group_stats`` by name, as ``{column}_{name}``.
NAMED_AGGREGATES = {
    "max": F.max,
    "min": F.min,
    "mean": F.avg,
    "std": F.stddev_samp,
    "skew": adjusted_skewness,
    "sum": F.sum,
    "count": F.count,
}

STAT_ORDER = ["max", "min", "mean", "std", "sum", "count"]


def group_stats(columns: Sequence[str], aggs: Sequence[str] = tuple(STAT_ORDER)) -> Block:
    """``{c}_{agg}`` for each column and named aggregate."""
    return {f"{c}_{a}": NAMED_AGGREGATES[a](c) for c in columns for a in aggs}


def skew_block(columns: Sequence[str]) -> Block:
    return {f"{c}_skew": adjusted_skewness(c) for c in columns}


def cov_corr_block(pairs: Mapping[str, tuple[str, str]]) -> Block:
    """``{name}_cov`` and ``{name}_corr`` for each named column pair."""
    out: Block = {}
    for name, (a, b) in pairs.items():
        out[f"{name}_cov"] = sample_cov(a, b)
        out[f"{name}_corr"] = sample_corr(a, b)
    return out


def hour_histogram(ts: str = "ts") -> Column:
    """Reports per hour of day 0..23, as one array."""
    hour = F.hour(ts)
    return F.array(*[F.count(F.when(hour == h, F.lit(1))) for h in range(24)])


def time_block(ts: str = "ts") -> Block:
    """Modal hour, distinct days of the month and time span.

    Distinct days are counted from a 32-bit mask of the days seen, which
    merges like a sum instead of shuffling every (vessel, day) pair.
    """
    return {
        "_hours": hour_histogram(ts),
        "_day_mask": F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(ts))),
        "_ts_min": F.min(ts),
        "_ts_max": F.max(ts),
    }


def time_derived() -> Block:
    span = seconds_between(F.col("_ts_min"), F.col("_ts_max"))
    return {
        "mode_hour": argmax_index("_hours"),
        "n_at_mode": F.array_max("_hours"),
        "day_nunique": F.bit_count("_day_mask").cast("long"),
        "dif_time": span,
        "dif_second": span % 86400,
    }


def bbox_derived(lat: str = "lat", lon: str = "lon", prefix: str = "lat_lon") -> Block:
    """Box ranges, the cross-axis differences, slope and area from extremes."""
    lat_rng = F.col(f"{lat}_max") - F.col(f"{lat}_min")
    lon_rng = F.col(f"{lon}_max") - F.col(f"{lon}_min")
    return {
        f"{lat}_max_{lat}_min": lat_rng,
        f"{lon}_max_{lat}_min": F.col(f"{lon}_max") - F.col(f"{lat}_min"),
        f"{lon}_max_{lon}_min": lon_rng,
        f"{lat}_max_{lon}_min": F.col(f"{lat}_max") - F.col(f"{lon}_min"),
        f"{prefix}_slope": lat_rng / guard_zero(lon_rng),
        f"{prefix}_area": lon_rng * lat_rng,
    }


def bbox_planar_derived() -> Block:
    x_rng = F.col("x_max") - F.col("x_min")
    y_rng = F.col("y_max") - F.col("y_min")
    return {
        "x_max_x_min": x_rng,
        "y_max_y_min": y_rng,
        "y_max_x_min": F.col("y_max") - F.col("x_min"),
        "x_max_y_min": F.col("x_max") - F.col("y_min"),
        "slope": y_rng / guard_zero(x_rng),
        "area": x_rng * y_rng,
    }


def step_distance_block() -> Block:
    return {"diff_dis_mean": F.avg("diff_dis"), "diff_dis_max": F.max("diff_dis")}


def planar_distance_block() -> Block:
    return {"dis_mean": F.avg("dis"), "dis_max": F.max("dis"), "dis_min": F.min("dis")}


def step_ratio_block() -> Block:
    c = "diff_lon_over_lat"
    return {f"{c}_mean": F.avg(c), f"{c}_max": F.max(c), f"{c}_min": F.min(c)}


def step_rate_block() -> Block:
    out: Block = {}
    for c in ("diff_dis", "diff_lon", "diff_lat", "diff_v", "diff_d"):
        name = f"{c}_time_seconds"
        out[f"{name}_mean"] = F.avg(name)
        out[f"{name}_min"] = F.min(name)
    return out


def step_flag_block() -> Block:
    """Shares of reports with no change, then with an increase (over all reports)."""
    cols = ("lon", "lat", "v", "d")
    out: Block = {f"diff_{c}_zero_mean": F.avg(f"diff_{c}_zero") for c in cols}
    out.update({f"diff_{c}_pos_mean": F.avg(f"diff_{c}_pos") for c in cols})
    return out


def planar_flag_block() -> Block:
    """Shares over steps (the first report's flags are null and skipped)."""
    out: Block = {f"{c}_pos_mean": F.avg(f"{c}_pos") for c in ("x", "y")}
    out.update({f"{c}_zero_mean": F.avg(f"{c}_zero") for c in ("x", "y", "v", "d", "lon", "lat")})
    return out


FIRST_POINT_COLUMNS = ["lat", "lon", "v", "d", "time", "type", "src_file", "line_no"]


def first_point_block(columns: Sequence[str] = tuple(FIRST_POINT_COLUMNS)) -> Block:
    """The values of the first report in track order, as one struct."""
    return {"_first": F.min_by(F.struct(*columns), F.struct("src_file", "line_no"))}


def aggregate(df: DataFrame, blocks: Iterable[Mapping[str, Column]], key: str = "ship") -> DataFrame:
    """Evaluate all blocks in one grouped aggregation. NaN counts as null."""
    df = df.withColumns({f.name: nan_to_null(f.name) for f in df.schema if f.dataType == DoubleType()})
    merged: dict[str, Column] = {}
    for block in blocks:
        merged.update(block)
    return df.groupBy(key).agg(*[c.alias(n) for n, c in merged.items()])
