"""Table-level jobs over a root folder holding ``train_points``,
``test_points`` and ``track_files`` Parquet tables.

Every job takes ``(spark, root)`` and returns a DataFrame. Jobs whose result
is a table other jobs read (the clean point table, the quarantine) also write
it as Parquet under the session's shared work folder and return the table
read back, so later work starts from the written table instead of
recomputing its lineage.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import projection, timeparse
from wakeline.functions.projection import mercator_x, mercator_y
from wakeline.functions.timeparse import time_parts
from wakeline.operators import aggregates as A
from wakeline.operators import (areas, beacons, cleaning, drift, features, fleet, grounds, labels, ordering, phases,
                                profile, quality, smoothing, steps)
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.steps import (ordered_motion, step_columns_geo, step_columns_planar,
                                      track_table, with_xy)
from wakeline.session import code_key, kept_table, new_work_path
from wakeline.sources import tables as T


def _points(spark: SparkSession, root: str) -> DataFrame:
    return T.read_all_points(spark, root)


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """Identity of the landed point tables: file paths, sizes, modification times.

    The listing is reduced to an order-free hash sum and a count in Spark,
    so only two numbers reach the driver however many files there are.
    """
    files = (spark.read.format("binaryFile")
             .load([f"{root.rstrip('/')}/{t}_points.parquet" for t in (T.TRAIN, T.TEST)])
             .select("path", "length", "modificationTime"))
    digest = files.agg(
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
        F.count(F.lit(1)).alias("n")).first()
    text = json.dumps([root, str(digest.h), digest.n])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def track_reports(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Valid reports (ordered, with predecessors) of both splits or of one.

    They are kept in a table partitioned by split, built once for each state
    of the input and of the code. Building it is the one ordered pass over the
    data; step and feature jobs scan it. The de-duplicated reports are written
    first, since ordering reads them twice.
    """
    key = input_fingerprint(spark, root) + code_key(cleaning, ordering, steps, timeparse, projection)

    def build() -> DataFrame:
        return track_table(_write_parquet(spark, cleaning.parsed_reports(_points(spark, root)), "reports"))

    tracks = kept_table(spark, f"tracks-{key}", build, "split")
    return tracks if split is None else tracks.where(F.col("split") == split)


def _write_parquet(spark: SparkSession, df: DataFrame, name: str, *partitions: str) -> DataFrame:
    path = new_work_path(spark, name)
    df.write.partitionBy(*partitions).parquet(path)
    return spark.read.parquet(path)


# -- points and cleaning ------------------------------------------------------

def union_points(spark: SparkSession, root: str) -> DataFrame:
    """Training and test reports stacked, every row kept, tagged by split."""
    return _points(spark, root)


def dedupe_reports(spark: SparkSession, root: str) -> DataFrame:
    """Training lines once each, with how many copies were loaded."""
    out = cleaning.dedupe_reports(T.read_points(spark, root, T.TRAIN))
    return out.select("ship", "lat", "lon", "v", "d", "time", "type", "src_file", "line_no", "copies")


def valid_reports(spark: SparkSession, root: str) -> DataFrame:
    """The clean point table: the reports' own columns of the kept track table."""
    return track_reports(spark, root).select(*cleaning.VALID_COLUMNS)


def validate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines with the reason.

    All distinct lines are checked and written once, in a table partitioned by
    ``reason``, where those that pass lie in the partition without one. The
    others are then written to a table of their own.
    """
    checked = _write_parquet(spark, cleaning.checked_lines(_points(spark, root)), "checked_lines", "reason")
    return _write_parquet(spark, checked.where("reason IS NOT NULL").select(
        "split", "src_file", "line_no", "ship", F.col("time").alias("raw_time"), "reason"), "quarantine")


def parse_report_time(spark: SparkSession, root: str, year: int = 1900) -> DataFrame:
    """Every distinct line with its parsed time and the time's parts."""
    lines = cleaning.with_report_time(cleaning.distinct_lines(_points(spark, root)), year)
    parts = time_parts("ts")
    return lines.select("src_file", "line_no", "ship", "time", "ts",
                        *[parts[c].alias(c) for c in ("day", "hour", "minute", "second", "date")])


def mercator_xy(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line projected to Mercator metres."""
    lines = cleaning.distinct_lines(_points(spark, root))
    return lines.select("src_file", "line_no", "ship", "lon", "lat",
                        mercator_x("lon").alias("x"), mercator_y("lat").alias("y"))


# -- vessels and labels -------------------------------------------------------

def vessel_first_point(spark: SparkSession, root: str) -> DataFrame:
    return labels.vessel_first_point(track_reports(spark, root))


def _train_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.vessel_labels(labels.vessel_first_point(track_reports(spark, root, T.TRAIN)))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.encode_labels(_train_labels(spark, root))


def class_share(spark: SparkSession, root: str) -> DataFrame:
    return labels.class_share(_train_labels(spark, root))


def label_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_consistency(track_reports(spark, root, T.TRAIN))


# -- per-vessel aggregates ----------------------------------------------------

def group_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.aggregate(track_reports(spark, root), [A.group_stats(["lat", "lon", "v", "d"])])


def group_skew(spark: SparkSession, root: str) -> DataFrame:
    return A.aggregate(track_reports(spark, root), [A.skew_block(["lat", "lon", "v", "d"])])


def group_quantiles(spark: SparkSession, root: str) -> DataFrame:
    reports = track_reports(spark, root)
    ships = reports.select("ship").distinct()
    names = [f"{c}_{p}" for c in ("lat", "lon", "v", "d") for p in (25, 50, 75)]
    q = exact_quantiles(reports, ["lat", "lon", "v", "d"], wanted=names)
    return ships.join(q, "ship", "left").select("ship", *names)


def lat_lon_cov_corr(spark: SparkSession, root: str) -> DataFrame:
    out = A.aggregate(with_xy(track_reports(spark, root)),
                      [A.cov_corr_block({"lon_lat": ("lat", "lon"), "xy": ("x", "y")})])
    return out.select("ship", "lon_lat_cov", "lon_lat_corr", "xy_cov", "xy_corr")


def _time_features(spark: SparkSession, root: str) -> DataFrame:
    agg = A.aggregate(track_reports(spark, root), [A.time_block()])
    return agg.withColumns(A.time_derived())


def distinct_days(spark: SparkSession, root: str) -> DataFrame:
    return _time_features(spark, root).select("ship", "day_nunique")


def mode_hour(spark: SparkSession, root: str) -> DataFrame:
    return _time_features(spark, root).select("ship", "mode_hour", "n_at_mode")


def time_span(spark: SparkSession, root: str) -> DataFrame:
    return _time_features(spark, root).select("ship", "dif_time", "dif_second")


def bbox_features(spark: SparkSession, root: str) -> DataFrame:
    agg = A.aggregate(track_reports(spark, root), [A.group_stats(["lat", "lon"], ["max", "min"])])
    derived = A.bbox_derived()
    return agg.select("ship", *[derived[c].alias(c) for c in (
        "lat_max_lat_min", "lon_max_lat_min", "lon_max_lon_min", "lat_max_lon_min",
        "lat_lon_slope", "lat_lon_area")])


def bbox_features_planar(spark: SparkSession, root: str) -> DataFrame:
    agg = A.aggregate(with_xy(track_reports(spark, root)), [A.group_stats(["x", "y"], ["max", "min"])])
    derived = A.bbox_planar_derived()
    return agg.select("ship", *[derived[c].alias(c) for c in (
        "x_max_x_min", "y_max_y_min", "y_max_x_min", "x_max_y_min", "slope", "area")])


def _geo_steps(spark: SparkSession, root: str) -> DataFrame:
    return step_columns_geo(ordered_motion(track_reports(spark, root)))


def _planar_steps(spark: SparkSession, root: str) -> DataFrame:
    return step_columns_planar(ordered_motion(track_reports(spark, root)))


def step_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    steps = step_columns_planar(step_columns_geo(ordered_motion(track_reports(spark, root))))
    return A.aggregate(steps, [A.step_distance_block(), A.planar_distance_block()])


def step_ratio_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.aggregate(_geo_steps(spark, root), [A.step_ratio_block()])


def step_rate_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.aggregate(_geo_steps(spark, root), [A.step_rate_block()])


def step_flag_shares(spark: SparkSession, root: str) -> DataFrame:
    return A.aggregate(_geo_steps(spark, root), [A.step_flag_block()])


def step_flag_shares_planar(spark: SparkSession, root: str) -> DataFrame:
    return A.aggregate(_planar_steps(spark, root), [A.planar_flag_block()])


def vessel_motion_summary(spark: SparkSession, root: str) -> DataFrame:
    """How far each vessel ranged, how fast it went, how often it stood still."""
    reports = track_reports(spark, root)
    steps = step_columns_geo(ordered_motion(reports))
    agg = A.aggregate(steps, [
        {"n": F.count(F.lit(1))},
        A.group_stats(["lat", "lon"], ["max", "min"]),
        {"v_mean": F.avg("v")},
        A.step_distance_block(),
        {"still_share": F.avg(F.when(F.col("diff_dis") == 0, 1).otherwise(0))},
    ])
    v50 = exact_quantiles(reports, ["v"], probs=(0.5,))
    out = agg.join(v50, "ship", "left").withColumns({
        "lat_range": F.col("lat_max") - F.col("lat_min"),
        "lon_range": F.col("lon_max") - F.col("lon_min"),
    })
    return out.select("ship", "n", "lat_range", "lon_range",
                      (F.col("lat_range") * F.col("lon_range")).alias("area"),
                      "v_mean", "v_50", "diff_dis_mean", "diff_dis_max", "still_share")


# -- step tables --------------------------------------------------------------

def step_diff(spark: SparkSession, root: str) -> DataFrame:
    return _geo_steps(spark, root).select("ship", "src_file", "line_no",
                                          "diff_lon", "diff_lat", "diff_v", "diff_d")


def step_seconds(spark: SparkSession, root: str) -> DataFrame:
    return _geo_steps(spark, root).select("ship", "src_file", "line_no", "time_seconds")


GEO_STEP_COLUMNS = [
    "ship", "src_file", "line_no", "time_seconds", "diff_dis", "diff_lon_over_lat",
    "diff_dis_time_seconds", "diff_lon_time_seconds", "diff_lat_time_seconds",
    "diff_v_time_seconds", "diff_d_time_seconds", "diff_lon_zero", "diff_lat_zero",
    "diff_v_zero", "diff_d_zero", "diff_lon_pos", "diff_lat_pos", "diff_v_pos", "diff_d_pos"]


def step_metrics_geo(spark: SparkSession, root: str) -> DataFrame:
    return _geo_steps(spark, root).select(*GEO_STEP_COLUMNS)


def step_diff_drop_first(spark: SparkSession, root: str) -> DataFrame:
    return (_planar_steps(spark, root).where(F.col("prev_ts").isNotNull())
            .select("ship", "src_file", "line_no", "diff_x", "diff_y", "diff_d", "diff_v",
                    "diff_lon", "diff_lat"))


def step_metrics_planar(spark: SparkSession, root: str) -> DataFrame:
    return (_planar_steps(spark, root).where(F.col("prev_ts").isNotNull())
            .select("ship", "src_file", "line_no", "dis", "x_pos", "y_pos", "x_zero", "y_zero",
                    "v_zero", "d_zero", "lon_zero", "lat_zero"))


# -- feature tables -----------------------------------------------------------

def features_geo(spark: SparkSession, root: str) -> DataFrame:
    return features.features_geo(track_reports(spark, root))


def features_planar(spark: SparkSession, root: str) -> DataFrame:
    return features.features_planar(track_reports(spark, root))


def select_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Ship, class code and the 36 degree-based model inputs."""
    feats = features.features_geo(track_reports(spark, root))
    classes = labels.encode_labels(_train_labels(spark, root))
    coded = labels.label_vessels(feats, classes).withColumn("label", F.col("label").cast("int"))
    return coded.select("ship", "label", *features.GEO_MODEL_INPUTS)


def attach_feature_block(spark: SparkSession, root: str) -> DataFrame:
    """Training-only quantiles attached to every vessel's first point."""
    vessels = labels.vessel_first_point(track_reports(spark, root)).drop("src_file", "line_no")
    block = exact_quantiles(track_reports(spark, root, T.TRAIN), ["lon", "lat", "v", "d"],
                            wanted=features.GEO_QUANTILES)
    return features.attach_feature_block(vessels, block)


# -- profiles -----------------------------------------------------------------

def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.corr_matrix(with_xy(track_reports(spark, root)))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.histogram(track_reports(spark, root), ["v", "d"])


def time_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.time_histogram(track_reports(spark, root))


def track_path(spark: SparkSession, root: str) -> DataFrame:
    return profile.track_path(with_xy(track_reports(spark, root)))


def daily_point_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.daily_point_counts(track_reports(spark, root))


def preview_track_rows(spark: SparkSession, root: str, n: int = 5,
                       ships: list[int] | None = None) -> DataFrame:
    points = _points(spark, root)
    if ships is not None:
        # Copies of a line are equal rows, so they share its vessel: choosing
        # vessels before de-duplication is exact and lets the filter reach
        # the scan instead of running after the de-duplication shuffle.
        points = points.where(F.col("ship").isin(list(ships)))
    lines = cleaning.distinct_lines(points).drop("split")
    return profile.preview_track_rows(lines, n, ships)


# -- data quality -------------------------------------------------------------

def track_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.track_quality(_points(spark, root), track_reports(spark, root))


def track_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_audit(T.read_track_files(spark, root), _points(spark, root))


# -- approximate quantiles, embeddings, exploration ---------------------------

def approx_track_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Quartiles of speed, latitude and longitude from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per vessel and merges it
    map-side; its rank error is at most n / ``accuracy``.
    """
    reports = track_reports(spark, root)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = reports.groupBy("ship").agg(*[
        F.percentile_approx(c, probs, accuracy).alias(c) for c in ("v", "lat", "lon")])
    return agg.select("ship", *[F.col(c)[i].alias(f"{c}_{p}") for c in ("v", "lat", "lon")
                                for i, p in enumerate((25, 50, 75))])


def track_embedding(spark: SparkSession, root: str) -> DataFrame:
    """A learned vector per vessel from the grid cells its track passes through."""
    from wakeline.learning.embedding import track_embeddings
    return track_embeddings(track_reports(spark, root))


def eda_vessel_profile(spark: SparkSession, root: str, ships: list[int] | None = None) -> DataFrame:
    """A one-row exploration profile of each chosen vessel (default: all)."""
    return profile.vessel_profile(with_xy(track_reports(spark, root)), ships)


def track_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each vessel's track cut at gaps over two hours and at falling time, one row per segment."""
    from wakeline.operators.segments import track_segments as segments_of
    return segments_of(track_reports(spark, root))


# -- the fleet ----------------------------------------------------------------

def _fixes(spark: SparkSession, root: str) -> DataFrame:
    """Valid reports whose position can be true."""
    return track_reports(spark, root).where(cleaning.on_earth()).where("NOT (lat = 0 AND lon = 0)")


def fishing_effort_map(spark: SparkSession, root: str) -> DataFrame:
    """Reports, vessels and hours of each fishing method per quarter-degree cell."""
    reports = track_reports(spark, root, T.TRAIN)
    return fleet.fishing_effort(reports.where(cleaning.on_earth()), labels.vessel_first_point(reports))


def vessel_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of vessels that came within 5 km of one another within half an hour."""
    return fleet.vessel_encounters(_fixes(spark, root))


def fleet_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where every vessel was at each full hour, between reports at most two hours apart."""
    return fleet.positions_at_hours(_fixes(spark, root))


def link_beacon_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every vessel's track segments, linked to the beacons that may have sent them."""
    return beacons.link_beacons(_fixes(spark, root))


def repair_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every report with a position on earth, marked if it is a jump, and its place on the smoothed track."""
    return smoothing.repair_tracks(track_reports(spark, root).where(cleaning.on_earth()))


def area_reports(spark: SparkSession, root: str, ship: int | None = None) -> DataFrame:
    """All reports from the waters of one vessel, by default the first test vessel with a fix.

    The reports are kept in a table ordered by place, built once for each state of the input.
    """
    key = input_fingerprint(spark, root) + code_key(areas, cleaning, ordering, steps, timeparse, projection)
    stored = kept_table(spark, f"places-{key}", lambda: areas.by_place(
        track_reports(spark, root).where(cleaning.on_earth()).select(
            "split", "ship", "src_file", "line_no", "ts", "lat", "lon")))
    files = kept_table(spark, f"place-files-{key}", lambda: areas.file_extents(stored))
    fixes = _fixes(spark, root)
    if ship is None:
        ship = fixes.where(F.col("split") == T.TEST).agg(F.min("ship")).first()[0]
    box = areas.extent(fixes.where(F.col("ship") == ship)).first().asDict()
    return areas.reports_within(stored, files, box) if None not in box.values() else stored.where(F.lit(False))


def fishing_grounds(spark: SparkSession, root: str) -> DataFrame:
    """The connected sea areas that hold half of each fishing method's slow reports."""
    reports = track_reports(spark, root, T.TRAIN)
    slow = reports.where(cleaning.on_earth()).where("v > 0.5 AND v <= 5")
    return grounds.fishing_grounds(slow, labels.vessel_first_point(reports))


def behaviour_phases(spark: SparkSession, root: str) -> DataFrame:
    """Every track divided into phases of steady speed."""
    return phases.steady_phases(track_reports(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input is distributed differently in test than in training vessels."""
    counts = drift.value_counts(select_model_inputs(spark, root), features.GEO_MODEL_INPUTS, "label IS NOT NULL")
    return drift.distribution_distance(_write_parquet(spark, counts, "input_values"), features.GEO_MODEL_INPUTS) \
        .withColumnsRenamed({"a": "train_n", "b": "test_n"})
