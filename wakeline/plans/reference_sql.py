"""Reference SQL for the table-level jobs, written for DuckDB.

Each constant states in plain SQL what one job of ``jobs`` returns, over
views named ``train_points``, ``test_points`` and ``track_files``. They use
whole-vessel windows and exact built-in aggregates -- the straightforward
single-machine formulation -- and serve as an independent check of the
distributed plans.
"""

from __future__ import annotations

from wakeline.functions.projection import mercator_constants

_K, _E = mercator_constants()

# Shared building blocks: distinct lines, parsed times, valid reports, steps.
_BASE = r"""
pts AS (
  SELECT 'train' AS split, ship, lat, lon, v, d, time, type, src_file, line_no FROM train_points
  UNION ALL
  SELECT 'test' AS split, ship, lat, lon, v, d, time, type, src_file, line_no FROM test_points),
lines AS (SELECT DISTINCT * FROM pts),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(time, '\d{4} \d{2}:\d{2}:\d{2}')
                  AND CAST(substr(time, 12, 2) AS INTEGER) < 60
             THEN try_strptime('1900' || time, '%Y%m%d %H:%M:%S') END AS ts
  FROM lines),
valid AS (
  SELECT split, ship, src_file, line_no,
         row_number() OVER (PARTITION BY ship ORDER BY src_file, line_no) AS seq,
         lat, lon,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v,
         CASE WHEN isnan(d) THEN NULL ELSE d END AS d,
         time, ts, type,
         __K__ * radians(lon) AS x,
         CASE WHEN abs(lat) < 90 THEN __K__ * (atanh(sin(radians(lat)))
              - __E__ * atanh(__E__ * sin(radians(lat)))) END AS y
  FROM parsed WHERE ts IS NOT NULL),
steps AS (
  SELECT *,
         lon - lag(lon) OVER w AS diff_lon, lat - lag(lat) OVER w AS diff_lat,
         v - lag(v) OVER w AS diff_v, d - lag(d) OVER w AS diff_d,
         x - lag(x) OVER w AS diff_x, y - lag(y) OVER w AS diff_y,
         lag(ts) OVER w AS prev_ts,
         date_diff('second', lag(ts) OVER w, ts) AS time_seconds
  FROM valid WINDOW w AS (PARTITION BY ship ORDER BY src_file, line_no)),
geo AS (
  SELECT *,
         sqrt(diff_lon * diff_lon + diff_lat * diff_lat) AS diff_dis,
         diff_lon / CASE WHEN diff_lat = 0 THEN 1e-3 ELSE diff_lat END AS diff_lon_over_lat,
         CASE WHEN time_seconds <> 0 THEN sqrt(diff_lon * diff_lon + diff_lat * diff_lat) / time_seconds END
           AS diff_dis_time_seconds,
         CASE WHEN time_seconds <> 0 THEN abs(diff_lon) / time_seconds END AS diff_lon_time_seconds,
         CASE WHEN time_seconds <> 0 THEN abs(diff_lat) / time_seconds END AS diff_lat_time_seconds,
         CASE WHEN time_seconds <> 0 THEN abs(diff_v) / time_seconds END AS diff_v_time_seconds,
         CASE WHEN time_seconds <> 0 THEN abs(diff_d) / time_seconds END AS diff_d_time_seconds,
         CASE WHEN diff_lon = 0 THEN 1 ELSE 0 END AS diff_lon_zero,
         CASE WHEN diff_lat = 0 THEN 1 ELSE 0 END AS diff_lat_zero,
         CASE WHEN diff_v = 0 THEN 1 ELSE 0 END AS diff_v_zero,
         CASE WHEN diff_d = 0 THEN 1 ELSE 0 END AS diff_d_zero,
         CASE WHEN diff_lon > 0 THEN 1 ELSE 0 END AS diff_lon_pos,
         CASE WHEN diff_lat > 0 THEN 1 ELSE 0 END AS diff_lat_pos,
         CASE WHEN diff_v > 0 THEN 1 ELSE 0 END AS diff_v_pos,
         CASE WHEN diff_d > 0 THEN 1 ELSE 0 END AS diff_d_pos
  FROM steps),
planar AS (
  SELECT *,
         sqrt(diff_x * diff_x + diff_y * diff_y) AS dis,
         CASE WHEN diff_x > 0 THEN 1 ELSE 0 END AS x_pos,
         CASE WHEN diff_y > 0 THEN 1 ELSE 0 END AS y_pos,
         CASE WHEN diff_x = 0 THEN 1 ELSE 0 END AS x_zero,
         CASE WHEN diff_y = 0 THEN 1 ELSE 0 END AS y_zero,
         CASE WHEN diff_v = 0 THEN 1 ELSE 0 END AS v_zero,
         CASE WHEN diff_d = 0 THEN 1 ELSE 0 END AS d_zero,
         CASE WHEN diff_lon = 0 THEN 1 ELSE 0 END AS lon_zero,
         CASE WHEN diff_lat = 0 THEN 1 ELSE 0 END AS lat_zero
  FROM steps WHERE prev_ts IS NOT NULL),
train_first AS (SELECT ship, type FROM valid WHERE split = 'train' AND seq = 1),
classes AS (
  SELECT type, CAST(row_number() OVER (ORDER BY min(ship), type) - 1 AS INTEGER) AS label,
         min(ship) AS first_ship, count(*) AS vessels
  FROM train_first GROUP BY type)
""".replace("__K__", repr(_K)).replace("__E__", repr(_E))


def with_common_tables(body: str) -> str:
    return "WITH " + _BASE + body


def _skew(c: str) -> str:
    return (f"CASE WHEN count({c}) < 3 THEN NULL WHEN max({c}) = min({c}) THEN 0e0 "
            f"ELSE skewness({c}) END")


def _corr(a: str, b: str) -> str:
    ma = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {a} END"
    mb = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {b} END"
    return (f"CASE WHEN count({ma}) >= 2 AND max({ma}) <> min({ma}) AND max({mb}) <> min({mb}) "
            f"THEN covar_samp({ma}, {mb}) / (stddev_samp({ma}) * stddev_samp({mb})) END")


def _cov(a: str, b: str) -> str:
    ma = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {a} END"
    mb = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {b} END"
    return f"CASE WHEN count({ma}) >= 2 THEN covar_samp({ma}, {mb}) END"


def _stats(c: str) -> str:
    return (f"max({c}) AS {c}_max, min({c}) AS {c}_min, avg({c}) AS {c}_mean, "
            f"stddev_samp({c}) AS {c}_std, sum({c}) AS {c}_sum, count({c}) AS {c}_count")


UNION_POINTS_SQL = with_common_tables("SELECT * FROM pts")

DEDUPE_REPORTS_SQL = with_common_tables("""
SELECT ship, lat, lon, v, d, time, type, src_file, line_no, count(*) AS copies
FROM train_points GROUP BY ALL""")

VALID_REPORTS_SQL = with_common_tables("""
SELECT split, ship, src_file, line_no, seq, lat, lon, v, d, time, ts, type FROM valid""")

QUARANTINED_REPORTS_SQL = with_common_tables("""
SELECT split, src_file, line_no, ship, time AS raw_time,
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN lat IS NULL OR NOT (lat BETWEEN -90 AND 90) THEN 'bad_lat'
            ELSE 'bad_lon' END AS reason
FROM parsed
WHERE ts IS NULL OR lat IS NULL OR NOT (lat BETWEEN -90 AND 90)
   OR lon IS NULL OR NOT (lon BETWEEN -180 AND 180)""")

PARSED_REPORT_TIME_SQL = with_common_tables("""
SELECT src_file, line_no, ship, time, ts, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       CAST(second(ts) AS INTEGER) AS second, CAST(ts AS DATE) AS date
FROM parsed""")

MERCATOR_XY_SQL = with_common_tables("""
SELECT src_file, line_no, ship, lon, lat, __K__ * radians(lon) AS x,
       CASE WHEN abs(lat) < 90 THEN __K__ * (atanh(sin(radians(lat)))
            - __E__ * atanh(__E__ * sin(radians(lat)))) END AS y
FROM lines""".replace("__K__", repr(_K)).replace("__E__", repr(_E)))

VESSEL_FIRST_POINT_SQL = with_common_tables("""
SELECT ship, lat, lon, CASE WHEN isnan(v) THEN NULL ELSE v END AS v,
       CASE WHEN isnan(d) THEN NULL ELSE d END AS d, time, type, src_file, line_no
FROM valid WHERE seq = 1""")

ENCODED_LABELS_SQL = with_common_tables("SELECT type, label, first_ship, vessels FROM classes")

CLASS_SHARE_SQL = with_common_tables("""
SELECT type, count(*) AS vessels, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, type) AS INTEGER) AS rank
FROM train_first GROUP BY type""")

LABEL_CONSISTENCY_SQL = with_common_tables("""
SELECT v.ship, f.type AS first_type, list_sort(list(DISTINCT v.type)) AS types,
       count(*) FILTER (WHERE v.type <> f.type) AS rows_other
FROM valid v JOIN train_first f USING (ship)
WHERE v.split = 'train'
GROUP BY v.ship, f.type HAVING count(DISTINCT v.type) >= 2""")

GROUP_STATS_SQL = with_common_tables("SELECT ship, " + ", ".join(_stats(c) for c in ("lat", "lon", "v", "d"))
                        + " FROM valid GROUP BY ship")

GROUP_SKEW_SQL = with_common_tables("SELECT ship, " + ", ".join(f"{_skew(c)} AS {c}_skew" for c in ("lat", "lon", "v", "d"))
                       + " FROM valid GROUP BY ship")

GROUP_QUANTILES_SQL = with_common_tables("SELECT ship, " + ", ".join(
    f"quantile_cont({c}, {p / 100}) AS {c}_{p}" for c in ("lat", "lon", "v", "d") for p in (25, 50, 75))
    + " FROM valid GROUP BY ship")

LAT_LON_COV_CORR_SQL = with_common_tables(f"""
SELECT ship, {_cov('lat', 'lon')} AS lon_lat_cov, {_corr('lat', 'lon')} AS lon_lat_corr,
       {_cov('x', 'y')} AS xy_cov, {_corr('x', 'y')} AS xy_corr
FROM valid GROUP BY ship""")

DISTINCT_DAYS_SQL = with_common_tables("SELECT ship, count(DISTINCT day(ts)) AS day_nunique FROM valid GROUP BY ship")

MODE_HOUR_SQL = with_common_tables("""
SELECT ship, CAST(hour AS INTEGER) AS mode_hour, n AS n_at_mode FROM (
  SELECT ship, hour(ts) AS hour, count(*) AS n,
         row_number() OVER (PARTITION BY ship ORDER BY count(*) DESC, hour(ts)) AS r
  FROM valid GROUP BY ship, hour(ts)) WHERE r = 1""")

TIME_SPAN_SQL = with_common_tables("""
SELECT ship, date_diff('second', min(ts), max(ts)) AS dif_time,
       date_diff('second', min(ts), max(ts)) % 86400 AS dif_second
FROM valid GROUP BY ship""")

BBOX_FEATURES_SQL = with_common_tables("""
SELECT ship, max(lat) - min(lat) AS lat_max_lat_min, max(lon) - min(lat) AS lon_max_lat_min,
       max(lon) - min(lon) AS lon_max_lon_min, max(lat) - min(lon) AS lat_max_lon_min,
       (max(lat) - min(lat)) / CASE WHEN max(lon) - min(lon) = 0 THEN 1e-3 ELSE max(lon) - min(lon) END
         AS lat_lon_slope,
       (max(lon) - min(lon)) * (max(lat) - min(lat)) AS lat_lon_area
FROM valid GROUP BY ship""")

BBOX_FEATURES_PLANAR_SQL = with_common_tables("""
SELECT ship, max(x) - min(x) AS x_max_x_min, max(y) - min(y) AS y_max_y_min,
       max(y) - min(x) AS y_max_x_min, max(x) - min(y) AS x_max_y_min,
       (max(y) - min(y)) / CASE WHEN max(x) - min(x) = 0 THEN 1e-3 ELSE max(x) - min(x) END AS slope,
       (max(x) - min(x)) * (max(y) - min(y)) AS area
FROM valid GROUP BY ship""")

STEP_DISTANCE_STATS_SQL = with_common_tables("""
SELECT ship, avg(diff_dis) AS diff_dis_mean, max(diff_dis) AS diff_dis_max,
       avg(sqrt(diff_x * diff_x + diff_y * diff_y)) AS dis_mean,
       max(sqrt(diff_x * diff_x + diff_y * diff_y)) AS dis_max,
       min(sqrt(diff_x * diff_x + diff_y * diff_y)) AS dis_min
FROM geo GROUP BY ship""")

STEP_RATIO_STATS_SQL = with_common_tables("""
SELECT ship, avg(diff_lon_over_lat) AS diff_lon_over_lat_mean,
       max(diff_lon_over_lat) AS diff_lon_over_lat_max, min(diff_lon_over_lat) AS diff_lon_over_lat_min
FROM geo GROUP BY ship""")

STEP_RATE_STATS_SQL = with_common_tables("SELECT ship, " + ", ".join(
    f"avg({c}_time_seconds) AS {c}_time_seconds_mean, min({c}_time_seconds) AS {c}_time_seconds_min"
    for c in ("diff_dis", "diff_lon", "diff_lat", "diff_v", "diff_d")) + " FROM geo GROUP BY ship")

STEP_FLAG_SHARES_SQL = with_common_tables("SELECT ship, " + ", ".join(
    [f"avg(diff_{c}_zero) AS diff_{c}_zero_mean" for c in ("lon", "lat", "v", "d")]
    + [f"avg(diff_{c}_pos) AS diff_{c}_pos_mean" for c in ("lon", "lat", "v", "d")])
    + " FROM geo GROUP BY ship")

STEP_FLAG_SHARES_PLANAR_SQL = with_common_tables("SELECT s.ship, " + ", ".join(
    [f"avg({c}_pos) AS {c}_pos_mean" for c in ("x", "y")]
    + [f"avg({c}_zero) AS {c}_zero_mean" for c in ("x", "y", "v", "d", "lon", "lat")])
    + " FROM (SELECT DISTINCT ship FROM valid) s LEFT JOIN planar USING (ship) GROUP BY s.ship")

VESSEL_MOTION_SUMMARY_SQL = with_common_tables("""
SELECT ship, count(*) AS n, max(lat) - min(lat) AS lat_range, max(lon) - min(lon) AS lon_range,
       (max(lat) - min(lat)) * (max(lon) - min(lon)) AS area, avg(v) AS v_mean,
       quantile_cont(v, 0.5) AS v_50, avg(diff_dis) AS diff_dis_mean, max(diff_dis) AS diff_dis_max,
       avg(CASE WHEN diff_dis = 0 THEN 1 ELSE 0 END) AS still_share
FROM geo GROUP BY ship""")

STEP_DIFF_SQL = with_common_tables("SELECT ship, src_file, line_no, diff_lon, diff_lat, diff_v, diff_d FROM steps")

STEP_SECONDS_SQL = with_common_tables("SELECT ship, src_file, line_no, time_seconds FROM steps")

STEP_METRICS_GEO_SQL = with_common_tables("""
SELECT ship, src_file, line_no, time_seconds, diff_dis, diff_lon_over_lat, diff_dis_time_seconds,
       diff_lon_time_seconds, diff_lat_time_seconds, diff_v_time_seconds, diff_d_time_seconds,
       diff_lon_zero, diff_lat_zero, diff_v_zero, diff_d_zero,
       diff_lon_pos, diff_lat_pos, diff_v_pos, diff_d_pos
FROM geo""")

STEP_DIFF_DROP_FIRST_SQL = with_common_tables("""
SELECT ship, src_file, line_no, diff_x, diff_y, diff_d, diff_v, diff_lon, diff_lat
FROM steps WHERE prev_ts IS NOT NULL""")

STEP_METRICS_PLANAR_SQL = with_common_tables("""
SELECT ship, src_file, line_no, dis, x_pos, y_pos, x_zero, y_zero, v_zero, d_zero, lon_zero, lat_zero
FROM planar""")

DAILY_POINT_COUNTS_SQL = with_common_tables(
    "SELECT ship, CAST(ts AS DATE) AS date, count(*) AS reports FROM valid GROUP BY ALL")

PREVIEW_TRACK_ROWS_SQL = with_common_tables("""
SELECT ship, CAST(rn AS INTEGER) AS rn, lat, lon, v, d, time, type, src_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY ship ORDER BY src_file, line_no) AS rn FROM lines)
WHERE rn <= 5""")

TRACK_QUALITY_REPORT_SQL = with_common_tables("""
, copies AS (SELECT ship, src_file, line_no, count(*) AS n FROM pts GROUP BY ALL),
load AS (SELECT ship, count(*) AS lines, sum(n - 1) AS loaded_twice FROM copies GROUP BY ship),
bad AS (SELECT ship, count(*) FILTER (WHERE ts IS NULL) AS bad_time FROM parsed GROUP BY ship),
st AS (
  SELECT ship,
    count(*) FILTER (WHERE prev_ts IS NOT NULL) AS steps,
    count(*) FILTER (WHERE ts < prev_ts) AS falling,
    count(*) FILTER (WHERE ts = prev_ts) AS same_time,
    count(*) FILTER (WHERE prev_ts IS NOT NULL AND same) AS beacon_repeats,
    count(*) FILTER (WHERE v IS NULL) AS null_v,
    count(*) FILTER (WHERE d IS NULL) AS null_d,
    count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_fix
  FROM (SELECT *, (lat IS NOT DISTINCT FROM lag(lat) OVER w) AND (lon IS NOT DISTINCT FROM lag(lon) OVER w)
              AND (v IS NOT DISTINCT FROM lag(v) OVER w) AND (d IS NOT DISTINCT FROM lag(d) OVER w)
              AND (time IS NOT DISTINCT FROM lag(time) OVER w) AS same
        FROM steps WINDOW w AS (PARTITION BY ship ORDER BY src_file, line_no))
  GROUP BY ship)
SELECT ship, lines, loaded_twice, coalesce(bad_time, 0) AS bad_time, coalesce(steps, 0) AS steps,
       coalesce(falling, 0) AS falling, coalesce(same_time, 0) AS same_time,
       coalesce(beacon_repeats, 0) AS beacon_repeats, coalesce(null_v, 0) AS null_v,
       coalesce(null_d, 0) AS null_d, coalesce(zero_fix, 0) AS zero_fix
FROM load LEFT JOIN bad USING (ship) LEFT JOIN st USING (ship)""")

TRACK_FILE_AUDIT_SQL = with_common_tables("""
, per_file AS (
  SELECT src_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
         min(ship) AS s_min, max(ship) AS s_max, min(split) AS src_split
  FROM pts GROUP BY src_file)
SELECT coalesce(f.path, p.src_file) AS path,
       CASE WHEN f.path IS NULL THEN p.src_split ELSE f.split END AS split,
       CASE WHEN f.path IS NULL THEN p.s_min ELSE f.ship END AS ship,
       CASE WHEN f.path IS NULL THEN 'unlisted'
            WHEN NOT ends_with(f.path, '.csv') OR f.ship IS NULL THEN 'junk'
            WHEN p.rows IS NULL THEN 'empty'
            WHEN p.s_min <> f.ship OR p.s_max <> f.ship THEN 'mismatch'
            ELSE 'ok' END AS status,
       coalesce(p.rows, 0) AS rows, coalesce(p.distinct_lines, 0) AS distinct_lines
FROM track_files f FULL OUTER JOIN per_file p ON f.path = p.src_file""")


def _histogram_sql(source: str, columns: list[str]) -> str:
    stacked = " UNION ALL ".join(
        f"SELECT ship, '{c}' AS col, CAST({c} AS DOUBLE) AS x FROM {source} WHERE {c} IS NOT NULL"
        for c in columns)
    return f"""
, stacked AS ({stacked}),
rng AS (SELECT ship, col,
          CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
          CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0
        FROM stacked GROUP BY ship, col),
binned AS (SELECT s.ship, s.col, CAST(least(floor((x - lo0) / (hi0 - lo0) * 10), 9) AS INTEGER) AS bin,
                  count(*) AS n
           FROM stacked s JOIN rng r USING (ship, col) GROUP BY ALL),
grid AS (SELECT ship, col, lo0, hi0, CAST(b AS INTEGER) AS bin FROM rng, range(10) t(b))
SELECT g.ship, g.col, g.bin, g.lo0 + g.bin * (g.hi0 - g.lo0) / 10 AS lo,
       g.lo0 + (g.bin + 1) * (g.hi0 - g.lo0) / 10 AS hi, coalesce(b.n, 0) AS count
FROM grid g LEFT JOIN binned b USING (ship, col, bin)"""


VALUE_HISTOGRAM_SQL = with_common_tables(_histogram_sql("valid", ["v", "d"]))

TIME_HISTOGRAM_SQL = with_common_tables(
    ", tparts AS (SELECT ship, day(ts) AS day, hour(ts) AS hour, minute(ts) AS minute, "
    "second(ts) AS second FROM valid)" + _histogram_sql("tparts", ["day", "hour", "minute", "second"]))


def _corr_matrix_sql() -> str:
    cols = ["lat", "lon", "v", "d", "x", "y"]
    parts = []
    for a in cols:
        for b in cols:
            n = f"count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END)"
            parts.append(f"SELECT ship, '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} AS corr, "
                         f"{n} AS n_pairs FROM valid GROUP BY ship")
    return with_common_tables(" UNION ALL ".join(parts))


CORR_MATRIX_SQL = _corr_matrix_sql()

TRACK_PATH_SQL = with_common_tables("""
SELECT ship, count(*) AS n, list(lon ORDER BY seq) AS lon, list(lat ORDER BY seq) AS lat,
       list(x ORDER BY seq) AS x, list(y ORDER BY seq) AS y
FROM valid GROUP BY ship""")

ATTACH_FEATURE_BLOCK_SQL = with_common_tables("""
, q AS (SELECT ship, quantile_cont(lon, 0.25) AS lon_25, quantile_cont(lon, 0.5) AS lon_50,
              quantile_cont(lon, 0.75) AS lon_75, quantile_cont(lat, 0.25) AS lat_25,
              quantile_cont(lat, 0.5) AS lat_50, quantile_cont(lat, 0.75) AS lat_75,
              quantile_cont(v, 0.5) AS v_50, quantile_cont(v, 0.75) AS v_75, quantile_cont(d, 0.75) AS d_75
       FROM valid WHERE split = 'train' GROUP BY ship)
SELECT f.ship, f.lat, f.lon, f.v, f.d, f.time, f.type, q.lon_25, q.lon_50, q.lon_75, q.lat_25,
       q.lat_50, q.lat_75, q.v_50, q.v_75, q.d_75
FROM valid f LEFT JOIN q USING (ship) WHERE f.seq = 1""")

# Name of each job mapped to the SQL that states its result.
REFERENCE_SQL = {
    "union_points": UNION_POINTS_SQL,
    "dedupe_reports": DEDUPE_REPORTS_SQL,
    "valid_reports": VALID_REPORTS_SQL,
    "validate_reports": QUARANTINED_REPORTS_SQL,
    "parse_report_time": PARSED_REPORT_TIME_SQL,
    "mercator_xy": MERCATOR_XY_SQL,
    "vessel_first_point": VESSEL_FIRST_POINT_SQL,
    "encode_labels": ENCODED_LABELS_SQL,
    "class_share": CLASS_SHARE_SQL,
    "label_consistency_check": LABEL_CONSISTENCY_SQL,
    "group_stats": GROUP_STATS_SQL,
    "group_skew": GROUP_SKEW_SQL,
    "group_quantiles": GROUP_QUANTILES_SQL,
    "lat_lon_cov_corr": LAT_LON_COV_CORR_SQL,
    "distinct_days": DISTINCT_DAYS_SQL,
    "mode_hour": MODE_HOUR_SQL,
    "time_span": TIME_SPAN_SQL,
    "bbox_features": BBOX_FEATURES_SQL,
    "bbox_features_planar": BBOX_FEATURES_PLANAR_SQL,
    "step_distance_stats": STEP_DISTANCE_STATS_SQL,
    "step_ratio_stats": STEP_RATIO_STATS_SQL,
    "step_rate_stats": STEP_RATE_STATS_SQL,
    "step_flag_shares": STEP_FLAG_SHARES_SQL,
    "step_flag_shares_planar": STEP_FLAG_SHARES_PLANAR_SQL,
    "vessel_motion_summary": VESSEL_MOTION_SUMMARY_SQL,
    "step_diff": STEP_DIFF_SQL,
    "step_seconds": STEP_SECONDS_SQL,
    "step_metrics_geo": STEP_METRICS_GEO_SQL,
    "step_diff_drop_first": STEP_DIFF_DROP_FIRST_SQL,
    "step_metrics_planar": STEP_METRICS_PLANAR_SQL,
    "daily_point_counts": DAILY_POINT_COUNTS_SQL,
    "preview_track_rows": PREVIEW_TRACK_ROWS_SQL,
    "track_quality_report": TRACK_QUALITY_REPORT_SQL,
    "track_file_audit": TRACK_FILE_AUDIT_SQL,
    "value_histogram": VALUE_HISTOGRAM_SQL,
    "time_histogram": TIME_HISTOGRAM_SQL,
    "corr_matrix": CORR_MATRIX_SQL,
    "track_path": TRACK_PATH_SQL,
    "attach_feature_block": ATTACH_FEATURE_BLOCK_SQL,
}

STREAM_VESSEL_STATS_SQL = with_common_tables("""
SELECT ship, count(*) AS reports, min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min,
       max(lon) AS lon_max, avg(v) AS v_mean, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY ship""")

TRACK_SEGMENTS_SQL = with_common_tables("""
, brk AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR time_seconds > 7200 OR time_seconds < 0 THEN 1 ELSE 0 END AS b
  FROM geo),
seg AS (
  SELECT *, sum(b) OVER (PARTITION BY ship ORDER BY seq ROWS UNBOUNDED PRECEDING) AS segment FROM brk)
SELECT ship, segment, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS reports,
       min(ts) AS start_ts, max(ts) AS end_ts, date_diff('second', min(ts), max(ts)) AS duration_seconds,
       coalesce(sum(CASE WHEN b = 0 THEN diff_dis END), 0e0) AS path_length, avg(v) AS v_mean,
       min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max
FROM seg GROUP BY ship, segment""")

REFERENCE_SQL["track_segments"] = TRACK_SEGMENTS_SQL

FISHING_EFFORT_MAP_SQL = with_common_tables("""
, used AS (
  SELECT *, floor(4 * lat)::BIGINT AS cell_lat, floor(4 * lon)::BIGINT AS cell_lon,
         date_diff('second', ts, lead(ts) OVER (PARTITION BY ship ORDER BY src_file, line_no)) AS wait
  FROM valid WHERE split = 'train' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
named AS (SELECT ship, type AS method FROM valid WHERE split = 'train' AND seq = 1)
SELECT method AS type, cell_lat, cell_lon, count(*) AS reports, count(DISTINCT ship) AS vessels,
       sum(CASE WHEN wait > 0 AND wait <= 7200 THEN wait ELSE 0 END) / 3600 AS hours
FROM used JOIN named USING (ship) GROUP BY method, cell_lat, cell_lon""")

VESSEL_ENCOUNTERS_SQL = with_common_tables("""
, fixes AS (
  SELECT ship, lat, lon, ts, floor(epoch(ts) / 1800) AS slot FROM valid
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
near AS (SELECT * REPLACE (slot + s AS slot) FROM fixes, (VALUES (-1), (0), (1)) shifts(s)),
met AS (
  SELECT a.ship AS ship_a, b.ship AS ship_b, least(a.ts, b.ts) AS t0, greatest(a.ts, b.ts) AS t1,
         2 * 6371.0088 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat))
           * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS km
  FROM fixes a JOIN near b ON a.slot = b.slot AND a.ship < b.ship
   AND abs(a.lat - b.lat) < 0.05 AND abs(epoch(a.ts) - epoch(b.ts)) <= 1800)
SELECT ship_a, ship_b, count(*) AS meetings, min(km) AS min_km, min(t0) AS first_ts, max(t1) AS last_ts
FROM met WHERE km <= 5 GROUP BY ship_a, ship_b""")

REFERENCE_SQL["fishing_effort_map"] = FISHING_EFFORT_MAP_SQL
REFERENCE_SQL["vessel_encounters"] = VESSEL_ENCOUNTERS_SQL

FLEET_POSITIONS_SQL = with_common_tables("""
, fixes AS (
  SELECT ship, ts, avg(lat) AS lat, avg(lon) AS lon FROM valid
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0) GROUP BY ship, ts),
pairs AS (
  SELECT *, lag(ts) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM fixes WINDOW w AS (PARTITION BY ship ORDER BY ts)),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', t0) + INTERVAL 1 HOUR, ts, INTERVAL 1 HOUR)) AS h,
         epoch(ts) - epoch(t0) AS gap
  FROM pairs WHERE epoch(ts) - epoch(t0) <= 7200)
SELECT ship, h AS ts, lat0 + (lat - lat0) * (epoch(h) - epoch(t0)) / gap AS lat,
       lon0 + (lon - lon0) * (epoch(h) - epoch(t0)) / gap AS lon, gap::BIGINT AS gap_seconds
FROM hours WHERE h < ts
UNION ALL
SELECT ship, ts, lat, lon, 0 FROM fixes WHERE date_trunc('hour', ts) = ts""")

REFERENCE_SQL["fleet_positions"] = FLEET_POSITIONS_SQL

AREA_REPORTS_SQL = with_common_tables("""
, good AS (SELECT * FROM valid WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
fixes AS (SELECT * FROM good WHERE NOT (lat = 0 AND lon = 0)),
box AS (
  SELECT min(lat) AS south, max(lat) AS north, min(lon) AS west, max(lon) AS east
  FROM fixes WHERE ship = (SELECT min(ship) FROM fixes WHERE split = 'test'))
SELECT split, ship, src_file, line_no, ts, lat, lon FROM good, box
WHERE lat BETWEEN south AND north AND lon BETWEEN west AND east""")

REFERENCE_SQL["area_reports"] = AREA_REPORTS_SQL
