"""The corner cases of the feature definitions on a small hand-made table.

Ship 1 is ordinary and spans 25 hours; ship 2 is stationary with falling
time; ship 3 has two reports at one instant, due north of each other; ship 4
has a single report.
"""

import math

import pytest

from wakeline.operators import features
from wakeline.operators.cleaning import parsed_reports

ROWS = [
    (1, 22.0, 115.0, 1.0, 0.0, "1110 23:40:00", "a", "f1.csv", 1),
    (1, 22.0, 115.5, 2.0, 90.0, "1110 23:50:00", "a", "f1.csv", 2),
    (1, 22.25, 115.5, 4.0, 90.0, "1111 00:00:00", "a", "f1.csv", 3),
    (1, 23.0, 116.5, 9.0, 180.0, "1112 00:40:00", "a", "f1.csv", 4),
    (2, 30.0, 122.0, 0.0, 0.0, "1103 12:20:00", "b", "f2.csv", 1),
    (2, 30.0, 122.0, 0.0, 0.0, "1103 12:10:00", "b", "f2.csv", 2),
    (2, 30.0, 122.0, 0.0, 0.0, "1103 12:00:00", "b", "f2.csv", 3),
    (3, 25.0, 120.0, 3.0, 350.0, "1105 08:00:00", "c", "f3.csv", 1),
    (3, 25.5, 120.0, 5.0, 10.0, "1105 08:00:00", "c", "f3.csv", 2),
    (4, 26.0, 121.0, 7.0, 45.0, "1106 09:00:00", "a", "f4.csv", 1),
]
SCHEMA = ("ship bigint, lat double, lon double, v double, d double, time string, type string, "
          "src_file string, line_no bigint")

EXPECTED = {
    "lat_count": (4, 3, 2, 1),
    "lat_mean": (22.3125, 30, 25.25, 26),
    "v_mean": (4, 0, 4, 7),
    "v_std": (3.559026, 0, 1.414214, None),
    "v_skew": (1.330938, 0, None, None),
    "v_50": (3, 0, 4, 7),
    "v_75": (5.25, 0, 4.5, 7),
    "lon_lat_cov": (0.28125, 0, 0, None),
    "lon_lat_corr": (0.944610, None, None, None),
    "lat_lon_slope": (0.666667, 0, 500, 0),
    "lat_lon_area": (1.5, 0, 0, 0),
    "mode_hour": (0, 12, 8, 9),
    "day_nunique": (3, 1, 1, 1),
    "dif_time": (90000, 1200, 0, 0),
    "dif_second": (3600, 1200, 0, 0),
    "diff_dis_mean": (0.666667, 0, 0.5, None),
    "diff_lon_over_lat_mean": (167.111111, 0, 0, None),
    "diff_v_time_seconds_mean": (0.001685, 0, None, None),
    "diff_d_time_seconds_mean": (0.050338, 0, None, None),
    "diff_lat_zero_mean": (0.25, 0.666667, 0, 0),
    "diff_lat_pos_mean": (0.5, 0, 0.5, 0),
}
EXPECTED_PLANAR = {"lat_zero_mean": (0.333333, 1, 0, None)}


def _check(rows, column, expected):
    for ship, want in zip((1, 2, 3, 4), expected):
        got = rows[ship][column]
        if want is None:
            assert got is None, (column, ship, got)
        else:
            assert got is not None and math.isclose(got, want, abs_tol=1e-6), (column, ship, got, want)


@pytest.fixture(scope="module")
def edge(spark):
    return parsed_reports(spark.createDataFrame(ROWS, SCHEMA))


def test_geo_features_on_edge_cases(edge):
    rows = {r.ship: r.asDict() for r in features.features_geo(edge).collect()}
    for column, expected in EXPECTED.items():
        _check(rows, column, expected)


def test_planar_features_on_edge_cases(edge):
    out = features.features_planar(edge)
    assert out.columns == features.PLANAR_COLUMNS and len(out.columns) == 77
    rows = {r.ship: r.asDict() for r in out.collect()}
    for column, expected in EXPECTED_PLANAR.items():
        _check(rows, column, expected)


def test_feature_tables_have_the_documented_columns(edge):
    assert features.features_geo(edge).columns == features.GEO_COLUMNS
    assert len(features.GEO_COLUMNS) == 76
    assert len(features.GEO_MODEL_INPUTS) == 36 and len(features.PLANAR_MODEL_INPUTS) == 73


def test_features_do_not_depend_on_other_vessels_or_partitioning(spark, edge):
    alone = {r.ship: r.asDict() for r in features.features_geo(edge.where("ship = 1")).collect()}
    shuffled = {r.ship: r.asDict() for r in features.features_geo(edge.repartition(5)).collect()}
    # Moments merge in partition order, so equality holds to rounding.
    for column, value in alone[1].items():
        other = shuffled[1][column]
        if isinstance(value, float):
            assert math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-12), column
        else:
            assert value == other, column
