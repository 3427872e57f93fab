import math

import pytest
from pyspark.sql import functions as F

from wakeline.functions.projection import mercator_x, mercator_y
from wakeline.functions.stats import argmax_index, adjusted_skewness, sample_corr, sample_cov
from wakeline.functions.timeparse import parse_report_time, seconds_between
from wakeline.operators.aggregates import aggregate, group_stats


def test_report_time_layout_and_calendar(spark):
    texts = ["1007 05:43:09", "0229 12:00:00", "1105 24:00:00", "1105 8:0:0", "1105 08:00:00\n", "11/05 08:00:00",
             "1340 00:00:00", "1131 06:10:00", "", "nan", " 1007 05:43:09", "1007 05:43:60", None]
    df = spark.createDataFrame([(t,) for t in texts], "time string")
    got = [r.ts for r in df.select(parse_report_time("time").alias("ts")).collect()]
    assert str(got[0]) == "1900-10-07 05:43:09"
    assert got[1:] == [None] * (len(texts) - 1)


def test_report_time_in_a_leap_year(spark):
    df = spark.createDataFrame([("0229 12:00:00",)], "time string")
    assert str(df.select(parse_report_time("time", 2024).alias("t")).first().t) == "2024-02-29 12:00:00"


def test_nan_counts_as_null_in_every_aggregate(spark):
    """Positions are made up for the test."""
    rows = [(1, 1.0, 2.0), (1, math.nan, 4.0), (1, 3.0, None), (2, math.nan, math.nan)]
    df = spark.createDataFrame(rows, "ship long, lat double, lon double")
    found = aggregate(df, [group_stats(["lat", "lon"])]).orderBy("ship").collect()
    assert found[0][1:7] == (3.0, 1.0, 2.0, math.sqrt(2), 4.0, 2) and found[0].lon_sum == 6.0
    assert found[1].lat_count == 0 and found[1].lat_max is None and found[1].lon_mean is None


def test_signed_seconds_keep_whole_days(spark):
    df = spark.createDataFrame([("1110 23:40:00", "1112 00:40:00")], "a string, b string")
    row = df.select(seconds_between(parse_report_time("a"), parse_report_time("b")).alias("s"),
                    seconds_between(parse_report_time("b"), parse_report_time("a")).alias("r")).first()
    assert (row.s, row.r) == (90000, -90000)


@pytest.mark.parametrize("lon,lat,x,y", [
    (0.0, 0.0, 0.00, 0.00),
    (120.0, 30.0, 13358338.90, 3482189.09),
    (-120.0, -30.0, -13358338.90, -3482189.09),
    (180.0, 45.0, 20037508.34, 5591295.92),
])
def test_mercator_points(spark, lon, lat, x, y):
    row = spark.createDataFrame([(lon, lat)], "lon double, lat double").select(
        mercator_x("lon").alias("x"), mercator_y("lat").alias("y")).first()
    assert round(row.x, 2) == x and round(row.y, 2) == y


def test_mercator_is_null_at_the_poles(spark):
    row = spark.createDataFrame([(10.0, 90.0)], "lon double, lat double").select(mercator_y("lat").alias("y")).first()
    assert row.y is None


def test_adjusted_skewness(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 9.0), (2, 5.0), (2, 5.0), (2, 5.0),
                                (3, 1.0), (3, 2.0)], "k int, x double")
    got = {r.k: r.s for r in df.groupBy("k").agg(adjusted_skewness("x").alias("s")).collect()}
    assert math.isclose(got[1], 1.330938, abs_tol=1e-6)
    assert got[2] == 0.0 and got[3] is None


def test_covariance_and_correlation_rules(spark):
    df = spark.createDataFrame([(1, 22.0, 115.0), (1, 22.0, 115.5), (1, 22.25, 115.5), (1, 23.0, 116.5),
                                (2, 30.0, 122.0), (2, 30.0, 122.0), (3, 26.0, 121.0), (4, 1.0, None),
                                (4, 2.0, 3.0)], "k int, a double, b double")
    got = {r.k: (r.c, r.r) for r in df.groupBy("k").agg(
        sample_cov("a", "b").alias("c"), sample_corr("a", "b").alias("r")).collect()}
    assert math.isclose(got[1][0], 0.28125) and math.isclose(got[1][1], 0.944610, abs_tol=1e-6)
    assert got[2] == (0.0, None)
    assert got[3] == (None, None)
    assert got[4] == (None, None)


def test_argmax_takes_lowest_index_on_ties(spark):
    df = spark.createDataFrame([([0.25, 0.5, 0.25],), ([0.4, 0.2, 0.4],), ([0.1, 0.3, 0.6],)], "p array<double>")
    assert [r.i for r in df.select(argmax_index("p").alias("i")).collect()] == [1, 0, 2]


@pytest.mark.parametrize("group_rows", [0, 30, 10_000])
def test_exact_quantiles_match_numpy_across_many_buckets(spark, group_rows):
    import random

    import numpy as np

    from wakeline.operators.quantiles import exact_quantiles, exact_quantiles_long
    rng = random.Random(7)
    # Made-up values: repeats, negatives, nulls, NaN, a one-value key and a
    # key whose values spread over many narrow buckets.
    rows = []
    for ship in range(1, 6):
        for _ in range(rng.randint(1, 60)):
            a = rng.choice([None, float("nan"), round(rng.uniform(-20, 20), 1), 3.0])
            b = round(rng.gauss(0, 5), 2)
            rows.append((ship, a, b))
    rows.append((9, 1.5, None))
    df = spark.createDataFrame(rows, "ship long, a double, b double")
    probs = (0.1, 0.25, 0.5, 0.9)
    widths = {"a": 0.5, "b": 0.25}
    wide = {r.ship: r.asDict() for r in exact_quantiles(df, ["a", "b"], probs, widths=widths, group_rows=group_rows).collect()}
    long = {(r.ship, r.col): r.asDict() for r in exact_quantiles_long(df, ["a", "b"], probs, widths=widths).collect()}
    picked = {r.ship: r.asDict() for r in exact_quantiles(
        df, ["a", "b"], probs, wanted=["b_50", "a_10"], widths=widths, group_rows=group_rows).collect()}
    for ship in {r[0] for r in rows}:
        for j, c in enumerate(["a", "b"]):
            xs = [r[1 + j] for r in rows if r[0] == ship and r[1 + j] is not None and not math.isnan(r[1 + j])]
            for i, p in enumerate(probs):
                name = f"{c}_{round(p * 100)}"
                if not xs:
                    assert wide[ship][name] is None and (ship, c) not in long
                    continue
                want = float(np.percentile(xs, p * 100))
                assert wide[ship][name] == pytest.approx(want, abs=1e-9)
                assert long[(ship, c)][f"q{i}"] == pytest.approx(want, abs=1e-9)
                assert long[(ship, c)]["n"] == len(xs)
        assert list(picked[ship]) == ["ship", "b_50", "a_10"]
        assert picked[ship]["b_50"] == wide[ship]["b_50"] and picked[ship]["a_10"] == wide[ship]["a_10"]
