"""Smoothed tracks against the whole spline solved at once. All reports are made up for the tests."""

import random
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wakeline.operators import smoothing

COLUMNS = "ship long, src_file string, line_no long, s long, lat double, lon double"


def repaired(spark, rows, **options):
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    df = df.withColumn("ts", F.timestamp_seconds("s").cast("timestamp_ntz"))
    return {(r.ship, r.line_no): r for r in smoothing.repair_tracks(df, **options).collect()}


def whole_spline(hours, values, at):
    """The natural cubic spline that balances distance and bending, by its second derivatives at the knots."""
    knots, own, counts = np.unique(hours, return_inverse=True, return_counts=True)
    means = np.bincount(own, values) / counts
    if len(knots) == 1:
        return np.full(len(at), means[0])
    gaps, inner = np.diff(knots), len(knots) - 2
    slopes, shares = np.zeros((len(knots), inner)), np.zeros((inner, inner))
    for n in range(inner):
        slopes[n:n + 3, n] = 1 / gaps[n], -1 / gaps[n] - 1 / gaps[n + 1], 1 / gaps[n + 1]
        shares[n, n] = (gaps[n] + gaps[n + 1]) / 3
        if n:
            shares[n - 1, n] = shares[n, n - 1] = gaps[n] / 6
    bends = np.linalg.solve(shares + 0.01 * slopes.T @ (slopes / counts[:, None]), slopes.T @ (means - means[0]))
    fit, bends = means - 0.01 * slopes @ bends / counts, np.array([0, *bends, 0])
    out = []
    for t in at:
        n = int(np.clip(np.searchsorted(knots, t) - 1, 0, len(gaps) - 1))
        h, left, right = gaps[n], t - knots[n], knots[n + 1] - t
        slope = (fit[n + 1] - fit[n]) / h
        if left < 0:
            out.append(fit[n] + left * (slope - h * bends[n + 1] / 6))
        elif right < 0:
            out.append(fit[n + 1] - right * (slope + h * bends[n] / 6))
        else:
            out.append((left * fit[n + 1] + right * fit[n]) / h - left * right / 6 * (
                (1 + left / h) * bends[n + 1] + (1 + right / h) * bends[n]))
    return np.array(out)


def test_known_values(spark):
    found = repaired(spark, [(1, "a", n + 1, 1800 * n, v, 120 + v) for n, v in enumerate([0.0, 0.1, 0.0])])
    assert [found[1, n].lat_smooth for n in (1, 2, 3)] == pytest.approx([0.013953, 0.072093, 0.013953], abs=1e-6)
    assert [found[1, n].lon_smooth - 120 for n in (1, 2, 3)] == pytest.approx([0.013953, 0.072093, 0.013953], abs=1e-6)


@pytest.mark.parametrize("span_seconds", [smoothing.SPAN_SECONDS, 9000, 700])
def test_spans_agree_with_the_whole_spline(spark, span_seconds):
    rng, rows, pieces = random.Random(5), [], []
    for ship, count in enumerate([1, 2, 3, 7, 40, 41, 30]):
        s, lat, piece = 0, 30.0, []
        for n in range(count):
            s += rng.choice([0, 30, 600, 1800, 7200])
            lat += rng.gauss(0, 0.01)
            off = 3.0 if n % 11 == 5 else 0.0
            piece.append((ship, "a", n + 1, s, lat + off, 2 * lat))
        rows, pieces = rows + piece, pieces + [piece]
    found = repaired(spark, rows, span_seconds=span_seconds)
    assert len(found) == len(rows)
    for piece in pieces:
        lats = [r[4] for r in piece]
        jump = [abs(v - median(lats[max(0, n - 3):n + 4])) > 0.5 for n, v in enumerate(lats)]
        assert [found[r[0], r[2]].jump for r in piece] == jump
        good = [r for r, j in zip(piece, jump) if not j]
        for column, name in ((4, "lat_smooth"), (5, "lon_smooth")):
            want = whole_spline([r[3] / 3600 for r in good], [r[column] for r in good], [r[3] / 3600 for r in piece])
            assert [found[r[0], r[2]][name] for r in piece] == pytest.approx(want, abs=2e-6)


@pytest.mark.parametrize("span_seconds", [9000, 700])
def test_long_pieces_are_solved_in_spans(spark, monkeypatch, span_seconds):
    monkeypatch.setattr(smoothing, "WHOLE_TIMES", 1)
    test_spans_agree_with_the_whole_spline(spark, span_seconds)


def test_pieces_solved_together_keep_apart():
    times = pd.DataFrame([(ship, piece, 1800 * n, 1, v + 5 * piece, 120 + v + 5 * piece) for ship in (1, 2)
                          for piece in (0, 1) for n, v in enumerate([0.0, 0.1, 0.0])],
                         columns=["ship", "piece", "at", "reports", "lat", "lon"])
    found = smoothing._solve_whole(times.sample(frac=1, random_state=1)).sort_values(["ship", "piece", "at"])
    alone = [0.013953, 0.072093, 0.013953]
    assert found["lat_smooth"].tolist() == pytest.approx([v + 5 * p for _ in (1, 2) for p in (0, 1) for v in alone], abs=1e-6)


def test_pieces_without_a_course(spark):
    # Two reports far apart are both jumps; at one time there is nothing but a mean.
    rows = [(1, "a", 1, 0, 10.0, 10.0), (1, "a", 2, 60, 12.0, 10.0),
            (2, "a", 1, 0, 10.0, 10.0), (2, "a", 2, 0, 10.2, 10.0), (2, "a", 3, 9000, 50.0, 10.0)]
    found = repaired(spark, rows)
    assert [found[1, n].jump for n in (1, 2)] == [True, True]
    assert found[1, 1].lat_smooth is None and found[1, 2].lon_smooth is None
    assert [found[2, n].lat_smooth for n in (1, 2, 3)] == pytest.approx([10.1, 10.1, 50.0])
    assert repaired(spark, []) == {}
