"""Streamed model inputs equal those of whole tracks, whatever the order of arrival.
All reports are made up for the tests."""

import math
import random
import tempfile

import pytest

from wakeline.operators import features
from wakeline.operators.cleaning import parsed_reports
from wakeline.streaming import vessel_features
from wakeline.streaming.vessel_features import CHUNK_LINES


def made_up_reports(rng):
    rows = []
    for ship, file, count in [(1, "a.csv", 1400), (1, "b.csv", 40), (2, "c.csv", 30), (3, "d.csv", 1), (4, "e.csv", 2),
                              (5, "f.csv", 3)]:
        lat, lon, seconds = 30.0, 120.0, 0
        for line in range(1, count + 1):
            lat, lon = round(lat + rng.choice([0, rng.gauss(0, 0.05)]), 6), round(lon + rng.gauss(0, 0.05), 6)
            seconds += rng.choice([0, 600, 600, -300])
            time = f"10{1 + abs(seconds) // 86400:02} {abs(seconds) // 3600 % 24:02}:{abs(seconds) // 60 % 60:02}:00"
            rows.append((ship, lat, lon, rng.choice([None, math.nan, 0.0, round(rng.uniform(0, 12), 2)]),
                         float(rng.randrange(360)), "nan" if rng.random() < 0.05 and line > 1 else time,
                         f"kind {line % 2}" if ship != 2 else None, file, line))
    return rows + [(6, 1.0, 1.0, 1.0, 1.0, "never", None, "g.csv", 1)]


@pytest.fixture(scope="module")
def rows():
    return made_up_reports(random.Random(6))


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    return a == b


def test_merged_summaries_equal_one_summary():
    import numpy as np

    rng = np.random.default_rng(5)
    reports = np.empty(3 * CHUNK_LINES, vessel_features.REPORT)
    for name in reports.dtype.names:
        reports[name] = np.round(rng.normal(size=len(reports)).cumsum(), 2)
    whole = vessel_features.summarise(reports, "x")
    merged = vessel_features.summarise(reports[:1], "x")
    for begin, end in ((1, 7), (7, 700), (700, len(reports))):
        merged = vessel_features.merge(merged, vessel_features.summarise(reports[begin:end], None))
    assert merged.reports == whole.reports and merged.type == "x"
    assert np.allclose(merged.moments, whole.moments)
    assert all(np.allclose(merged.steps[name], whole.steps[name]) for name in whole.steps)
