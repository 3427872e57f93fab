"""Jobs without a single exact answer, checked against brute force or laws."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from wakeline.plans import jobs


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


def test_approx_quartiles_are_within_the_rank_error(spark, root):
    approx = {r.ship: r.asDict() for r in jobs.approx_track_quantiles(spark, root).collect()}
    values = {}
    for r in jobs.track_reports(spark, root).select("ship", "v", "lat", "lon").collect():
        for c in ("v", "lat", "lon"):
            x = getattr(r, c)
            if x is not None and not math.isnan(x):
                values.setdefault((r.ship, c), []).append(x)
    assert set(approx) == {s for s, _ in values}
    for (ship, c), xs in values.items():
        n = len(xs)
        prev = -math.inf
        for p in (25, 50, 75):
            q = approx[ship][f"{c}_{p}"]
            assert q in xs and q >= prev
            below = sum(1 for x in xs if x <= q)
            above = sum(1 for x in xs if x >= q)
            assert below >= math.floor((p / 100 - 0.01) * n)
            assert above >= math.floor((1 - p / 100 - 0.01) * n)
            prev = q


def test_track_embedding_shape_and_determinism(spark, root):
    first = jobs.track_embedding(spark, root)
    rows = {r.ship: r.embedding for r in first.collect()}
    assert len(rows) == jobs.track_reports(spark, root).select("ship").distinct().count()
    assert all(len(v) == 16 and all(math.isfinite(x) for x in v) for v in rows.values())
    again = {r.ship: r.embedding for r in jobs.track_embedding(spark, root).collect()}
    ship = sorted(rows)[0]
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(rows[ship], again[ship]))


def test_vessel_profile_rows(spark, root):
    prof = jobs.eda_vessel_profile(spark, root).collect()
    assert len(prof) == jobs.track_reports(spark, root).select("ship").distinct().count()
    for r in prof:
        assert r.n > 0 and len(r.dates) >= 1 and len(r.path) == r.n
        for col, counts in r.histograms.items():
            assert len(counts) == 10
        assert sum(r.histograms["hour"]) == r.n


def test_histogram_counts_sum_to_values(spark, root):
    hist = jobs.value_histogram(spark, root)
    totals = hist.groupBy("ship", "col").agg(F.sum("count").alias("n"), F.count("*").alias("bins"))
    counts = jobs.track_reports(spark, root).groupBy("ship").agg(F.count("v").alias("v"), F.count("d").alias("d"))
    joined = totals.join(counts, "ship").collect()
    for r in joined:
        assert r.bins == 10 and r.n == (r.v if r.col == "v" else r.d)


def test_preview_for_chosen_ships(spark, root):
    ships = [r.ship for r in jobs.track_reports(spark, root).select("ship").distinct().limit(2).collect()]
    out = jobs.preview_track_rows(spark, root, n=3, ships=ships).collect()
    assert {r.ship for r in out} <= set(ships) and all(1 <= r.rn <= 3 for r in out)


def _pearson(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    n = len(pairs)
    if n < 2:
        return None, n
    ma = sum(x for x, _ in pairs) / n
    mb = sum(y for _, y in pairs) / n
    ca = sum((x - ma) ** 2 for x, _ in pairs)
    cb = sum((y - mb) ** 2 for _, y in pairs)
    if ca == 0 or cb == 0:
        return None, n
    return sum((x - ma) * (y - mb) for x, y in pairs) / math.sqrt(ca * cb), n
