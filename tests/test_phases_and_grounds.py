"""Phases and fishing grounds against plain versions. All reports are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wakeline.operators import grounds, phases


def plain_division(values, cost):
    """The best of all divisions, tried one by one."""
    found = []
    for count in range(len(values)):
        for cuts in combinations(range(1, len(values)), count):
            edges = [0, *cuts, len(values)]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            total = sum(((p - p.mean()) ** 2).sum() + cost for p in parts)
            found.append((total, len(parts), [len(p) for p in parts], edges[:-1]))
    least = min(f[0] for f in found)
    return min(f[1:] for f in found if f[0] <= least + phases.EQUAL)[2]


def test_division_is_the_cheapest_of_all():
    rng = np.random.default_rng(3)
    for n in range(150):
        values = rng.integers(0, rng.choice([2, 5, 15]), rng.integers(1, 10)).astype(float)
        assert phases.divide(values, rng.choice([0.5, 2.0, 50.0])) is not None
        for cost in (0.5, 2.0, 50.0):
            assert phases.divide(values, cost) == plain_division(values, cost)
    assert phases.divide(np.array([3.0] * 4 + [12.0] * 4)) == [0, 4]


def test_phases_end_at_gaps_and_falling_time(spark):
    rows = [(1, "a", n + 1, t, v) for n, (t, v) in enumerate(
        [(0, 3.0), (600, 3.0), (700, None), (1200, 30.0), (1800, 30.0), (9001, 30.0), (9000, 30.0), (16200, 31.0)])]
    rows += [(2, "b", n, 60 * n, float(n > 2500) * 20) for n in range(1, 5001)]
    df = spark.createDataFrame(rows, "ship long, src_file string, line_no long, s long, v double").repartition(3)
    df = df.withColumn("ts", F.timestamp_seconds("s").cast("timestamp_ntz"))
    got = sorted((r.ship, r.line_no, r.reports, r.v_mean) for r in phases.steady_phases(df).collect())
    assert got == [(1, 1, 2, 3.0), (1, 4, 2, 30.0), (1, 6, 1, 30.0), (1, 7, 2, 30.5),
                   (2, 1, 2500, 0.0), (2, 2501, 2500, 20.0)]


@pytest.mark.parametrize("seed", range(3))
def test_grounds_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    vessels = [(s, rng.choice(["trawl", "seine"])) for s in range(12)] + [(12, None)]
    rows = [(rng.randrange(13), rng.randrange(-6, 6) / 16 + 0.01, rng.randrange(-5, 5) / 16) for _ in range(700)]
    want = []
    for kind in ("trawl", "seine"):
        own = [(s, (int(np.floor(lat * 16)), int(np.floor(lon * 16)))) for s, lat, lon in rows if vessels[s][1] == kind]
        counts = Counter(cell for _, cell in own)
        bar, held = None, 0
        for _, n in counts.most_common():
            if held * 2 >= len(own) and n != bar:
                break
            bar, held = n, held + n
        taken = {cell for cell, n in counts.items() if n >= bar}
        while taken:
            ground, edge = set(), {min(taken)}
            while edge:
                ground, taken = ground | edge, taken - edge
                edge = {t for t in taken for g in ground if abs(t[0] - g[0]) <= 1 and abs(t[1] - g[1]) <= 1}
            reports = sum(counts[c] for c in ground)
            want.append((kind, *min(ground), len(ground), reports, len({s for s, c in own if c in ground}),
                         reports / len(own)))
    found = grounds.fishing_grounds(spark.createDataFrame(rows, "ship long, lat double, lon double"),
                                    spark.createDataFrame(vessels, "ship long, type string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_pieces_divided_together_keep_apart():
    speeds = [3.0] * 20 + [12.0] * 20
    pieces = pd.DataFrame([(ship, piece, n + 1, "a", n + 1, pd.Timestamp(2000, 1, 1), v)
                           for ship in (1, 2) for piece in (0, 1) for n, v in enumerate(speeds)],
                          columns=["ship", "piece", "seq", "src_file", "line_no", "ts", "v"])
    found = phases._phases_of(pieces.sample(frac=1, random_state=1))
    assert found[["ship", "line_no", "reports", "v_mean"]].to_numpy().tolist() == [
        [ship, line, 20, v] for ship in (1, 2) for _ in (0, 1) for line, v in ((1, 3.0), (21, 12.0))]
