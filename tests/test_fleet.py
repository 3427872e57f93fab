"""Distribution distances, encounters and streamed classes against plain versions.
All reports and values are made up for the tests."""

import math
import random
import tempfile
from dataclasses import replace
from itertools import combinations

from pyspark.sql import functions as F
from wakeline.operators import drift, fleet
from wakeline.plans import classify
from wakeline.streaming.vessel_features import current_rows, start_vessel_features


def distances(spark, rows):
    df = spark.createDataFrame(rows, "known boolean, u double, w double").repartition(5)
    found = drift.distribution_distance(drift.value_counts(df, ["u", "w"], "known"), ["u", "w"])
    return {r.name: (r.a, r.b, r.ks) for r in found.collect()}


def test_distribution_distance_by_hand(spark):
    rows = [(True, x, None) for x in (1.0, 2.0, 3.0, 4.0)] + [(False, x, 1.0) for x in (3.0, 4.0, 5.0, 5.0)]
    assert distances(spark, rows) == {"u": (4, 4, 0.5), "w": (0, 4, None)}


def test_distribution_distance_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.random() < 0.4, rng.gauss(0, 1), float(rng.randrange(4))) for _ in range(3000)]
    rows += [(True, 0.25, 2.0)] * 500
    got = distances(spark, rows)
    for at, name in ((1, "u"), (2, "w")):
        a, b = ([r[at] for r in rows if r[0] is known] for known in (True, False))
        want = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
        assert got[name][:2] == (len(a), len(b)) and math.isclose(got[name][2], want)


def test_encounters_equal_all_pairs_also_at_date_line_and_pole(spark):
    rng = random.Random(5)
    places = [(10.0, 20.0), (0.0, 179.99), (0.0, -179.99), (89.99, 0.0), (89.99, 180.0)]
    rows = []
    for _ in range(300):
        lat, lon = rng.choice(places)
        rows.append((rng.randrange(8), min(90.0, lat + rng.uniform(-0.05, 0.05)), lon + rng.uniform(-0.005, 0.005),
                     rng.randrange(0, 14400)))
    df = spark.createDataFrame(rows, "ship long, lat double, lon double, s long").withColumn(
        "ts", F.timestamp_seconds("s").cast("timestamp_ntz"))

    def km(a, b):
        (la, lo), (lb, ob) = ((math.radians(p[1]), math.radians(p[2])) for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - lo) / 2) ** 2
        return 2 * fleet.EARTH_RADIUS_KM * math.asin(math.sqrt(h))

    want = {}
    for a, b in combinations(rows, 2):
        if a[0] != b[0] and abs(a[3] - b[3]) <= 1800 and km(a, b) <= 5:
            want.setdefault((min(a[0], b[0]), max(a[0], b[0])), []).append(km(a, b))
    got = {(r.ship_a, r.ship_b): (r.meetings, r.min_km) for r in fleet.vessel_encounters(df).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    assert all(got[k][0] == len(v) and math.isclose(got[k][1], min(v), abs_tol=1e-6) for k, v in want.items())


def test_reports_that_may_have_met_are_compared_without_trigonometry(spark):
    df = spark.createDataFrame([(1, 10.0, 20.0, 0), (2, 10.0, 20.01, 60)], "ship long, lat double, lon double, s long")
    met = fleet.vessel_encounters(df.withColumn("ts", F.timestamp_seconds("s").cast("timestamp_ntz")))
    joins = [line for line in met._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any(f"{name}(" in line.upper() for line in joins for name in ("SIN", "COS", "RADIANS"))
    assert [(r.ship_a, r.ship_b, r.meetings) for r in met.collect()] == [(1, 2, 1)]


def test_streamed_predictions_rest_on_whole_tracks(spark):
    schema = "ship bigint, lat double, lon double, v double, d double, time string, type string, src_file string, line_no bigint"
    base = tempfile.mkdtemp(prefix="wakeline-classes-")
    line = {n: (1, float(n), 0.0, 1.0, 0.0, f"1001 0{n}:00:00", None, "a.csv", n) for n in (1, 2, 3)}
    other = (2, 7.0, 0.0, 1.0, 0.0, "1001 00:00:00", None, "b.csv", 1)
    bad = (3, 7.0, 0.0, 1.0, 0.0, "nan", None, "c.csv", 1)

    def track(vessels):  # what tells the tracks below apart
        return vessels.select("ship", "reports", F.array("lat", "lat_50", "lat_max").alias("lats"))

    def land_and_read(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/in/{name}")
        start_vessel_features(spark, f"{base}/in/*/*.parquet", f"{base}/t", f"{base}/ck", track).awaitTermination()
        return {r.ship: (r.reports, r.lats) for r in current_rows(spark, f"{base}/t").collect()}

    assert land_and_read("p1", [line[3], other, bad]) == {1: (1, [3.0] * 3), 2: (1, [7.0] * 3)}
    assert land_and_read("p2", [line[1], line[3], line[2]]) == {1: (3, [1.0, 2.0, 3.0]), 2: (1, [7.0] * 3)}
