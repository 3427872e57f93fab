"""Linking of track segments against a plain assignment. All reports are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wakeline.operators import beacons

COLUMNS = "ship long, src_file string, line_no long, s long, lat double, lon double"


def reports_of(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    return df.withColumn("ts", F.timestamp_seconds("s").cast("timestamp_ntz"))


def km_between(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def may_follow(a, b, reach):
    hours, km = (b[3] - a[3]) / 3600, km_between(a[4:], b[4:])
    return km if 0 < hours <= reach.hours and km <= min(reach.km, reach.km_per_hour * hours) else None


def least_cost(segments, reach):
    """Total cost of the cheapest links, adding one link after the other along the cheapest chain of changes."""
    count = len(segments)
    km = {(a, b): d for a in range(count) for b in range(count)
          if (d := may_follow(segments[a], segments[b], reach)) is not None}
    follows, cost = {}, reach.unlinked_km * count
    while True:
        best = {("b", b): (0.0, None) for b in range(count) if b not in follows.values()}
        changed = True
        while changed:
            changed = False
            for (a, b), d in km.items():
                linked = follows.get(a) == b
                start, end, price = (("a", a), ("b", b), -d) if linked else (("b", b), ("a", a), d)
                if start in best and best[start][0] + price < best.get(end, (math.inf,))[0] - 1e-9:
                    best[end], changed = (best[start][0] + price, start), True
        free = [(best["a", a][0], a) for a in range(count) if a not in follows and ("a", a) in best]
        if not free or min(free)[0] >= reach.unlinked_km:
            return cost
        price, a = min(free)
        cost += price - reach.unlinked_km
        node = ("a", a)
        while node is not None:
            before = best[node][1]
            if node[0] == "a":
                follows[node[1]] = before[1]
            node = before


@pytest.mark.parametrize("seed, count, width, days", [(1, 60, 0.8, 2), (2, 120, 6.0, 12), (3, 90, 3.0, 9)])
def test_links_cost_the_least(spark, seed, count, width, days):
    rng, reach = random.Random(seed), beacons.Reach()
    rows = []
    for n in range(count):
        # Times fall from line to line, so every report is a segment of its own.
        rows.append((7, "a", n + 1, (count - n) * days * 86400 // count,
                     30 + rng.random() * width / 4, 120 + rng.random() * width))
    found = {r.line_no: r for r in beacons.link_beacons(reports_of(spark, rows)).collect()}
    assert sorted(found) == list(range(1, count + 1)) and all(r.reports == 1 for r in found.values())
    chains = {}
    for r in found.values():
        chains.setdefault(r.beacon, {})[r.place] = r
    cost = 0.0
    for chain in chains.values():
        assert sorted(chain) == list(range(1, len(chain) + 1)) and chain[1].link_km is None
        cost += reach.unlinked_km
        for place in range(2, len(chain) + 1):
            km = may_follow(rows[chain[place - 1].line_no - 1], rows[chain[place].line_no - 1], reach)
            assert km == pytest.approx(chain[place].link_km)
            cost += km
    least = least_cost(rows, reach)
    assert least - 1e-6 <= cost <= least + beacons.LEAST_RISE * count
    assert len(chains) < count


def scattered(seed, count, width, days):
    rng = random.Random(seed)
    return [(7, "a", n + 1, (count - n) * days * 86400 // count, 30 + rng.random() * width / 4,
             120 + rng.random() * width) for n in range(count)]


def test_ship_over_many_waters_is_settled_at_once(spark, monkeypatch):
    written = []
    keep = beacons._written
    monkeypatch.setattr(beacons, "_written", lambda df, name: written.append(name) or keep(df, name))
    links = keep(beacons.possible_links(beacons.track_pieces(reports_of(spark, scattered(4, 150, 16.0, 20)))), "links")
    assert beacons.cheapest_links(links).count() > 0
    assert written.count("ends") == 1


def test_ship_divided_into_blocks_costs_hardly_more(spark):
    count, reach, rows = 150, beacons.Reach(), scattered(5, 150, 3.0, 14)
    pieces = beacons._written(beacons.track_pieces(reports_of(spark, rows)), "pieces")
    links = beacons._written(beacons.possible_links(pieces), "links")
    assert beacons._scales(links, reach, 20).collect() == [(7, 1.0)]
    chosen = beacons.cheapest_links(links, most_links=20).join(links, ["a", "b"]).collect()
    assert len({r.a for r in chosen}) == len({r.b for r in chosen}) == len(chosen) > 0
    cost = sum(r.km for r in chosen) + reach.unlinked_km * (count - len(chosen))
    least = least_cost(rows, reach)
    assert least - 1e-6 <= cost <= least * (1 + beacons.TOLERANCE) + beacons.LEAST_RISE * count


def test_tracks_cut_apart_are_put_together(spark):
    # Four beacons on courses of their own; each reports for an hour and pauses for five.
    rows = []
    for beacon in range(4):
        for part in range(12):
            for minute in range(0, 60, 20):
                hours = part * 6 + minute / 60
                rows.append((100, f"file-{(beacon * 5 + part * 7) % 6}", beacon * 100 + part * 4 + minute // 20 + 1,
                             int(hours * 3600), 20 + beacon * 0.3 + hours * 0.005, 110 + hours * 0.01))
    truth = {(r[1], r[2]): (r[2] - 1) // 100 for r in rows}
    rows += [(5, "other", 1, 0, 20.0, 110.0), (5, "other", 2, 7201, 20.0, 110.0), (6, "late", 1, 20000, 20.0, 110.0)]
    found = beacons.link_beacons(reports_of(spark, rows)).collect()
    assert sum(r.reports for r in found) == len(rows)
    fleet = [r for r in found if r.ship == 100]
    assert len({r.beacon for r in fleet}) == 4
    assert len({(r.beacon, truth[r.src_file, r.line_no]) for r in fleet}) == 4
    alone = sorted((r.ship, r.line_no, r.place, r.link_km) for r in found if r.ship != 100)
    assert alone == [(5, 1, 1, None), (5, 2, 2, 0.0), (6, 1, 1, None)]


def test_reports_without_any_link(spark):
    assert beacons.link_beacons(reports_of(spark, [])).count() == 0
    one = beacons.link_beacons(reports_of(spark, [(1, "a", 1, 0, 10.0, 10.0)])).collect()
    assert [(r.reports, r.place, r.link_km) for r in one] == [(1, 1, None)]
