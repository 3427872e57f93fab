"""Which beacon sent which part of a track, where many beacons share one vessel id.

Tracks are cut wherever they aren't one voyage. Each segment then follows at most
one other, so that the links are as short as possible in total and few segments
are left without one: an assignment problem over the whole id. It is solved as a
market. Segments that end have a price; segments that begin take the end with the
best gain after its price, and prices rise until everyone is content. Most ids are
settled exactly at once. Those with very many possible links are divided into blocks
of space and time, as large as a task can hold, which settle their part exactly and
side by side. The blocks move between rounds, so every choice lies within one block
sooner or later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.timeparse import epoch_seconds
from wakeline.operators.fleet import earth_position, great_circle_km
from wakeline.operators.phases import cut_tracks
from wakeline.session import new_work_path

AXES = ["px", "py", "pz", "pt"]
# The choices of one segment lie within one block in all but one of these rounds
# for each axis, thus in at least one of them.
ROUNDS = len(AXES) + 1
# Where blocks begin on each axis differs by these shares of a block after every so many
# rounds, so that segments in dispute don't lie across the same borders again.
SHIFTS = [0.414, 0.732, 0.236, 0.646]
# How many times larger than the least the sides of blocks may be; the largest hold the earth and half a year.
SCALES = [2 ** (n / 2) for n in range(11)]
# Possible links that one task settles at a time, some 150 bytes each.
MOST_LINKS = 1_000_000
# By which share a ship divided into blocks may cost more than the least possible, besides LEAST_RISE.
TOLERANCE = 0.005
# Kilometres by which a price rises at least when a segment outside the block loses
# its link. The total cost is above the least possible by at most this for each link.
LEAST_RISE = 0.01

ENDS = ("ship long, a long, px double, py double, pz double, pt double, scale double, price double, "
        "holder long")


@dataclass(frozen=True)
class Reach:
    """How far apart two segments of one beacon may be, and what a segment that follows none costs."""

    km: float = 50.0
    hours: float = 24.0
    km_per_hour: float = 28.0
    unlinked_km: float = 50.0


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def track_pieces(reports: DataFrame) -> DataFrame:
    """One row per segment: (id, ship, reports, first, last), the latter two its outer reports."""
    report = F.struct("src_file", "line_no", "ts", "lat", "lon")
    return (cut_tracks(reports.select("ship", "src_file", "line_no", "ts", "lat", "lon")).groupBy("ship", "piece")
            .agg(F.count("*").alias("reports"), F.min_by(report, "seq").alias("first"),
                 F.max_by(report, "seq").alias("last"))
            .withColumn("id", F.monotonically_increasing_id()).drop("piece"))


def possible_links(pieces: DataFrame, reach: Reach = Reach()) -> DataFrame:
    """All (ship, a, b, km) where segment b may follow segment a, with a's end on four axes.

    Ends are copied to every cell of space and time that their reach touches, so
    that pairs meet by an equality join.
    """
    def placed(report: str, name: str) -> DataFrame:
        place = {**earth_position(F.col(f"{report}.lat"), F.col(f"{report}.lon")),
                 "pt": epoch_seconds(F.col(f"{report}.ts")).cast("double")}
        return pieces.select("ship", F.col("id").alias(name), F.col(report), *[c.alias(n) for n, c in place.items()])

    ends, starts = placed("last", "a"), placed("first", "b").drop("last")
    for axis in AXES:
        before, after = (0, reach.hours * 3600) if axis == "pt" else (reach.km + 1e-3, reach.km + 1e-3)
        side = 2 * reach.km if axis != "pt" else reach.hours * 3600
        starts = starts.withColumn(axis, F.floor(F.col(axis) / side)).withColumnRenamed(axis, f"cell_{axis}")
        ends = ends.withColumn(f"cell_{axis}", F.explode(F.sequence(
            F.floor((F.col(axis) - before) / side), F.floor((F.col(axis) + after) / side))))
    hours = (epoch_seconds(F.col("first.ts")) - F.col("pt")) / 3600
    km = great_circle_km(*map(F.col, ("last.lat", "last.lon", "first.lat", "first.lon")))
    return (ends.join(starts, ["ship", *[f"cell_{axis}" for axis in AXES]])
            .withColumns({"hours": hours, "km": km})
            .where((F.col("hours") > 0) & (F.col("hours") <= reach.hours) & (F.col("km") <= reach.km)
                   & (F.col("km") <= reach.km_per_hour * F.col("hours")))
            .select("ship", "a", "b", "km", *AXES))


class Market:
    """The ends and beginnings of one block, and who follows whom.

    ``gains`` holds what each beginning gains by following each end, ``price`` and
    ``holder`` the state of every end. Holders without gains belong to other blocks.
    """

    def __init__(self, gains: dict[int, dict[int, float]], price: dict[int, float], holder: dict[int, int]):
        self.gains, self.price, self.holder = gains, price, holder
        self.held = {b: a for a, b in holder.items() if b in gains}

    def settle(self) -> None:
        for b in self.gains:
            if b not in self.held:
                self._place(b)

    def _profit(self, b: int) -> float:
        if b in self.held:
            return max(0.0, self.gains[b][self.held[b]] - self.price[self.held[b]])
        return max(0.0, *(gain - self.price[a] for a, gain in self.gains[b].items()))

    def _offers(self, b: int, loss: float) -> Iterator[tuple[float, bool, int]]:
        """What it costs all together if ``b`` goes without a link or takes another end."""
        profit = self._profit(b)
        yield loss + profit, False, b
        for a, gain in self.gains[b].items():
            yield loss + max(0.0, profit - gain + self.price[a]), True, a

    def _place(self, newcomer: int) -> None:
        """Find the cheapest chain of moves that makes room for one more beginning.

        A chain ends at a free end, at a beginning that goes without, or at an end
        held from another block. The latter's price rises to what the next best
        chain would have cost, so that blocks don't outbid each other by small steps.
        """
        if self._profit(newcomer) <= 0:
            return
        offers: list[tuple[float, bool, int, int]] = []
        reached: dict[int, float] = {}
        taker: dict[int, int] = {}
        last = None

        def ask(b: int, loss: float) -> None:
            for total, is_end, target in self._offers(b, loss):
                if not (is_end and target in reached):
                    heappush(offers, (total, is_end, target, b))

        ask(newcomer, 0.0)
        while True:
            loss, is_end, target, b = heappop(offers)
            if is_end:
                if target in reached:
                    continue
                taker[target] = b
                if self.holder.get(target) in self.gains:
                    reached[target] = loss
                    ask(self.holder[target], loss)
                    continue
            if last is not None:
                level = max(loss, last[0] + LEAST_RISE)
                break
            last = (loss, is_end, target)
            if not is_end or target not in self.holder:
                level = loss
                break
            reached[target] = loss
        for a, loss in reached.items():
            self.price[a] += max(0.0, level - loss)
        _, is_end, target = last
        if not is_end:
            if target == newcomer:
                return
            target = self.held.pop(target)
        while True:
            b = taker[target]
            left = self.held.get(b)
            self.holder[target], self.held[b] = b, target
            if b == newcomer:
                return
            target = left


def _settle_block(beginnings: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
    """The ends of one block after all beginnings whose choices lie in it have settled."""
    gains = {b: dict(zip(choices, gains)) for b, choices, gains in zip(*map(beginnings.get, ("b", "choices", "gains")))}
    held = ends[ends["holder"] >= 0]
    market = Market(gains, dict(zip(ends["a"], ends["price"])), dict(zip(held["a"], held["holder"])))
    market.settle()
    return ends.drop(columns="block").assign(
        price=ends["a"].map(market.price), holder=[market.holder.get(a, -1) for a in ends["a"]])


def _cells(reach: Reach, turn: int, scale: Column, prefix: str = "") -> Column:
    """The cell of space and time, with sides ``scale`` times the least, that a place is in."""
    sides = [2.1 * reach.km * ROUNDS] * 3 + [reach.hours * 3600 * ROUNDS * 1.05]
    return F.array(*[F.floor(F.col(prefix + axis) / (side * scale) + turn % ROUNDS / ROUNDS + turn // ROUNDS * shift)
                     for axis, side, shift in zip(AXES, sides, SHIFTS)])


def _scales(links: DataFrame, reach: Reach, most_links: int) -> DataFrame:
    """(ship, scale) of the ships with over ``most_links`` links: how large blocks may be to hold no more."""
    # Each has a large share of all links, so they are few.
    large = links.groupBy("ship").count().where(F.col("count") > most_links).select("ship")
    ends = links.join(F.broadcast(large), "ship").groupBy("ship", "a", *AXES).agg(F.count("*").alias("links"))
    crowds = (ends.withColumn("scale", F.explode(F.array(*map(F.lit, SCALES))))
              .groupBy("ship", "scale", _cells(reach, 0, F.col("scale"))).agg(F.sum("links").alias("links")))
    return crowds.groupBy("ship", "scale").agg(F.max("links").alias("most")).groupBy("ship").agg(
        F.coalesce(F.max(F.when(F.col("most") <= most_links, F.col("scale"))), F.lit(1.0)).alias("scale"))


def _unsettled(beginnings: DataFrame, ends: DataFrame) -> DataFrame:
    """The ships that may cost over ``TOLERANCE`` more than the least possible.

    Beginnings with an end are content with it at its price, so no other links can
    cost less by more than what the others would still gain by taking an end.
    """
    others = beginnings.join(ends.select(F.col("holder").alias("b")), "b", "left_anti")
    missed = (others.select("ship", "b", F.inline("links")).join(ends.select("a", "price"), "a")
              .groupBy("ship", "b").agg(F.max(F.col("gain") - F.col("price")).alias("missed"))
              .where("missed > 1e-6").groupBy("ship").agg(F.sum("missed").alias("missed")))
    least = beginnings.groupBy("ship").agg(F.sum("nearest").alias("least"))
    return missed.join(least, "ship").where(F.col("missed") > TOLERANCE * F.col("least"))


def cheapest_links(links: DataFrame, reach: Reach = Reach(), most_links: int = MOST_LINKS) -> DataFrame:
    """The (a, b) of ``possible_links`` that cost least in total, each segment at most once on either side.

    A task settles whole ships with up to ``most_links`` links. Of a ship with more it
    holds a block with about as many, but at least the segments that end within five
    times a segment's reach in space and time. Only the number of links and the flag
    whether to go on reach the driver.
    """
    worth = links.where(F.col("km") < reach.unlinked_km)
    groups = 10 * worth.count() // most_links + 1
    scales = F.broadcast(_written(_scales(worth, reach, most_links), "scales"))
    beginnings = _written(worth.groupBy("ship", "b").agg(
        F.collect_list(F.struct("a", (reach.unlinked_km - F.col("km")).alias("gain"))).alias("links"),
        F.min("km").alias("nearest"), *[f(axis).alias(f"{name}_{axis}") for axis in AXES for f, name in ((F.min, "low"), (F.max, "high"))])
        .join(scales, "ship", "left"), "beginnings")
    ends = worth.select("ship", "a", *AXES).dropDuplicates(["a"]).join(scales, "ship", "left").withColumns(
        {"price": F.lit(0.0), "holder": F.lit(-1).cast("long")})

    def settled(beginnings: DataFrame, ends: DataFrame, block: Callable[[str], Column]) -> DataFrame:
        inside = beginnings.select(block("low_").alias("block"), "b", F.col("links.a").alias("choices"),
                                   F.col("links.gain").alias("gains"))
        return _written(inside.groupBy("block").cogroup(ends.withColumn("block", block("")).groupBy("block"))
                        .applyInPandas(_settle_block, ENDS), "ends")

    whole = settled(beginnings.where("scale IS NULL"), ends.where("scale IS NULL"),
                    lambda _: F.pmod(F.xxhash64("ship"), F.lit(groups)))
    beginnings, ends = beginnings.where("scale IS NOT NULL"), ends.where("scale IS NOT NULL")
    turn = 0
    while (_unsettled(beginnings, ends) if turn else beginnings).take(1):
        low, high = (_cells(reach, turn, F.col("scale"), prefix) for prefix in ("low_", "high_"))
        ends = settled(beginnings.where(low == high), ends, lambda prefix: F.xxhash64(
            "ship", _cells(reach, turn, F.col("scale"), prefix)))
        turn += 1
    return whole.unionByName(ends).where("holder >= 0").select("a", F.col("holder").alias("b"))


def places_in_chains(links: DataFrame) -> DataFrame:
    """(b, head, steps) for the second and later members of every chain of (a, b).

    Each round doubles the distance that every member looks back.
    """
    seen = _written(links.select("b", F.col("a").alias("head"), F.lit(1).cast("long").alias("steps"),
                                 F.lit(True).alias("moved")), "chains")
    while seen.where("moved").take(1):
        further = seen.select(F.col("b").alias("head"), F.col("head").alias("next"), F.col("steps").alias("more"))
        seen = _written(seen.join(further, "head", "left").select(
            "b", F.coalesce("next", "head").alias("head"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved")),
            "chains")
    return seen.drop("moved")


def link_beacons(reports: DataFrame, reach: Reach = Reach()) -> DataFrame:
    """One row per segment, named by its first report, with its beacon and its place among the beacon's segments.

    ``reports`` have a position and a time and are unique by file and line.
    """
    pieces = _written(track_pieces(reports), "pieces")
    possible = _written(possible_links(pieces, reach), "links")
    chosen = cheapest_links(possible, reach)
    lengths = possible.join(chosen, ["a", "b"]).select("b", "km")
    placed = places_in_chains(chosen).join(lengths, "b").withColumnRenamed("b", "id")
    return pieces.join(placed, "id", "left").select(
        "ship", "first.src_file", "first.line_no", "reports", F.coalesce("head", "id").alias("beacon"),
        (F.coalesce("steps", F.lit(0)) + 1).alias("place"), F.col("km").alias("link_km"))
