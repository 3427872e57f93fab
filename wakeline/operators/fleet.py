"""Fleet-level maps: where each fishing method is at work, where all vessels
were at common times, and which of them came near one another."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.timeparse import epoch_seconds, seconds_between
from wakeline.operators.ordering import order_tracks

EARTH_RADIUS_KM = 6371.0088
# Sides of the space-time cells in which encounters are sought. Smaller cells
# mean fewer pairs to compare but more copies of each report.
CELL_KM = 10.0
CELL_SECONDS = 3600


def fishing_effort(reports: DataFrame, vessels: DataFrame, cells_per_degree: int = 4,
                   longest_gap: int = 2 * 3600) -> DataFrame:
    """Reports, vessels and hours per fishing method and cell.

    ``reports`` are parsed reports with a position on earth, ``vessels`` the
    (ship, type) of each. A report adds to its own cell the time until the
    ship's next report, unless that is negative or above ``longest_gap``
    seconds. Sums per ship and cell come first, so that counting vessels needs
    no distinct aggregate and a busy ship combines before the shuffle.
    """
    def cell(lat: str, lon: str, reports: int, seconds: Column) -> Column:
        return F.struct(F.floor(F.col(lat) * cells_per_degree).alias("cell_lat"),
                        F.floor(F.col(lon) * cells_per_degree).alias("cell_lon"),
                        F.lit(reports).alias("reports"), seconds.cast("long").alias("seconds"))

    steps = order_tracks(reports.select("ship", "src_file", "line_no", "lat", "lon", "ts"), ["lat", "lon", "ts"])
    waited = seconds_between(F.col("prev_ts"), F.col("ts"))
    here = cell("lat", "lon", 1, F.lit(0))
    before = cell("prev_lat", "prev_lon", 0, waited)
    parts = F.when(waited.between(1, longest_gap), F.array(here, before)).otherwise(F.array(here))
    per_ship = steps.select("ship", F.inline(parts)).groupBy("ship", "cell_lat", "cell_lon").agg(
        F.sum("reports").alias("reports"), F.sum("seconds").alias("seconds"))
    return (per_ship.join(vessels.select("ship", "type"), "ship").groupBy("type", "cell_lat", "cell_lon")
            .agg(F.sum("reports").alias("reports"), F.count("*").alias("vessels"),
                 (F.sum("seconds") / 3600).alias("hours")))


def positions_at_hours(reports: DataFrame, longest_gap: int = 2 * 3600) -> DataFrame:
    """Where every ship was at each full hour: (ship, ts, lat, lon, gap_seconds).

    ``reports`` have a position and a time; those of one ship at one time count
    as one, at their mean. A ship has a row for an hour at which it reported, or
    that lies between two reports at most ``longest_gap`` seconds apart; its
    position is then on the straight line between them, in proportion to time.
    Reports meet their predecessors in chunks of time, never a ship in one task.
    """
    fixes = reports.groupBy("ship", "ts").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    fixes = fixes.withColumns({"at": epoch_seconds(F.col("ts")), "clock": F.lit(0)})
    steps = order_tracks(fixes, ["at", "lat", "lon"], file_col="clock", line_col="at")
    at, before = F.col("at"), F.col("prev_at")
    near = F.coalesce(at - before <= longest_gap, F.lit(False))
    first = F.when(near, F.floor(before / 3600) + 1).otherwise(F.ceil(at / 3600))
    hours = (steps.withColumns({"first": first, "last": F.floor(at / 3600)}).where("first <= last")
             .withColumn("hour", F.explode(F.sequence("first", "last"))).withColumn("hour", F.col("hour") * 3600))
    reported, share = F.col("hour") == at, (F.col("hour") - before) / (at - before)

    def between(c: str) -> Column:
        return F.when(reported, F.col(c)).otherwise(F.col(f"prev_{c}") + share * (F.col(c) - F.col(f"prev_{c}")))

    return hours.select("ship", F.timestamp_add("SECOND", F.col("hour") - at, F.col("ts")).alias("ts"),
                        between("lat").alias("lat"), between("lon").alias("lon"),
                        F.when(reported, 0).otherwise(at - before).cast("long").alias("gap_seconds"))


def earth_position(lat: Column, lon: Column) -> dict[str, Column]:
    """Kilometres from the centre of the earth along three axes."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"px": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), "py": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
            "pz": EARTH_RADIUS_KM * F.sin(lat)}


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the surface of a spherical earth (haversine)."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (lat_a, lon_a, lat_b, lon_b))
    h = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def vessel_encounters(reports: DataFrame, within_km: float = 5.0, within_seconds: int = 1800) -> DataFrame:
    """Pairs of ships whose reports were close in space and time.

    Space (three axes, so neither poles nor the date line need care) and time
    are cut into numbered cells. Every report stays in its cell and is copied to
    those cells of a higher number that its surroundings touch. Two reports
    therefore meet in one cell exactly, by an equality join, which adaptive
    execution splits where a harbour makes a cell crowded. Reports that meet are
    compared by the straight line between them, which needs no trigonometry.
    """
    placed = reports.select("ship", "ts", F.unix_seconds(F.col("ts").cast("timestamp")).alias("pt"),
                            *[c.alias(n) for n, c in earth_position(F.col("lat"), F.col("lon")).items()])
    # A straight line is never longer than the way along the surface; the
    # thousandth of a kilometre covers rounding.
    axes = {"px": (CELL_KM, within_km + 1e-3), "py": (CELL_KM, within_km + 1e-3), "pz": (CELL_KM, within_km + 1e-3),
            "pt": (CELL_SECONDS, within_seconds)}
    side = int(2 * EARTH_RADIUS_KM / CELL_KM) + 4 + 2 * int(within_km / CELL_KM)  # more cells than an axis can touch

    def number(cells: dict[str, Column]) -> Column:
        return ((cells["pt"] * side + cells["px"]) * side + cells["py"]) * side + cells["pz"]

    own = placed.withColumn("cell", number({axis: F.floor(F.col(axis) / size) for axis, (size, _) in axes.items()}))
    near = own
    for axis, (size, reach) in axes.items():
        near = near.withColumn(f"{axis}_cell", F.explode(F.sequence(F.floor((F.col(axis) - reach) / size),
                                                                    F.floor((F.col(axis) + reach) / size))))
    near = (near.withColumns({"home": F.col("cell"), "cell": number({axis: F.col(f"{axis}_cell") for axis in axes})})
            .where("cell >= home"))
    values = ("ship", "ts", "px", "py", "pz")
    a = own.select("cell", *[F.col(c).alias(f"{c}_a") for c in values])
    b = near.select("cell", (F.col("cell") == F.col("home")).alias("at_home"), *[F.col(c).alias(f"{c}_b") for c in values])
    line = sum((F.col(f"{c}_a") - F.col(f"{c}_b")) * (F.col(f"{c}_a") - F.col(f"{c}_b")) for c in ("px", "py", "pz"))
    longest = 2 * EARTH_RADIUS_KM * math.sin(min(within_km / EARTH_RADIUS_KM, math.pi) / 2)
    met = (a.join(b, "cell").where("IF(at_home, ship_a < ship_b, ship_a <> ship_b)")
           .where(line <= longest ** 2)
           .where(F.abs(seconds_between(F.col("ts_a"), F.col("ts_b"))) <= within_seconds))
    return met.groupBy(F.least("ship_a", "ship_b").alias("ship_a"), F.greatest("ship_a", "ship_b").alias("ship_b")).agg(
        F.count("*").alias("meetings"),
        (2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(F.min(line)) / (2 * EARTH_RADIUS_KM), F.lit(1.0)))).alias("min_km"),
        F.min(F.least("ts_a", "ts_b")).alias("first_ts"), F.max(F.greatest("ts_a", "ts_b")).alias("last_ts"))
