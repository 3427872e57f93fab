"""Fishing grounds: connected sea areas in which a fishing method concentrates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["cell_lat", "cell_lon"]


def _join_neighbours(cells: pd.DataFrame) -> pd.DataFrame:
    """Name each cell's ground by its first cell; cells that share a side or corner belong together."""
    left = dict.fromkeys(cells[CELL].sort_values(CELL).itertuples(index=False, name=None))
    rows = []
    while left:
        ground = next(iter(left))
        del left[ground]
        edge = [ground]
        while edge:
            lat, lon = edge.pop()
            rows.append((cells["type"].iloc[0], lat, lon, *ground))
            for near in [(lat + a, lon + b) for a in (-1, 0, 1) for b in (-1, 0, 1)]:
                if near in left:
                    del left[near]
                    edge.append(near)
    return pd.DataFrame(rows, columns=["type", *CELL, "ground_lat", "ground_lon"])


def fishing_grounds(reports: DataFrame, vessels: DataFrame, cells_per_degree: int = 16,
                    share: float = 0.5) -> DataFrame:
    """The grounds of each method: (type, cell_lat, cell_lon, cells, reports, vessels, share).

    ``reports`` are those of vessels at work, ``vessels`` the (ship, type) of
    each. A method's busiest cells are taken until they hold ``share`` of its
    reports, with all cells that tie with the last. A ground is named by its
    smallest cell. Reports are counted by ship and cell first; from then on
    tables have at most one row for each cell of the earth's surface and method,
    and one method's cells are joined in one task.
    """
    cell = {c: F.floor(F.col(c[5:]) * cells_per_degree) for c in CELL}
    counted = reports.withColumns(cell).groupBy("ship", *CELL).agg(F.count("*").alias("reports"))
    counted = counted.join(vessels.where("type IS NOT NULL").select("ship", "type"), "ship")
    of_type = Window.partitionBy("type")
    busier = of_type.orderBy(F.desc("reports")).rangeBetween(Window.unboundedPreceding, -1)
    cells = counted.groupBy("type", *CELL).agg(F.sum("reports").alias("reports")).withColumns({
        "all": F.sum("reports").over(of_type), "before": F.coalesce(F.sum("reports").over(busier), F.lit(0))})
    taken = cells.where(F.col("before") < share * F.col("all"))
    joined = taken.select("type", *CELL).groupBy("type").applyInPandas(
        _join_neighbours, "type string, cell_lat long, cell_lon long, ground_lat long, ground_lon long")
    ground = ["type", "ground_lat", "ground_lon"]
    at_work = counted.join(joined, ["type", *CELL]).groupBy(*ground).agg(
        F.count_distinct("ship").alias("vessels"))
    sizes = taken.join(joined, ["type", *CELL]).groupBy(*ground).agg(
        F.count("*").alias("cells"), F.sum("reports").alias("reports"), F.max("all").alias("all"))
    return sizes.join(at_work, ground).select(
        "type", F.col("ground_lat").alias("cell_lat"), F.col("ground_lon").alias("cell_lon"), "cells", "reports",
        "vessels", (F.col("reports") / F.col("all")).alias("share"))
