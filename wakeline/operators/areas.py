"""Reports stored by place, so that a question about a sea area reads few of them.

Rows are written in the order of a space-filling curve, which keeps neighbours on
the map close together in the files. A list of what each file covers then tells
which files an area touches; the others are never opened.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_ROWS = 1 << 20
BOX = ["lat_min", "lat_max", "lon_min", "lon_max"]


def _spread(number: Column) -> Column:
    """The lowest 16 bits of a number with a zero between each two."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = (number.bitwiseOR(F.shiftleft(number, shift))).bitwiseAND(F.lit(mask).cast("long"))
    return number


def curve_position(lat: str, lon: str) -> Column:
    """The place of a position on a Z-shaped curve over the map, in steps of 1/65536 of its height and width."""
    steps = 65535.0
    row, column = (F.floor((F.col(c) / size + 0.5) * steps).cast("long") for c, size in ((lat, 180), (lon, 360)))
    return F.shiftleft(_spread(row), 1).bitwiseOR(_spread(column))


def by_place(reports: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """``reports`` dealt and sorted for writing, about ``file_rows`` to a file.

    Reports from one crowded place are dealt on by their line, so no file grows beyond the others.
    """
    order = [curve_position("lat", "lon"), F.col("src_file"), F.col("line_no")]
    return reports.repartitionByRange(ceil((reports.count() or 1) / file_rows), *order).sortWithinPartitions(*order)


def extent(reports: DataFrame, *keys: Column) -> DataFrame:
    """The smallest box around all reports, or those of each key."""
    return reports.groupBy(*keys).agg(*[
        {"min": F.min, "max": F.max}[name[4:]](name[:3]).alias(name) for name in BOX])


def file_extents(stored: DataFrame) -> DataFrame:
    """What each file of a stored table covers: (path, lat_min, lat_max, lon_min, lon_max)."""
    return extent(stored, F.col("_metadata.file_path").alias("path"))


def reports_within(stored: DataFrame, files: DataFrame, box: dict[str, float]) -> DataFrame:
    """The rows of ``stored`` inside ``box``, borders included, read from the files that it touches.

    Only the names of those files reach the driver.
    """
    touched = files.where((F.col("lat_min") <= box["lat_max"]) & (F.col("lat_max") >= box["lat_min"])
                          & (F.col("lon_min") <= box["lon_max"]) & (F.col("lon_max") >= box["lon_min"]))
    paths = [r.path for r in touched.select("path").collect()]
    rows = stored.sparkSession.read.schema(stored.schema).parquet(*paths) if paths else stored.where(F.lit(False))
    return rows.where(F.col("lat").between(box["lat_min"], box["lat_max"])
                      & F.col("lon").between(box["lon_min"], box["lon_max"]))
