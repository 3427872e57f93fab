"""From landed lines to the clean point table every track job reads.

Landed tables may hold whole file blocks loaded twice: rows equal in
(src_file, line_no) are copies of one line. Nearly all lines are there once, so
combining copies ahead of the shuffle would only sort every input split whole.
Lines are therefore shuffled first, in short blocks of one file, and copies
collapse where they meet. Neighbouring lines stay together, which compresses well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.stats import nan_to_null
from wakeline.functions.timeparse import DEFAULT_YEAR, parse_report_time
from wakeline.operators.ordering import order_tracks

LINE_KEY = ["src_file", "line_no"]
BLOCK_LINES = 4096

# Columns of the clean point table, in order.
VALID_COLUMNS = ["split", "ship", "src_file", "line_no", "seq", "lat", "lon", "v", "d",
                 "time", "ts", "type"]


def _in_blocks(points: DataFrame) -> DataFrame:
    """The rows with all copies of a line in one partition, and the ``_block`` of each line."""
    return (points.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
            .repartition("src_file", "_block"))


def dedupe_reports(points: DataFrame) -> DataFrame:
    """One row per distinct line, with ``copies``: how often it was loaded."""
    others = [c for c in points.columns if c not in LINE_KEY]
    return (_in_blocks(points).groupBy(*LINE_KEY, "_block")
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")).drop("_block"))


def distinct_lines(points: DataFrame) -> DataFrame:
    """One row per distinct (src_file, line_no)."""
    return _in_blocks(points).dropDuplicates([*LINE_KEY, "_block"]).drop("_block")


def with_report_time(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add ``ts``: the parsed report time, null when it does not parse."""
    return lines.withColumn("ts", parse_report_time("time", year))


def parsed_reports(points: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct lines whose time parses, NaN speed and heading made null."""
    return (with_report_time(distinct_lines(points), year)
            .where(F.col("ts").isNotNull())
            .withColumn("v", nan_to_null("v"))
            .withColumn("d", nan_to_null("d")))


def valid_reports(points: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The clean point table: distinct lines with a parsed time, numbered in track order.

    ``seq`` numbers each ship's valid rows from 1 by (src_file, line_no).
    Nothing else is filtered: (0, 0) fixes, jumps and repeated times stay.
    """
    ordered = order_tracks(parsed_reports(points, year))
    cols = [c for c in VALID_COLUMNS if c in ordered.columns]
    return ordered.select(*cols)


def on_earth() -> Column:
    """Whether a report's position exists; null where it is missing."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def checked_lines(points: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct lines with the ``reason`` not to use them, null for good ones.

    Checks, the first failing one named: ``bad_time`` (time does not parse),
    ``bad_lat`` (outside -90..90), ``bad_lon`` (outside -180..180). Null or NaN
    speed and heading, (0, 0) fixes, jumps and repeated times pass.
    """
    return with_report_time(distinct_lines(points), year).withColumn(
        "reason",
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(~F.col("lat").between(-90, 90) | F.col("lat").isNull(), F.lit("bad_lat"))
        .when(~F.col("lon").between(-180, 180) | F.col("lon").isNull(), F.lit("bad_lon"))).drop("ts")
