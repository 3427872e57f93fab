"""Per-vessel CSV track files: one header line, then seven positional columns.

Columns are named by position through a declared schema, so header text is
irrelevant; empty fields read as null and ``NaN`` as NaN. A value may be quoted,
with quotes inside it doubled, but may not hold a line break. Each row keeps its
file (relative to the landing root) and its data line number from 1.

CSV carries no row index, so line numbers come from the physical read: a
file split is read in order by one task, which makes (split start,
``monotonically_increasing_id``) an order of the lines of a file. Lines are
ranked inside each (file, split) and split sizes give the offsets, so a very
large file is numbered by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.ordering import position_in_group
from wakeline.session import work_dir
from wakeline.sources.tables import POINT_COLUMNS, TRACK_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}


def root_path(root: str) -> str:
    """The path part of a landing root (scheme and authority removed), with a final slash."""
    return re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root.rstrip("/")) + "/"


def relative_path(file_uri: Column, root: str) -> Column:
    """A scanned file's path relative to the landing root."""
    path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))  # a plus sign in a path is no space
    prefix = root_path(root)
    at = F.instr(path, prefix)
    return F.when(at > 0, path.substr(at + len(prefix), F.lit(1 << 30))).otherwise(path)


def with_physical_position(raw: DataFrame, root: str) -> DataFrame:
    """Add ``src_file`` (relative to the root), ``_split`` and ``_pos`` from the scan."""
    rel = relative_path(F.col("_metadata.file_path"), root)
    return raw.select(*TRACK_SCHEMA.fieldNames(), rel.alias("src_file"),
                      F.col("_metadata.file_block_start").alias("_split"),
                      F.monotonically_increasing_id().alias("_pos"))


def number_lines(positioned: DataFrame) -> DataFrame:
    """Replace physical positions with ``line_no``, the data line number from 1."""
    ranked = position_in_group(positioned, ["src_file"], "_split", ["_pos"], out="_i")
    return ranked.withColumn("line_no", F.col("_i") + 1).select(*POINT_COLUMNS)


def csv_reader(spark: SparkSession):
    return spark.read.format("csv").schema(TRACK_SCHEMA).options(**CSV_OPTIONS)


def read_track_csv(spark: SparkSession, root: str, files: Sequence[str] | None = None) -> DataFrame:
    """Read the track files under ``root`` (or only ``files``, relative to it).

    The scan with its physical positions is checkpointed before lines are
    numbered, so the positions are computed once even if later stages are
    retried.
    """
    work_dir(spark)
    base = root.rstrip("/")
    paths = [f"{base}/{f}" for f in files] if files is not None else [base]
    raw = csv_reader(spark).load(paths)
    positioned = with_physical_position(raw, base).checkpoint()
    return number_lines(positioned)
