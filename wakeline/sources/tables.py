"""Point tables as landed: one row per CSV line, with its file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven positional columns of a track file, in file order.
TRACK_COLUMNS = ["ship", "lat", "lon", "v", "d", "time", "type"]

TRACK_SCHEMA = T.StructType([
    T.StructField("ship", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("type", T.StringType()),
])

# A landed point table: the track columns plus the line's identity.
POINT_COLUMNS = TRACK_COLUMNS + ["src_file", "line_no"]

TRAIN, TEST = "train", "test"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_points(spark: SparkSession, root: str, split: str) -> DataFrame:
    """The landed points of one split (``train`` or ``test``)."""
    return read_table(spark, root, f"{split}_points").select(*POINT_COLUMNS)


def read_track_files(spark: SparkSession, root: str) -> DataFrame:
    """The directory listing of landed files."""
    return read_table(spark, root, "track_files")


def union_points(train: DataFrame, test: DataFrame) -> DataFrame:
    """Bag union of the two splits, matched by name, tagged with ``split``."""
    return (train.select(F.lit(TRAIN).alias("split"), *POINT_COLUMNS)
            .unionByName(test.select(F.lit(TEST).alias("split"), *POINT_COLUMNS)))


def read_all_points(spark: SparkSession, root: str) -> DataFrame:
    """Both splits stacked, each row tagged with its split."""
    return union_points(read_points(spark, root, TRAIN), read_points(spark, root, TEST))
