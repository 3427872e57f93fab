"""Sinks for results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType([T.StructField("ship", T.LongType()), T.StructField("pred", T.StringType())])


def write_predictions(predictions: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``ship,class name`` lines: UTF-8 CSV, no header, no index column.

    A submission is conventionally one file, so by default the (one row per
    vessel) result is written by a single task; pass ``single_file=False``
    to write one file per partition instead.
    """
    out = predictions.select("ship", "pred")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", False).option("encoding", "UTF-8").option("escape", '"').options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission written by ``write_predictions`` back as (ship, pred)."""
    return spark.read.schema(PREDICTION_SCHEMA).option("header", False).option("escape", '"').csv(path)
