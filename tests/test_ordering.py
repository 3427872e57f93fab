"""Chunked track order equals a whole-vessel window, whatever the chunk size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wakeline.operators.cleaning import distinct_lines, parsed_reports
from wakeline.operators.ordering import order_tracks, position_in_group
from wakeline.sources.tables import read_all_points


@pytest.fixture(scope="module")
def reports(spark, odd_root):
    return parsed_reports(read_all_points(spark, odd_root)).cache()


def _brute(df):
    w = Window.partitionBy("ship").orderBy("src_file", "line_no")
    return df.select("src_file", "line_no", F.row_number().over(w).alias("seq"),
                     F.lag("lat").over(w).alias("prev_lat"), F.lag("ts").over(w).alias("prev_ts"))


@pytest.mark.parametrize("chunk", [1, 2, 7, 1000, 1 << 16])
def test_chunked_order_matches_whole_vessel_window(reports, chunk):
    got = order_tracks(reports, carry=["lat", "ts"], chunk_lines=chunk).select(
        "src_file", "line_no", "seq", "prev_lat", "prev_ts")
    want = _brute(reports)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_order_crosses_file_boundaries(spark):
    rows = [(7, "b.csv", 1, 3.0), (7, "a.csv", 2, 2.0), (7, "a.csv", 1, 1.0), (8, "c.csv", 5, 9.0)]
    df = spark.createDataFrame(rows, "ship bigint, src_file string, line_no bigint, x double").repartition(3)
    out = {(r.src_file, r.line_no): (r.seq, r.prev_x)
           for r in order_tracks(df, carry=["x"], chunk_lines=1).collect()}
    assert out == {("a.csv", 1): (1, None), ("a.csv", 2): (2, 1.0), ("b.csv", 1): (3, 2.0), ("c.csv", 5): (1, None)}


def test_position_in_group_is_dense_per_group(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"),
                                     (F.col("id") % 17).alias("b"))
    pos = position_in_group(df, ["g"], "b", ["k"], out="p")
    stats = pos.groupBy("g").agg(F.min("p").alias("lo"), F.max("p").alias("hi"), F.count("*").alias("n"),
                                 F.countDistinct("p").alias("d")).collect()
    for r in stats:
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_distinct_lines_collapses_copies(spark, odd_root):
    pts = read_all_points(spark, odd_root)
    assert distinct_lines(pts).count() == pts.select("src_file", "line_no").distinct().count()


@pytest.mark.parametrize("chunk", [1, 3, 1 << 16])
def test_running_sum_matches_whole_vessel_window(reports, chunk):
    from wakeline.operators.ordering import running_sum
    ordered = order_tracks(reports).withColumn("flag", (F.col("line_no") % 3 == 0).cast("int"))
    got = running_sum(ordered, "flag", "run", chunk_rows=chunk).select("src_file", "line_no", "run")
    w = Window.partitionBy("ship").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = ordered.select("src_file", "line_no", F.sum("flag").over(w).alias("run"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
