"""Cases that are easy to get wrong: constants over many tasks, odd names, huge groups."""

from pyspark.sql import functions as F

from wakeline.functions.stats import adjusted_skewness
from wakeline.sources.sinks import read_predictions, write_predictions
from wakeline.sources.track_csv import relative_path


def test_plus_signs_and_escapes_in_paths(spark):
    uris = spark.createDataFrame([("file:/land/x/a+b%20c.csv",)], "uri string")
    assert uris.select(relative_path(F.col("uri"), "/land")).first()[0] == "x/a+b c.csv"


def test_spaces_around_class_names_are_kept(spark, tmp_path):
    write_predictions(spark.createDataFrame([(1, " 拖网 ")], "ship long, pred string"), f"{tmp_path}/out")
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "out").glob("part-*"))
    assert text.strip("\n") in ("1, 拖网 ", '1," 拖网 "')
    assert read_predictions(spark, f"{tmp_path}/out").count() == 1


def test_skewness_factor_is_computed_in_doubles(spark):
    plan = spark.range(4).agg(adjusted_skewness("id"))._jdf.queryExecution().analyzed().toString()
    assert "cast(count(id" in plan and "as double" in plan
