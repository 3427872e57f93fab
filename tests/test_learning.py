import math
import tracemalloc
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from wakeline.learning import crossval
from wakeline.learning.evaluation import argmax_class, confusion_counts, ensemble_average, macro_f1
from wakeline.learning.folds import stratified_folds
from wakeline.operators import features
from wakeline.plans import jobs
from wakeline.session import new_work_path
from tests.compare import data_dir


def test_macro_f1_by_hand(spark):
    rows = [(0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 1, 1), (0, 1, 1), (0, 2, 0)]
    df = spark.createDataFrame(rows, "fold int, label int, pred_code int")
    got = {r.fold: (r.n, r.macro_f1) for r in macro_f1(df).collect()}
    assert got[0][0] == 6 and math.isclose(got[0][1], 0.488889, abs_tol=1e-6)
    assert math.isclose(got[None][1], got[0][1])
    swapped = df.select("fold", F.col("pred_code").alias("label"), F.col("label").alias("pred_code"))
    assert math.isclose(macro_f1(swapped).where("fold = 0").first().macro_f1, got[0][1])


def test_confusion_counts_cover_every_pair(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (1, 1)], "label int, pred_code int")
    got = {(r.label, r.pred_code): r.vessels for r in confusion_counts(df, 3).collect()}
    assert len(got) == 9 and sum(got.values()) == 3 and got[(0, 2)] == 1 and got[(2, 2)] == 0


def test_ensemble_average_and_argmax(spark):
    df = spark.createDataFrame([(1, [0.5, 0.25, 0.25]), (1, [0.0, 0.75, 0.25]), (2, [0.2, 0.2, 0.6])],
                               "ship bigint, prob array<double>")
    got = {r.ship: (r.prob, r.pred_code) for r in ensemble_average(df, 3).collect()}
    assert got[1] == ([0.25, 0.5, 0.25], 1) and got[2][1] == 2
    tied = argmax_class(spark.createDataFrame([([0.4, 0.4, 0.2],)], "prob array<double>")).first()
    assert (tied.pred_code, tied.p_max) == (0, 0.4)


def test_stratified_folds_laws(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("ship"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    folds = stratified_folds(df, 5, 42).cache()
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.label == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = stratified_folds(df.repartition(7), 5, 42)
    assert folds.exceptAll(again).count() == 0
    assert folds.count() == 2000 and folds.select("ship").distinct().count() == 2000
    in_order = folds.where("label = 0").orderBy("ship").limit(50).select("fold").collect()
    assert [r.fold for r in in_order] != [i % 5 for i in range(50)]
    other = stratified_folds(df, 5, 7)
    assert folds.exceptAll(other).count() > 0


@pytest.fixture(scope="module")
def model_inputs(spark):
    inputs = jobs.select_model_inputs(spark, data_dir("sf0.01"))
    path = new_work_path(spark, "test-inputs")
    inputs.write.parquet(path)
    return spark.read.parquet(path)


def test_a_forest_of_few_rows_grows_in_one_task(spark, monkeypatch, tmp_path):
    tasks = []

    class Forest(crossval.RandomForestClassifier):
        def fit(self, rows):
            tasks.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    monkeypatch.setattr(crossval, "RandomForestClassifier", Forest)
    monkeypatch.setattr(crossval, "kept_table", lambda spark, name, build: build().repartition(6))
    rows = spark.range(60).selectExpr("id AS ship", "CAST(id % 2 AS int) AS label", "CAST(id % 2 + id / 100 AS double) AS x")
    settings = crossval.ForestSettings(num_trees=3, max_depth=2)
    cv = crossval.cross_validate_forest(rows, rows.drop("label"), ["x"], 2, "few", k=2, settings=settings)
    assert cv.oof.where("pred_code = label").count() == 60
    assert tasks == [1, 1]


def test_a_million_vessels_send_the_class_counts_of_a_forest_twice():
    settings = crossval.ForestSettings()
    assert [-(-rows // settings.rows_per_task) for rows in (1, 500_000, 1_000_000)] == [1, 1, 2]
    assert [settings.tasks(rows) for rows in (0, 1, 500_001)] == [1, 1, 2]
