"""Physical plan shape of the heavy jobs."""

from wakeline.plans import jobs
from tests.compare import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark):
    plan = _plan(jobs.features_geo(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.group_stats(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans and all("type" not in s.split("ReadSchema")[-1] for s in scans if "ReadSchema" in s)


def test_feature_aggregate_is_one_shuffle_over_the_track_table(spark):
    from wakeline.operators import aggregates as A
    reports = jobs.track_reports(spark, data_dir("sf0.001"))
    agg = A.aggregate(reports, [A.group_stats(["lat", "lon", "v", "d"]), A.time_block()])
    plan = _plan(agg)
    assert plan.count("Exchange") == 1 and "Window" not in plan and "SortMergeJoin" not in plan


def test_selected_quantiles_read_the_value_counts_once(spark):
    from wakeline.operators.quantiles import selected_quantiles
    reports = jobs.track_reports(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(selected_quantiles(reports, ["lon", "lat"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_lines_are_shuffled_before_copies_are_combined(spark):
    from wakeline.operators import cleaning
    points = spark.createDataFrame([("a.csv", n, "1030 12:06:13") for n in (1, 1, 5000, 5000, 5001)],
                                   "src_file string, line_no long, time string")
    lines = cleaning.distinct_lines(points)
    plan = _plan(lines)
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert sorted(r.line_no for r in lines.collect()) == [1, 5000, 5001]
