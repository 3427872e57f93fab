"""Hard negatives against all pairs. All vectors are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wakeline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string"


def plain_negatives(rows):
    vectors = {}
    for i, vector, label in rows:
        if vector is not None and label is not None and all(x is not None and np.isfinite(x) for x in vector):
            vectors[i] = (np.floor(np.array(vector + [0.0] * (6 - len(vector)), "float32").astype(float) * 256), label)
    want = []
    for a, (v, label) in vectors.items():
        if a % 5:
            continue
        scored = sorted((-int(v @ w), i) for i, (w, _) in vectors.items())
        for p_score, p in [(-s, i) for s, i in scored if i != a and vectors[i][1] == label][:5]:
            near = [(-s, i) for s, i in scored if vectors[i][1] != label and 50 * p_score <= -100 * s <= 95 * p_score]
            want += [(a, p, rank, i, p_score, score) for rank, (score, i) in enumerate(near[:3], 1)]
    return sorted(want)


def mined(spark, rows):
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(
        df, "vec_id", "embedding", "label", F.col("vec_id") % 5 == 0).collect()))


@pytest.mark.parametrize("block", [4096, 60])
def test_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(n, (centres[n % 5] * rng.choice([0.1, 1, 3]) + rng.normal(size=6) * 0.2).tolist(), int(rng.integers(3)))
            for n in range(300)]
    rows += [(300 + n, centres[0].tolist(), n % 2) for n in range(60)]  # ties
    rows += [(400, None, 1), (401, [None] * 6, 1), (402, [float("nan")] * 6, 1), (403, [float("inf")] * 6, 1),
             (404, [1.0] * 6, None), (405, [0.0] * 6, 1), (406, [], 1), (410, [2.0, 1.0], 2)]
    want = plain_negatives(rows)
    assert mined(spark, rows) == want and len(want) > 300


def test_few_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(5, [1.0, 0.0], 1)]) == []
    assert mined(spark, [(5, [1.0, 0.0], 1), (6, [1.0, 0.0], 1), (7, [0.75, 0.0], 2)]) == [
        (5, 6, 1, 7, 256 * 256, 192 * 256)]


def test_narrow_ranges_choose_the_rows_that_score_enough():
    """Every pair above the score is found, and only rows in range are verified."""
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(1000, 8)) * 100)
    anchors = rows[:50]
    for share in (-0.5, 0.5, 0.95, 1.0):
        least = share * (anchors * anchors).sum(1)
        who, row, score = hard_negatives._scored(anchors, least, rows)
        exact = anchors @ rows.T
        assert set(zip(who, row)) == set(zip(*np.nonzero(exact >= least[:, None])))
        assert (score == exact[who, row]).all()


def test_each_bucket_raises_the_score_to_beat():
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(400, 5)), 1).astype("float32")
    table = pa.table({"id": np.arange(400), "label": rng.integers(0, 3, 400), "vector": list(vectors)})
    anchors = table.slice(0, 20).append_column("low", [[[float("-inf"), 0.0]] * 20]).append_column(
        "high", [[[float("inf"), 30_000.0]] * 20])
    for same_label in (True, False):
        small, whole = (hard_negatives.best_rows(anchors, table, same_label, 4, size).to_pylist() for size in (16, 400))
        assert small == whole and len(whole) > 100
