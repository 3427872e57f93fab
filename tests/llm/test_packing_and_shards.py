"""Packing and sharding: exact round trips and the laws they promise."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wakeline.llm import jobs, packing, sharding

TEXTS = [None, "", "a", "<|endoftext|> I'm  here\n\n 123", "naïve café 北京   x", "word " * 700, "ab cd " * 3000,
         "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["the", "lorem", "Zürich", "42"], k=rng.randrange(1, 400))) for _ in range(200)]
    return spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, offset int")


@pytest.mark.parametrize("capacity", [16, 512])
def test_packing_is_whole_tight_and_gapless(spark, docs, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_sequences(docs, "doc_id", "text", jobs.tokenizer_json(spark), capacity).toPandas()
    pieces = pieces.sort_values(["doc_id", "piece"])
    for doc_id, text, _ in docs.collect():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = pieces[pieces.doc_id == doc_id]
        assert own.piece.tolist() == list(range(len(own))) and own.length.sum() == len(ids)
        assert len(own) == -(-len(ids) // capacity) and (own.length.iloc[1:] == capacity).all()
        for start, length, crc in own[["start", "length", "ids_crc32"]].itertuples(index=False):
            assert zlib.crc32(ids[start:start + length].tobytes()) == crc
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= capacity
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // capacity) * 1.03 + 1


def test_very_long_white_space_has_its_ids(spark):
    vocabulary, text = jobs.tokenizer_json(spark), "a" + " " * 2_000_000 + "b"
    assert packing.load_encoder(vocabulary)(text) == Tokenizer.from_str(vocabulary).encode(text).ids


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_close_to_the_least_possible(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(2048, np.exp(rng.normal(6.5, 1.0, 20_000)).astype(int) + 1)
    plan = packing.Packing(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)))), 2048)
    plan.round_down()
    assert sum(n for _, n in plan.runs) > 0.8 * lengths.sum() / 2048
    plan.best_fit()
    assert not +plan.left
    assert all(sum(x * n for x, n in lengths.items()) <= 2048 for lengths, _ in plan.runs)
    assert sum(n for _, n in plan.runs) <= 1.003 * lengths.sum() / 2048 + 1


def test_cover_meets_demand_at_near_optimal_cost():
    demand = np.array([0.0, 10.0, 0.0, 0.0, 30.0, 0.0, 20.0, 5.0])  # sizes 2, 5, 7 and 8 of 8
    cover = packing.fractional_cover(demand, 0.05)
    met = np.zeros(8)
    for configuration, uses in cover.items():
        assert sum((size + 1) * n for size, n in configuration) <= 8
        for size, n in configuration:
            met[size] += n * uses
    assert (met >= demand - 1e-6).all() and sum(cover.values()) <= 55 * 1.1


def test_dearest_configuration_equals_brute_force():
    prices = np.array([0.0, 1.0, 1.6, 0.0, 2.9])
    options = [(a, b, c, d, e) for a in range(6) for b in range(3) for c in range(2) for d in range(2) for e in range(2)
               if a + 2 * b + 3 * c + 4 * d + 5 * e <= 5]
    best = max(float(np.dot(o, prices)) for o in options)
    assert sum(prices[c] * n for c, n in packing.dearest(prices).items()) == pytest.approx(best)


def test_empty_table_packs_to_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_sequences(empty, "doc_id", "text", jobs.tokenizer_json(spark)).count() == 0


def shards_of(df, shards):
    return {r.doc_id: r.shard for r in sharding.assign_shards(df, "doc_id", shards).collect()}


def test_shards_are_balanced_gapless_and_move_few_keys(spark):
    rows = spark.range(5003).selectExpr("id AS doc_id", "id * 7 AS size")
    found = sharding.assign_shards(rows, "doc_id").toPandas()
    assert len(found) == 5003 and found.doc_id.is_unique
    sizes = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(sizes) == 16 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (
        sizes["nunique"] == sizes["count"]).all()
    before, after = dict(zip(found.doc_id, found.shard)), shards_of(rows, 17)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.25  # dealing anew would move 94 in 100


def test_one_key_for_all_rows_is_spread(spark):
    rows = spark.range(100).selectExpr("CAST(NULL AS long) AS doc_id", "id")
    sizes = sharding.assign_shards(rows, "doc_id", 7).groupBy("shard").count().toPandas()["count"]
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert sharding.assign_shards(rows.limit(0), "doc_id").count() == 0
