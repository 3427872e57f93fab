"""Language identification on held-out texts; benchmark passages in any order."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wakeline.llm import decontaminate, jobs, language_id


def test_held_out_documents_get_their_language(spark, small_root):
    found = jobs.identify_languages(spark, small_root)
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "lang")
    share = found.join(docs, "doc_id").where("held_out AND lang IS NOT NULL").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() == docs.count() and share > 0.97


def test_odd_texts_have_defined_languages(spark):
    rows = [(n, t, lang, 0.5) for n, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("", "de"), ("x", None)] * 4)]
    learned = language_id.learn_languages(spark.createDataFrame(rows, "id long, t string, l string, score double"),
                                          "t", "l", "id")
    assert learned.languages == ("de", "en")
    texts = [None, "", "12 !?", "the dog", "die Katze", "the dog " * 200_000, "Ωμέγα"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "id long, text string")
    found = df.select("id", language_id.identify_language(F.col("text"), learned, spark).alias("f")).orderBy("id").collect()
    assert [r.f.language for r in found[:6]] == ["und", "und", "und", "en", "de", "en"]
    assert found[6].f.score < 0.1 and all(0 <= r.f.score <= 1 for r in found)
    nothing = language_id.learn_languages(df.selectExpr("id", "text", "CAST(NULL AS string) AS l"), "text", "l", "id")
    assert {r.f.language for r in df.select(
        language_id.identify_language(F.col("text"), nothing, spark).alias("f")).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    """Each made-up language has a word of its own."""
    words = {f"l{n}": "".join(chr(97 + int(d)) for d in f"{n:03}") * 3 for n in range(130)}
    docs = spark.createDataFrame([(n, f"{w} {w}", k) for n, (k, w) in enumerate(words.items())], "id long, t string, l string")
    learned = language_id.learn_languages(docs, "t", "l", "id")
    found = docs.select("l", language_id.identify_language(F.col("t"), learned, spark).alias("f")).collect()
    assert len(learned.languages) == 130 and all(r.l == r.f.language for r in found)


def test_filters_never_lose_a_gram():
    rng = np.random.default_rng(1)
    grams = {f"l{n}": rng.integers(0, 1 << 63, 3000).astype(np.uint64) for n in range(150)}
    filters = language_id.LanguageFilters.build(grams, 16)
    for bit, name in enumerate(filters.languages):
        assert language_id.has_bit(filters.masks(grams[name]), bit).all()
    strange = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    seen = [float(np.mean(language_id.has_bit(filters.masks(strange), bit))) for bit in range(150)]
    assert np.allclose(seen, filters.false_positives(), atol=0.005)


def slow_coverage(text, item, least):
    """Greedy tiling as first published: longest common passage first, by trying all."""
    used_text, used_item = set(), set()
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n]
                       and a + n not in used_text and b + n not in used_item):
                    n += 1
                best = max(best, (n, -b, -a))
        n, b, a = best[0], -best[1], -best[2]
        if n < least:
            return len(used_item) / len(item)
        used_text |= set(range(a, a + n))
        used_item |= set(range(b, b + n))


@pytest.mark.parametrize("seed", range(12))
def test_tiles_equal_brute_force(seed):
    rng = random.Random(seed)
    item = [rng.randrange(8 if seed % 2 else 60) for _ in range(30)]
    cut = rng.randrange(8, 20)
    text = [rng.randrange(60) for _ in range(20)] + item[cut:] + [99] * 3 + item[:cut - 2] + [rng.randrange(60) for _ in range(9)]
    got = decontaminate.coverage(np.array(text), np.array(item))
    assert got == pytest.approx(slow_coverage(text, item, decontaminate.LEAST_TILE), abs=0.11 if seed % 2 else 1e-9)


ITEM = "What is the capital of the small republic that lies between two seas and three mountain ranges?"


def test_leaks_are_found_whole_reordered_and_marked_up(spark):
    words = ITEM.split()
    texts = [None, "", ITEM, "noise " * 50 + " ".join(words[9:]) + " noise " + " ".join(words[:9]),
             "### ".join(words), " ".join(words[:8]), "nothing of the kind", ITEM.upper() * 2, "Yes", "x y z"]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, leaks string")
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, ""), (4, "x y z")], "item_id long, text string")
    found = decontaminate.contaminated(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (3, 1), (4, 1), (7, 1), (9, 4)]
    kept = decontaminate.without_benchmark(docs, "text", items, "item_id", "text")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 5, 6, 8]
    assert decontaminate.contaminated(docs, "doc_id", "text", items.limit(0), "item_id", "text").count() == 0


def test_pipeline_ends_in_sequences_of_clean_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    packed = corpus_pipeline.run(spark, small_root)
    kept = packed.select("doc_id").distinct()
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    leaks = jobs.find_contaminated(spark, small_root)
    assert leaks.join(kept, "doc_id").count() == 0
