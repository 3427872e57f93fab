"""Exact and near duplicates against brute force."""

import hashlib
import random

import pytest
import xxhash

import corpus_pipeline
from wakeline.llm import exact_dedup, simhash
from wakeline.llm.components import connected_components

DOCS = "doc_id long, text string, `row` string, fingerprint int"


def rows_of(texts):
    return [(n, t, "clash", n) for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{n}" for n in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 40, 300]))) for _ in range(40)]
    near = []
    for text in base * 3:
        changed = text.split()
        changed[rng.randrange(len(changed))] = rng.choice(words)
        near.append(" ".join(changed))
    return [None, "", " \t\n", "One", "one", "é one"] + base + near + base[:10] * 4 + ["tok " * 50_000]


def slow_fingerprint(text, size):
    words = [w for w in (text or "").encode().lower().replace(b"\x0b", b" ").split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(prints, distance):
    names = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if names[b] > names[a] and (x ^ y).bit_count() <= distance:
                    names[b], changed = names[a], True
    return names


@pytest.mark.parametrize("distance", [0, 4, 12])
def test_near_duplicate_groups_equal_brute_force(spark, texts, distance):
    docs = spark.createDataFrame(rows_of(texts), DOCS).repartition(5)
    found = sorted(simhash.near_duplicate_groups(docs, "doc_id", "text", 4, distance).collect())
    prints = [slow_fingerprint(t, 4) for t in texts]
    assert [r.fingerprint % (1 << 64) for r in found] == prints
    assert [r.component_id for r in found] == slow_components(prints, distance)


def test_tree_finds_all_values_within_the_radius():
    rng = random.Random(3)
    values = list({rng.getrandbits(12) for _ in range(500)})
    tree = simhash.BKTree(values[0])
    for value in values[1:]:
        tree.add(value)
    for radius in (0, 2, 5):
        for value in values[:40]:
            assert sorted(tree.near(value, radius)) == sorted(v for v in values if (v ^ value).bit_count() <= radius)


def test_components_of_long_chains_and_stars(spark):
    links = ([(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(200)]
             + [(-5, -5), (7000, 6000), (6000, 7000)])
    random.Random(1).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "src long, dst long")).collect())
    want = {n: 0 for n in range(301)} | {1000 + n: 1000 for n in range(200)} | {6000: 6000, 7000: 6000}
    assert found == want


@pytest.mark.parametrize("bits", [1 << 20, 64])
def test_exact_groups_equal_brute_force(spark, texts, bits):
    """A field of few bits flags every row, which costs time but no correctness."""
    docs = spark.createDataFrame(rows_of(texts), DOCS).repartition(5)
    same = {}
    for n, text in enumerate(texts):
        same.setdefault(text or "", []).append(n)
    want = sorted((n, max(ids), len(ids), n == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in same.items() for n in ids)
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs, "doc_id", "text", bits).collect())) == want
    kept = exact_dedup.drop_duplicates(docs, "doc_id", "text", bits)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in same.values())


def test_no_python_and_no_row_shuffle_for_unique_texts(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    plan = exact_dedup.drop_duplicates(docs, "doc_id", "text")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.duplicate_groups(empty, "doc_id", "text").count() == 0
    assert exact_dedup.drop_duplicates(empty, "doc_id", "text").count() == 0
    assert simhash.near_duplicate_groups(empty, "doc_id", "text", 4, 4).count() == 0
    docs = spark.createDataFrame([(None, "a", "", 0), (None, "a", "", 0), (3, "b", "", 0), (None, "b", "", 0)], DOCS)
    assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.drop_duplicates(docs, "doc_id", "text").collect()) == [
        (0, "a"), (3, "b")]
    groups = simhash.near_duplicate_groups(docs, "doc_id", "text", 4, 4).collect()
    assert len(groups) == 4 and {r.component_id for r in groups} == {None, 3}


def test_near_copies_go_by_row_whatever_their_ids(spark):
    """Texts that differ only in case have equal fingerprints."""
    one, two, three = (" ".join(f"{name}{n}" for n in range(50)) for name in ("red", "green", "blue"))
    rows = [(2, one.upper()), (1, one), (2, two), (None, one.title()), (None, three), (None, three.upper()),
            (None, two.upper()), (7, "alone"), (7, "apart")]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in rows], "doc_id long, text string, number string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.repartition(3), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [
        (0, three), (1, one), (2, two), (7, "alone"), (7, "apart")]
    assert {r.text for r in kept.where("doc_id < 7").collect()} == {one, two}
