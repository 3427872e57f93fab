"""Removal of repeated passages against a plain count of all windows. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from wakeline.llm import repeated_text
from wakeline.llm.repeated_text import WINDOW

DOCS = "doc_id long, text string, piece string, start int, spans string"


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefé", k=rng.randrange(2, 9))) for _ in range(count))


def plain_removal(texts):
    """(bytes, removed, spans, kept) of each text."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    want = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if times[d[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = b"\1" * WINDOW
        spans = sum(1 for i in range(len(d)) if gone[i] and not (i and gone[i - 1]))
        want.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return want


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    passages = [words(rng, 120) for _ in range(4)]
    texts = [None, "", "short", "a" * 400, "b" * 401, "ab" * 900, "tok " * 5000, passages[0], "\0" * 450, "x" + "\0" * 460]
    for n in range(30):
        own = [words(rng, rng.choice([3, 60, 200])) for _ in range(3)]
        texts.append(own[0] + rng.choice(passages) + own[1] + rng.choice(passages)[rng.randrange(60):] + own[2])
    edited = words(rng, 900)
    texts += [edited, edited, edited[:2000] + "X" + edited[2000:], edited[:1500] + edited[1700:]]
    exact = words(rng, 200)
    return texts + ["1" + exact[:400].replace("é", "e") + "2", "3" + exact[:400].replace("é", "e") + "4",
                    "5" + exact[400:799].replace("é", "e") + "6", "7" + exact[400:799].replace("é", "e") + "8"]


@pytest.mark.parametrize("task_bytes", [repeated_text.TASK_BYTES, 20_000, 1])
def test_removal_equals_plain_count(spark, texts, task_bytes):
    """Few bytes a task send common keys, or all, to the count of hashed windows."""
    docs = spark.createDataFrame([(n, t, "clash", 1, "clash") for n, t in enumerate(texts)], DOCS).repartition(4)
    found = repeated_text.remove_repeated_text(docs, "doc_id", "text", task_bytes).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == plain_removal(texts)


@pytest.mark.parametrize("shard_windows", [90, 5000, 1 << 20])
def test_merged_shards_equal_plain_count(monkeypatch, texts, shard_windows):
    monkeypatch.setattr(repeated_text, "SHARD_WINDOWS", shard_windows)
    pieces = [t.encode() for t in texts if t and len(t) >= WINDOW]
    copies = [1 + (n % 7 == 0) for n in range(len(pieces))]
    times = Counter()
    for piece, count in zip(pieces, copies):
        for i in range(len(piece) - WINDOW + 1):
            times[piece[i:i + WINDOW]] += count
    want = {(n, i) for n, piece in enumerate(pieces) for i in range(len(piece) - WINDOW + 1)
            if times[piece[i:i + WINDOW]] > 1}
    runs = repeated_text.repeated_windows(pieces, copies)
    assert {(n, i) for n, first, last in runs for i in range(first, last + 1)} == want


def test_texts_longer_than_one_part(monkeypatch, texts):
    """Wherever a text is cut into parts, its pieces cover every window once."""
    text = texts[-8].encode()
    for part in (100, 1000, 1 << 18):
        monkeypatch.setattr(repeated_text, "PART_WINDOWS", part)
        starts = [s for start, windows, *_ in repeated_text.pieces_of(text) for s in range(start, start + windows)]
        assert starts == list(range(len(text) - WINDOW + 1))


def test_empty_table_and_repeated_ids(spark):
    assert repeated_text.remove_repeated_text(spark.createDataFrame([], DOCS), "doc_id", "text").count() == 0
    rows = [(None, "q" * 399, "", 0, ""), (None, "q" * 399, "", 0, ""), (1, None, "", 0, "")]
    found = repeated_text.remove_repeated_text(spark.createDataFrame(rows, DOCS), "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [(0, 399, 0), (0, 399, 0), (1, 0, 0)]
