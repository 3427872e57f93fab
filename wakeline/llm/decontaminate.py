"""Finding benchmark items in documents by greedy string tiling.

A document and an item that share a seed of ``SEED_WORDS`` words are compared:
the longest passage of unmarked words that both hold is marked as a tile, again
and again, until none of ``LEAST_TILE`` words is left. Tiles may lie in any
order, so an item whose sentences were shuffled or spread is still found. The
share of an item's words under tiles is its coverage.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 5
LEAST_TILE = 3
WORD = re.compile(r"\w+")
# An odd factor and its inverse modulo 2**64, for running hashes.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
# Characters of benchmark text that one pass over the documents compares.
BLOCK_CHARS = 64_000_000


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class RunningHash:
    """Karp-Rabin hashes of all windows of a word sequence, for any width."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(words)), out=self.sums[1:])
        self.undo = powers(INVERSE, len(words))

    def windows(self, width: int) -> np.ndarray:
        """One hash for each start of a window of ``width`` words."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.undo[:n] if n > 0 else np.empty(0, np.uint64)


def unmarked(marks: np.ndarray, width: int) -> np.ndarray:
    """Starts of all windows of ``width`` words without a marked one."""
    if len(marks) < width:
        return np.empty(0, np.int64)
    before = np.concatenate(([0], np.cumsum(marks)))
    return np.flatnonzero(before[width:] == before[:-width])


def shared_window(text: RunningHash, item: RunningHash, text_marks: np.ndarray, item_marks: np.ndarray,
                  width: int) -> tuple[int, int] | None:
    """The first passage of ``width`` unmarked words found in both."""
    in_text, in_item = unmarked(text_marks, width), unmarked(item_marks, width)
    if not len(in_text) or not len(in_item):
        return None
    hashes = text.windows(width)[in_text]
    order = np.argsort(hashes, kind="stable")
    wanted = item.windows(width)[in_item]
    at = np.minimum(np.searchsorted(hashes[order], wanted), len(order) - 1)
    found = np.flatnonzero(hashes[order[at]] == wanted)
    return (int(in_text[order[at[found[0]]]]), int(in_item[found[0]])) if len(found) else None


def coverage(text: np.ndarray, item: np.ndarray) -> float:
    """The share of ``item`` that greedy tiles of common words cover.

    If two texts share a passage, they share every shorter part of it, so the
    longest length left is found by bisection.
    """
    hashed = RunningHash(text), RunningHash(item)
    marks = np.zeros(len(text), bool), np.zeros(len(item), bool)
    longest = min(len(text), len(item))
    while longest >= LEAST_TILE:
        low, high, tile = LEAST_TILE, longest, None
        while low <= high:
            width = (low + high) // 2
            if found := shared_window(*hashed, *marks, width):
                tile, low = (*found, width), width + 1
            else:
                high = width - 1
        if tile is None:
            break
        in_text, in_item, longest = tile
        marks[0][in_text:in_text + longest] = True
        marks[1][in_item:in_item + longest] = True
    return float(marks[1].mean()) if len(item) else 0.0


class Benchmark:
    """Items as word numbers, with the items that hold each seed."""

    def __init__(self, items: list[tuple[int, str]]):
        self.words: dict[str, int] = {}
        self.items = [(key, np.array([self.words.setdefault(w, len(self.words)) for w in WORD.findall(text.lower())],
                                     np.int64)) for key, text in items]
        seeds, owners = [], []
        for number, (_, words) in enumerate(self.items):
            found = np.unique(RunningHash(words).windows(min(SEED_WORDS, max(1, len(words)))))
            seeds.append(found)
            owners.append(np.full(len(found), number))
        seeds, owners = (np.concatenate(x) if x else np.empty(0, np.uint64) for x in (seeds, owners))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]
        self.widths = sorted({min(SEED_WORDS, len(words)) for _, words in self.items if len(words)})

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the items that share a seed with a document."""
        hashed, found = RunningHash(words), [np.empty(0, np.int64)]
        for width in self.widths:
            hashes = hashed.windows(width)[unmarked(words < 0, width)]
            first, last = (np.searchsorted(self.seeds, hashes, side) for side in ("left", "right"))
            spans = np.unique(np.stack([first, last], axis=1)[first < last], axis=0)
            found += [self.owners[a:b] for a, b in spans]
        return np.unique(np.concatenate(found))

    def leaks(self, text: str | None, threshold: float) -> list[dict]:
        number = self.words.get
        words = np.array([number(w, -1) for w in WORD.findall((text or "").lower())], np.int64)
        scores = ((self.items[i][0], coverage(words, self.items[i][1])) for i in self.candidates(words))
        return [{"item_id": key, "coverage": score} for key, score in scores if score >= threshold]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Benchmark]:
    """The benchmark in hashed blocks of about BLOCK_CHARS characters."""
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).where(
        "text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_CHARS)
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield Benchmark([tuple(r) for r in mine.orderBy("item_id", "text").collect()])


def _leaks(docs: DataFrame, text: Column, benchmark: Benchmark, threshold: float) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)

    @F.pandas_udf("array<struct<item_id long, coverage double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shared.value.leaks(t, threshold), na_action=None)

    return leaks.asNondeterministic()(text)


def contaminated(docs: DataFrame, doc_id: str, text: str, benchmark: DataFrame, item_id: str, item_text: str,
                 threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, coverage) for each benchmark item that a document holds.

    An item counts if tiles cover at least ``threshold`` of its words; letter
    case and punctuation don't matter. Items shorter than a seed must stand
    whole in the document, and items or documents without words match nothing.
    Repeated rows give repeated results, repeated items only one. Documents are
    read once for each block of the benchmark.
    """
    found = docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("item_id"),
                        F.lit(None).cast("double").alias("coverage")).limit(0)
    for block in _blocks(benchmark, item_id, item_text):
        leaks = docs.select(F.col(doc_id).alias("doc_id"), _leaks(docs, F.col(text), block, threshold).alias("leaks"))
        found = found.unionByName(leaks.select("doc_id", F.inline("leaks")))
    return found


def without_benchmark(docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str,
                      threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, as ``contaminated`` finds them."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    for block in _blocks(benchmark, item_id, item_text):
        rows = rows.where(F.size(_leaks(docs, F.col("text"), block, threshold)) == 0)
    return rows.select("row.*")
