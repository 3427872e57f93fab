"""Language identification with bit-sliced Bloom filters of letter n-grams.

One array of cells serves all languages: bit ``l`` of every cell, which takes as
many words as there are 64 languages, belongs to the Bloom filter of language ``l``. Looking up an n-gram ANDs its cells, which
yields the mask of all languages that contain it. The hits of each language
over a text, corrected for the false positives its filter is expected to give,
decide the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# Characters handled at once; longer texts are read in overlapping slices.
SLICE = 1 << 19


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of any number of languages, sliced by bit over shared cells."""

    languages: tuple[str, ...]
    cells: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], cell_bits: int) -> LanguageFilters:
        """Filters with 2**``cell_bits`` cells from each language's n-gram codes."""
        languages = tuple(sorted(grams))
        cells = np.zeros((1 << cell_bits, -(-len(languages) // 64)), np.uint64)
        for bit, language in enumerate(languages):
            for at in _places(grams[language], len(cells)):
                cells[at, bit // 64] |= np.uint64(1 << bit % 64)
        return cls(languages, cells)

    def masks(self, codes: np.ndarray) -> np.ndarray:
        """For each n-gram code, the bit mask of the languages containing it, 64 to a word."""
        first, *others = _places(codes, len(self.cells))
        found = self.cells[first]
        for at in others:
            found &= self.cells[at]
        return found

    def false_positives(self) -> np.ndarray:
        """Expected share of unseen n-grams that each language's filter reports."""
        fill = [float(np.mean(has_bit(self.cells, bit))) for bit in range(len(self.languages))]
        return np.power(fill, len(HASHES))


def has_bit(masks: np.ndarray, bit: int) -> np.ndarray:
    return (masks[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)


def _places(codes: np.ndarray, cells: int) -> list[np.ndarray]:
    shift = np.uint64(64 - cells.bit_length() + 1)
    return [(codes * np.uint64(h)) >> shift for h in HASHES]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


def _slices(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and padded pieces of texts, about SLICE characters at a time.

    Pieces of one text overlap by two characters, so that each trigram lies
    whole in exactly one of them.
    """
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        if text is None:
            continue
        padded = f" {text.lower()} "
        for start in range(0, max(1, len(padded) - 2), SLICE):
            rows.append(row)
            pieces.append(padded[start:start + SLICE + 2])
            size += len(pieces[-1])
            if size >= SLICE:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield rows, pieces


def _trigrams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams around a letter, and the piece each comes from.

    Anything but a letter counts as the same gap, so trigrams mark where words
    begin and end but hold no digits or punctuation.
    """
    points = _letters()[np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([len(p) for p in pieces])
    usable = points[1:-1] != 0
    usable[ends[:-1] - 2] = False
    usable[ends[:-1] - 1] = False
    at = np.flatnonzero(usable)
    wide = points.astype(np.uint64)
    codes = wide[at] << np.uint64(42) | wide[at + 1] << np.uint64(21) | wide[at + 2]
    return codes, np.searchsorted(ends, at, side="right")


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each trigram in each language of one partition."""
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            for _, pieces in _slices(texts):
                codes, n = np.unique(_trigrams(pieces)[0], return_counts=True)
                yield pd.DataFrame({"language": language, "gram": codes.view(np.int64), "n": n})


def learn_languages(labelled: DataFrame, text: str, language: str, key: str, rows_per_language: int = 5000,
                    least_share: float = 2e-5, cell_bits: int = 20) -> LanguageFilters:
    """Learn language filters from labelled texts.

    A language's filter holds the trigrams that make up at least
    ``least_share`` of its trigrams, so there are at most ``1 / least_share``
    of them whatever the input. Learning reads about ``rows_per_language``
    texts of each language, chosen by a hash of ``key``. Rows without a text,
    language or key teach nothing; without any usable row, no language is
    learned.
    """
    rows = (labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.col(key).alias("key"))
            .where("text IS NOT NULL AND language IS NOT NULL AND key IS NOT NULL"))
    # One number for each language; joining them instead would gather a common language in one task.
    sizes = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageFilters((), np.zeros((1, 1), np.uint64))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < shares[F.col("language")] * (1 << 20))
    counts = (chosen.select("language", "text").mapInPandas(_gram_counts, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("language"))
    frequent = counts.withColumn("share", F.col("n") / total).where(F.col("share") >= least_share).toPandas()
    return LanguageFilters.build(
        {k: g["gram"].to_numpy(np.int64).view(np.uint64) for k, g in frequent.groupby("language")}, cell_bits)


def identify_language(text: Column, filters: LanguageFilters, spark) -> Column:
    """The language of each whole text as a struct (language, score).

    ``score`` is the share of the text's trigrams that the language knows,
    after correction, from 0 to 1. Ties go to the language first in the
    alphabet. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        seen = np.zeros(len(texts), np.int64)
        hits = np.zeros((len(texts), max(1, len(known.languages))), np.int64)
        for rows, pieces in _slices(texts):
            codes, piece = _trigrams(pieces)
            row = np.asarray(rows)
            np.add.at(seen, row, np.bincount(piece, minlength=len(rows)))
            masks = known.masks(codes)
            for bit in range(len(known.languages)):
                found = piece[has_bit(masks, bit)]
                np.add.at(hits[:, bit], row, np.bincount(found, minlength=len(rows)))
        if not known.languages:
            return pd.DataFrame({"language": UNDETERMINED, "score": np.zeros(len(texts))})
        chance = known.false_positives()
        shares = np.clip((hits / np.maximum(seen, 1)[:, None] - chance) / (1 - chance), 0, 1)
        best = shares.argmax(axis=1)
        language = np.where(seen > 0, np.asarray(known.languages, object)[best], UNDETERMINED)
        return pd.DataFrame({"language": language, "score": np.where(seen > 0, shares.max(axis=1), 0.0)})

    return identify.asNondeterministic()(text)
