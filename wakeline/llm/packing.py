"""Packing tokenised documents into fixed-length training sequences.

Lengths matter, not documents: the histogram of piece lengths is packed by a
configuration linear program. A configuration is a set of lengths that fits
one sequence; the program covers the histogram with as few sequences as
possible. It is solved by multiplicative weights, where lengths that lag behind
get dearer and a knapsack finds the dearest configuration. Rounded down, the
solution fills most sequences; best fit puts the rest into the gaps that are
left and into new sequences.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import ranked, saved

# The program rounds lengths up to this many classes; real lengths are packed.
CLASSES = 128
PRECISION = 0.2
# How byte-level tokenizers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from text to ids for the JSON text of a byte-level BPE tokenizer.

    Its ids equal those of the ``tokenizers`` library with nothing put before or
    after a text; added tokens that a text spells out have their own ids. In
    such a vocabulary ids follow the order of merges, which is all that the
    faster ``tiktoken`` needs. It refuses texts with about a million spaces in a
    row; ``tokenizers`` itself encodes those.
    """
    import tiktoken
    from tokenizers import Tokenizer

    to_byte = byte_characters()
    tokenizer = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, token)): rank
             for token, rank in tokenizer["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, doc_id: str, text: str, vocabulary: str, capacity: int,
                 end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of every document, cut to fit.

    A document longer than ``capacity`` becomes pieces of that length, of which
    the first may be shorter. A null text is an empty one: the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(shared.value)
        for batch in batches:
            rows = []
            for key, content in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encode(content or "") + [end_id], "<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(key, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def dearest(prices: np.ndarray) -> Counter:
    """The configuration of greatest total price: an unbounded knapsack.

    ``prices[c]`` is the price of an item of size ``c + 1``; the capacity is
    the number of classes.
    """
    size = len(prices)
    best, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        values = prices[:room] + best[room - 1::-1]
        choice[room] = pick = int(values.argmax())
        best[room] = values[pick]
    found, room = Counter(), size
    while room:
        pick = int(choice[room])
        if prices[pick] > 0:
            found[pick] += 1
        room -= pick + 1
    return found


def fractional_cover(demand: np.ndarray, precision: float = PRECISION) -> dict[tuple, float]:
    """Configurations, each with how often to use it, that together cover ``demand``.

    Multiplicative weights: the price of a class falls exponentially with the
    share of its demand covered so far, and each configuration is used until
    the first of its classes has gained ``precision``.
    """
    wanted = demand > 0
    covered = np.zeros(len(demand))
    uses: Counter = Counter()
    enough = np.log(max(2, wanted.sum())) / precision
    while wanted.any() and (least := covered[wanted].min()) < enough:
        prices = np.where(wanted & (covered < enough), np.exp(least - covered) / np.maximum(demand, 1), 0.0)
        found = dearest(prices)
        classes, copies = np.array(list(found)), np.array(list(found.values()))
        step = precision * (demand[classes] / copies).min()
        uses[tuple(sorted(found.items()))] += float(step)
        covered[classes] += copies * step / demand[classes]
    return {c: n / least for c, n in uses.items()} if wanted.any() else {}


class Packing:
    """Sequences planned for a histogram, as runs of equal sequences.

    A run is (lengths and copies, number of sequences). ``left`` holds how many
    pieces of each length wait for a place.
    """

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = Counter({length: n for length, n in histogram.items() if n})
        self.runs: list[tuple[Counter, int]] = []

    def round_down(self, classes: int = CLASSES) -> None:
        """Plan the whole part of the linear program's solution.

        Each class of a configuration takes its longest length still waiting.
        The last place takes the longest that fits, which wins back the room
        lost by rounding lengths up to classes. Configurations that run out of
        pieces are left to ``best_fit``.
        """
        width = -(-self.capacity // classes)
        demand = np.zeros(self.capacity // width)
        for length, n in self.left.items():
            if (size := (length - 1) // width) < len(demand):
                demand[size] += n
        waiting = sorted(self.left)
        for configuration, uses in sorted(fractional_cover(demand).items(), key=lambda c: -c[1]):
            sizes = [size for size, copies in reversed(configuration) for _ in range(copies)]
            sequences = int(uses)
            while sequences:
                lengths: Counter = Counter()
                room = self.capacity
                for place, size in enumerate(sizes, 1):
                    longest = room if place == len(sizes) else (size + 1) * width
                    at = bisect_right(waiting, longest) - 1
                    while at >= 0 and self.left[waiting[at]] <= lengths[waiting[at]]:
                        at -= 1
                    if at < 0 or waiting[at] <= (size - 1) * width:
                        break
                    lengths[waiting[at]] += 1
                    room -= waiting[at]
                if sum(lengths.values()) < len(sizes):
                    break
                alike = min(sequences, *(self.left[x] // n for x, n in lengths.items()))
                self._plan(lengths, alike)
                waiting = [x for x in waiting if self.left[x]] if any(not self.left[x] for x in lengths) else waiting
                sequences -= alike

    def _plan(self, lengths: Counter, sequences: int) -> None:
        self.runs.append((lengths, sequences))
        for length, copies in lengths.items():
            self.left[length] -= copies * sequences

    def best_fit(self) -> None:
        """Place all that is left, longest first, where the least room remains."""
        runs = dict(enumerate(self.runs))
        gaps = sorted((self.capacity - sum(x * n for x, n in r[0].items()), key) for key, r in runs.items())
        for length in sorted(self.left, reverse=True):
            while (count := self.left[length]) > 0:
                at = bisect_left(gaps, (length, -1))
                room, key = gaps.pop(at) if at < len(gaps) else (self.capacity, None)
                lengths, sequences = runs.pop(key) if key is not None else (Counter(), count)
                copies = min(room // length, count)
                filled = min(sequences, count // copies)
                if key is not None and filled < sequences:
                    runs[key] = lengths, sequences - filled
                    insort(gaps, (room, key))
                runs[new := len(self.runs)] = lengths + Counter({length: copies}), filled
                self.runs.append(runs[new])
                insort(gaps, (room - copies * length, new))
                self.left[length] -= copies * filled
        self.runs = list(runs.values())

    def places(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(length, first, last, copies, sequence, offset) for each length of each run.

        Pieces of ``length`` ranked ``first`` up to ``last`` (exclusive) go to
        the sequences from ``sequence`` on, ``copies`` to each, from ``offset``.
        """
        ranks: Counter = Counter()
        sequence = 0
        for lengths, sequences in self.runs:
            offset = 0
            for length, copies in lengths.items():
                first = ranks[length]
                ranks[length] += copies * sequences
                yield length, first, ranks[length], copies, sequence, offset
                offset += copies * length
            sequence += sequences


def pack_sequences(docs: DataFrame, doc_id: str, text: str, vocabulary: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer; each document
    ends with ``end_id``. Only documents longer than ``capacity`` are cut. The
    histogram has at most ``capacity`` rows, whatever the input. Rows that are
    equal in every respect may trade places. An empty table gives no pieces.
    """
    pieces = saved(token_pieces(docs, doc_id, text, vocabulary, capacity, end_id), "token-pieces")
    packing = Packing(dict(pieces.groupBy("length").count().collect()), capacity)
    packing.round_down()
    packing.best_fit()
    plan = docs.sparkSession.createDataFrame(
        list(packing.places()), "length long, _first long, _last long, _copies long, _sequence long, _offset long")
    placed = ranked(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")
    turn = F.col("_rank") - F.col("_first")
    return (placed.join(F.broadcast(plan), "length").where("_rank >= _first AND _rank < _last")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.floor(turn / F.col("_copies"))).alias("sequence_id"),
                    (F.col("_offset") + turn % F.col("_copies") * F.col("length")).alias("offset")))
