"""Removal of passages that occur more than once, byte by byte.

A window of bytes is repeated if the same bytes also start anywhere else. Equal
windows are found by merging Burrows-Wheeler transforms:

1. Every window has a key, the smallest hash of the short byte strings in it.
   Equal windows have equal keys, so a key that occurs once clears its windows.
   Neighbouring windows of one key form a piece. Pieces that may hold repeated
   windows are brought together by key, equal pieces only once, with their count.
2. A task sorts the suffixes of one shard of its pieces after another and keeps
   each shard's transform: what stands before its sorted suffixes. The transforms
   are then merged. Rounds of refinement put the interleave of the shards in order
   symbol by symbol, without comparing suffixes. Suffixes that still lie in one
   interval after the last round share a whole window.
3. The repeated windows are cut out of the texts.

A symbol is a run of 40 bytes, so windows of 400 bytes take ten rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.llm.tables import saved

WINDOW = 400
SYMBOL = 40
GRAM = 100  # bytes hashed for the key of a window
# Texts are read, and pieces cut, in parts of at most so many windows.
PART_WINDOWS = 1 << 18
PIECE_WINDOWS = 1024
# Bytes of pieces that a task merges at once, and windows of each shard among them.
TASK_BYTES = 1 << 21
SHARD_WINDOWS = 1 << 17

# A polynomial hash modulo 2**64 over random byte values.
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15

RUNS = "text_id binary, start long, windows long, key long, occurrences long, piece_id binary"
FOUND = "piece_id binary, first long, last long"


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, base, np.uint64))


POWERS = _powers(BASE, PART_WINDOWS + WINDOW)
INVERSES = _powers(pow(BASE, -1, 1 << 64), PART_WINDOWS + WINDOW)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=sums[1:])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * INVERSES[:len(sums) - GRAM]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(BASE)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:])


def pieces_of(text: bytes) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(start, windows, key, occurrences, piece_id) of the text's pieces.

    ``occurrences`` counts where the string behind the key stands in the piece:
    a piece may repeat a window of its own.
    """
    grams = WINDOW - GRAM + 1
    for part in range(0, len(text) - WINDOW + 1, PART_WINDOWS):
        hashes = _gram_hashes(np.frombuffer(text[part:part + PART_WINDOWS + WINDOW - 1], np.uint8))
        keys = _smallest(hashes, grams)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            for start in range(begin, end, PIECE_WINDOWS):
                windows = min(PIECE_WINDOWS, end - start)
                occurrences = np.count_nonzero(hashes[start:start + windows + grams - 1] == keys[start])
                piece = text[part + start:part + start + windows + WINDOW - 1]
                yield part + start, windows, int(keys[start].view(np.int64)), occurrences, md5(piece).digest()


def _list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("text_id", pa.binary()), ("start", pa.int64()), ("windows", pa.int64()), ("key", pa.int64()),
                        ("occurrences", pa.int64()), ("piece_id", pa.binary())])
    for batch in batches:
        rows = [(text_id.as_py(), *piece) for text_id, text in zip(batch["text_id"], batch["text"])
                for piece in pieces_of(text.as_py())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)] if rows
            else [pa.array([], field.type) for field in schema], schema=schema)


def _in_order(symbols: np.ndarray) -> np.ndarray:
    """Row numbers by symbol, equal ones as they stand. Symbols have at most 32 bits."""
    rows = np.sort(symbols << np.uint64(32) | np.arange(len(symbols), dtype=np.uint64))
    return (rows & np.uint64(0xFFFFFFFF)).view(np.int64)


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The rank of each pair of symbols, equal pairs sharing one."""
    order = _in_order(low)
    order = order[_in_order(high[order])]
    pairs = high[order] << np.uint64(32) | low[order]
    ranks = np.empty(len(order), np.uint64)
    ranks[order] = np.cumsum(np.append(False, pairs[1:] != pairs[:-1]))
    return ranks


def _symbols(data: np.ndarray) -> np.ndarray:
    """The rank of the ``SYMBOL`` bytes from each position on, doubling the bytes compared."""
    ranks, width = data.astype(np.uint64), 1
    while width < SYMBOL:
        step = min(width, SYMBOL - width)
        later = np.append(ranks[step:], np.zeros(min(step, len(ranks)), np.uint64))
        ranks = ranks << np.uint64(8 * width) | later if width < 4 else _ranks(ranks, later)
        width += step
    return ranks


def transform(starts: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort a shard's windows and note, at each depth, the symbols that stand before its sorted suffixes.

    Sorting begins with the suffixes after each window and takes in one symbol
    more each round, until they are the suffixes from the window's start on.
    """
    order, before = starts + WINDOW, []
    for _ in range(WINDOW // SYMBOL):
        before.append(symbols[order - SYMBOL])
        order = order[_in_order(before[-1])] - SYMBOL
    return order, before


def merge_transforms(transforms: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the sorted suffixes of several shards: (shard, interval) of each, in common order.

    Each round refines the interleave by one symbol. Suffixes in one interval
    at the end have equal windows.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t[0]) for t in transforms])
    interval = np.zeros(len(shard), np.uint64)
    before = np.empty(len(shard), np.uint64)
    for symbols in zip(*transforms):
        before[np.argsort(shard, kind="stable")] = np.concatenate(symbols)
        rows = _in_order(before)
        shard, pairs = shard[rows], (before << np.uint64(32) | interval)[rows]
        interval = np.cumsum(np.append(False, pairs[1:] != pairs[:-1]), dtype=np.uint64)
    return shard, interval.view(np.int64)


def repeated_windows(pieces: list[bytes], copies: list[int]) -> list[tuple[int, int, int]]:
    """(piece, first, last): runs of window starts whose bytes occur more than once.

    ``copies`` tells how often each piece stands in the texts.
    """
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths)
    symbols = _symbols(np.frombuffer(b"".join(pieces), np.uint8))
    starts = np.flatnonzero(np.arange(len(symbols)) + WINDOW <= np.repeat(ends, lengths))
    shards = np.split(starts, range(SHARD_WINDOWS, len(starts), SHARD_WINDOWS))
    orders, transforms = zip(*[transform(shard, symbols) for shard in shards])
    shard, interval = merge_transforms(transforms)
    window = np.empty(len(shard), np.int64)
    window[np.argsort(shard, kind="stable")] = np.concatenate(orders)
    times = np.bincount(interval, weights=np.repeat(copies, lengths)[window])
    repeated = np.zeros(len(symbols) + 1, np.int8)
    repeated[window[times[interval] > 1]] = 1
    change = np.diff(repeated, prepend=0)
    first, last = np.flatnonzero(change > 0), np.flatnonzero(change < 0) - 1
    piece = np.searchsorted(ends, first, "right")
    begin = (ends - lengths)[piece]
    return list(zip(piece.tolist(), (first - begin).tolist(), (last - begin).tolist()))


def _merge_pieces(pieces: pa.Table) -> pa.Table:
    ids = pieces["piece_id"].to_pylist()
    found = repeated_windows(pieces["piece"].to_pylist(), pieces["copies"].to_pylist())
    return pa.table({"piece_id": pa.array([ids[n] for n, _, _ in found], pa.binary()),
                     "first": pa.array([first for _, first, _ in found], pa.int64()),
                     "last": pa.array([last for _, _, last in found], pa.int64())})


def _hashed_windows(pieces: DataFrame) -> DataFrame:
    """The same result as merging, for keys too common for one task: windows are counted one by one."""
    windows = pieces.select("piece_id", "copies", "piece", F.explode(
        F.sequence(F.lit(0), F.octet_length("piece") - WINDOW)).alias("at"))
    hashed = windows.select("piece_id", "copies", F.col("at").cast("long").alias("at"),
                            F.sha2(F.substring("piece", F.col("at") + 1, F.lit(WINDOW)), 256).alias("window"))
    repeated = hashed.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1")
    run = F.col("at") - F.row_number().over(Window.partitionBy("piece_id").orderBy("at"))
    return (hashed.join(repeated, "window", "left_semi").withColumn("run", run).groupBy("piece_id", "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("run"))


LEFT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


@F.pandas_udf(LEFT)
def _without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for data, found in zip(text, spans):
        kept, at, removed = [], 0, []
        for span in sorted((s["begin"], s["end"]) for s in found) if found is not None else []:
            if removed and span[0] <= at:
                removed[-1] += max(0, span[1] - at)
            else:
                kept.append(data[at:span[0]])
                removed.append(span[1] - span[0])
            at = max(at, span[1])
        rows.append((b"".join([*kept, data[at:]]), sum(removed), len(removed)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def _bytes(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def remove_repeated_text(docs: DataFrame, doc_id: str, text: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Cut every byte out of the texts that lies in a repeated window of 400 bytes.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept) for every row; ``kept``
    holds the remaining UTF-8 bytes, which may begin or end inside a character,
    and ``n_spans`` counts the stretches removed. All copies of a passage go,
    also within one document; what counts is the text as given. Null texts are
    empty, rows may repeat ids and texts, and texts may have any length.

    Texts are told apart by their MD5. A key whose pieces exceed ``task_bytes``
    is settled by counting hashed windows instead.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), _bytes(text).alias("text")).withColumn(
        "text_id", F.unhex(F.md5("text")))
    long = texts.where(F.octet_length("text") >= WINDOW).select("text_id", "text")
    runs = saved(long.mapInArrow(_list_pieces, RUNS), "text-pieces")
    repeated = runs.groupBy("key").agg(F.sum("occurrences").alias("times")).where("times > 1")
    places = saved(runs.join(repeated, "key", "left_semi").groupBy("text_id", "start", "windows", "key", "piece_id")
                   .agg(F.count("*").alias("copies")), "text-places")

    # One place of each piece supplies its bytes.
    pieces = saved(places.groupBy("piece_id", "key", "windows").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_id", "start")).alias("place")), "distinct-pieces")
    size = F.sum(F.col("windows") + WINDOW - 1)
    tasks = (pieces.agg(size).first()[0] or 0) // task_bytes + 1
    common = pieces.groupBy("key").agg(size.alias("size")).where(F.col("size") > task_bytes).select(
        "key", F.lit(True).alias("common"))
    wanted = pieces.join(common, "key", "left").groupBy("place.text_id").agg(F.collect_list(F.struct(
        "piece_id", "copies", "place.start", "windows", F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"),
        "common")).alias("pieces"))
    cut = long.dropDuplicates(["text_id"]).join(wanted, "text_id").select("text", F.explode("pieces").alias("p"))
    cut = saved(cut.select(
        "p.piece_id", "p.copies", "p.task", F.col("p.common").isNotNull().alias("common"),
        F.substring("text", (F.col("p.start") + 1).cast("int"),
                    (F.col("p.windows") + WINDOW - 1).cast("int")).alias("piece")), "cut-pieces")
    merged = cut.where("NOT common").groupBy("task").applyInArrow(_merge_pieces, FOUND)
    found = merged.unionByName(_hashed_windows(cut.where("common")))

    spans = places.select("piece_id", "text_id", "start").join(found, "piece_id").groupBy("text_id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("first")).alias("begin"),
                                (F.col("start") + F.col("last") + WINDOW).alias("end"))).alias("spans"))
    return texts.join(spans, "text_id", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _without("text", "spans").alias("left")).select(
        "doc_id", "n_bytes", "left.n_removed", "left.n_spans", "left.kept")
