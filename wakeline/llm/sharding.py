"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points on a ring, and a key belongs to the first
point clockwise of its hash. A shard takes no more keys than its bound; keys
beyond it continue clockwise to the next point whose shard has room. With the
bounds used here all shards fill up exactly, so their row counts differ by at
most one, while most keys keep their home shard when shards are added.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import ranked, saved


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard of each."""
    import xxhash

    points = sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") >> 1, shard)
                    for shard in range(shards) for node in range(virtual_nodes))
    return np.array([p for p, _ in points], np.int64), np.array([s for _, s in points], np.int64)


def bounded_loads(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place the keys of every arc of the ring, given only how many there are.

    Returns runs (arc, first, last, shard, slot): the keys ranked ``first`` up
    to ``last`` (exclusive) in that arc go to ``shard``, where they take the
    slots from ``slot`` on. Keys that fit stay in their home shard; only the
    excess moves on.
    """
    rows = sum(counts)
    room = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    filled = [0] * shards
    runs, excess = [], []

    def put(arc: int, first: int, last: int, shard: int) -> int:
        taken = min(last - first, room[shard] - filled[shard])
        if taken:
            runs.append((arc, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    for arc, count in enumerate(counts):
        reached = put(arc, 0, count, owners[arc])
        if reached < count:
            excess.append((arc, reached, count))
    for arc, reached, count in excess:
        at = arc
        while reached < count:
            at = (at + 1) % len(owners)
            reached = put(arc, reached, count, owners[at])
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int = 16, virtual_nodes: int = 256) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, gapless in its shard) to ``rows``.

    Row counts of shards differ by at most one. Null keys share one place on
    the ring, as do repeated keys; being bounded, a shard passes on what is too
    much for it. ``rows`` must have no columns ``shard``, ``slot`` or names
    starting with an underscore, and all its columns together order the rows
    of equal keys. An empty table stays empty.
    """
    positions, owners = ring(shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc_of(hashes: pd.Series) -> pd.Series:
        at = np.searchsorted(positions, hashes.to_numpy(np.int64) & np.int64(0x7FFFFFFFFFFFFFFF))
        return pd.Series(at % len(positions))

    keyed = saved(rows.withColumn("_arc", arc_of(F.xxhash64(F.lit("ring"), key))), "shard-keys")
    sizes = dict(keyed.groupBy("_arc").count().collect())  # one row for each virtual node at most
    runs = bounded_loads([sizes.get(arc, 0) for arc in range(len(owners))], owners.tolist(), shards)
    plan = rows.sparkSession.createDataFrame(
        runs or [(-1, 0, 0, 0, 0)], "_arc int, _first long, _last long, shard int, _slot long")
    placed = ranked(keyed, "_arc", [key, *[c for c in rows.columns if c != key]], "_rank")
    return (placed.join(F.broadcast(plan), "_arc")  # at most a run for each virtual node and for each full shard passed
            .where("_rank >= _first AND _rank < _last")
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
            .select(*rows.columns, "shard", "slot"))
