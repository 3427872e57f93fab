"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Texts whose fingerprints differ in few bits are linked, and linked texts form
a group. Two fingerprints that differ in at most ``distance`` of 64 bits agree
on at least two of ``distance + 2`` blocks of bits, so every link lies within
one shard of fingerprints that share two blocks. A shard is one BK-tree, in
which a search follows only the edges that can lead to close fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.components import connected_components
from wakeline.llm.tables import saved

SEED = 42
# Shingles hashed at once, so that a very long text needs bounded memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lowered. A text
    with fewer words than a shingle is one shingle; one without words is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    first, last = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), CHUNK):
        spans = zip(first[at:at + CHUNK].tolist(), last[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint"))


class BKTree:
    """Fingerprints under a root, each child keyed by its distance to the parent."""

    def __init__(self, root: int):
        self.value = root
        self.children: dict[int, BKTree] = {}

    def add(self, value: int) -> None:
        node = self
        while (away := (node.value ^ value).bit_count()) in node.children:
            node = node.children[away]
        node.children[away] = BKTree(value)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """All stored values within ``radius`` bits of ``value``."""
        waiting = [self]
        while waiting:
            node = waiting.pop()
            away = (node.value ^ value).bit_count()
            if away <= radius:
                yield node.value
            waiting += [child for edge, child in node.children.items() if abs(edge - away) <= radius]


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the values that chains of close pairs connect.

    Of all close pairs only those that join two groups are returned, so there
    are fewer links than values. A search ends once a value has been joined
    with every group there is.
    """
    tree, leader, groups = BKTree(values[0]), {values[0]: values[0]}, 1

    def find(value: int) -> int:
        while leader[value] != value:
            leader[value] = value = leader[leader[value]]
        return value

    for value in values[1:]:
        leader[value], groups = value, groups + 1
        for other in tree.near(value, radius):
            if (a := find(other)) != (b := find(value)):
                leader[b], groups = a, groups - 1
                yield other, value
                if groups == 1:
                    break
        tree.add(value)


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints of at most ``distance`` bits apart."""
    blocks = distance + 2
    cuts = [64 * b // blocks for b in range(blocks + 1)]
    masks = [sum(((1 << cuts[b + 1]) - 1) ^ ((1 << cuts[b]) - 1) for b in pair)
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*[F.struct(F.lit(n).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                       for n, m in enumerate(signed)])
    dealt = (prints.select("fingerprint", F.explode(shards).alias("shard"))
             .select("fingerprint", "shard.pair", "shard.bits")
             .repartition("pair", "bits").sortWithinPartitions("pair", "bits", "fingerprint"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Shards arrive sorted; one may run on from batch to batch."""
        rest = (np.empty(0, np.int64),) * 3
        for batch in _with_end(batches):
            last = batch is None
            pair, bits, values = rest if last else (
                np.concatenate([old, batch[c].to_numpy()]) for old, c in zip(rest, ("pair", "bits", "fingerprint")))
            change = np.flatnonzero((np.diff(pair) != 0) | (np.diff(bits) != 0)) + 1
            edges = np.concatenate(([0], change, [len(pair)] if last else []))
            found = []
            for at in np.flatnonzero(np.diff(edges) > 1):
                members = values[int(edges[at]):int(edges[at + 1])].view(np.uint64).tolist()
                found += shard_links(members, distance)
            if found:
                links = np.array(found, np.uint64).view(np.int64)
                yield pd.DataFrame({"src": links[:, 0], "dst": links[:, 1]})
            keep = int(edges[-1])
            rest = pair[keep:], bits[keep:], values[keep:]

    return dealt.mapInPandas(link, "src long, dst long").distinct()


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, doc_id: str, text: str, shingle_words: int,
                          distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Rows are in one component if a chain of fingerprints, each at most
    ``distance`` bits from the next, leads from one to the other; its id is the
    smallest ``doc_id`` in it. Texts without words all have fingerprint 0 and
    are linked like any other. Rows with a null ``doc_id`` take part but never
    name a component; one made of them alone has a null id.
    """
    prints = saved(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct, distance))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
