"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves. The leaves of a group are hashed in runs, run digests in runs
again, and so on up to the group's digest; the groups' digests are combined in
the same way into the root. A row's proof lists the digests beside its path, so
a row can be checked against the root without the rest of the table.

The trees are worked by time-forward processing. Every node has a label, and a
priority queue ordered by label hands child digests to their parent, which can
be hashed as soon as its turn comes. A sweep in reverse order then hands the
upper part of the proof from each parent to its children. A task works on a
block of five tree levels with a queue of its own; between blocks, Spark's
sorted shuffle is the external part of the queue.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.tables import saved

FAN = 8
BLOCK_LEVELS = 5


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values: each as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def hash_upwards(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The child digests of every node above ``digests``, by label (level, number).

    The queue's smallest label is always a node whose children have all been
    hashed, since labels rise from level to level.
    """
    queue = [(1, n // FAN, n, digest) for n, digest in enumerate(digests)] if levels else []
    received: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, node = queue[0][:2]
        children = received[level, node] = []
        while queue and queue[0][:2] == (level, node):
            children.append(heappop(queue)[3])
        if level < levels:
            heappush(queue, (level + 1, node // FAN, node, _hash("".join(children))))
    return received


def proofs_downwards(received: dict[tuple[int, int], list[str]], leaves: int, above: list[str]) -> list[list[str]]:
    """Every leaf's proof: for each level up to the root, what lies left and what lies right of its path.

    ``above`` is the proof of the topmost node.
    """
    proofs: dict[tuple[int, int], list[str]] = {}
    for level, node in reversed(received):
        upper = proofs.pop((level, node), above)
        children = received[level, node]
        for n in range(len(children)):
            proofs[level - 1, node * FAN + n] = ["".join(children[:n]), "".join(children[n + 1:]), *upper]
    return [proofs.get((0, n), above) for n in range(leaves)]


def fold(digest: str, proof: list[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for left, right in zip(proof[::2], proof[1::2]):
        digest = _hash(left + digest + right)
    return digest


def _levels(size: int, most: int) -> int:
    """Levels to climb in one block of a tree over ``size`` nodes, at most ``most``."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``number`` (from 0, by ``order``) and ``size`` inside each ``tree``.

    Rows are dealt to tasks in order, so a tree that holds most of the table is
    numbered by many tasks, each shifted by the counts of those before it.
    """
    placed = saved(rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id()), "leaves")
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("tree", "_part").agg(F.count("*").alias("_rows")).select(
        "tree", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"))
    inside = Window.partitionBy("tree", "_part").orderBy(*order)
    return (placed.withColumn("_row", F.row_number().over(inside) - 1).join(shifts, ["tree", "_part"])
            .withColumn("number", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift"))


def _block_top(block: pd.DataFrame, most: int) -> pd.DataFrame:
    digests = block.sort_values("number")["digest"].tolist()
    size = int(block["size"].iloc[0])
    levels = _levels(size, most)
    received = hash_upwards(digests, levels)
    top = _hash("".join(received[levels, 0])) if levels else digests[0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "number": int(block["number"].iloc[0]) // FAN ** most,
                         "size": -(-size // FAN ** most), "digest": top})


NODE = "tree string, number long, size long, digest string"


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of nodes from ``nodes`` up to one node a tree, ``levels`` apart."""
    tables = [saved(nodes, "tree-nodes")]
    while len(tables) == 1 or (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = tables[-1].select("tree", "number", "size", "digest").groupBy(
            "tree", F.floor(F.col("number") / FAN ** levels).alias("block"))
        tables.append(saved(blocks.applyInPandas(lambda block: _block_top(block, levels), NODE), "tree-nodes"))
    return tables


def _block_proofs(nodes: pd.DataFrame, top: pd.DataFrame, most: int) -> pd.DataFrame:
    nodes = nodes.sort_values("number")
    received = hash_upwards(nodes["digest"].tolist(), _levels(int(nodes["size"].iloc[0]), most))
    above = top.iloc[0]
    proofs = proofs_downwards(received, len(nodes), list(above["proof"]))
    return nodes.assign(proof=proofs, subroot=above["subroot"], root=above["root"])


def _leaf_results(nodes: pd.DataFrame, top: pd.DataFrame, most: int) -> pd.DataFrame:
    found = _block_proofs(nodes, top, most).rename(columns={"digest": "leaf"})
    found["proof_sha256"] = [_hash("".join(proof)) for proof in found["proof"]]
    found["folded_root"] = [fold(digest, proof) for digest, proof in zip(found["found"], found["proof"])]
    return found[["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]]


PROOF = f"{NODE}, proof array<string>, subroot string, root string"
RESULT = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _at(levels: int, step: Callable) -> Callable:
    return lambda nodes, top: step(nodes, top, levels)


def _descend(tables: list[DataFrame], tops: DataFrame, levels: int, last_step: Callable, last_schema: str) -> DataFrame:
    """Hand proofs from ``tops``, the last of ``tables``, down to the first, where ``last_step`` takes them."""
    for n in reversed(range(len(tables) - 1)):
        step, schema = (_block_proofs, PROOF) if n else (last_step, last_schema)
        blocks = tables[n].groupBy("tree", F.floor(F.col("number") / FAN ** levels).alias("block"))
        tops = blocks.cogroup(tops.groupBy("tree", "number")).applyInPandas(_at(levels, step), schema)
    return tops


def check_manifest(rows: DataFrame, row_id: str, group: str, recorded: str, found: str,
                   levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest over ``recorded`` digests and check the ``found`` ones against it.

    Returns for every row (doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified). ``recorded`` is the row's digest when the manifest
    was made, ``found`` that of the row as it is now (see ``row_digest``).
    ``folded_root`` follows from the found digest and the recorded proof; it
    equals the root only for an unchanged row.

    Groups stand in order of their name, bytewise, a null name first; rows in
    order of ``row_id``, null first. Rows with equal ids stand in order of
    their digest, so equal rows can't be told apart. A group of one row is its
    own digest, and so is a root over one group. One task works on ``levels``
    levels at a time.
    """
    leaves = rows.select(F.col(row_id).alias("doc_id"), F.col(recorded).alias("digest"), F.col(found).alias("found"),
                         F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"))
    # Ids travel as text, since pandas would round long integers beside a null.
    groups = _climb(_numbered(leaves, ["doc_id", "digest", "found"]).withColumn("doc_id", F.col("doc_id").cast("string")),
                    levels)
    above = _climb(_numbered(
        groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), levels)
    root = above[-1].select("tree", "number", F.col("digest").alias("root"), F.lit("").alias("subroot"),
                            F.array().cast("array<string>").alias("proof"))
    tops = saved(_descend(above, root, levels, _block_proofs, f"name string, {PROOF}"), "group-proofs").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("number"), "proof", "root",
        F.col("digest").alias("subroot"))
    return _descend(groups, tops, levels, _leaf_results, RESULT).withColumns({
        "doc_id": F.col("doc_id").cast(rows.schema[row_id].dataType),
        "verified": F.col("folded_root") == F.col("root")})
