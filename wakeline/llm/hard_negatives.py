"""Hard negatives for contrastive training, found by coordinate pruning.

An anchor's positives are the rows of its own label with the largest inner
products. A positive's hard negatives are the rows of other labels that score
next below it: close enough to be hard, far enough not to be unnoticed
positives.

Rows are cut by length into blocks, and the anchors are taken through every
block. Inside, buckets of falling length keep each coordinate of their unit
vectors as a sorted list. A score that an anchor still needs bounds the angle
between it and a row, and so the value that the row may have in each of the
anchor's focus coordinates. The rows in all those ranges are verified by their
exact inner product. Each bucket raises the scores that the next one must beat.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.tables import saved

# Components are compared as whole multiples of 1 / SCALE, which makes scores
# exact and repeatable whatever the order of their sum.
SCALE = 256
BLOCK_ROWS = 4096
BUCKET_ROWS = 1024
FOCUS = 4
# An anchor whose narrowest range holds a larger share of a bucket is verified
# against the whole bucket: one matrix product is cheaper than choosing rows.
WIDE_SHARE = 0.25

HITS = "anchor_id long, slot int, id long, score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Whole-number vectors, one a row; shorter ones are filled up with zeros."""
    lists = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    filled = np.zeros((len(lists), int(lengths.max(initial=0))))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(filled * SCALE)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors * vectors).sum(1))
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def _scored(anchors: np.ndarray, least: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of every pair that scores ``least`` or more, by row numbers."""
    directions, lengths = _unit(anchors)
    rows, row_lengths = _unit(bucket)
    reach = lengths * row_lengths.max()
    # Only a positive score bounds the angle. A hair more room covers rounding.
    bounded = (least > 0) & (reach > 0)
    cosine = np.where(bounded, least / np.where(bounded, reach, 1) - 1e-9, -1.0)
    alive = np.flatnonzero((cosine <= 1) & ((least <= 0) | (reach > 0)))
    focus = np.argsort(-np.abs(directions[alive]), axis=1)[:, :FOCUS]
    angle = np.arccos(np.clip(np.take_along_axis(directions[alive], focus, 1), -1, 1))
    spread = np.arccos(np.clip(cosine[alive], -1, 1))[:, None]
    low = np.cos(np.minimum(angle + spread, np.pi)) - 1e-9
    high = np.cos(np.maximum(angle - spread, 0)) + 1e-9
    first, last = np.zeros(focus.shape, int), np.full(focus.shape, len(bucket))
    lists = {}
    for f in np.unique(focus):
        lists[f] = order = np.argsort(rows[:, f])
        at = focus == f
        first[at] = np.searchsorted(rows[order, f], low[at], "left")
        last[at] = np.searchsorted(rows[order, f], high[at], "right")
    sizes = last - first
    wide = sizes.min(1, initial=len(bucket)) > WIDE_SHARE * len(bucket)

    scores = anchors[alive[wide]] @ bucket.T
    who, row = np.nonzero(scores >= least[alive[wide], None])
    found = [(alive[wide][who], row, scores[who, row])]
    for n in np.flatnonzero(~wide):
        narrow = sizes[n].argmin()
        near = lists[focus[n, narrow]][first[n, narrow]:last[n, narrow]]
        values = rows[near[:, None], focus[n]]
        near = near[((values >= low[n]) & (values <= high[n])).all(1)]
        exact = bucket[near] @ anchors[alive[n]]
        good = exact >= least[alive[n]]
        found.append((np.full(good.sum(), alive[n]), near[good], exact[good]))
    return tuple(np.concatenate(part) for part in zip(*found))


def best_rows(anchors: pa.Table, rows: pa.Table, same_label: bool, count: int,
              bucket_rows: int = BUCKET_ROWS) -> pa.Table:
    """For each slot of each anchor, the ``count`` best of ``rows`` as HITS.

    A slot is a range of scores, from ``low`` to ``high``. Rows are those of the
    anchor's own label but for itself, or else those of other labels. The
    larger score comes first, of equal ones the smaller id.
    """
    own, others = _matrix(anchors["vector"]), _matrix(rows["vector"])
    width = max(own.shape[1], others.shape[1])
    own, others = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (own, others))
    low, high = (np.array(anchors[c].to_pylist(), float).reshape(len(own), -1) for c in ("low", "high"))
    slots = low.shape[1]
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    longest_first = np.argsort(-(others * others).sum(1), kind="stable")
    others = others[longest_first]
    ids, labels = (rows[c].to_numpy()[longest_first] for c in ("id", "label"))
    slot, score, row_id = np.zeros(0, int), np.zeros(0), np.zeros(0, int)
    for start in range(0, len(others), bucket_rows):
        who, row, found = _scored(own, low.min(1, initial=np.inf), others[start:start + bucket_rows])
        row = row + start
        fits = labels[row] == anchor_labels[who]
        fits = fits & (ids[row] != anchor_ids[who]) if same_label else ~fits
        who, row, found = who[fits], row[fits], found[fits]
        for s in range(slots):
            inside = (found >= low[who, s]) & (found <= high[who, s])
            slot = np.append(slot, who[inside] * slots + s)
            score = np.append(score, found[inside])
            row_id = np.append(row_id, ids[row[inside]])
        order = np.lexsort((row_id, -score, slot))
        slot, score, row_id = slot[order], score[order], row_id[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = slot[place == count - 1]
        low[full // slots, full % slots] = score[place == count - 1]
        kept = place < count
        slot, score, row_id = slot[kept], score[kept], row_id[kept]
    return pa.table({"anchor_id": anchor_ids[slot // max(slots, 1)], "slot": (slot % max(slots, 1)).astype("int32"),
                     "id": row_id, "score": score.astype("int64")})


def _search(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, same_label: bool, count: int) -> DataFrame:
    """The best rows of every slot among all blocks: HITS with ``rank`` from 1."""
    asked = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    answering = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_rows(left, right, same_label, count)

    hits = asked.groupBy("block", "group").cogroup(answering.groupBy("block", "group")).applyInArrow(best, HITS)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, row_id: str, vector: str, label: str, is_anchor: Column,
                        positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` chooses.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score): for each of an anchor's best ``positives``, the best
    ``negatives`` rows of other labels that score from ``least_percent`` to
    ``most_percent`` of the positive's score. A positive that scores below zero
    has none.

    Rows with a null id or label, a null vector, or a component that is null or
    not finite take no part. Vectors of different lengths are compared as if
    the shorter ended in zeros. Rows that repeat an id count one by one, but
    never as another row for an anchor of that id, and of anchors with equal ids
    one is used. Scores are exact up to 2**53.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.col(row_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = saved(usable, "vectors")
    blocks = max(1, ceil(usable.count() / BLOCK_ROWS))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    table = saved(usable.repartitionByRange(blocks, length.desc(), "id")
                  .withColumn("block", F.spark_partition_id()), "vectors-by-length")
    blocks = (table.agg(F.max("block")).first()[0] or 0) + 1
    rows_by_length = table.select("id", "label", "vector", "block")
    anchors = saved(table.where("is_anchor").select("id", "label", "vector").dropDuplicates(["id"]), "anchors")
    groups = max(1, ceil(anchors.count() / BLOCK_ROWS))

    open_range = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    best = saved(_search(open_range, rows_by_length, blocks, groups, True, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    # Whole-number bounds: the least and most percent, rounded inwards.
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda n: F.get("found", n)["positive_score"])
    low = F.transform(padded, lambda s: F.coalesce(F.ceil(s * least_percent / 100).cast("double"), F.lit(float("inf"))))
    high = F.transform(padded, lambda s: F.coalesce(F.floor(s * most_percent / 100).cast("double"),
                                                    F.lit(float("-inf"))))
    asked = anchors.join(ranges, "id").select("id", "label", "vector", low.alias("low"), high.alias("high"))
    found = _search(asked, rows_by_length, blocks, groups, False, negatives)
    return found.join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
