"""Phases of steady speed within a track, such as steaming, fishing and drifting.

A track is first cut into pieces wherever it isn't one voyage. Each piece is then
divided at the least total cost, exactly: a phase costs a fixed amount plus the
squared differences between its speeds and their mean. Divisions that can no
longer become the cheapest are dropped on the way, which keeps the work near
proportional to the length of the piece.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.timeparse import seconds_between
from wakeline.operators.ordering import order_tracks, running_sum

PHASE_COST = 50.0
# Costs closer than this count as equal.
EQUAL = 1e-6
# Reports that are divided by one call, in whole pieces.
GROUP_REPORTS = 1 << 16

PHASES = ("ship long, src_file string, line_no long, reports long, first_ts timestamp_ntz, last_ts timestamp_ntz, "
          "v_mean double")


def cut_tracks(reports: DataFrame, longest_gap: int = 2 * 3600) -> DataFrame:
    """Add ``piece``, a number that rises within a ship before each report that is earlier
    than the one before it in track order or over ``longest_gap`` seconds later."""
    steps = order_tracks(reports, ["ts"])
    waited = seconds_between(F.col("prev_ts"), F.col("ts"))
    broken = F.when((waited < 0) | (waited > longest_gap), 1).otherwise(0)
    return running_sum(steps.withColumn("_broken", broken), "_broken", "piece").drop("_broken", "prev_ts")


def divide(values: np.ndarray, phase_cost: float = PHASE_COST) -> list[int]:
    """Where the phases of the cheapest division start.

    Of equally cheap ones the division with the fewest phases counts, then the
    one with the shortest first phase, then second, and so on.
    """
    count = len(values)
    apart = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (apart, apart ** 2))
    cost, phases = np.zeros(count + 1), np.zeros(count + 1, int)
    end = np.zeros(count, int)
    ends = np.array([count])  # where the first phase of a cheapest division may still end, rising
    for start in range(count - 1, -1, -1):
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + cost[ends]
        least = total.min()
        equal = np.flatnonzero(total <= least + EQUAL)
        best = equal[phases[ends[equal]].argmin()]
        cost[start], phases[start], end[start] = total[best] + phase_cost, phases[ends[best]] + 1, ends[best]
        ends = np.append(start, ends[total <= cost[start] + 10 * EQUAL])
    starts = [0]
    while end[starts[-1]] < count:
        starts.append(int(end[starts[-1]]))
    return starts


def _phases_of(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["ship", "piece", "seq"], ignore_index=True)
    values = pieces["v"].to_numpy()
    borders = [*np.flatnonzero((pieces[["ship", "piece"]].diff() != 0).any(axis=1)), len(pieces)]
    starts = np.concatenate([a + np.array(divide(values[a:b])) for a, b in zip(borders, borders[1:])])
    ends = np.append(starts[1:], len(pieces))
    first, last = pieces.iloc[starts].reset_index(drop=True), pieces.iloc[ends - 1].reset_index(drop=True)
    return first[["ship", "src_file", "line_no"]].assign(
        reports=ends - starts, first_ts=first["ts"], last_ts=last["ts"],
        v_mean=np.add.reduceat(values, starts) / (ends - starts))


def steady_phases(reports: DataFrame) -> DataFrame:
    """One row for each phase of the reports with a speed: its first line, length, times and mean speed.

    A task holds some pieces of tracks at a time, each of which ends at the first gap
    of more than two hours.
    """
    known = reports.where("v IS NOT NULL").select("ship", "src_file", "line_no", "ts", "v")
    groups = known.count() // GROUP_REPORTS + 1
    # Groups are small in bytes but not in work, so their number of tasks is fixed.
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cut_tracks(known).withColumn("group", F.pmod(F.xxhash64("ship", "piece"), F.lit(groups)))
            .repartition(tasks, "group").groupBy("group").applyInPandas(_phases_of, PHASES))
