"""Position jumps marked, and a smooth course through the remaining reports.

The smooth course is the cubic smoothing spline of each piece of a track. Position
and speed at the report times make it a chain in which only neighbours are tied
together. Many short pieces are solved at once. A long piece is cut into spans of time: every span is first reduced to
what its two ends need to know of it, the ends of a piece's spans are solved
together, and each span then fills in its inside. The result is that of the whole
piece at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.timeparse import epoch_seconds
from wakeline.operators.phases import cut_tracks
from wakeline.session import new_work_path

# Reports on each side of a report that its position is compared with, and the
# degrees by which a jump is off their median.
NEIGHBOURS, JUMP_DEGREES = 3, 0.5
# How much a bend of the course weighs against distance from the reports, with time in hours.
STIFFNESS = 0.01
# Report times are whole seconds, so a span has at most this many.
SPAN_SECONDS = 1 << 19
# Pieces with up to so many times are solved whole, about as many times together.
WHOLE_TIMES = 1 << 16

ENDS = ("ship long, piece long, span long, at array<long>, ties array<double>, pull array<double>, "
        "middle array<double>, known long")
SOLVED_ENDS = "ship long, piece long, span long, state array<double>"
COURSE = "ship long, piece long, at long, lat_smooth double, lon_smooth double"


def bending(hours: np.ndarray) -> np.ndarray:
    """The energy of the smoothest curve between two times as a 4 x 4 form of (position, speed) at both."""
    h, one = hours, np.ones_like(hours)
    rows = [[12 * one, 6 * h, -12 * one, 6 * h], [6 * h, 4 * h ** 2, -6 * h, 2 * h ** 2],
            [-12 * one, -6 * h, 12 * one, -6 * h], [6 * h, 2 * h ** 2, -6 * h, 4 * h ** 2]]
    return STIFFNESS * np.moveaxis(np.array(rows), 2, 0) / h[:, None, None] ** 3


def solve_chain(own: np.ndarray, tie: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Solve a symmetric system in which only neighbours are tied.

    ``own`` are the blocks on the diagonal, ``tie`` those between neighbours. Every
    second unknown is eliminated at once, until one is left.
    """
    if len(own) < 2:
        return np.linalg.solve(own, pull) if len(own) else pull
    back = np.swapaxes(tie, 1, 2)
    inner, left, right = own[1::2], back[::2], tie[1::2]
    after = len(right)  # eliminated unknowns that have a neighbour after them
    by_left, by_pull = np.linalg.solve(inner, left), np.linalg.solve(inner, pull[1::2])
    by_right = np.linalg.solve(inner[:after], right)
    kept, kept_pull = own[::2].copy(), pull[::2].copy()
    kept[:len(inner)] -= tie[::2] @ by_left
    kept_pull[:len(inner)] -= tie[::2] @ by_pull
    kept[1:after + 1] -= back[1::2] @ by_right
    kept_pull[1:after + 1] -= back[1::2] @ by_pull[:after]
    out = np.empty_like(pull)
    out[::2] = solve_chain(kept, -tie[::2][:after] @ by_right, kept_pull)
    out[1::2] = by_pull - by_left @ out[::2][:len(inner)]
    out[1::2][:after] -= by_right @ out[::2][1:after + 1]
    return out


def _chain(times: pd.DataFrame, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The system of one span or of whole pieces, with positions counted from ``middle``."""
    weight = times["reports"].to_numpy(float)
    own, pull = np.zeros((len(times), 2, 2)), np.zeros((len(times), 2, 2))
    own[:, 0, 0] = weight
    pull[:, 0] = weight[:, None] * np.where(weight[:, None] > 0, times[["lat", "lon"]].to_numpy(float) - middle, 0)
    tied = (times[["ship", "piece"]].diff().iloc[1:] == 0).all(axis=1).to_numpy()
    bend = bending(np.where(tied, np.diff(times["at"].to_numpy()) / 3600, 1.0)) * tied[:, None, None]
    own[:-1] += bend[:, :2, :2]
    own[1:] += bend[:, 2:, 2:]
    return own, bend[:, :2, 2:], pull


def _middle(times: pd.DataFrame) -> np.ndarray:
    return times.loc[times["reports"] > 0, ["lat", "lon"]].mean().fillna(0).to_numpy(float)


def _outer_ties(tie: np.ndarray) -> np.ndarray:
    """How the inside of a span is tied to its first and last state."""
    outer = np.zeros((len(tie) - 1, 2, 4))
    outer[0, :, :2] = tie[0].T
    outer[-1, :, 2:] = tie[-1]
    return outer


def _reduce(times: pd.DataFrame) -> pd.DataFrame:
    """What the ends of a span must know of it: a form of their states and a pull on them."""
    times = times.sort_values("at", ignore_index=True)
    middle = _middle(times)
    own, tie, pull = _chain(times, middle)
    if len(times) == 1:
        form, force = own[0], pull[0]
    else:
        form = np.block([[own[0], np.zeros((2, 2))], [np.zeros((2, 2)), own[-1]]])
        force = np.concatenate([pull[0], pull[-1]])
        if len(times) == 2:
            form[:2, 2:], form[2:, :2] = tie[0], tie[0].T
        else:
            outer = _outer_ties(tie)
            inside = solve_chain(own[1:-1], tie[1:-1], np.concatenate([outer, pull[1:-1]], axis=2))
            form -= np.einsum("nij,nik->jk", outer, inside[:, :, :4])
            force -= np.einsum("nij,nik->jk", outer, inside[:, :, 4:])
    return pd.DataFrame([{
        **times.loc[0, ["ship", "piece", "span"]], "at": [times["at"].iloc[0], times["at"].iloc[-1]],
        "ties": form.ravel(), "pull": force.ravel(), "middle": middle,
        "known": (times["reports"] > 0).sum()}])


def _solve_ends(spans: pd.DataFrame) -> pd.DataFrame:
    """The states at the ends of all spans of one piece; there is at most one span for every six days of the year."""
    spans = spans.sort_values("span", ignore_index=True)
    middle = spans["middle"][spans["known"].to_numpy().argmax()]
    sizes = [len(pull) // 2 for pull in spans["pull"]]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if spans["known"].sum() < 2:
        state = np.zeros((starts[-1], 2))
        state[::2] = middle if spans["known"].any() else np.nan
    else:
        form, pull = np.zeros((starts[-1], starts[-1])), np.zeros((starts[-1], 2))
        for n, (a, b) in enumerate(zip(starts, starts[1:])):
            ties = spans["ties"][n].reshape(b - a, b - a)
            form[a:b, a:b] += ties
            pull[a:b] += spans["pull"][n].reshape(-1, 2) + ties[:, ::2].sum(axis=1)[:, None] * (
                spans["middle"][n] - middle)
            if n:
                bend = bending(np.array([(spans["at"][n][0] - spans["at"][n - 1][1]) / 3600]))[0]
                form[a - 2:a + 2, a - 2:a + 2] += bend
        state = np.linalg.solve(form, pull)
        state[::2] += middle
    return spans[["ship", "piece", "span"]].assign(state=[state[a:b].ravel() for a, b in zip(starts, starts[1:])])


def _fill_in(times: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
    """The course at all times of a span whose end states are known."""
    times = times.sort_values("at", ignore_index=True)
    middle, state = _middle(times), ends["state"][0].reshape(-1, 2).copy()
    state[::2] -= middle
    course = np.empty((len(times), 2))
    course[0], course[-1] = state[0], state[-2]
    if len(times) > 2:
        own, tie, pull = _chain(times, middle)
        course[1:-1] = solve_chain(own[1:-1], tie[1:-1], pull[1:-1] - _outer_ties(tie) @ state)[:, 0]
    course += middle
    return times[["ship", "piece", "at"]].assign(lat_smooth=course[:, 0], lon_smooth=course[:, 1])


def _solve_whole(times: pd.DataFrame) -> pd.DataFrame:
    """The courses of whole pieces, which are one chain without ties between them."""
    times = times.sort_values(["ship", "piece", "at"], ignore_index=True)
    pieces = times.assign(known=times["reports"] > 0).groupby(["ship", "piece"])
    course = pieces[["lat", "lon"]].transform("mean").to_numpy(float)
    bent = pieces["known"].transform("sum").to_numpy() > 1
    if bent.any():
        course[bent] += solve_chain(*_chain(times[bent], course[bent]))[:, 0]
    return times[["ship", "piece", "at"]].assign(lat_smooth=course[:, 0], lon_smooth=course[:, 1])


def mark_jumps(pieces: DataFrame) -> DataFrame:
    """Add ``jump``: whether a report is far from the median of those around it in its piece."""
    around = Window.partitionBy("ship", "piece").orderBy("seq").rowsBetween(-NEIGHBOURS, NEIGHBOURS)

    def off(c: str) -> Column:
        return F.abs(F.col(c) - F.percentile(c, 0.5).over(around)) > JUMP_DEGREES

    return pieces.withColumn("jump", off("lat") | off("lon"))


def repair_tracks(reports: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Every report with ``jump`` and its place on the smooth course, ``lat_smooth`` and ``lon_smooth``.

    ``reports`` have a position and a time. Jumps don't bend the course but have a
    place on it. Where all other reports of a piece share one time, the course stays
    at their mean; where there are none, it is null.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        path = new_work_path(df.sparkSession, name)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    marked = written(mark_jumps(cut_tracks(reports.select("ship", "src_file", "line_no", "ts", "lat", "lon")))
                     .withColumn("at", epoch_seconds(F.col("ts"))).drop("ts", "seq"), "marked")
    steady = F.when(~F.col("jump"), True)
    times = written(marked.groupBy("ship", "piece", "at").agg(
        F.count(steady).alias("reports"), *[F.avg(F.when(steady, F.col(c))).alias(c) for c in ("lat", "lon")])
        .withColumn("span", F.floor(F.col("at") / span_seconds)), "times")
    piece, span = ["ship", "piece"], ["ship", "piece", "span"]
    long = times.groupBy(*piece).agg(
        F.min("span").alias("first"), F.max("span").alias("last"), F.count("*").alias("times")).where(
        (F.col("first") < F.col("last")) & (F.col("times") > WHOLE_TIMES))
    # Groups are small in bytes but not in work, so their number of tasks is fixed.
    tasks = int(times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = times.count() // WHOLE_TIMES + 1
    whole = times.join(long, piece, "left_anti").withColumn(
        "group", F.pmod(F.xxhash64(*piece), F.lit(groups))).repartition(tasks, "group")
    parts = times.join(long, piece, "left_semi").repartition(tasks, *span)
    ends = (parts.groupBy(*span).applyInPandas(_reduce, ENDS).repartition(tasks, *piece)
            .groupBy(*piece).applyInPandas(_solve_ends, SOLVED_ENDS))
    course = whole.groupBy("group").applyInPandas(_solve_whole, COURSE).unionByName(
        parts.groupBy(*span).cogroup(ends.groupBy(*span)).applyInPandas(_fill_in, COURSE))
    return marked.join(course, ["ship", "piece", "at"]).select(
        "ship", "src_file", "line_no", "lat", "lon", "jump",
        *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("lat_smooth", "lon_smooth")])
