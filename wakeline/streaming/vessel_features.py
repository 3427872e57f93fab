"""Every vessel's model inputs, kept up to date while its reports stream in.

The inputs depend on the whole track, but a batch works only on its own lines.
A vessel's state holds

* its reports in chunks of a file's lines, so that a late line finds its
  neighbours and a repeated line is recognised,
* a summary of each chunk: moments, extremes and steps, which merge in track
  order with one more step where two chunks meet,
* its positions and speeds counted by value, in ranges of values, so that exact
  quartiles read only the ranges in which they lie.

A batch rewrites the chunks and ranges that its lines fall into and merges the
summaries anew. State is kept by RocksDB on the checkpoint and survives
restarts; whatever the order of arrival, the result is that of the whole track.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from wakeline.functions.stats import nan_to_null
from wakeline.functions.timeparse import epoch_seconds, parse_report_time
from wakeline.operators.features import GEO_MODEL_INPUTS
from wakeline.sources.tables import POINT_COLUMNS
from wakeline.streaming.batches import bounded
from wakeline.streaming.vessel_stats import POINT_SCHEMA

CHUNK_LINES = 512
# Width of the ranges in which values are counted.
RANGE = {"lon": 0.25, "lat": 0.25, "v": 4.0}
QUARTILES = {"lon": (25, 50, 75), "lat": (25, 50, 75), "v": (50, 75)}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

REPORT = np.dtype([("line", "i8"), ("ts", "f8"), ("lat", "f8"), ("lon", "f8"), ("v", "f8"), ("d", "f8")])
MEASURED = ("lat", "lon", "v", "d", "ts")

WHOLE = {"ship": T.LongType(), "reports": T.LongType(), "dif_second": T.LongType(), "type": T.StringType()}
FEATURE_SCHEMA = T.StructType([
    T.StructField(c, WHOLE.get(c, T.DoubleType())) for c in ["ship", "type", "reports", *GEO_MODEL_INPUTS]])


@dataclass
class Summary:
    """What consecutive reports of one track contribute to the inputs.

    ``moments`` has a row for each measured column: count, mean, sums of squared
    and cubed deviations, least and greatest value.
    """

    first: np.ndarray
    last: np.ndarray
    type: str | None
    reports: int
    moments: np.ndarray
    steps: dict[str, np.ndarray]


def _moments(values: np.ndarray) -> list[float]:
    values = values[~np.isnan(values)]
    if not len(values):
        return [0, 0, 0, 0, np.inf, -np.inf]
    apart = values - values.mean()
    return [len(values), values.mean(), (apart ** 2).sum(), (apart ** 3).sum(), values.min(), values.max()]


def _merged_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of values together (Chan's formulas)."""
    (n, mean, square, cube), (m, other, square_b, cube_b) = a[:, :4].T, b[:, :4].T
    both, apart = np.maximum(n + m, 1), other - mean
    return np.column_stack([
        n + m, (n * mean + m * other) / both, square + square_b + apart ** 2 * n * m / both,
        cube + cube_b + apart ** 3 * n * m * (n - m) / both ** 2 + 3 * apart * (n * square_b - m * square) / both,
        np.minimum(a[:, 4], b[:, 4]), np.maximum(a[:, 5], b[:, 5])])


def _steps(reports: np.ndarray) -> dict[str, np.ndarray]:
    """Sum, count and least value of each step measure over consecutive ``reports``."""
    change = {c: np.diff(reports[c]) for c in MEASURED}
    seconds = np.where(change["ts"] == 0, np.nan, change["ts"])
    measures = {
        "diff_dis": np.sqrt(change["lon"] ** 2 + change["lat"] ** 2),
        "diff_lon_over_lat": change["lon"] / np.where(change["lat"] == 0, 1e-3, change["lat"]),
        **{f"diff_{c}_time_seconds": np.abs(change[c]) / seconds for c in ("lat", "v", "d")},
        **{f"diff_{c}_zero": (change[c] == 0).astype(float) for c in ("lon", "lat", "v", "d")},
        "diff_lat_pos": (change["lat"] > 0).astype(float)}
    return {name: np.array([np.nansum(m), (~np.isnan(m)).sum(), np.nanmin(np.append(m, np.inf))])
            for name, m in measures.items()}


def summarise(reports: np.ndarray, first_type: str | None) -> Summary:
    return Summary(reports[:1], reports[-1:], first_type, len(reports),
                   np.array([_moments(reports[c]) for c in MEASURED], float), _steps(reports))


def merge(a: Summary, b: Summary) -> Summary:
    """The summary of ``a``'s reports followed by ``b``'s."""
    between = _steps(np.concatenate([a.last, b.first]))
    steps = {name: np.array([*(x[:2] + y[:2] + between[name][:2]), min(x[2], y[2], between[name][2])])
             for (name, x), y in zip(a.steps.items(), b.steps.values())}
    return Summary(a.first, b.last, a.type, a.reports + b.reports, _merged_moments(a.moments, b.moments), steps)


def _skewness(moments: np.ndarray) -> float | None:
    n, _, square, cube, least, greatest = moments
    if n < 3:
        return None
    if least == greatest:
        return 0.0
    return np.sqrt(n * (n - 1)) / (n - 2) * np.sqrt(n) * cube / square ** 1.5


def inputs_of(track: Summary, quartiles: dict[str, float | None]) -> dict:
    """The model inputs of a whole track, null where a value has nothing to rest on."""
    found = {"type": track.type, "reports": track.reports, **quartiles,
             "lat": track.first["lat"][0], "lon": track.first["lon"][0]}
    for name, moments in zip(MEASURED, track.moments):
        n, mean, square, _, least, greatest = moments
        some = n > 0
        found |= {f"{name}_min": least if some else None, f"{name}_max": greatest if some else None,
                  f"{name}_sum": n * mean if some else None, f"{name}_skew": _skewness(moments),
                  f"{name}_std": np.sqrt(square / (n - 1)) if n > 1 else None}
    for name, (total, count, least) in track.steps.items():
        shares = name.endswith(("_zero", "_pos"))  # over all reports, the first included
        found[f"{name}_mean"] = total / (track.reports if shares else count) if shares or count else None
        found[f"{name}_min"] = least if count else None
    if track.moments[:2, 0].all():
        height, width = found["lat_max"] - found["lat_min"], found["lon_max"] - found["lon_min"]
        found |= {"lat_max_lat_min": height, "lon_max_lat_min": found["lon_max"] - found["lat_min"],
                  "lat_max_lon_min": found["lat_max"] - found["lon_min"], "lat_lon_slope": height / (width or 1e-3)}
    found["dif_second"] = int(found["ts_max"] - found["ts_min"]) % 86400
    return found


def value_at(counts: dict[int, int], rank: int, read: Callable[[int], dict[float, int]]) -> float:
    """The value at a 0-based rank; ``read`` fetches the counted values of one range."""
    for part in sorted(counts):
        if rank < counts[part]:
            for value, count in sorted(read(part).items()):
                if rank < count:
                    return value
                rank -= count
        rank -= counts[part]
    raise IndexError("rank beyond the values counted")


class TrackState(StatefulProcessor):
    """One vessel's chunks, summaries and counted values."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        place = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("chunk", T.LongType())])
        part = T.StructType([T.StructField("column", T.StringType()), T.StructField("part", T.LongType())])
        packed = T.StructType([T.StructField("packed", T.BinaryType())])
        self.chunks = handle.getMapState("chunks", place, packed)
        self.summaries = handle.getMapState("summaries", place, packed)
        self.values = handle.getMapState("values", part, packed)
        self.totals = handle.getValueState("totals", packed)

    def _add_lines(self, place: tuple[str, int], lines: pd.DataFrame) -> pd.DataFrame:
        """Put lines into their chunk and return those that weren't there yet."""
        kept = self.chunks.getValue(place)
        old = pickle.loads(kept[0]) if kept else np.empty(0, REPORT)
        _, first = np.unique(lines["line"].to_numpy(), return_index=True)
        lines = lines.iloc[first]
        if len(old):
            lines = lines[~lines["line"].isin(old["line"])]
        if len(lines):
            new = np.empty(len(lines), REPORT)
            for name in REPORT.names:
                new[name] = lines[name]
            reports = np.sort(np.concatenate([old, new]), order="line")
            kind = lines["type"].iloc[0] if not len(old) or new["line"][0] < old["line"][0] \
                else pickle.loads(self.summaries.getValue(place)[0]).type
            self.chunks.updateValue(place, (pickle.dumps(reports),))
            self.summaries.updateValue(place, (pickle.dumps(summarise(reports, kind)),))
        return lines

    def _count_values(self, lines: pd.DataFrame, totals: dict[str, dict[int, int]]) -> None:
        for column, width in RANGE.items():
            values, times = np.unique(lines[column].dropna().to_numpy(), return_counts=True)
            parts = np.floor(values / width).astype("int64")
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)] if len(parts) else []
            for begin, end in zip(cuts, cuts[1:]):
                part = int(parts[begin])
                counts = self._counted(column, part) if part in totals[column] else {}
                for value, count in zip(values[begin:end].tolist(), times[begin:end].tolist()):
                    counts[value] = counts.get(value, 0) + count
                totals[column][part] = totals[column].get(part, 0) + int(times[begin:end].sum())
                self.values.updateValue((column, part), (pickle.dumps(counts),))

    def _counted(self, column: str, part: int) -> dict[float, int]:
        return pickle.loads(self.values.getValue((column, part))[0])

    def _quartiles(self, totals: dict[str, dict[int, int]]) -> dict[str, float | None]:
        found = {}
        for column, percents in QUARTILES.items():
            counts = totals[column]
            last = sum(counts.values()) - 1
            read = lru_cache(2)(lambda part: self._counted(column, part))  # neighbouring ranks share ranges
            for percent in percents:
                rank = last * percent / 100
                low, high = (value_at(counts, r, read) if last >= 0 else None
                             for r in (int(rank), min(int(rank) + 1, last)))
                found[f"{column}_{percent}"] = None if last < 0 else low + (rank - int(rank)) * (high - low)
        return found

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        totals = pickle.loads(self.totals.get()[0]) if self.totals.exists() else {c: {} for c in RANGE}
        for lines in rows:
            lines = lines.assign(chunk=(lines["line"] - 1) // CHUNK_LINES)
            new = [self._add_lines((file, int(chunk)), part)
                   for (file, chunk), part in lines.groupby(["src_file", "chunk"])]
            self._count_values(pd.concat(new), totals)
        self.totals.update((pickle.dumps(totals),))
        track = None
        for _, packed in sorted((tuple(place), packed) for place, packed in self.summaries.iterator()):
            summary = pickle.loads(packed[0])
            track = merge(track, summary) if track else summary
        row = inputs_of(track, self._quartiles(totals)) | {"ship": key[0]}
        yield pd.DataFrame([[row[c] for c in FEATURE_SCHEMA.names]], columns=FEATURE_SCHEMA.names)

    def close(self) -> None:
        pass


def vessel_features(reports: DataFrame) -> DataFrame:
    """A stream of point rows as a stream of the model inputs of the vessels that they change."""
    valid = (reports.select(*POINT_COLUMNS).withColumn("parsed", parse_report_time("time"))
             .where("parsed IS NOT NULL AND ship IS NOT NULL")
             .select("ship", "src_file", F.col("line_no").alias("line"), "type",
                     epoch_seconds(F.col("parsed")).cast("double").alias("ts"),
                     *[nan_to_null(c).alias(c) for c in ("lat", "lon", "v", "d")]))
    return valid.groupBy("ship").transformWithStateInPandas(
        statefulProcessor=TrackState(), outputStructType=FEATURE_SCHEMA, outputMode="Update", timeMode="None")


def start_vessel_features(spark: SparkSession, source: str, table: str, checkpoint: str,
                          derive: Callable[[DataFrame], DataFrame] | None = None,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str = "1 minute") -> StreamingQuery:
    """Stream Parquet point files under ``source`` into model inputs under ``table``.

    ``derive`` may turn each batch of inputs into something else that has one
    row per ship, such as predictions. Each batch has a folder of its own,
    overwritten when it is replayed after a failure.
    """
    reader = bounded(spark.readStream.schema(POINT_SCHEMA), max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            (derive(changed) if derive else changed).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        finally:
            changed.unpersist()

    writer = (vessel_features(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # a query keeps the settings that it started with
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of every vessel."""
    updates = spark.read.parquet(table)
    columns = [c for c in updates.columns if c not in ("ship", "batch")]
    latest = updates.groupBy("ship").agg(F.max_by(F.struct(*columns), "batch").alias("latest"))
    return latest.select("ship", "latest.*")
