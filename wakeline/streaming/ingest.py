"""Ingest per-vessel CSV track files as they land, exactly once per file.

A file stream with a declared schema watches the landing folder; its
checkpoint records which files each micro-batch read, so a stopped job
resumes where it left off. Each micro-batch numbers its files' lines (a
file is always read whole within one batch), drops any file already in the
table (a file landing again under the same path adds nothing), and writes
its rows into its own ``batch=<id>`` folder with overwrite, so replaying a
batch after a failure rewrites rather than duplicates it. Lines whose time
does not parse are also written, with the reason, to a quarantine table.

Run with ``availableNow`` it is the restartable batch load; run with a
processing-time trigger it keeps the table up to date.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.timeparse import parse_report_time
from wakeline.sources.tables import POINT_COLUMNS, TRACK_SCHEMA
from wakeline.sources.track_csv import CSV_OPTIONS, number_lines, with_physical_position
from wakeline.streaming.batches import bounded

STREAM_OPTIONS = {k: v for k, v in CSV_OPTIONS.items()}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class IngestPaths:
    landing: str
    table: str
    quarantine: str
    checkpoint: str

    @property
    def files(self) -> str:
        """The list of loaded files, next to the table."""
        return self.table.rstrip("/") + "-files"


def _loaded_files(spark: SparkSession, files: str, batch_id: int) -> DataFrame:
    """Files loaded by earlier batches. A replayed batch's own earlier output
    does not count, or the replay would drop its own rows."""
    schema = "src_file string, batch long"
    try:
        loaded = spark.read.schema(schema).parquet(files)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        loaded = spark.createDataFrame([], schema)
    return loaded.where(F.col("batch") != batch_id).select("src_file")


def _write_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    spark = batch.sparkSession
    positioned = with_physical_position(batch, paths.landing).persist()
    try:
        positioned.count()  # else two stages fill the cache at once, each waiting for the other's files
        rows = number_lines(positioned)
        rows = rows.join(_loaded_files(spark, paths.files, batch_id), "src_file", "left_anti")
        rows = rows.select(*POINT_COLUMNS).persist()
        rows.write.mode("overwrite").parquet(f"{paths.table}/batch={batch_id}")
        (rows.where(parse_report_time("time").isNull())
         .select("src_file", "line_no", "ship", F.col("time").alias("raw_time"),
                 F.lit("bad_time").alias("reason"))
         .write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}"))
        rows.select("src_file").distinct().write.mode("overwrite").parquet(f"{paths.files}/batch={batch_id}")
        rows.unpersist()
    finally:
        positioned.unpersist()


def start_ingest(spark: SparkSession, paths: IngestPaths, available_now: bool = True,
                 max_files_per_trigger: int | None = None,
                 processing_time: str = "30 seconds") -> StreamingQuery:
    """Start the ingest stream; see the module text."""
    reader = bounded(spark.readStream.schema(TRACK_SCHEMA).options(**STREAM_OPTIONS), max_files_per_trigger)
    raw = reader.csv(paths.landing).select("*", "_metadata")
    writer = (raw.writeStream.foreachBatch(lambda b, i: _write_batch(b, i, paths))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested point table (all committed batches)."""
    return spark.read.parquet(table).select(*POINT_COLUMNS)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up the files of a batch in a few tasks for each core, not in one task for each file."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def ingest_once(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load everything that has landed and not been loaded yet; return the table."""
    with few_listing_tasks(spark):
        start_ingest(spark, paths, True, max_files_per_trigger).awaitTermination()
    return read_ingested(spark, paths.table)
