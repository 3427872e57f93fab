"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every wakeline job expects: UTC wall clock, ANSI arithmetic, and
# adaptive execution so shuffle partition counts and skewed joins are re-planned
# from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wakeline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). Every executor must be able to reach
    it, so a job never falls back to a machine-local folder; when nothing is
    configured this raises.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    configured = configured or sc.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir to a folder every "
            "executor can reach")
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared work folder for one table."""
    return f"{work_dir(spark)}/wakeline/{name}-{uuid.uuid4().hex[:12]}"


def code_key(*modules: ModuleType) -> str:
    """A short hash of the source of ``modules``, so that tables kept from
    earlier runs are only used by the code that built them."""
    return hashlib.sha1("".join(map(inspect.getsource, modules)).encode()).hexdigest()[:12]


def kept_table(spark: SparkSession, name: str, build: Callable[[], DataFrame], *partitions: str) -> DataFrame:
    """The table kept under ``name`` in the shared work folder, built if there is none.

    Each build writes to a folder of its own and then publishes it with a
    marker, so runs side by side may both build but never touch each other's
    files, and an unfinished build is never read.
    """
    base = f"{work_dir(spark)}/wakeline/{name}"

    def published() -> str | None:
        try:
            return spark.read.text(f"{base}/published-*").agg(F.min("value")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    path = published()
    if path is None:
        attempt = uuid.uuid4().hex[:12]
        build().write.partitionBy(*partitions).parquet(f"{base}/table-{attempt}")
        spark.range(1).select(F.lit(f"{base}/table-{attempt}").alias("value")).write.text(f"{base}/published-{attempt}")
        path = published()
    return spark.read.parquet(path)
