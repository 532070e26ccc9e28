"""Spark session configuration, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings only affect performance, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs build many similar plans, so cache generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("velolake").config(map=merged).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="velolake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/velolake/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def kept_in_place(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``frame`` to executor disks, and unpersist it on exit.

    Unlike a checkpoint, this preserves partitioning and sort order, so later operations on the
    same key avoid a shuffle. Spark recomputes any partitions lost with an executor.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        # An adaptive plan only reports its output partitioning after it has run.
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently, waiting for all to finish before raising any failures."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(f"Failed: {', '.join(failures)}", list(failures.values()))
    return {name: future.result() for name, future in futures.items()}


def validate_required_args(**arguments: object) -> None:
    """Reject missing or blank job arguments before anything is written."""
    missing = [
        name for name, value in arguments.items() if value is None or value == ""
    ]
    if missing:
        raise ValueError(f"Missing argument: {', '.join(missing)}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` without coalescing, for small but compute-heavy groups.

    Adaptive execution sizes partitions by bytes and would coalesce many such groups into one task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` after repartitioning with ``repartition_by_keys``."""
    return repartition_by_keys(df, *keys).groupBy(*keys)
