"""Spark session setup, configurable size limits and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_PER_SORT = "spark.lendlens.rowsPerSort"
BROADCAST_BYTES = "spark.lendlens.broadcastBytes"
CONCURRENT_FITS = "spark.lendlens.concurrentFits"

MAX_CONCURRENT_JOBS = 8

# Keep streaming deduplication state on disk rather than on the JVM heap.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The JVM does not JIT-compile methods over 8,000 bytes, which codegen exceeds on wide tables.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These settings affect performance and disk usage, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **CODEGEN_SETTINGS,
    # Avoid recompiling the plans that repeat across folds and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("lendlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB for new streaming queries, unless a state store is already configured."""
    _set_conf_defaults(spark, ROCKSDB_SETTINGS)


def configure_codegen_method_limit(spark: SparkSession) -> None:
    """Cap whole-stage codegen methods at the JVM's JIT size limit, unless already configured."""
    _set_conf_defaults(spark, CODEGEN_SETTINGS)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_max_rows_per_sort(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(ROWS_PER_SORT, "200000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_max_concurrent_fits(spark: SparkSession) -> int:
    """Return the limit on concurrent model fits. Each fit caches a copy of its training data."""
    return int(spark.conf.get(CONCURRENT_FITS, str(MAX_CONCURRENT_JOBS)))


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Threads inherit the caller's job group, so cancelling the group cancels their jobs. The first
    failure is re-raised, and any tasks that have not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
