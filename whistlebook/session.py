"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These only affect speed and memory. Results do not depend on them, or on the session time zone or ANSI mode.
TUNING_CONFIG = {
    # Pages compress about 15x and are expensive to parse, so use smaller input splits and read batches.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The raw table is partitioned by month, so it has too few partitions to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Rows with a hot key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streams accept arbitrarily late data, so their state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For sessions created by this library: disable the UI and reduce per-query overhead, as jobs run many small queries.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_ACTIONS = 8


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_CONFIG` to a session without overriding explicitly set values."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("whistlebook").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all actions finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
