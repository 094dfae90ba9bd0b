"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Days, weeks and months are UTC everywhere in the warehouse.
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default of INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults, applied only when the cluster configuration does not set a value.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join key even if a downstream aggregation on that key then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a key compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Dimension size determines the join strategy: broadcast, then shuffled hash, then sort-merge (sorts the plays).
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Even a small load writes one file per day; coalescing to a single task would write them sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Allow AQE to coalesce and split partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One sketch per day and tier fits in memory, and hash aggregation avoids sorting the plays.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Number of partitions a task writes concurrently before falling back to sorting (and spilling) its rows.
    # Must not change while any write is in progress: Spark reads it during both planning and execution.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# These can only be set before a session starts. Both reduce planning time for a build's many small queries.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the warehouse's settings to an existing session and return it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "playmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resource settings come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


@contextmanager
def overridden(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
