"""Spark session setup and job submission helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "cohortkit",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Sizing, such as the shuffle partition count, is left to the cluster config."""
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULT_SETTINGS)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, which also holds models during training."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item, ``max_workers`` at a time, so that straggler tasks overlap with other jobs.

    Results are returned in input order. After a failure, pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_values_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Mapping[str, Item]
) -> dict[str, Result]:
    """Apply ``map_concurrently`` to a mapping's values, preserving its keys."""
    return dict(zip(items, map_concurrently(spark, action, items.values())))
