"""SparkSession setup and helpers for partition sizing, caching and concurrent actions."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Packed series explode to one row per day after the shuffle, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Target number of daily rows for one task to sort, window and write (a few hundred MB).
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Defaults apply only to options not set by the cluster or ``settings``."""
    builder = SparkSession.builder.appName("epipanel").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to fit the given row count in task memory and keep the cores busy.

    Spark sizes partitions by compressed bytes, which underestimates a series once it is unpacked and windowed.
    """
    return max(
        math.ceil(rows / ROWS_PER_TASK),
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame during an iterative fit and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. Exceptions are raised only
    after every action has finished, so no write is still in progress when the caller sees one.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
