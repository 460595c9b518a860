"""Spark session creation and configuration."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8
ROWS_PER_TASK = (15_000, 5_000_000)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles more plans than fit in the default 100-entry cache, and sectors share most of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# These settings give every iteration the same plan, so it preserves its input partitioning,
# reuses its shuffle for both the next iteration and the output, and is compiled only once.
ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any user-provided session."""
    builder = SparkSession.builder.appName("inventally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, adjusted to avoid too few or too many rows per task."""
    min_rows, max_rows = ROWS_PER_TASK
    return max(
        min(get_shuffle_partitions(spark), n_rows // min_rows), n_rows // max_rows + 1
    )


def estimate_iteration_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate partitions for an iterative stage: at most one per core, unless tasks would get too many rows.

    Every task reports metrics for its entire plan to the driver, however little data it processes.
    """
    _, max_rows = ROWS_PER_TASK
    return max(
        min(estimate_partitions(spark, n_rows), spark.sparkContext.defaultParallelism),
        n_rows // max_rows + 1,
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` without affecting other queries."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(name) != value and (
            spark.conf.isModifiable(name) or not name.startswith("spark.")
        ):
            session.conf.set(name, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session in the same application, so it runs with that session's config."""
    if df.sparkSession is session:
        return df
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve cluster utilization, and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
