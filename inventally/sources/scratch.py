"""Intermediate tables in the shared directory configured by ``spark.checkpoint.dir``.

Materializing a table truncates its lineage, and the data survives executor loss. Each application
uses its own new subdirectory, and only that subdirectory is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Sequence
from typing import Any, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from inventally.sources.files import scan_parquet, sink_parquet
from inventally.sources.storage import resolve_hadoop_path, join_path, runs_locally

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROW_ID_COLUMNS = ("row_index", "row_file")

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_locally(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="inventally-"))
    return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    with _lock:
        app_key = spark.sparkContext.applicationId, get_checkpoint_dir(spark)
        if app_key not in _application_folders:
            app_dir = join_path(
                get_checkpoint_dir(spark), f"inventally-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = resolve_hadoop_path(spark, app_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_key] = app_dir
    return join_path(_application_folders[app_key], f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(
    table: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a table to scratch storage and read it back for reuse, in session ``spark`` if given."""
    spark = spark or table.sparkSession
    path = create_scratch_path(spark, label)
    sink_parquet(table, path)
    return scan_parquet(spark, path, table.schema)


def observe_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects aggregate metrics when the table is written."""
    observation = Observation()
    return (
        table.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def with_row_id(table: DataFrame) -> DataFrame:
    """Add ``ROW_ID_COLUMNS``, which distinguish duplicate rows and are stable across task retries.

    They identify the row's Parquet file and its index in it. Other sources are materialized first.
    """
    try:
        metadata = table.metadataColumn("_metadata")
        return table.withColumns(
            {
                "row_index": metadata["row_index"],
                "row_file": F.xxhash64(metadata["file_path"]),
            }
        )
    except AnalysisException:
        return with_row_id(materialize(table, "rows"))


class Workspace:
    """Context manager for an iterative computation's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_scratch_path(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def save(self, table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a table to the workspace and read it back."""
        path = join_path(self._folder, uuid.uuid4().hex[:12])
        sink_parquet(table, path, partition_by)
        return scan_parquet(self._spark, path, table.schema)

    def save_measured(
        self, table: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save``, but also collect aggregate metrics in the same pass."""
        table, observation = observe_metrics(table, **metrics)
        return self.save(table), observation.get
