"""Directory layout and saved stages of a sector run.

A stage is complete once its directory contains a metadata file, which is written after the data. Rewriting a
stage clears its directory first, so a partially written stage never has one. The metadata also identifies the
upstream stages it was built from, so stale output from an earlier run is never treated as part of a later one.

Refreshes do not modify the files of the first three stages. They store deltas separately, which are merged on read.
"""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inventally.sources.files import CATEGORY_PARTITION_COLUMN, scan_csv, scan_parquet
from inventally.sources.keyed import KeyedTable
from inventally.sources.storage import exists, join_path, publish_json, read_json
from inventally.sources.versions import VersionedTables

EXTRACT = "extract"
KEYS = "keys"
LINKED = "linked"
COUNTS = "counts"
STAGES = (EXTRACT, KEYS, LINKED, COUNTS)
KEYED_STAGE_TABLES = {
    EXTRACT: KeyedTable(EXTRACT, "publication_number"),
    KEYS: KeyedTable(KEYS, "pct_nbr"),
    LINKED: KeyedTable(LINKED, "pct_nbr"),
}

_STAGE_METADATA_FILE = "_STAGE.json"


class UnfinishedStageError(RuntimeError):
    """Raised when a requested stage has not been completed."""


class SavedRun:
    """Read access to the outputs of a complete or partial sector run."""

    def __init__(self, spark: SparkSession, out_dir: str, cache_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.cache_dir = cache_dir
        self.categories_path = join_path(out_dir, "categories")
        self.manifest_path = join_path(out_dir, "manifest.json")

    def path(self, stage: str) -> str:
        """Return a stage's directory."""
        return join_path(self.out_dir if stage == COUNTS else self.cache_dir, stage)

    def record(self, stage: str) -> dict[str, Any] | None:
        """Return a stage's metadata, or None if the stage is incomplete or an upstream stage has changed."""
        metadata = self._noted(stage)
        return (
            metadata
            if metadata and metadata["made_from"] == self._stamps_before(stage)
            else None
        )

    def mark_complete(self, stage: str, schema: StructType, **notes: Any) -> None:
        """Write the metadata that marks a stage as complete. Each call generates a unique ``stamp``."""
        metadata = {"stamp": uuid.uuid4().hex, "schema": schema.jsonValue(), **notes}
        publish_json(
            self.spark,
            self.path(stage),
            _STAGE_METADATA_FILE,
            {**metadata, "made_from": self._stamps_before(stage)},
        )

    def refreshes(self) -> VersionedTables:
        """Return the refresh state tables for the current linked stage."""
        stamp = self._noted(LINKED).get("stamp", "none")
        return VersionedTables(
            self.spark, join_path(self.cache_dir, "refreshed", stamp)
        )

    def as_written(self, stage: str) -> DataFrame:
        """Read a stage's files without applying refresh deltas."""
        scan = scan_csv if stage in (KEYS, COUNTS) else scan_parquet
        return scan(self.spark, self.path(stage), self._schema(stage))

    def extract(self) -> DataFrame:
        """Return the sector's publications."""
        return self._amended(EXTRACT)

    def keys(self) -> DataFrame:
        """Return one row per patent in the sector."""
        return self._amended(KEYS)

    def linked(self) -> DataFrame:
        """Return the registry records linked to the sector's patents."""
        return self._amended(LINKED)

    def counts(self) -> DataFrame:
        """Return fractional patent counts by inventor country and filing year."""
        return self.as_written(COUNTS)

    def category_counts(self) -> DataFrame:
        """Return the counts per ``category``. The run must have a category column."""
        return scan_csv(
            self.spark, self.categories_path, self._schema(COUNTS, "category_schema")
        ).drop(CATEGORY_PARTITION_COLUMN)

    def manifest(self) -> dict[str, Any]:
        """Return the run's manifest: completion time, inputs, outputs, and key and record counts."""
        self._schema(COUNTS)
        return read_json(self.spark, self.manifest_path)

    def _amended(self, stage: str) -> DataFrame:
        base_df = self.as_written(stage)
        return (
            KEYED_STAGE_TABLES[stage].read(self.refreshes().current(), base_df)
            if self.record(LINKED)
            else base_df
        )

    def _noted(self, stage: str) -> dict[str, Any]:
        path = join_path(self.path(stage), _STAGE_METADATA_FILE)
        return read_json(self.spark, path) if exists(self.spark, path) else {}

    def _stamps_before(self, stage: str) -> list[str | int | None]:
        stamps = [
            self._noted(upstream).get("stamp")
            for upstream in STAGES[: STAGES.index(stage)]
        ]
        return (
            [*stamps, self.refreshes().current().notes.get("last_amended")]
            if stage == COUNTS
            else stamps
        )

    def _schema(self, stage: str, schema_key: str = "schema") -> StructType:
        metadata = self.record(stage)
        if metadata is None:
            raise UnfinishedStageError(
                f"{self.path(stage)} holds no complete stage; run or resume the sector first"
            )
        if schema_key not in metadata:
            raise ValueError(f"The run in {self.out_dir} has no category column")
        return StructType.fromJson(metadata[schema_key])
