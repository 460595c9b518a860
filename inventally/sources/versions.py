"""Versioned Parquet tables that are committed together atomically and stay readable during writes.

Every write goes to a new directory. A JSON manifest, published last, lists the directories in the
current version, so a job that fails midway has no visible effect. Only one job may write at a time.
A running writer deletes the obsolete directories it wrote once neither of the last two versions uses them.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inventally.sources.storage import (
    exists,
    resolve_hadoop_path,
    join_path,
    publish_json,
    read_json,
)


class Version:
    """A snapshot of the tables at one version, with its commit metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: dict[str, Any],
        notes: dict[str, Any],
    ):
        self._spark = spark
        self._root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self) -> set[str]:
        """Return this version's data directories, relative to the root."""
        return {folder for table in self.tables.values() for folder in table["folders"]}

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if name not in self:
            raise FileNotFoundError(f"{self._root} has no table '{name}' yet")
        return self._scan(
            StructType.fromJson(self.tables[name]["schema"]),
            self.tables[name]["folders"],
        )

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(join_path(self._root, folder) for folder in folders)
        )


class PendingVersion(Version):
    """An uncommitted version. Unmodified tables carry over from the previous version."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back."""
        return self._write(name, rows, kept=[])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and read back only the appended rows."""
        return self._write(
            name, rows, kept=self.tables[name]["folders"] if name in self else []
        )

    def _write(self, name: str, rows: DataFrame, kept: list[str]) -> DataFrame:
        folder = f"{name}/{self.number:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(join_path(self._root, folder))
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "folders": [*kept, folder],
        }
        return self._scan(rows.schema, [folder])


class VersionedTables:
    """A set of tables versioned together under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root
        self._log = join_path(root, "_versions")
        self._own_folders: set[str] = set()

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""
        # Version numbers are contiguous, so exponential search finds the latest without listing all manifests.
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )
        if not number:
            return Version(self._spark, self.root, 0, {}, {})
        return Version(
            self._spark,
            self.root,
            **read_json(
                self._spark, join_path(self._log, _format_manifest_name(number))
            ),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as of the current version."""
        return self.current().read(name)

    @contextmanager
    def update(self, **notes: Any) -> Iterator[PendingVersion]:
        """Yield the next version for writing, and commit it only if the block succeeds."""
        previous = self.current()
        pending = PendingVersion(
            self._spark,
            self.root,
            previous.number + 1,
            dict(previous.tables),
            {**previous.notes, **notes},
        )
        yield pending
        manifest = {
            "number": pending.number,
            "tables": pending.tables,
            "notes": pending.notes,
        }
        publish_json(
            self._spark, self._log, _format_manifest_name(pending.number), manifest
        )
        self._own_folders |= pending.folders() - previous.folders()
        self._retire(self._own_folders - pending.folders() - previous.folders())

    def compact(self) -> None:
        """Compact each multi-directory table into one directory for faster reads. Never runs automatically."""
        with self.update() as pending:
            for name in [
                name
                for name, table in pending.tables.items()
                if len(table["folders"]) > 1
            ]:
                pending.replace(name, pending.read(name))

    def _is_absent(self, number: int) -> bool:
        return not exists(
            self._spark, join_path(self._log, _format_manifest_name(number))
        )

    def _retire(self, folders: set[str]) -> None:
        """Delete obsolete directories to limit a long-running job's storage. Only this instance's writes are deleted."""
        for folder in folders:
            fs, hadoop_path = resolve_hadoop_path(
                self._spark, join_path(self.root, folder)
            )
            fs.delete(hadoop_path, True)
        self._own_folders -= folders


def _format_manifest_name(number: int) -> str:
    return f"{number:010d}.json"
