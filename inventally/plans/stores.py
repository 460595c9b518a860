"""Stores for publications, publication history and the registry, updated incrementally from their feeds.

The first merge writes the initial table. Each merge then commits only the changed rows as a new
version, so an interrupted merge leaves the previous version readable. Other jobs read a store's current rows
through the source ``store:FOLDER``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.joins import lookup_join
from inventally.operators.deliveries import delivered_rows, summarize_files, parse_lines
from inventally.operators.history import (
    PUBLICATION_KEY,
    merge_into_history,
    build_initial_history,
    filter_new_changes,
)
from inventally.operators.merging import (
    is_deletion,
    get_active_publications,
    filter_newer_changes,
    filter_newer_deliveries,
)
from inventally.operators.registry import clean_registry
from inventally.session import run_concurrently
from inventally.sources.keyed import KeyedTable, build_bucket_filter, sort_by_bucket
from inventally.sources.scratch import Workspace
from inventally.sources.tables import STORE_RECORDS_TABLE
from inventally.sources.versions import PendingVersion, VersionedTables

_FILES_TABLE = KeyedTable("files", "file_name")


class _Store:
    """A keyed table under ``root``, initialized from ``initial``, which is never modified."""

    def __init__(self, initial: DataFrame, root: str, key: str):
        self._initial = initial
        self._spark = initial.sparkSession
        self._tables = VersionedTables(self._spark, root)
        self._rows = KeyedTable(STORE_RECORDS_TABLE, key)

    def _start(self, version: PendingVersion) -> None:
        if STORE_RECORDS_TABLE not in version:
            version.replace(STORE_RECORDS_TABLE, self._initial)

    def _held(self, version: PendingVersion, incoming: DataFrame) -> DataFrame:
        """Return previously merged rows from the buckets of the ``incoming`` keys. May include other keys."""
        if not self._rows.is_amended(version):
            return incoming.filter(F.lit(False))
        return self._rows.amendments(
            version, build_bucket_filter(incoming, self._rows.key)
        )


class PublicationStore(_Store):
    """Publications, where the latest change for each publication number replaces its existing rows."""

    def __init__(self, initial: DataFrame, root: str):
        super().__init__(initial, root, "publication_number")

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of new, corrected and withdrawn publications."""
        changes = changes.drop("received_at")
        with self._tables.update() as version:
            updates = filter_newer_changes(changes, self._held(version, changes))
            apply_updates = partial(
                self._rows.amend,
                version,
                updates.filter(~is_deletion()),
                removals=updates.filter(is_deletion()),
            )
            run_concurrently(self._spark, partial(self._start, version), apply_updates)

    def publications(self) -> DataFrame:
        """Return the active publications as of the last merge."""
        return get_active_publications(self._rows.read(self._tables.current()))


class HistoryStore(_Store):
    """Every version of every publication. Use ``history.get_publications_as_of`` for a point-in-time snapshot."""

    def __init__(self, initial: DataFrame, root: str):
        super().__init__(
            sort_by_bucket(build_initial_history(initial), PUBLICATION_KEY),
            root,
            PUBLICATION_KEY,
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes, including late arrivals. Only publications with a new version are rewritten."""
        with Workspace(
            self._spark, "history"
        ) as workspace, self._tables.update() as version:
            self._start(version)
            bucket_rows = self._rows.read(
                version, shelves=build_bucket_filter(changes, PUBLICATION_KEY)
            )
            updates = workspace.save(filter_new_changes(changes, bucket_rows))
            existing = workspace.save(
                lookup_join(
                    bucket_rows,
                    updates.select(PUBLICATION_KEY),
                    [PUBLICATION_KEY],
                    "left_semi",
                )
            )
            self._rows.amend(version, merge_into_history(existing, updates))

    def history(self) -> DataFrame:
        """Return all publication versions as of the last merge, including their nested arrays."""
        return self._rows.read(self._tables.current())


class RegistryStore(_Store):
    """Cleaned registry records, initialized from the raw registry ``initial``."""

    def __init__(self, initial: DataFrame, root: str):
        super().__init__(clean_registry(initial), root, "pct_nbr")

    def merge(self, lines: DataFrame) -> None:
        """Merge complete deliveries, given as text lines, and record each file's status."""
        with Workspace(
            self._spark, "merge"
        ) as workspace, self._tables.update() as version:
            parsed = workspace.save(
                parse_lines(lines.select("file_name", "line_no", "line_text")).drop(
                    "line_text"
                )
            )
            incoming = clean_registry(delivered_rows(parsed), ["file_name"])
            run_concurrently(
                self._spark,
                partial(self._start, version),
                lambda: self._rows.amend(
                    version,
                    filter_newer_deliveries(incoming, self._held(version, incoming)),
                ),
                partial(_FILES_TABLE.amend, version, summarize_files(parsed)),
            )

    def records(self) -> DataFrame:
        """Return the registry as of the last merge, with the source file of each delivered record."""
        return self._rows.read(self._tables.current())

    def files(self) -> DataFrame:
        """Return every processed file: merged if ``accepted``, otherwise rejected for its ``missing_columns``."""
        return _FILES_TABLE.amendments(self._tables.current())
