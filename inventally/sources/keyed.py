"""Tables with keyed lookups and upserts whose cost scales with the number of affected keys.

Each key hashes to one of a fixed number of buckets, and files are sorted by bucket. Filtering on a batch's
buckets therefore lets Parquet skip the row groups and pages of all other buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.joins import lookup_join, size_in_bytes
from inventally.sources.scratch import observe_metrics
from inventally.sources.versions import PendingVersion, Version

BUCKET_COLUMN = "_shelf"
N_BUCKETS = 4096

_VERSION, _REMOVED = "_version", "_removed"


def compute_bucket(key: str) -> Column:
    """Hash a key to its bucket. Keys differing only in the last digit share one, as they tend to change together."""
    return F.expr(f"int(pmod(xxhash64(left({key}, length({key}) - 1)), {N_BUCKETS}))")


def sort_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and sort each partition by it for writing, without a shuffle."""
    return df.withColumn(BUCKET_COLUMN, compute_bucket(key)).sortWithinPartitions(
        BUCKET_COLUMN
    )


def build_bucket_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate on ``BUCKET_COLUMN`` that matches the buckets of all keys in ``df``."""
    buckets = [
        str(bucket) for (bucket,) in df.select(compute_bucket(key)).distinct().collect()
    ]
    return F.expr(f"{BUCKET_COLUMN} IN ({', '.join(buckets)})" if buckets else "false")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in ``VersionedTables``, made up of an immutable base and a change log.

    Each change replaces all earlier rows with the same key.
    """

    name: str
    key: str

    @classmethod
    def stored_in(cls, version: Version, name: str) -> KeyedTable:
        """Return the table with the key column recorded by its writer, or an empty key if it has no changes."""
        return cls(name, version.notes.get(name, {}).get("key", ""))

    def amend(
        self,
        pending_version: PendingVersion,
        upserts: DataFrame,
        removals: DataFrame | None = None,
    ) -> None:
        """Replace all rows for the keys in ``upserts``, and delete keys that appear only in ``removals``."""
        changes = upserts.withColumn(_REMOVED, F.lit(False))
        if removals is not None:
            changes = changes.unionByName(
                removals.withColumn(_REMOVED, F.lit(True)), allowMissingColumns=True
            )
        changes = changes.withColumn(_VERSION, F.lit(pending_version.number))
        changes, metrics = observe_metrics(
            changes, n_bytes=size_in_bytes(changes.select(self.key, _VERSION))
        )
        pending_version.append(self._log, sort_by_bucket(changes, self.key))
        pending_version.notes[self.name] = {
            "key": self.key,
            "key_bytes": self._key_bytes(pending_version) + metrics.get["n_bytes"],
        }

    def is_amended(self, version: Version) -> bool:
        return self._log in version

    def amendments(self, version: Version, shelves: Column | None = None) -> DataFrame:
        """Return the latest change per key, including deletes. ``shelves`` is an optional bucket filter."""
        return self._latest(version, shelves).drop(_REMOVED)

    def read(
        self,
        version: Version,
        base: DataFrame | None = None,
        shelves: Column | None = None,
    ) -> DataFrame:
        """Return the current rows: the change log applied to ``base``, by default the version's table of this name.

        If the base was also written with ``sort_by_bucket``, the bucket filter ``shelves`` can prune the read.
        """
        base = _filter_buckets(
            version.read(self.name) if base is None else base, shelves
        )
        if not self.is_amended(version):
            return base
        changed_keys = _filter_buckets(version.read(self._log), shelves).select(
            self.key
        )
        unchanged_df = lookup_join(
            base, changed_keys, [self.key], "left_anti", self._key_bytes(version)
        )
        upserts = self._latest(version, shelves).filter(~F.col(_REMOVED)).drop(_REMOVED)
        return unchanged_df.select(*(f"`{name}`" for name in base.columns)).unionByName(
            upserts, allowMissingColumns=True
        )

    @property
    def _log(self) -> str:
        return f"{self.name}_amendments"

    def _key_bytes(self, version: Version) -> int:
        return version.notes.get(self.name, {}).get("key_bytes", 0)

    def _latest(self, version: Version, shelves: Column | None = None) -> DataFrame:
        change_log = _filter_buckets(version.read(self._log), shelves)
        latest_versions = change_log.groupBy(self.key).agg(
            F.max(_VERSION).alias(_VERSION)
        )
        return lookup_join(
            change_log,
            latest_versions,
            [self.key, _VERSION],
            "left_semi",
            self._key_bytes(version),
        ).drop(_VERSION)


def _filter_buckets(df: DataFrame, shelves: Column | None) -> DataFrame:
    return (df if shelves is None else df.filter(shelves)).drop(BUCKET_COLUMN)
