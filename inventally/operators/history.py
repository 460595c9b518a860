"""Publication history (SCD Type 2): every version of every publication, with its validity interval.

A history has the publication columns plus ``HISTORY_COLUMNS``. The initial rows are version 0, and each
publication's changes are ordered by ``changed_at``, then ``change_id``. ``valid_from`` is inclusive and ``valid_to``
is exclusive; null means unbounded. Columns missing from the change feed are null in the versions it creates.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.joins import lookup_join, materialize_with_size
from inventally.operators.merging import is_deletion
from inventally.operators.ranking import with_global_row_number

PUBLICATION_KEY = "publication_number"
HISTORY_COLUMNS = ("version", "change_id", "valid_from", "valid_to", "deleted")

_FEED_COLUMNS = (
    PUBLICATION_KEY,
    "change_id",
    "change_type",
    "changed_at",
    "received_at",
)


def build_initial_history(publications: DataFrame) -> DataFrame:
    """Build a history with every publication at version 0. Duplicate rows and null publication numbers are kept."""
    null_timestamp = F.lit(None).cast("timestamp")
    values = (
        F.lit(0),
        F.lit(None).cast("bigint"),
        null_timestamp,
        null_timestamp,
        F.lit(False),
    )
    return publications.withColumns(dict(zip(HISTORY_COLUMNS, values, strict=True)))


def filter_new_changes(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the changes not yet in the history, deduplicated by ``change_id``."""
    applied_ids = history.filter("version > 0").select("change_id")
    return changes.dropDuplicates(["change_id"]).join(
        applied_ids, "change_id", "left_anti"
    )


def merge_into_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``filter_new_changes`` into the history, recomputing versions and validity intervals.

    All changes are numbered in one range-partitioned sort, so a hot key's changes are not sent to a single task.
    """
    all_changes = history.filter("version > 0").unionByName(
        _changes_to_versions(changes), allowMissingColumns=True
    )
    numbered = with_global_row_number(
        all_changes.drop("version", "valid_to"),
        "_place",
        PUBLICATION_KEY,
        "valid_from",
        "change_id",
    )
    first_changes = numbered.groupBy(PUBLICATION_KEY).agg(
        F.min("_place").alias("_first"), F.min("valid_from").alias("valid_to")
    )
    first_changes, n_bytes = materialize_with_size(first_changes, "first-changes")

    initial_versions = lookup_join(
        history.filter("version = 0").drop("valid_to"),
        first_changes,
        [PUBLICATION_KEY],
        "left",
        n_bytes,
    )
    successors = numbered.selectExpr(
        PUBLICATION_KEY, "_place - 1 AS _place", "valid_from AS valid_to"
    )
    later_versions = (
        lookup_join(
            numbered, first_changes.drop("valid_to"), [PUBLICATION_KEY], n_bytes=n_bytes
        )
        .withColumn("version", F.expr("int(_place - _first + 1)"))
        .join(successors, [PUBLICATION_KEY, "_place"], "left")
    )
    return initial_versions.unionByName(later_versions, allowMissingColumns=True).drop(
        "_place", "_first"
    )


def get_publications_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the publications. A timezone-naive ``as_of`` is treated as UTC."""
    timestamp = F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return history.filter(has_started & not_expired & ~F.col("deleted")).drop(
        *HISTORY_COLUMNS
    )


def _changes_to_versions(changes: DataFrame) -> DataFrame:
    values = [
        F.when(~is_deletion(), changes[name]).alias(name)
        for name in changes.drop(*_FEED_COLUMNS).columns
    ]
    valid_from = F.col("changed_at").cast("timestamp").alias("valid_from")
    return changes.select(
        PUBLICATION_KEY,
        "change_id",
        valid_from,
        is_deletion().alias("deleted"),
        *values,
    )
