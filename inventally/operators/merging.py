"""Merge incremental updates into the publications and the registry.

A merged table tracks the source of each row. This makes merging idempotent, and the result is
independent of how the updates are ordered or batched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.functions.general import sum_where
from inventally.joins import lookup_join, materialize_with_size
from inventally.operators.counting import COUNTRY_YEAR_COLUMNS, pivot_count_versions
from inventally.operators.keys import keep_first_per_group
from inventally.schemas import REGISTRY_COLUMNS

REVISION_TOLERANCE = 5e-7


def is_deletion() -> Column:
    """Return whether a row deletes its publication; false for rows that have never been changed."""
    return F.col("change_type").eqNullSafe("delete")


def latest_changes(changes: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change per publication number, by ``changed_at`` and then ``change_id``."""
    return keep_first_per_group(
        changes,
        ["publication_number"],
        [F.desc("changed_at"), F.desc("change_id"), *then_by],
    )


def filter_newer_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``latest_changes`` that are newer than every ``existing`` change for their publication number."""
    existing_versions = existing.select(
        "publication_number", "changed_at", "change_id", F.lit(False).alias("is_new")
    )
    combined = changes.withColumn("is_new", F.lit(True)).unionByName(
        existing_versions, allowMissingColumns=True
    )
    return latest_changes(combined, then_by=["is_new"]).filter("is_new").drop("is_new")


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each publication number, replacing all of its existing rows.

    ``target`` is a plain publications table or a previous merge result. Deletions are kept as tombstones so
    that a late-arriving older change cannot restore a publication; ``get_active_publications`` filters them
    out. Columns missing from the change feed are null in changed rows. Unchanged rows are not shuffled if
    the changed keys are small enough to broadcast.
    """
    changes = changes.drop("received_at")
    if "change_id" in target.columns:
        is_changed = F.col("change_id").isNotNull()
        changes = target.filter(is_changed).unionByName(
            changes, allowMissingColumns=True
        )
        target = target.filter(~is_changed)
    latest, n_bytes = materialize_with_size(
        latest_changes(changes), "latest-changes", "publication_number"
    )
    unchanged = lookup_join(
        target,
        latest.select("publication_number"),
        ["publication_number"],
        "left_anti",
        n_bytes,
    )
    return unchanged.unionByName(latest, allowMissingColumns=True)


def get_active_publications(merged: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a ``merge_changes`` result; ``change_id`` is null for unchanged rows."""
    return merged.filter(~is_deletion()).drop("change_type", "changed_at")


def filter_newer_deliveries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each patent's records from its latest file by name, unless ``existing`` has that version or a newer one."""
    newer_files = (
        incoming.selectExpr("pct_nbr", "file_name", "false AS held")
        .union(existing.selectExpr("pct_nbr", "file_name", "true AS held"))
        .groupBy("pct_nbr")
        .agg(F.max(F.struct("file_name", "held")).alias("last"))
        .filter("NOT last.held")
        .select("pct_nbr", "last.file_name")
    )
    newer_files, n_bytes = materialize_with_size(newer_files, "replacements")
    return lookup_join(
        incoming, newer_files, ["pct_nbr", "file_name"], "left_semi", n_bytes
    ).select(*incoming.columns)


def merge_deliveries(records: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert each incoming patent, replacing its records with those from its latest file by name.

    Both inputs must be cleaned records. ``file_name`` comes from ``incoming`` and is null for unchanged records.
    """
    unchanged = lookup_join(
        records.select(*REGISTRY_COLUMNS),
        incoming.select("pct_nbr"),
        ["pct_nbr"],
        "left_anti",
    )
    return unchanged.unionByName(
        filter_newer_deliveries(incoming, incoming.filter("false")),
        allowMissingColumns=True,
    )


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the counts, marking each row ``added``, ``removed``, ``up``, ``down`` or ``same``."""
    old = F.col("fractional_before")
    new = F.col("fractional_after")
    revision = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new - old > REVISION_TOLERANCE, "up")
        .when(old - new > REVISION_TOLERANCE, "down")
        .otherwise("same")
    )
    pivoted = pivot_count_versions(fractional_before=before, fractional_after=after)
    return pivoted.withColumn("revision", revision).fillna(0.0)


def diff_linked_patents(
    before: DataFrame, after: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare two runs' linked rows by country, year and ``by``, with both counts and the patents added and removed.

    A patent whose year or category changes is removed from one group and added to another. Missing counts are 0.
    """
    columns = (
        *by,
        "ctry_code AS inventor_country",
        "filing_year",
        "pct_nbr",
        "inv_share",
    )
    before_rows = before.filter("counted").selectExpr(*columns, "false AS is_later")
    is_later = F.col("is_later")
    return (
        before_rows.union(
            after.filter("counted").selectExpr(*columns, "true AS is_later")
        )
        .groupBy(*by, *COUNTRY_YEAR_COLUMNS, "pct_nbr")
        .agg(
            sum_where(~is_later, "inv_share").alias("before"),
            sum_where(is_later, "inv_share").alias("after"),
        )
        .groupBy(*by, *COUNTRY_YEAR_COLUMNS)
        .agg(
            F.sum("before").alias("fractional_before"),
            F.sum("after").alias("fractional_after"),
            F.count_if(F.col("before") == 0).alias("n_entered"),
            F.count_if(F.col("after") == 0).alias("n_left"),
        )
    )
