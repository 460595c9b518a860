"""Incrementally refresh a completed run from publication changes.

The first batch buckets the registry records and the run's documents, and aggregates the counts per bucket.
After that, each batch reads only the buckets of the patents it changes. It upserts the run's extract, keys and
linked rows for these patents, and recomputes their buckets instead of applying deltas, so errors do not accumulate.
The source publications are never rescanned.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.joins import lookup_join, size_in_bytes
from inventally.operators.counting import COUNTRY_YEAR_COLUMNS
from inventally.operators.keys import build_keys, with_patent_number
from inventally.operators.linkage import link_inventors
from inventally.operators.merging import (
    latest_changes,
    get_active_publications,
    filter_newer_changes,
)
from inventally.plans.count_outputs import (
    aggregate_linked_rows,
    write_counts,
    write_manifest,
)
from inventally.plans.registry_input import RegistryInput, RegistrySource
from inventally.plans.saved_run import (
    KEYED_STAGE_TABLES,
    COUNTS,
    EXTRACT,
    KEYS,
    LINKED,
    SavedRun,
)
from inventally.plans.sector_run import (
    category_fingerprint,
    linked_fingerprint,
    select_sector,
)
from inventally.plans.settings import ConfigError, RunSettings
from inventally.schemas import EXTRACT_COLUMNS, PUBLICATIONS_SCHEMA
from inventally.session import run_concurrently
from inventally.sources.keyed import (
    BUCKET_COLUMN,
    build_bucket_filter,
    compute_bucket,
    sort_by_bucket,
)
from inventally.sources.scratch import Workspace, observe_metrics
from inventally.sources.versions import PendingVersion


class CountsRefresh:
    """Applies changes to the run described by ``settings``, so that its outputs match a full recomputation.

    Rerunning the sector resets the refresh state. A sector's SQL must evaluate each publication independently.
    """

    def __init__(self, spark: SparkSession, settings: RunSettings):
        self._spark = spark
        self._settings = settings
        self._columns = [*EXTRACT_COLUMNS, *settings.categories]
        self._run = SavedRun(spark, settings.out_dir, settings.cache_dir)
        linked_metadata = self._run.record(LINKED)
        if linked_metadata is None:
            raise ConfigError(f"Run sector '{settings.sector}' before refreshing it")
        self._registry = RegistryInput(spark, RegistrySource.of(settings))
        if linked_metadata["fingerprint"] != linked_fingerprint(
            settings, self._registry
        ):
            raise ConfigError(
                f"The registry or the settings of '{settings.sector}' have changed; run it again first"
            )
        self._tables = self._run.refreshes()

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of changes, then rewrite the counts and the manifest.

        The stages are updated atomically. If the job stops before the counts are rewritten, the counts stay
        marked as incomplete until any batch is applied or the run is resumed.
        """
        changes = with_patent_number(batch.drop("received_at"))
        with Workspace(
            self._spark, "refresh"
        ) as workspace, self._tables.update() as version:
            if "cells" not in version:
                self._shelve_run(version, workspace)
            bucket_filter = build_bucket_filter(changes, "pct_nbr")
            existing = (
                version.read("changes").filter(bucket_filter)
                if "changes" in version
                else changes.filter("false")
            )
            key_bytes = size_in_bytes(changes.select("publication_number", "pct_nbr"))
            updates, metrics = observe_metrics(
                filter_newer_changes(changes, existing), n_bytes=key_bytes
            )
            updates = version.append("changes", sort_by_bucket(updates, "pct_nbr"))
            if metrics.get["n_bytes"]:
                self._amend(
                    version, workspace, bucket_filter, updates, metrics.get["n_bytes"]
                )
        if self._run.record(COUNTS) is None:
            bucket_counts = self._tables.read("cells").filter("n_rows > 0")
            group_columns = [
                *(["category"] if self._settings.category_column else []),
                *COUNTRY_YEAR_COLUMNS,
            ]
            totals = bucket_counts.groupBy(*group_columns).agg(
                F.sum("fractional_patents").alias("fractional_patents")
            )
            write_counts(self._run, totals, category_fingerprint(self._settings))
        write_manifest(self._run, self._settings)

    def _shelve_run(self, version: PendingVersion, workspace: Workspace) -> None:
        documents = with_patent_number(self._run.extract().select(*self._columns))
        run_concurrently(
            self._spark,
            partial(
                version.replace,
                "records",
                sort_by_bucket(
                    self._registry.records(workspace, read_once=True), "pct_nbr"
                ),
            ),
            partial(version.replace, "documents", sort_by_bucket(documents, "pct_nbr")),
            partial(
                version.replace,
                "cells",
                self._cells(self._run.keys(), self._run.linked()),
            ),
        )

    def _amend(
        self,
        version: PendingVersion,
        workspace: Workspace,
        shelves: Column,
        updates: DataFrame,
        update_bytes: int,
    ) -> None:
        keys = self._choose_keys(version, shelves)
        keys, metrics = workspace.save_measured(keys, n_bytes=size_in_bytes(keys))
        linked = link_inventors(
            version.read("records").filter(shelves).drop(BUCKET_COLUMN),
            keys,
            metrics["n_bytes"],
        )

        def upsert_stage(stage: str, df: DataFrame) -> None:
            table = KEYED_STAGE_TABLES[stage]
            changed_keys = updates.select(table.key).dropna()
            changed_rows = lookup_join(
                df, changed_keys, [table.key], "left_semi", update_bytes
            )
            table.amend(version, changed_rows, removals=changed_keys)

        counts = (
            version.read("cells")
            .filter(~shelves)
            .unionByName(self._cells(keys, linked))
        )
        counts, totals = observe_metrics(
            counts,
            **{
                name: F.expr(f"coalesce(sum({name}), 0)")
                for name in ("n_keys", "n_rows")
            },
        )
        run_concurrently(
            self._spark,
            partial(upsert_stage, EXTRACT, self._select(updates)),
            partial(upsert_stage, KEYS, keys),
            partial(upsert_stage, LINKED, linked),
            partial(version.replace, "cells", counts),
        )
        version.notes.update(totals.get, last_amended=version.number)

    def _choose_keys(self, version: PendingVersion, shelves: Column) -> DataFrame:
        """Rebuild patent keys in the buckets matching ``shelves``, from unchanged documents and the latest changes."""
        changes = version.read("changes").filter(shelves)
        changed_keys = changes.select("publication_number")
        unchanged = lookup_join(
            version.read("documents").filter(shelves),
            changed_keys,
            ["publication_number"],
            "left_anti",
        )
        changed = self._select(latest_changes(changes))
        documents = unchanged.select(*self._columns).union(
            changed.select(*self._columns)
        )
        return build_keys(documents, self._settings.categories)

    def _select(self, changes: DataFrame) -> DataFrame:
        """Build the sector extract from changes. Columns missing from the feed are null."""
        active = get_active_publications(changes)
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in PUBLICATIONS_SCHEMA
        ]
        exprs = [
            name if name in active.columns else null_expr
            for name, null_expr in zip(PUBLICATIONS_SCHEMA.names, null_exprs)
        ]
        return select_sector(active.selectExpr(*exprs), self._settings)

    def _cells(self, keys: DataFrame, linked: DataFrame) -> DataFrame:
        """Return the ``aggregate_linked_rows`` output for each bucket, plus a row with the bucket's ``n_keys``."""
        bucket = compute_bucket("pct_nbr").alias(BUCKET_COLUMN)
        key_counts = keys.groupBy(bucket).agg(F.count("*").alias("n_keys"))
        return aggregate_linked_rows(
            linked.select("*", bucket), self._settings, BUCKET_COLUMN
        ).unionByName(key_counts, True)
