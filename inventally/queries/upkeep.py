"""Queries for initial loads and incremental updates of the inputs and their derived counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators import merging
from inventally.operators.counting import count_patents
from inventally.operators.deliveries import delivered_rows, parse_lines
from inventally.operators.history import HISTORY_COLUMNS
from inventally.operators.keys import sector_keys
from inventally.operators.registry import clean_registry
from inventally.operators.sectors import BIOTECH, ICT, INVENTOR_COUNTRIES, IPC_CODES
from inventally.plans.loading import (
    load_publications,
    load_registry,
    summarize_load,
    summarize_validation,
)
from inventally.plans.refresh import CountsRefresh
from inventally.plans.sector_run import run_sector
from inventally.plans.stores import HistoryStore, PublicationStore, RegistryStore
from inventally.queries.inputs import Inputs
from inventally.session import run_concurrently
from inventally.sources.scratch import materialize, create_scratch_path
from inventally.streaming.replay import split_into_batches

REFRESH_BATCHES = 3
HISTORY_BATCHES = 2


def publication_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the publications by authority, quarantine invalid rows, and summarize each destination.

    A destination is an authority, ``no_number`` or ``bad_authority``. Metrics are computed from the written
    output, and the row counts sum to the input row count.
    """
    return summarize_load(
        load_publications(
            Inputs(spark, data_dir).publications, create_scratch_path(spark, "load")
        )
    )


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw registry by validation status and count the rows per status.

    Rows that can never be counted are ``quarantined``. Nonstandard keys, nonstandard countries and shares above
    one are only flagged, because they still contribute to the counts.
    """
    return summarize_validation(
        load_registry(
            Inputs(spark, data_dir).registry, create_scratch_path(spark, "load")
        )
    )


def publication_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the stored publications and return the result with arrays as strings.

    The latest change for a publication number replaces all its rows. ``change_id`` is null for unchanged rows.
    """
    inputs = Inputs(spark, data_dir)
    store = PublicationStore(
        inputs.publications, create_scratch_path(spark, "publications")
    )
    store.merge(inputs.publication_changes)
    string_columns = [
        column.alias(name) for name, column in _array_columns_as_strings().items()
    ]
    return store.publications().select(
        "publication_number",
        "country_code",
        "filing_date",
        *string_columns,
        "change_id",
    )


def publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 publication history, with a validity interval for each version.

    The feed is merged in batches in arrival order, so late-arriving changes are inserted among existing versions.
    A withdrawal is stored as a tombstone version, with ``deleted`` set and null values.
    """
    inputs = Inputs(spark, data_dir)
    store = HistoryStore(inputs.publications, create_scratch_path(spark, "history"))
    for batch in split_into_batches(
        inputs.publication_changes, F.unix_micros("received_at"), HISTORY_BATCHES
    ):
        store.merge(batch)
    string_columns = [
        F.when(~F.col("deleted"), column).alias(name)
        for name, column in _array_columns_as_strings().items()
    ]
    return store.history().select(
        "publication_number",
        *HISTORY_COLUMNS,
        "country_code",
        "filing_date",
        *string_columns,
    )


def registry_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the stored registry, replacing all records of each delivered patent.

    If a patent appears in several files, the last file by name is used. ``file_name`` is null for unchanged records.
    """
    inputs = Inputs(spark, data_dir)
    store = RegistryStore(inputs.registry, create_scratch_path(spark, "registry"))
    store.merge(inputs.registry_lines)
    return store.records()


def incremental_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in batches to a completed biotechnology run and return the refreshed counts.

    The result matches a full recompute over the merged publications, but no batch rescans the publications.
    """
    inputs = Inputs(spark, data_dir)
    settings = inputs.settings(BIOTECH)
    run = run_sector(spark, settings)
    refresh = CountsRefresh(spark, settings)
    for batch in split_into_batches(
        inputs.publication_changes, F.unix_micros("received_at"), REFRESH_BATCHES
    ):
        refresh.apply(batch)
    return run.counts()


def counts_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ICT count before and after merging the change feed and the deliveries.

    ``revision`` indicates whether a count was added, removed, increased, decreased or unchanged. This shows how
    stable the published figures are.
    """
    inputs = Inputs(spark, data_dir)

    def build_merged_keys() -> DataFrame:
        merged_df = merging.merge_changes(
            inputs.publications, inputs.publication_changes.drop("inventor_harmonized")
        )
        return sector_keys(merging.get_active_publications(merged_df), [ICT])

    def build_merged_records() -> DataFrame:
        delivered_df = clean_registry(
            delivered_rows(parse_lines(inputs.registry_lines)), ["file_name"]
        )
        return merging.merge_deliveries(
            inputs.records(), materialize(delivered_df, "delivered")
        )

    records, keys = run_concurrently(spark, build_merged_records, build_merged_keys)
    return merging.diff_counts(inputs.counts(ICT), count_patents(records, keys))


def _array_columns_as_strings() -> dict[str, Column]:
    return {
        "ipc_codes": F.concat_ws(";", IPC_CODES),
        "inventor_countries": F.concat_ws(";", INVENTOR_COUNTRIES),
    }
