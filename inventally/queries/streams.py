"""Queries that replay the stored feeds through the streaming jobs, stopping and restarting each job halfway."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators.sectors import ALL, TECHNOLOGY_SECTORS
from inventally.queries.inputs import Inputs
from inventally.schemas import REGISTRY_COLUMNS
from inventally.session import estimate_partitions
from inventally.sources.scratch import materialize, create_scratch_path
from inventally.streaming.job import StreamJob
from inventally.streaming.matching import MatchWaitStream
from inventally.streaming.publications import (
    IctExtractStream,
    LiveGroupTotalsStream,
    NewKeysStream,
    WeeklyChangesStream,
)
from inventally.streaming.registry import FractionalCountsStream, RegistryIngestStream
from inventally.streaming.replay import replay, split_into_batches

REPLAY_BATCHES = 2

_MIN_STATE_PARTITIONS = 4


def stream_registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered file exactly once and return per-file load statistics.

    Each line is counted as empty, rejected, incomplete (no patent number or country), or loaded.
    """
    job = RegistryIngestStream(spark, create_scratch_path(spark, "ingest"))
    return _replay(job, _split_file_batches(Inputs(spark, data_dir))).drop(
        "missing_columns"
    )


def stream_ict_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify ICT publications as they arrive in the change feed.

    Redelivered changes are deduplicated. Later changes do not retract earlier output.
    """
    return _replay_with_state(
        IctExtractStream(spark, create_scratch_path(spark, "ict-extract")),
        Inputs(spark, data_dir),
    )


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patents in the change feed that are missing from the stored keys.

    Each row has the patent's change count and the values of its earliest change, regardless of arrival order.
    """
    inputs = Inputs(spark, data_dir)
    return _replay_with_state(
        NewKeysStream(spark, create_scratch_path(spark, "new-keys"), inputs.keys(ALL)),
        inputs,
    )


def stream_fractional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the counts of both technology sectors as registry rows arrive.

    Once all rows have arrived, the counts match those of the main job.
    """
    inputs = Inputs(spark, data_dir)
    keys = materialize(
        inputs.keys(*TECHNOLOGY_SECTORS).select("sector", "pct_nbr", "filing_year"),
        "keys",
    )
    batches = split_into_batches(
        inputs.registry.select(*REGISTRY_COLUMNS),
        F.hash(*REGISTRY_COLUMNS),
        REPLAY_BATCHES,
    )
    return _replay(
        FractionalCountsStream(spark, create_scratch_path(spark, "counts"), keys),
        batches,
    )


def stream_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and late arrivals by week and change type.

    Weeks start on Monday in UTC. A change is late if it was received over a week after it was made.
    """
    return _replay_with_state(
        WeeklyChangesStream(spark, create_scratch_path(spark, "weeks")),
        Inputs(spark, data_dir),
    )


def stream_live_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's active publications per ICT group, subtracting reclassified or withdrawn ones.

    Only the latest change per publication number counts. Group 0 holds the non-ICT international publications.
    """
    return _replay(
        LiveGroupTotalsStream(spark, create_scratch_path(spark, "totals")),
        _split_change_batches(Inputs(spark, data_dir)),
    )


def stream_match_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows delivered within 90 days for each published patent, with the time to first match.

    Returns one row per change. A change with no delivery in that window has a count of 0 and null ``wait_hours``.
    """
    inputs = Inputs(spark, data_dir)
    return _replay(
        MatchWaitStream(spark, create_scratch_path(spark, "matches")),
        _split_change_batches(inputs),
        _split_file_batches(inputs),
    )


def _split_change_batches(inputs: Inputs) -> list[DataFrame]:
    return split_into_batches(
        inputs.publication_changes, F.unix_micros("received_at"), REPLAY_BATCHES
    )


def _split_file_batches(inputs: Inputs) -> list[DataFrame]:
    return split_into_batches(
        inputs.registry_lines, F.hash("file_name"), REPLAY_BATCHES
    )


def _replay(
    job: StreamJob, *feeds: Sequence[DataFrame], partitions: int | None = None
) -> DataFrame:
    return replay(
        job, create_scratch_path(job.spark, "landing"), *feeds, partitions=partitions
    )


def _replay_with_state(job: StreamJob, inputs: Inputs) -> DataFrame:
    """Replay a stateful job, sizing its partitions from the feed's row count because AQE cannot repartition state."""
    n_partitions = max(
        estimate_partitions(job.spark, inputs.publication_changes.count()),
        _MIN_STATE_PARTITIONS,
    )
    return _replay(job, _split_change_batches(inputs), partitions=n_partitions)
