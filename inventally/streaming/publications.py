"""Streaming jobs for the publication change feed, which may contain duplicate or very late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.definitions import ICT_TAXONOMY, INTERNATIONAL_OFFICE_CODE
from inventally.functions.codes import primary_category
from inventally.joins import lookup_join, size_in_bytes
from inventally.operators.keys import (
    filter_valid_keys,
    select_patent_documents,
    with_patent_number,
)
from inventally.operators.merging import is_deletion, latest_changes
from inventally.operators.sectors import (
    IPC_CODES,
    filter_authority,
    filter_classified,
    with_category,
)
from inventally.schemas import PUBLICATION_CHANGES_SCHEMA
from inventally.sources.files import stage_parquet
from inventally.sources.keyed import build_bucket_filter, sort_by_bucket
from inventally.sources.scratch import Workspace, create_scratch_path
from inventally.sources.versions import PendingVersion
from inventally.streaming.job import StreamJob

LATE_AFTER_HOURS = 168
MICROS_PER_HOUR = 3_600_000_000

_KNOWN_KEY_PARTITIONS = 64


def watch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream publication changes from the Parquet files that land in a directory."""
    return spark.readStream.schema(PUBLICATION_CHANGES_SCHEMA).parquet(folder)


class IctExtractStream(StreamJob):
    """Appends each incoming ICT publication, with its group and patent number, to the extract table."""

    def transform(self, changes: DataFrame) -> DataFrame:
        classified = filter_classified(
            with_category(filter_authority(changes.filter(~is_deletion()))),
            "ict_category",
        )
        return (
            with_patent_number(classified)
            .select(
                "change_id",
                "publication_number",
                "pct_nbr",
                "filing_date",
                "ict_category",
            )
            .dropDuplicates(["change_id"])
        )

    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        pending.append("extract", batch)

    def result(self) -> DataFrame:
        return self.tables.read("extract")


class NewKeysStream(StreamJob):
    """Tracks the earliest change for each patent in the feed that is not in ``known_keys``.

    Spark's state store holds one entry per patent, and each batch appends the updated entries to a plain table.
    """

    output_mode = "update"
    _updates = "keys_amendments"

    def __init__(self, spark: SparkSession, root: str, known_keys: DataFrame):
        super().__init__(spark, root)
        partitioned_keys = _with_hash_partition(known_keys.select("pct_nbr")).hint(
            "rebalance", "part"
        )
        self._known = stage_parquet(
            partitioned_keys, create_scratch_path(spark, "known-keys"), ["part"]
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        change = F.struct(
            "changed_at", "change_id", "publication_number", "filing_date"
        )
        return (
            filter_valid_keys(select_patent_documents(changes.filter(~is_deletion())))
            .select("change_id", "pct_nbr", change.alias("change"))
            .dropDuplicates(["change_id"])
            .groupBy("pct_nbr")
            .agg(F.min("change").alias("first"), F.count("*").alias("n_changes"))
            .select(
                "pct_nbr",
                "first.change_id",
                "first.publication_number",
                "first.filing_date",
                "n_changes",
            )
        )

    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        # Filter out known patents after the aggregation, when there is only one row per patent.
        with Workspace(self.spark, "new-keys") as workspace:
            updates, metrics = workspace.save_measured(
                batch, n_bytes=size_in_bytes(batch)
            )
            known_keys = self._known_among(updates, metrics["n_bytes"])
            pending.append(
                self._updates, updates.join(known_keys, "pct_nbr", "left_anti")
            )

    def result(self) -> DataFrame:
        # Every update increases a patent's n_changes, so the row with the highest count is the latest.
        record = F.struct(
            "pct_nbr", "change_id", "publication_number", "filing_date", "n_changes"
        )
        latest = F.max_by(record, "n_changes").alias("latest")
        return (
            self.tables.read(self._updates)
            .groupBy("pct_nbr")
            .agg(latest)
            .select("latest.*")
        )

    def _known_among(self, updates: DataFrame, n_bytes: int) -> DataFrame:
        # This filter is always true, but dynamic partition pruning requires a filter on the other side of the join.
        lookup_keys = _with_hash_partition(
            updates.filter("n_changes > 0").select("pct_nbr")
        )
        return lookup_join(
            self._known, lookup_keys, ["part", "pct_nbr"], "left_semi", n_bytes
        )


class WeeklyChangesStream(StreamJob):
    """Counts total, international and late-arriving changes by event-time week and change type."""

    output_mode = "complete"

    def transform(self, changes: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        return (
            changes.select(
                "change_id",
                _truncate_to_utc_week(F.col("changed_at")).alias("week_start"),
                "change_type",
                (F.col("country_code") == INTERNATIONAL_OFFICE_CODE).alias(
                    "international"
                ),
                (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("late"),
            )
            .dropDuplicates(["change_id"])
            .groupBy("week_start", "change_type")
            .agg(
                F.count("*").alias("n_changes"),
                F.count_if("international").alias("n_international"),
                F.count_if("late").alias("n_late"),
            )
        )

    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        pending.replace("weeks", batch)

    def result(self) -> DataFrame:
        return self.tables.read("weeks")


class LiveGroupTotalsStream(StreamJob):
    """Maintains the count of active international publications per ICT group; group 0 is non-ICT.

    The ``states`` table logs every change that became the latest for its publication number, with the previous
    category. Each batch reads only the log buckets for its keys, appends new entries and updates the totals incrementally.
    """

    def transform(self, changes: DataFrame) -> DataFrame:
        is_active = ~is_deletion() & (
            F.col("country_code") == INTERNATIONAL_OFFICE_CODE
        )
        category = F.when(
            is_active, F.coalesce(primary_category(IPC_CODES, ICT_TAXONOMY), F.lit(0))
        )
        return changes.select(
            "publication_number",
            "changed_at",
            "change_id",
            category.alias("ict_category"),
        )

    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        with Workspace(self.spark, "states") as workspace:
            latest = workspace.save(latest_changes(batch))
            log_entries = pending.append(
                "states",
                sort_by_bucket(
                    self._log_entries(latest, pending), "publication_number"
                ),
            )
        deltas = log_entries.selectExpr(
            "stack(2, ict_category, 1L, displaced, -1L) AS (ict_category, n_publications)"
        )
        if "totals" in pending:
            deltas = deltas.union(pending.read("totals"))
        totals = (
            deltas.dropna()
            .groupBy("ict_category")
            .agg(F.sum("n_publications").alias("n_publications"))
        )
        pending.replace("totals", totals.filter("n_publications > 0"))

    def result(self) -> DataFrame:
        return self.tables.read("totals")

    @staticmethod
    def _log_entries(latest: DataFrame, pending: PendingVersion) -> DataFrame:
        if "states" not in pending:
            return latest.withColumn("displaced", F.lit(None).cast("int"))
        state = F.struct("changed_at", "change_id", "ict_category")
        previous_states = (
            pending.read("states")
            .filter(build_bucket_filter(latest, "publication_number"))
            .join(
                latest.select("publication_number"), "publication_number", "left_semi"
            )
            .groupBy("publication_number")
            .agg(F.max(state).alias("before"))
        )
        return (
            latest.join(previous_states, "publication_number", "left")
            .filter(F.col("before").isNull() | (state > F.col("before")))
            .select(*latest.columns, F.col("before.ict_category").alias("displaced"))
        )


def _with_hash_partition(keys: DataFrame) -> DataFrame:
    return keys.withColumn(
        "part", F.pmod(F.xxhash64("pct_nbr"), F.lit(_KNOWN_KEY_PARTITIONS))
    )


def _truncate_to_utc_week(timestamp: Column) -> Column:
    """Return the UTC week's Monday, computed from the epoch (a Thursday) to ignore the session time zone."""
    micros = F.unix_micros(timestamp)
    micros_per_day = 24 * MICROS_PER_HOUR
    epoch_day = (
        (micros - F.pmod(micros, F.lit(micros_per_day))) / micros_per_day
    ).cast("int")
    return F.date_from_unix_date(epoch_day - F.pmod(epoch_day + 3, F.lit(7)))
