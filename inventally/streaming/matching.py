"""Match publication changes to registry deliveries within a timeout and measure the delivery latency."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventally.joins import (
    SALT_COLUMN,
    find_hot_keys,
    salt_lookup,
    salt_rows,
    skew_join,
)
from inventally.operators.deliveries import delivered_rows, parse_lines
from inventally.operators.keys import select_patent_documents
from inventally.operators.merging import is_deletion
from inventally.operators.registry import filter_registry_nulls
from inventally.session import run_concurrently
from inventally.sources.keyed import build_bucket_filter, sort_by_bucket
from inventally.sources.versions import PendingVersion
from inventally.streaming.job import StreamJob
from inventally.streaming.publications import MICROS_PER_HOUR

MATCH_TIMEOUT_HOURS = 90 * 24


def match_deliveries(
    changes: DataFrame, deliveries: DataFrame, wait_hours: int, hot_keys: Sequence[int]
) -> DataFrame:
    """Return changes with deliveries within ``wait_hours``, adding total ``n_rows`` and earliest time ``first_at``.

    Uses a sweep line over each patent's events in reverse time order instead of a range join. A delivery
    is added to a running total at its timestamp and subtracted ``wait_hours`` earlier, and each change
    queries the total at its own timestamp. Hot keys are salted to spread their changes across partitions.
    """
    # Break timestamp ties in the order add, query, remove, so that both interval bounds are inclusive.
    add_kind, query_kind, remove_kind = 2, 1, 0
    delivered_micros = F.unix_micros("delivered_at")
    n_rows = F.col("n_rows")
    add_event = delivered_micros, F.lit(add_kind), n_rows
    remove_event = (
        delivered_micros - wait_hours * MICROS_PER_HOUR,
        F.lit(remove_kind),
        -n_rows,
    )
    events = F.stack(F.lit(2), *add_event, *remove_event).alias(
        "time", "kind", "n_rows"
    )
    deltas = deliveries.select("pct_nbr", "delivered_at", events)
    queries = changes.withColumns(
        {"time": F.unix_micros("changed_at"), "kind": F.lit(query_kind)}
    )
    partition_keys = ["pct_nbr"]
    if hot_keys:
        deltas = salt_lookup(deltas, queries, partition_keys, hot_keys)
        queries = salt_rows(queries, partition_keys, hot_keys)
        partition_keys = ["pct_nbr", SALT_COLUMN]
    descending_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("time"), F.desc("kind")
    )
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        queries.unionByName(deltas, allowMissingColumns=True)
        .withColumns(
            {
                "n_rows": F.sum("n_rows").over(running_window),
                "first_at": F.min("delivered_at").over(running_window),
            }
        )
        .filter(f"kind = {query_kind} AND n_rows > 0")
        .select(*changes.columns, "n_rows", "first_at")
    )


class MatchWaitStream(StreamJob):
    """Tracks each international publication change until its patent's registry records are delivered.

    The inputs are publication changes and delivered lines, which arrive as complete files. They share one
    checkpoint. Spark's stream-stream outer join requires a watermark, so each batch instead matches
    its new rows against the stored rows and appends the matches.
    """

    def __init__(
        self, spark: SparkSession, root: str, wait_hours: int = MATCH_TIMEOUT_HOURS
    ):
        super().__init__(spark, root)
        self._wait_hours = wait_hours

    def transform(self, changes: DataFrame, lines: DataFrame) -> DataFrame:
        published = select_patent_documents(changes.filter(~is_deletion())).select(
            "change_id", "pct_nbr", "changed_at"
        )
        return published.unionByName(lines, allowMissingColumns=True)

    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        changes = batch.select("change_id", "pct_nbr", "changed_at").dropna().distinct()
        lines = batch.select(
            "file_name", "line_no", "delivered_at", "line_text"
        ).dropna()
        records = filter_registry_nulls(
            delivered_rows(parse_lines(lines), ["delivered_at"])
        )
        deliveries = records.groupBy("pct_nbr", "delivered_at").agg(
            F.count("*").alias("n_rows")
        )
        stored_changes = (
            pending.read("changes")
            if "changes" in pending
            else sort_by_bucket(changes.filter("false"), "pct_nbr")
        )
        bucket_filter = build_bucket_filter(changes, "pct_nbr")
        duplicate_ids = (
            stored_changes.filter(bucket_filter)
            .select("change_id")
            .join(changes, "change_id", "left_semi")
        )
        new_changes, new_deliveries = run_concurrently(
            batch.sparkSession,
            partial(
                pending.append,
                "changes",
                sort_by_bucket(
                    changes.join(duplicate_ids, "change_id", "left_anti"), "pct_nbr"
                ),
            ),
            partial(
                pending.append, "deliveries", sort_by_bucket(deliveries, "pct_nbr")
            ),
        )

        # Prune the stored rows to the buckets containing this batch's patents, and match only those patents.
        candidate_deliveries = pending.read("deliveries").filter(bucket_filter)
        candidate_deliveries = candidate_deliveries.join(
            new_changes.select("pct_nbr").distinct(), "pct_nbr", "left_semi"
        )
        candidate_changes = stored_changes.filter(
            build_bucket_filter(new_deliveries, "pct_nbr")
        )
        hot_keys = find_hot_keys(new_changes.unionByName(candidate_changes), "pct_nbr")
        candidate_changes = skew_join(
            candidate_changes,
            new_deliveries.select("pct_nbr").distinct(),
            ["pct_nbr"],
            "left_semi",
            hot_keys,
        )
        match = partial(
            match_deliveries, wait_hours=self._wait_hours, hot_keys=hot_keys
        )
        pending.append(
            "matches",
            match(new_changes, candidate_deliveries).unionByName(
                match(candidate_changes, new_deliveries)
            ),
        )

    def result(self) -> DataFrame:
        version = self.tables.current()
        wait_micros = F.unix_micros(F.min("first_at")) - F.unix_micros("changed_at")
        return (
            version.read("changes")
            .unionByName(version.read("matches"), allowMissingColumns=True)
            .groupBy("change_id", "pct_nbr", "changed_at")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.floor(wait_micros / MICROS_PER_HOUR).alias("wait_hours"),
            )
            .fillna(0, "n_rows")
            .drop("changed_at")
        )
