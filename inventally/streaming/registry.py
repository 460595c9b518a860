"""Streaming jobs for registry data arriving as text files, lines or records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators.counting import (
    COUNTRY_YEAR_COLUMNS,
    aggregate_country_shares,
    compute_fractional_counts,
)
from inventally.operators.deliveries import (
    delivered_rows,
    summarize_files,
    parse_lines,
    parse_text_lines,
    rejected_lines,
)
from inventally.operators.registry import clean_registry
from inventally.session import run_concurrently
from inventally.sources.registry_text import TEXT_OPTIONS, with_file_metadata
from inventally.sources.scratch import Workspace
from inventally.sources.tables import STORE_RECORDS_TABLE
from inventally.sources.versions import PendingVersion
from inventally.streaming.job import StreamJob


def watch_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files that land in a directory, as input for ``RegistryIngestStream``.

    Files must be added atomically, for example by moving them into the directory.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return with_file_metadata(
        spark.readStream.options(**TEXT_OPTIONS, **options).text(folder)
    )


class RegistryIngestStream(StreamJob):
    """Loads deliveries into ``records``, rejected lines into ``quarantine`` and per-file summaries into ``files``.

    The input is ``watch_text_files``, or rows with ``file_name``, ``line_no`` and ``line_text`` that
    arrive as complete files. Pipeline runs can read the records by using ``store:ROOT`` as their registry.
    """

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        with Workspace(self.spark, "ingest") as workspace:
            has_line_numbers = "line_no" in batch.columns
            parsed = (
                workspace.save(parse_lines(batch))
                if has_line_numbers
                else parse_text_lines(batch, workspace)
            )
            run_concurrently(
                self.spark,
                partial(
                    pending.append,
                    STORE_RECORDS_TABLE,
                    clean_registry(delivered_rows(parsed), ["file_name", "line_no"]),
                ),
                partial(pending.append, "quarantine", rejected_lines(parsed)),
                partial(pending.append, "files", summarize_files(parsed)),
            )

    def result(self) -> DataFrame:
        return self.tables.read("files")


class FractionalCountsStream(StreamJob):
    """Incrementally updates fractional counts for the sectors in ``keys`` as raw registry rows arrive.

    Each batch is pre-aggregated to country shares before joining the keys. A stream-static join could not
    do this, and would send all rows for the registry's heavily skewed patent number to a single task.
    """

    def __init__(self, spark: SparkSession, root: str, keys: DataFrame):
        super().__init__(spark, root)
        self._keys = keys

    def transform(self, registry: DataFrame) -> DataFrame:
        return clean_registry(registry)

    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        country_shares = aggregate_country_shares(batch).join(self._keys, "pct_nbr")
        counts = compute_fractional_counts(
            country_shares, by=["sector"], n_rows=F.sum("n_rows")
        )
        if "counts" in pending:
            sum_exprs = [
                F.sum(name).alias(name) for name in ("fractional_patents", "n_rows")
            ]
            counts = (
                counts.unionByName(pending.read("counts"))
                .groupBy("sector", *COUNTRY_YEAR_COLUMNS)
                .agg(*sum_exprs)
            )
        pending.replace("counts", counts)

    def result(self) -> DataFrame:
        return self.tables.read("counts")
