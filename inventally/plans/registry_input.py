"""Read the registry for a sector run from a table, single-layout text files or mixed-layout deliveries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators.deliveries import (
    delivered_rows,
    is_rejected,
    parse_text_lines,
    rejected_files,
    rejected_lines,
)
from inventally.operators.registry import clean_registry
from inventally.plans.settings import DELIVERIES, MULTILINE_TEXT, TABLE, RunSettings
from inventally.schemas import REGISTRY_COLUMNS, require_columns
from inventally.session import run_concurrently
from inventally.sources.files import sink_csv, sink_parquet
from inventally.sources.registry_text import (
    scan_registry,
    scan_text_lines,
    restore_line_lineage,
)
from inventally.sources.scratch import Workspace, observe_metrics
from inventally.sources.storage import join_path
from inventally.sources.tables import scan_table, compute_source_fingerprint

log = logging.getLogger(__name__)


class RegistrySource(NamedTuple):
    """The location and read options that determine a registry's records."""

    location: str
    format: str
    separator: str
    keep_namibia: bool

    @classmethod
    def of(cls, settings: RunSettings) -> RegistrySource:
        """Build the registry source from a run's settings."""
        return cls(
            settings.registry,
            settings.registry_format,
            settings.separator,
            settings.keep_namibia,
        )


class RegistryInput:
    """A registry reader. Construction fails if a required column is missing.

    ``state`` holds fingerprint inputs that change when the registry's files or read options change.
    """

    def __init__(self, spark: SparkSession, source: RegistrySource):
        self._source = source
        if source.format == TABLE:
            table = scan_table(spark, source.location)
            self._raw = require_columns(
                table, REGISTRY_COLUMNS, f"The registry {source.location}"
            )
        elif source.format == DELIVERIES:
            self._raw = scan_text_lines(spark, source.location)
        else:
            self._raw = scan_registry(
                spark,
                source.location,
                source.separator,
                source.format == MULTILINE_TEXT,
            )
        self.state = [*source, compute_source_fingerprint(self._raw, source.location)]

    def records(
        self,
        workspace: Workspace,
        report_dirs: Sequence[str] = (),
        read_once: bool = False,
    ) -> DataFrame:
        """Return the cleaned records, and report delivery rejects in ``report_dirs``.

        Parsed text is materialized in ``workspace`` first, unless it has a single layout and ``read_once`` is set.
        """
        df = self._raw
        if self._source.format == DELIVERIES:
            parsed = parse_text_lines(df, workspace)
            rejects = restore_line_lineage(
                parsed.filter(is_rejected()), self._source.location
            )
            for report_dir in report_dirs:
                write_rejects(rejects, report_dir)
            df = delivered_rows(parsed)
        elif self._source.format != TABLE and not read_once:
            df = workspace.save(df)
        return clean_registry(df, keep_namibia=self._source.keep_namibia)


def write_rejects(parsed: DataFrame, out_dir: str) -> None:
    """Report each rejected file with its missing columns, and quarantine the rejected lines."""
    files, file_metrics = observe_metrics(rejected_files(parsed), n=F.count("*"))
    lines, line_metrics = observe_metrics(rejected_lines(parsed), n=F.count("*"))
    run_concurrently(
        parsed.sparkSession,
        partial(sink_csv, files, join_path(out_dir, "rejected_files")),
        partial(sink_parquet, lines, join_path(out_dir, "rejected_lines")),
    )
    if line_metrics.get["n"]:
        log.warning(
            "Rejected %d registry files and %d lines; see %s",
            file_metrics.get["n"],
            line_metrics.get["n"],
            out_dir,
        )
