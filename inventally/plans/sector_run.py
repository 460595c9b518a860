"""The main job: compute fractional counts from publications and the inventor registry.

Four stages are saved in order: the sector's extract, its keys, the registry rows linked to them and the
counts. Each reads the previous stage from storage, so an interrupted run can resume and a completed one can be
diagnosed. The manifest is written last.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally import __version__
from inventally.definitions import BIOTECH_RULES, ICT_TAXONOMY
from inventally.joins import fits_broadcast, size_in_bytes
from inventally.operators.keys import build_keys
from inventally.operators.linkage import link_inventors
from inventally.operators.sectors import BUILT_IN_EXTRACTS
from inventally.plans.count_outputs import (
    aggregate_linked_rows,
    write_counts,
    write_manifest,
)
from inventally.plans.registry_input import RegistryInput, RegistrySource
from inventally.plans.saved_run import COUNTS, EXTRACT, KEYS, LINKED, STAGES, SavedRun
from inventally.plans.settings import ConfigError, RunSettings, resolve_sectors
from inventally.schemas import require_columns
from inventally.session import run_concurrently
from inventally.sources.files import sink_csv, sink_parquet
from inventally.sources.scratch import Workspace, observe_metrics
from inventally.sources.sql_files import read_query, run_sql_extract
from inventally.sources.storage import is_machine_local
from inventally.sources.tables import scan_publications, compute_source_fingerprint

log = logging.getLogger(__name__)

_LINKED_COLUMNS = (
    "pct_nbr",
    "ctry_code",
    "inv_share",
    "filing_date",
    "filing_year",
    "counted",
)


def run_sector(
    spark: SparkSession,
    settings: RunSettings,
    *,
    resume: bool = False,
    until: str = COUNTS,
) -> SavedRun:
    """Run one sector, overwriting existing outputs in its directories.

    With ``resume``, completed stages that were saved for the same inputs and settings are reused.
    ``until`` names the last stage to save.
    """
    return run_sectors(spark, [settings], resume=resume, until=until)[settings.sector]


def run_configuration(
    spark: SparkSession,
    config: Mapping[str, Any],
    name: str | None = None,
    *,
    resume: bool = False,
) -> dict[str, SavedRun]:
    """Run every sector in a configuration, or only the one called ``name``."""
    return run_sectors(spark, resolve_sectors(config, name), resume=resume)


def run_sectors(
    spark: SparkSession,
    sectors: Sequence[RunSettings],
    *,
    resume: bool = False,
    until: str = COUNTS,
) -> dict[str, SavedRun]:
    """Run multiple sectors. Sectors that read the same registry share a single scan and join.

    All inputs are validated before anything is written.
    """
    if until not in STAGES:
        raise ConfigError(f"The last stage must be one of {', '.join(STAGES)}")
    stages = STAGES[: STAGES.index(until) + 1]
    registries = {
        source: RegistryInput(spark, source)
        for source in set(map(RegistrySource.of, sectors))
    }
    jobs = [
        _SectorJob(spark, settings, registries[RegistrySource.of(settings)], resume)
        for settings in sectors
    ]

    def get_pending_jobs(stage: str) -> list[_SectorJob]:
        return [job for job in jobs if stage in stages and job.needs(stage)]

    run_concurrently(spark, *(job.save_extract for job in get_pending_jobs(EXTRACT)))
    run_concurrently(spark, *(job.save_keys for job in get_pending_jobs(KEYS)))
    jobs_to_link = get_pending_jobs(LINKED)
    for registry in {job.registry for job in jobs_to_link}:
        _run_link_stage(
            spark, registry, [job for job in jobs_to_link if job.registry is registry]
        )
    run_concurrently(spark, *(job.save_counts for job in get_pending_jobs(COUNTS)))
    if COUNTS in stages:
        for job in jobs:
            write_manifest(job.saved, job.settings)
    return {job.settings.sector: job.saved for job in jobs}


def select_sector(publications: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the extract selected by the run's query."""
    if settings.category_column in ("publication_number", *_LINKED_COLUMNS):
        raise ConfigError(
            f"The job needs the name '{settings.category_column}'; call the category otherwise"
        )
    if settings.query not in BUILT_IN_EXTRACTS:
        return run_sql_extract(publications, settings.query, settings.category_column)
    extract = BUILT_IN_EXTRACTS[settings.query](publications)
    return require_columns(
        extract, settings.categories, f"The extract of {settings.query}"
    )


def linked_fingerprint(settings: RunSettings, registry: RegistryInput) -> str:
    """Hash the dependencies of the linked stage, excluding the keys."""
    return _compute_fingerprint(settings.category_column, registry.state)


def category_fingerprint(settings: RunSettings) -> str:
    """Hash the dependencies of the keys and counts stages, excluding upstream stages."""
    return _compute_fingerprint(settings.category_column)


class _SectorJob:
    """Runs and tracks the pipeline stages for one sector."""

    def __init__(
        self,
        spark: SparkSession,
        settings: RunSettings,
        registry: RegistryInput,
        resume: bool,
    ):
        for folder in (settings.out_dir, settings.cache_dir):
            if is_machine_local(spark, folder):
                raise ConfigError(
                    f"On a cluster, '{folder}' is another folder on every machine; name a shared one"
                )
        self.settings = settings
        self.registry = registry
        self.saved = SavedRun(spark, settings.out_dir, settings.cache_dir)
        self._resume = resume
        self._extract = select_sector(
            scan_publications(spark, settings.publications), settings
        )
        if settings.query in BUILT_IN_EXTRACTS:
            definition = repr((settings.query, BIOTECH_RULES, ICT_TAXONOMY))
        else:
            definition = read_query(spark, settings.query)
        self._extract_inputs = [
            compute_source_fingerprint(self._extract, settings.publications),
            definition,
        ]

    def needs(self, stage: str) -> bool:
        metadata = self.saved.record(stage) if self._resume else None
        reusable = metadata is not None and metadata[
            "fingerprint"
        ] == self._fingerprint(stage)
        log.info(
            "%s: %s the %s stage",
            self.settings.sector,
            "reusing" if reusable else "running",
            stage,
        )
        return not reusable

    def save_extract(self) -> None:
        self._save(EXTRACT, self._extract, sink_parquet)

    def save_keys(self) -> None:
        keys = build_keys(self.saved.as_written(EXTRACT), self.settings.categories)
        self._save(KEYS, keys, sink_csv, n_bytes=size_in_bytes(keys))

    def save_linked(self, linked: DataFrame) -> None:
        self._save(
            LINKED,
            linked.select(*_LINKED_COLUMNS, *self.settings.categories),
            sink_parquet,
        )

    def save_counts(self) -> None:
        write_counts(
            self.saved,
            aggregate_linked_rows(self.saved.linked(), self.settings),
            self._fingerprint(COUNTS),
        )

    def _save(
        self,
        stage: str,
        rows: DataFrame,
        write: Callable[[DataFrame, str], Any],
        **metric_exprs: Column,
    ) -> None:
        rows, metrics = observe_metrics(rows, n_rows=F.count("*"), **metric_exprs)
        write(rows, self.saved.path(stage))
        self.saved.mark_complete(
            stage, rows.schema, fingerprint=self._fingerprint(stage), **metrics.get
        )

    def _fingerprint(self, stage: str) -> str:
        """Hash the dependencies of a stage, excluding upstream stages."""
        if stage == LINKED:
            return linked_fingerprint(self.settings, self.registry)
        return (
            _compute_fingerprint(self._extract_inputs)
            if stage == EXTRACT
            else category_fingerprint(self.settings)
        )


def _compute_fingerprint(*inputs: Any) -> str:
    return hashlib.sha256(json.dumps([__version__, *inputs]).encode()).hexdigest()


def _run_link_stage(
    spark: SparkSession, registry: RegistryInput, jobs: Sequence[_SectorJob]
) -> None:
    """Save the linked rows of sectors that read the same registry."""
    # Give each sector's category column a unique alias, since their names and types may differ.
    aliases = [
        dict.fromkeys(job.settings.categories, f"_category_{job_id}")
        for job_id, job in enumerate(jobs)
    ]
    tagged_keys = [
        job.saved.as_written(KEYS)
        .withColumnsRenamed(aliases[job_id])
        .withColumn("job", F.lit(job_id))
        for job_id, job in enumerate(jobs)
    ]
    keys = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_keys
    )
    key_bytes = sum(job.saved.record(KEYS)["n_bytes"] for job in jobs)

    with Workspace(spark, "link") as workspace:
        out_dirs = [job.settings.out_dir for job in jobs]
        records = registry.records(
            workspace, out_dirs, read_once=fits_broadcast(spark, key_bytes)
        )
        linked = link_inventors(records, keys, key_bytes)
        if len(jobs) > 1:
            linked = workspace.save(linked, partition_by=["job"])

        def save_job_rows(job_id: int) -> None:
            original_names = {alias: name for name, alias in aliases[job_id].items()}
            jobs[job_id].save_linked(
                linked.filter(f"job = {job_id}")
                .drop("job")
                .withColumnsRenamed(original_names)
            )

        run_concurrently(
            spark, *(partial(save_job_rows, job_id) for job_id in range(len(jobs)))
        )
