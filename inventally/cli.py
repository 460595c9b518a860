"""Command-line interface. Each subcommand dispatches to a job in ``plans``, ``streaming`` or ``queries``."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from inventally.operators.history import get_publications_as_of
from inventally.operators.sectors import TECHNOLOGY_SECTORS
from inventally.plans.diagnose import run_diagnostics
from inventally.plans.loading import (
    load_publications,
    load_registry,
    summarize_load,
    summarize_validation,
)
from inventally.plans.quality_table import write_quality_table
from inventally.plans.refresh import CountsRefresh
from inventally.plans.registry_input import RegistryInput, RegistrySource
from inventally.plans.report import ReportSettings, run_report
from inventally.plans.rule_run import RuleRun
from inventally.plans.saved_run import COUNTS, SavedRun, UnfinishedStageError
from inventally.plans.sector_run import run_configuration, run_sector
from inventally.plans.sector_sql import sector_sql
from inventally.plans.settings import (
    DEFAULT_SETTINGS,
    DIRECTORY_SETTINGS,
    REGISTRY_FORMATS,
    ConfigError,
    RunSettings,
    infer_registry_format,
    load_config,
    resolve_sectors,
)
from inventally.plans.stores import HistoryStore, PublicationStore, RegistryStore
from inventally.queries.catalog import find_query, get_query_summaries
from inventally.schemas import SchemaError
from inventally.session import build_session
from inventally.sources.scratch import Workspace
from inventally.sources.storage import join_path
from inventally.sources.tables import STORE_PREFIX, scan_publications, scan_table
from inventally.sources.versions import VersionedTables
from inventally.streaming.publications import (
    IctExtractStream,
    LiveGroupTotalsStream,
    WeeklyChangesStream,
    watch_changes,
)
from inventally.streaming.registry import RegistryIngestStream, watch_text_files

_DEFAULT_COUNTS_DIR = join_path(DEFAULT_SETTINGS["out_dir"], COUNTS)
_DEFAULT_REPORT_DIR = "reports"
_STREAMING_JOBS = {
    "ict-extract": IctExtractStream,
    "group-totals": LiveGroupTotalsStream,
    "weekly-changes": WeeklyChangesStream,
}

_OPTIONS = {
    "--sector": {"required": True, "help": "the name that the run goes by"},
    "--query": {
        "default": "",
        "help": "biotech, ict, all or a Spark SQL file; by default the sector's name",
    },
    "--publications": {
        "required": True,
        "help": "a Parquet path, table:NAME or store:FOLDER",
    },
    "--registry": {
        "required": True,
        "help": "a Parquet path, table:NAME, store:FOLDER or, for runs, delimited text",
    },
    "--registry-format": {
        "choices": REGISTRY_FORMATS,
        "help": "by default table for .parquet and table:, else text",
    },
    "--separator": {
        "default": "\t",
        "help": "between the fields of a text registry; by default a tab",
    },
    "--keep-namibia": {
        "action": "store_true",
        "help": "count country NA instead of reading it as missing",
    },
    "--category-column": {"help": "a column of the extract to split the counts by"},
    "--out-dir": {"required": True, "help": "the folder of the outputs"},
    "--cache-dir": {
        "required": True,
        "help": "the folder of the run's extract, keys and linked rows",
    },
    "--resume": {
        "action": "store_true",
        "help": "reuse the stages that were saved for the same inputs",
    },
    "config": {"help": "a TOML, JSON or YAML file of sectors"},
    "sector": {"help": "one of the configuration's sectors"},
    "--name": {"help": "run only this sector"},
    "--rules": {"required": True, "help": "the table of sector rules"},
    "--counts": {
        "default": _DEFAULT_COUNTS_DIR,
        "help": f"a CSV file or folder of counts; by default {_DEFAULT_COUNTS_DIR}",
    },
    "--config": {"help": "a file whose report section holds the settings"},
    "--start-year": {
        "type": int,
        "help": "the first year of the series; by default 1980",
    },
    "--end-year": {"type": int, "help": "their last year; by default, or with 0, open"},
    "--recent-start": {
        "type": int,
        "help": "the first year that the ranking calls recent; by default 2010",
    },
    "--changes": {
        "required": True,
        "help": "a table of new, corrected and withdrawn publications",
    },
    "--lines": {
        "required": True,
        "help": "a table of delivered lines: file_name, line_no and line_text",
    },
    "--store": {
        "required": True,
        "help": "the folder in which the tables are kept between calls",
    },
    "--moment": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "such as 2025-06-30T12:00; UTC by default",
    },
    "job": {"choices": list(_STREAMING_JOBS), "help": "the table to keep up to date"},
    "--landing": {"required": True, "help": "the folder in which files arrive"},
    "--interval": {
        "help": "keep running, with a batch every so often, such as '10 minutes'"
    },
    "name": {"help": "as the command queries lists it"},
    "--tables": {
        "required": True,
        "help": "the folder that holds every input table as NAME.parquet",
    },
    "--out": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
}


def _resolve_run_dirs(options: Namespace) -> dict[str, str]:
    return {
        name: getattr(options, name) or DEFAULT_SETTINGS[name]
        for name in DIRECTORY_SETTINGS
    }


def _run(spark: SparkSession, options: Namespace) -> None:
    """Count one sector's patents by inventor country and filing year."""
    cli_settings = {
        field.name: getattr(options, field.name) for field in fields(RunSettings)
    }
    print(
        run_sector(
            spark,
            RunSettings(**cli_settings | _resolve_run_dirs(options)),
            resume=options.resume,
        ).manifest_path
    )


def _run_config(spark: SparkSession, options: Namespace) -> None:
    """Run one or all of the sectors in a configuration file."""
    for run in run_configuration(
        spark, load_config(options.config), options.name, resume=options.resume
    ).values():
        print(run.manifest_path)


def _run_rules(spark: SparkSession, options: Namespace) -> None:
    """Run all sectors in a rule table at once."""
    registry_format = options.registry_format or infer_registry_format(options.registry)
    registry = RegistryInput(
        spark,
        RegistrySource(
            options.registry, registry_format, options.separator, options.keep_namibia
        ),
    )
    publications = scan_publications(spark, options.publications)
    rules = scan_table(spark, options.rules)
    with Workspace(spark, "registry") as workspace:
        run = RuleRun(
            publications,
            registry.records(workspace, [options.out_dir], read_once=True),
            rules,
        )
    run.write_counts(options.out_dir)
    run.write_categories(options.out_dir)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write bloc time series, bloc shares, a country ranking and a year-by-country matrix from saved counts."""
    settings = ReportSettings.from_config(
        load_config(options.config) if options.config else {}
    )
    overrides = {
        name: getattr(options, name)
        for name in ("start_year", "end_year", "recent_start")
    }
    settings = replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    run_report(spark, options.counts, options.out_dir or _DEFAULT_REPORT_DIR, settings)


def _diagnose(spark: SparkSession, options: Namespace) -> None:
    """Check a completed run's registry match coverage and write the diagnostics alongside its counts."""
    tables = run_diagnostics(SavedRun(spark, **_resolve_run_dirs(options)))
    tables["recent_match_coverage"].show()


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Apply a batch of publication changes to a completed run's stages, counts and manifest."""
    (settings,) = resolve_sectors(load_config(options.config), options.sector)
    CountsRefresh(spark, settings).apply(scan_table(spark, options.changes))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Validate and load the publications and the registry, quarantining invalid rows."""
    summarize_load(
        load_publications(scan_table(spark, options.publications), options.out_dir)
    ).show(1000)
    summarize_validation(
        load_registry(scan_table(spark, options.registry), options.out_dir)
    ).show()


def _merge_publications(spark: SparkSession, options: Namespace) -> None:
    """Merge changes into the publication store, using the given publications as the initial snapshot."""
    store = PublicationStore(
        scan_publications(spark, options.publications), options.store
    )
    store.merge(scan_table(spark, options.changes))


def _merge_history(spark: SparkSession, options: Namespace) -> None:
    """Merge changes into the history store, using the given publications as the initial snapshot."""
    store = HistoryStore(scan_publications(spark, options.publications), options.store)
    store.merge(scan_table(spark, options.changes))


def _as_of(spark: SparkSession, options: Namespace) -> None:
    """Write a point-in-time snapshot of the publication history to a new directory, for use as run input."""
    get_publications_as_of(
        scan_table(spark, STORE_PREFIX + options.store), options.moment
    ).write.parquet(options.out_dir)


def _score_patents(spark: SparkSession, options: Namespace) -> None:
    """Write the quality table, which scores each patent relative to its sector and year."""
    write_quality_table(scan_publications(spark, options.publications), options.out_dir)


def _merge_registry(spark: SparkSession, options: Namespace) -> None:
    """Merge deliveries into the registry store, using the given registry as the initial snapshot."""
    RegistryStore(scan_table(spark, options.registry), options.store).merge(
        scan_table(spark, options.lines)
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest each registry file in a landing directory exactly once."""
    job = RegistryIngestStream(spark, options.store)
    job.start(
        watch_text_files(spark, options.landing), interval=options.interval
    ).awaitTermination()


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over Parquet files of publication changes in a landing directory."""
    job = _STREAMING_JOBS[options.job](spark, options.store)
    job.start(
        watch_changes(spark, options.landing), interval=options.interval
    ).awaitTermination()
    job.result().show()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small directories of a store's tables. No other job may write to the store concurrently."""
    VersionedTables(spark, options.store).compact()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query."""
    result = find_query(options.name)(spark, options.tables)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


# A trailing "?" makes an otherwise required option optional for that command.
_REGISTRY_OPTIONS = "--registry --registry-format --separator --keep-namibia"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "run": (
        _run,
        f"--sector --query --publications {_REGISTRY_OPTIONS} --category-column --out-dir? --cache-dir? --resume",
    ),
    "run-config": (_run_config, "config --name --resume"),
    "run-rules": (_run_rules, f"--rules --publications {_REGISTRY_OPTIONS} --out-dir"),
    "report": (
        _report,
        "--counts --out-dir? --config --start-year --end-year --recent-start",
    ),
    "diagnose": (_diagnose, "--out-dir? --cache-dir?"),
    "refresh": (_refresh, "config sector --changes"),
    "load": (_load, "--publications --registry --out-dir"),
    "merge-publications": (_merge_publications, "--publications --changes --store"),
    "merge-history": (_merge_history, "--publications --changes --store"),
    "as-of": (_as_of, "--store --moment --out-dir"),
    "score-patents": (_score_patents, "--publications --out-dir"),
    "merge-registry": (_merge_registry, "--registry --lines --store"),
    "ingest": (_ingest, "--landing --store --interval"),
    "follow": (_run_stream, "job --landing --store --interval"),
    "compact": (_compact, "--store"),
    "query": (_query, "name --tables --out"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Configuration and input errors print a short message and return 2."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        print(
            "\n".join(
                f"{name:<32}{summary}"
                for name, summary in get_query_summaries().items()
            )
        )
        return 0
    if options.command == "sector-sql":
        print(sector_sql(options.sector), end="")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("inventally").setLevel(logging.INFO)
    handler, _ = _COMMANDS[options.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(), options)
    except (
        ConfigError,
        SchemaError,
        UnfinishedStageError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="inventally", description="Patent statistics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            flag = option.removesuffix("?")
            subparser.add_argument(
                flag, **_OPTIONS[flag] | ({} if flag == option else {"required": False})
            )
    sql_parser = subparsers.add_parser(
        "sector-sql",
        help="Print a shipped sector's SQL file, to edit and run as your own.",
    )
    sql_parser.add_argument("sector", choices=TECHNOLOGY_SECTORS)
    subparsers.add_parser("queries", help="List the ready-made analyses.")
    return parser
