"""Diagnostics job that checks a completed sector run using only its saved stage outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from inventally.operators.diagnostics import (
    country_row_counts,
    get_latest_years,
    match_audit,
    match_coverage,
)
from inventally.operators.reporting import selected_country_series
from inventally.plans.saved_run import SavedRun
from inventally.sources.files import sink_csv
from inventally.sources.storage import join_path

DIAGNOSTICS: dict[str, Callable[[SavedRun], DataFrame]] = {
    "match_coverage": lambda run: match_coverage(run.keys(), run.linked()).orderBy(
        "filing_year"
    ),
    "recent_match_coverage": lambda run: get_latest_years(
        match_coverage(run.keys(), run.linked())
    ),
    "match_audit": lambda run: match_audit(run.keys(), run.linked()),
    "country_row_counts": lambda run: country_row_counts(run.linked()),
    "selected_country_series": lambda run: selected_country_series(run.counts()),
}


def run_diagnostics(
    run: SavedRun, tables: Sequence[str] = tuple(DIAGNOSTICS)
) -> dict[str, DataFrame]:
    """Write the ``tables`` as CSV to ``diagnostics`` in the run's output directory, overwriting existing ones."""
    return {
        name: sink_csv(
            DIAGNOSTICS[name](run), join_path(run.out_dir, "diagnostics", name)
        )
        for name in tables
    }
