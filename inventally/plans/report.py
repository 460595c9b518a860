"""The report job: bloc series, bloc shares and a country ranking from a saved counts file."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.definitions import REPORT_BLOCS, Bloc
from inventally.operators import reporting
from inventally.plans.settings import ConfigError
from inventally.sources.files import (
    escape_csv_field,
    scan_counts_csv,
    sink_csv,
    sink_csv_lines,
)
from inventally.sources.scratch import materialize
from inventally.sources.storage import join_path

SERIES = "bloc_series"
SHARES = "bloc_shares"
RANKING = "country_ranking"
MATRIX = "year_country_matrix"


@dataclass(frozen=True)
class ReportSettings:
    """The year range of the series and shares, and the first year of the ranking's recent period.

    An ``end_year`` of None or 0 means no upper bound. The ranking and the matrix always cover all years.
    """

    start_year: int = reporting.DEFAULT_START_YEAR
    end_year: int | None = None
    recent_start: int = reporting.DEFAULT_RECENT_START
    blocs: Sequence[Bloc] = REPORT_BLOCS

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> ReportSettings:
        """Parse a configuration's ``report`` section, where ``blocs`` maps labels to countries."""
        settings = dict(config.get("report") or {})
        if unknown := sorted(set(settings) - {field.name for field in fields(cls)}):
            raise ConfigError(f"The report has unknown settings: {', '.join(unknown)}")
        if "blocs" in settings:
            settings["blocs"] = tuple(
                Bloc(label, re.sub(r"\W+", "_", label.lower()), tuple(countries))
                for label, countries in settings["blocs"].items()
            )
        return cls(**settings)


def write_bloc_series(
    counts: DataFrame, path: str, settings: ReportSettings
) -> DataFrame:
    """Write each bloc's yearly fractional patent counts in ascending year order."""
    return sink_csv(
        reporting.bloc_series(
            counts, settings.start_year, settings.end_year, settings.blocs
        ),
        path,
    )


def write_bloc_shares(
    counts: DataFrame, path: str, settings: ReportSettings
) -> DataFrame:
    """Write each bloc's yearly share of the world total in ascending year order."""
    series = reporting.bloc_series(
        counts, settings.start_year, settings.end_year, settings.blocs
    )
    return sink_csv(reporting.bloc_shares(series, settings.blocs), path)


def write_country_ranking(
    counts: DataFrame, path: str, settings: ReportSettings
) -> DataFrame:
    """Write all countries in rank order, and return the ranking with its first and last year.

    Each total's CSV header includes its year range, as in ``fractional_2010_2024``. If both totals cover the
    same years, only one column is written.
    """
    first_year, last_year = reporting.get_year_bounds(counts).first()
    ranking = reporting.rank_countries(
        reporting.compute_country_totals(counts, settings.recent_start)
    )
    if first_year is None:
        total_columns = {
            "fractional_total": "fractional_total",
            "fractional_recent": "fractional_recent",
        }
    else:
        total_columns = {f"fractional_{first_year}_{last_year}": "fractional_total"}
        total_columns.setdefault(
            f"fractional_{settings.recent_start}_{last_year}", "fractional_recent"
        )
    sink_csv(
        ranking.select(
            "country",
            *(F.col(name).alias(header) for header, name in total_columns.items()),
        ),
        path,
    )
    return ranking.withColumns(
        {
            "first_year": F.lit(first_year).cast("int"),
            "last_year": F.lit(last_year).cast("int"),
        }
    )


def write_year_country_matrix(
    counts: DataFrame, path: str, _: ReportSettings | None = None
) -> DataFrame:
    """Write a single CSV with a row per year (ascending) and a column per country, and return the dense counts.

    Rows are built by string concatenation, so the number of countries is not limited.
    """
    dense_counts = materialize(reporting.densify_counts(counts), "matrix")
    country = F.col("inventor_country")

    def build_csv_line(first_field: Column, field: Column) -> Column:
        sorted_fields = F.sort_array(
            F.collect_list(F.struct(country, field.alias("field")))
        )["field"]
        return F.concat_ws(",", first_field, sorted_fields).alias("line")

    # Suffix the year header with underscores if a country value could collide with it.
    year_header = F.concat(
        F.max(F.when(country.rlike(r"\Afiling_year_*\z"), country)), F.lit("_")
    )
    header = (
        dense_counts.select(country)
        .distinct()
        .agg(
            build_csv_line(
                F.coalesce(year_header, F.lit("filing_year")), escape_csv_field(country)
            )
        )
    )
    by_year = dense_counts.groupBy(F.col("filing_year").alias("place"))
    body = by_year.agg(
        build_csv_line(F.col("filing_year"), F.col("fractional_patents").cast("string"))
    )
    sink_csv_lines(body.unionByName(header, allowMissingColumns=True), path)
    return dense_counts


_WRITERS = {
    SERIES: write_bloc_series,
    SHARES: write_bloc_shares,
    RANKING: write_country_ranking,
    MATRIX: write_year_country_matrix,
}
REPORT_TABLES = tuple(_WRITERS)


def run_report(
    spark: SparkSession,
    counts_csv: str,
    out_dir: str,
    settings: ReportSettings | None = None,
    tables: Sequence[str] = REPORT_TABLES,
) -> dict[str, DataFrame]:
    """Write the report's ``tables`` as CSV under ``out_dir``, and return them by name."""
    counts = scan_counts_csv(spark, counts_csv)
    return {
        name: _WRITERS[name](
            counts, join_path(out_dir, name), settings or ReportSettings()
        )
        for name in tables
    }
