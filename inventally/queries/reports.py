"""Report tables and diagnostics built from a run's saved outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inventally.operators.counting import compute_fractional_counts_by_category
from inventally.operators.sectors import BIOTECH, ICT
from inventally.plans.diagnose import DIAGNOSTICS, run_diagnostics
from inventally.plans.report import (
    MATRIX,
    RANKING,
    SERIES,
    SHARES,
    ReportSettings,
    run_report,
)
from inventally.plans.saved_run import LINKED
from inventally.queries.inputs import Inputs
from inventally.sources.files import sink_csv
from inventally.sources.scratch import create_scratch_path

PUBLISHED_REPORT_SETTINGS = ReportSettings(start_year=1985, end_year=2023)


def report_bloc_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly biotechnology counts for the US, Japan, China, UK, EU27 and rest of world, 1985 to 2023.

    There is one row per year with counts. The six bloc columns sum to that year's total.
    """
    return _build_report_table(
        Inputs(spark, data_dir).counts(BIOTECH), SERIES, PUBLISHED_REPORT_SETTINGS
    )


def report_bloc_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bloc's yearly share of the world's ICT patents from 1980 onwards.

    Returns six rows per year with counts, including one for the rest of the world.
    """
    return _build_report_table(Inputs(spark, data_dir).counts(ICT), SHARES)


def report_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by biotechnology patents, with their totals overall and since 2010.

    Totals are compared to six decimal places, and ties are broken by country. ``first_year`` and
    ``last_year`` give the range that the overall totals cover.
    """
    return _build_report_table(Inputs(spark, data_dir).counts(BIOTECH), RANKING)


def year_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ICT group counts into a dense year-by-country matrix in long format.

    Returns every combination of the observed years and countries, with missing counts filled with 0.
    """
    return _build_report_table(
        compute_fractional_counts_by_category(
            Inputs(spark, data_dir).stakes(ICT), "ict_category"
        ),
        MATRIX,
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count biotechnology patents with and without a registry match, by filing year.

    A patent is matched if it has any linked record, regardless of share. Invalid dates use their first four
    characters as the year, so that they are reported rather than silently dropped.
    """
    return DIAGNOSTICS["match_coverage"](
        Inputs(spark, data_dir).run(BIOTECH, until=LINKED)
    )


def recent_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ICT patents with and without a registry match in the latest fifteen filing years.

    The registry lags in these years. A rising number of unmatched patents indicates that the most recent
    counts are too low.
    """
    return DIAGNOSTICS["recent_match_coverage"](
        Inputs(spark, data_dir).run(ICT, until=LINKED)
    )


def match_audit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every biotechnology patent and its inventor records to CSV, flagging unmatched patents.

    Records with invalid shares are retained, since the export is used to trace how each patent was counted.
    """
    run = Inputs(spark, data_dir).run(BIOTECH, until=LINKED)
    return run_diagnostics(run, ["match_audit"])["match_audit"]


def country_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unweighted ICT inventor records per country code, in descending order, to spot unexpected codes.

    Codes are not normalized, so lowercase and padded variants get separate rows.
    """
    return DIAGNOSTICS["country_row_counts"](
        Inputs(spark, data_dir).run(ICT, until=LINKED)
    )


def selected_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the yearly biotechnology counts for CN, US, JP and UK as a sanity check.

    Unlike in the bloc series, GB is not merged into UK. Missing counts are filled with 0.
    """
    return DIAGNOSTICS["selected_country_series"](Inputs(spark, data_dir).run(BIOTECH))


def _build_report_table(
    counts: DataFrame, table_name: str, settings: ReportSettings | None = None
) -> DataFrame:
    spark = counts.sparkSession
    counts_path = create_scratch_path(spark, "counts")
    sink_csv(counts, counts_path)
    return run_report(
        spark, counts_path, create_scratch_path(spark, "report"), settings, [table_name]
    )[table_name]
