"""Tests for the report job's output files."""

import pytest
from pyspark.sql import functions as F

from inventally.operators.ranking import sort_with_row_number
from inventally.plans.report import (
    MATRIX,
    RANKING,
    SERIES,
    SHARES,
    ReportSettings,
    run_report,
    write_year_country_matrix,
)
from inventally.plans.settings import ConfigError
from inventally.schemas import SchemaError
from tests.building import frame
from tests.comparing import read_csv_rows
from tests.settings import session_settings

COUNTS_CSV = """inventor_country,filing_year,fractional_patents
GB,2000,0.5
KR,2000,0.25
UK,2000,0.25
US,1998,0.5
DE,1998,0.5
us,1979,2.0
"""


@pytest.fixture
def report(spark, tmp_path):
    def generate_report_lines(table, counts_csv=COUNTS_CSV, **overrides):
        (tmp_path / "counts.csv").write_text(counts_csv)
        settings = ReportSettings.from_config({"report": overrides})
        run_report(
            spark, str(tmp_path / "counts.csv"), str(tmp_path), settings, [table]
        )
        return [",".join(row) for row in read_csv_rows(tmp_path / table)]

    return generate_report_lines


def test_series_starts_in_1980_and_does_not_fill_missing_years(report):
    assert report(SERIES, end_year=0) == [
        "filing_year,us,jp,cn,uk,eu27,rest_of_world",
        "1998,0.5,0.0,0.0,0.0,0.5,0.0",
        "2000,0.0,0.0,0.0,0.75,0.0,0.25",
    ]


def test_year_range_and_blocs_are_configurable(report):
    lines = report(
        SERIES, start_year=1979, end_year=1998, blocs={"North America": ["US", "CA"]}
    )
    assert lines == [
        "filing_year,north_america,rest_of_world",
        "1979,0.0,2.0",
        "1998,0.5,0.5",
    ]


def test_shares_are_zero_for_year_without_patents(report):
    _, *lines = report(SHARES, COUNTS_CSV + "JP,2001,0.0\n", start_year=2000)
    assert [float(line.split(",")[-1]) for line in lines] == [
        0,
        0,
        0,
        0.75,
        0,
        0.25,
    ] + [0] * 6


def test_ranking_includes_years_in_header_and_ignores_year_filter(report):
    assert report(RANKING, start_year=1999, recent_start=2000) == [
        "country,fractional_1979_2000,fractional_2000_2000",
        "us,2.0,0.0",
        "DE,0.5,0.0",
        "GB,0.5,0.5",
        "US,0.5,0.0",
        "KR,0.25,0.25",
        "UK,0.25,0.25",
    ]
    assert report(RANKING, recent_start=1979)[:2] == [
        "country,fractional_1979_2000",
        "us,2.0",
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = sort_with_row_number(
            spark.range(1000), "place", F.desc("id")
        ).collect()
    assert ranked == [(1000 - rank, rank) for rank in range(1, 1001)]


def test_matrix_keeps_country_code_variants_separate_and_sums_duplicates(report):
    assert report(MATRIX, COUNTS_CSV + "DE,1998,1.0\n") == [
        "filing_year,DE,GB,KR,UK,US,us",
        "1979,0.0,0.0,0.0,0.0,0.0,2.0",
        "1998,1.5,0.0,0.0,0.0,0.5,0.0",
        "2000,0.0,0.5,0.25,0.25,0.0,0.0",
    ]


def test_matrix_handles_country_name_collision_with_year_column(report):
    assert (
        report(MATRIX, COUNTS_CSV + "filing_year,1998,1.0\n")[0]
        == "filing_year_,DE,GB,KR,UK,US,filing_year,us"
    )


def test_matrix_handles_high_cardinality_and_special_characters(spark, tmp_path):
    countries = sorted(['a,"b"\n', "", " US", *map(str, range(12_000))])
    rows = [(country, 2000 + n % 2, 1.0) for n, country in enumerate(countries)]
    counts = frame(
        spark,
        "inventor_country string, filing_year int, fractional_patents double",
        rows,
    )
    assert write_year_country_matrix(counts, str(tmp_path)).count() == 2 * len(
        countries
    )
    header, *lines = read_csv_rows(tmp_path)
    assert header == ["filing_year", *countries]
    assert lines == [
        [str(year), *(str(float(n % 2 == year % 2)) for n in range(len(rows)))]
        for year in (2000, 2001)
    ]


def test_rejects_invalid_counts_and_settings(report):
    with pytest.raises(SchemaError, match="lacks inventor_country, fractional_patents"):
        report(SERIES, "country,filing_year\nUS,2000\n")
    with pytest.raises(ConfigError, match="first_year"):
        report(SERIES, first_year=1990)
