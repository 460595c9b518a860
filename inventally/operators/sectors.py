"""Selecting a sector's publications by their classification codes. Nothing here shuffles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.definitions import (
    BIOTECH_RULES,
    ICT_TAXONOMY,
    INTERNATIONAL_OFFICE_CODE,
    CodeGroup,
    CodeRule,
)
from inventally.functions.codes import (
    any_code_matches,
    distinct_code_count,
    matched_code_count,
    primary_category,
)
from inventally.functions.general import prevent_filter_pushdown
from inventally.schemas import require_columns

BIOTECH, ICT, ALL = "biotech", "ict", "all"
BUILT_IN_SECTORS = (BIOTECH, ICT, ALL)
TECHNOLOGY_SECTORS = (BIOTECH, ICT)

# Naming the fields of the nested lists lets the scan skip their other fields.
IPC_CODES = "ipc.code"
INVENTOR_COUNTRIES = "inventor_harmonized.country_code"


def inventor_countries() -> Column:
    """The distinct non-null countries of a publication's inventors."""
    return F.array_distinct(F.array_compact(INVENTOR_COUNTRIES))


def filter_authority(
    publications: DataFrame, authority: str = INTERNATIONAL_OFFICE_CODE
) -> DataFrame:
    """Keep the documents of one publishing authority."""
    return publications.filter(F.col("country_code") == authority)


def filter_any_code(publications: DataFrame, rules: Sequence[CodeRule]) -> DataFrame:
    """Keep the publications that have a code matching the rules."""
    return publications.filter(any_code_matches(IPC_CODES, rules))


def explode_inventor_countries(publications: DataFrame) -> DataFrame:
    """One row per publication and ``inventor_country``. A publication without any disappears."""
    return publications.withColumn("inventor_country", F.explode(inventor_countries()))


def with_category(
    publications: DataFrame, taxonomy: Sequence[CodeGroup] = ICT_TAXONOMY
) -> DataFrame:
    """Add ``ict_category``: the lowest group among a publication's codes, or null."""
    return publications.withColumn(
        "ict_category", prevent_filter_pushdown(primary_category(IPC_CODES, taxonomy))
    )


def filter_classified(rows: DataFrame, category: str) -> DataFrame:
    """Drop the rows that have no category."""
    return rows.filter(F.isnotnull(category))


def biotech_extract(
    publications: DataFrame, rules: Sequence[CodeRule] = BIOTECH_RULES
) -> DataFrame:
    """International biotechnology publications with their code counts, once per inventor country."""
    needed = ("application_number", "pct_number", "ipc", "inventor_harmonized")
    require_columns(publications, needed, "The publications table")
    counted = filter_any_code(filter_authority(publications), rules).withColumns(
        {
            "total_ipc_count": distinct_code_count(IPC_CODES),
            "matched_ipc_count": matched_code_count(IPC_CODES, rules),
        }
    )
    return explode_inventor_countries(counted).select(
        "publication_number",
        "application_number",
        "pct_number",
        "filing_date",
        "inventor_country",
        "total_ipc_count",
        "matched_ipc_count",
    )


def ict_extract(
    publications: DataFrame, taxonomy: Sequence[CodeGroup] = ICT_TAXONOMY
) -> DataFrame:
    """International ICT publications, each with its primary group."""
    require_columns(publications, ["ipc"], "The publications table")
    classified = filter_classified(
        with_category(filter_authority(publications), taxonomy), "ict_category"
    )
    return classified.select("publication_number", "filing_date", "ict_category")


def international_extract(publications: DataFrame) -> DataFrame:
    """Every international publication: the baseline that sectors are compared with."""
    return filter_authority(publications).select("publication_number", "filing_date")


BUILT_IN_EXTRACTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    BIOTECH: biotech_extract,
    ICT: ict_extract,
    ALL: international_extract,
}


def with_sector_flags(
    publications: DataFrame, sectors: Sequence[str] = BUILT_IN_SECTORS
) -> DataFrame:
    """International publications with ``ict_category`` and a flag ``in_SECTOR`` for each shipped sector.

    A flag is true if the sector's extract has the publication, so one scan serves several sectors.
    """
    unknown = sorted(set(sectors) - set(BUILT_IN_SECTORS))
    if unknown or not sectors:
        raise ValueError(
            f"Choose sectors among {', '.join(BUILT_IN_SECTORS)}, not {unknown}"
        )
    marked = filter_authority(publications)
    if BIOTECH in sectors:
        has_country = F.array_max(INVENTOR_COUNTRIES).isNotNull()
        selected = any_code_matches(IPC_CODES, BIOTECH_RULES) & has_country
        marked = marked.withColumn(f"in_{BIOTECH}", prevent_filter_pushdown(selected))
    if ICT in sectors:
        marked = with_category(marked).withColumn(
            f"in_{ICT}", F.isnotnull("ict_category")
        )
    else:
        marked = marked.withColumn("ict_category", F.lit(None).cast("int"))
    return marked.withColumn(f"in_{ALL}", F.lit(True)) if ALL in sectors else marked
