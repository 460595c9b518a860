"""Queries that expose each stage of the main job as a separate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inventally.operators import sectors
from inventally.operators.classification import classify_distinct_codes
from inventally.operators.keys import with_patent_number
from inventally.operators.linkage import link_inventors
from inventally.operators.sectors import BUILT_IN_SECTORS
from inventally.plans.loading import load_deliveries
from inventally.queries.inputs import Inputs
from inventally.sources.files import sink_csv, stage_parquet
from inventally.sources.scratch import create_scratch_path


def biotech_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract international biotechnology publications to Parquet, one row per publication and inventor country.

    ``total_ipc_count`` counts distinct codes, and ``matched_ipc_count`` counts the entries that match a rule,
    including duplicates. Publications without an inventor country are dropped.
    """
    extract = sectors.biotech_extract(Inputs(spark, data_dir).publications)
    return stage_parquet(extract, create_scratch_path(spark, "biotech-extract"))


def ict_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct classification code with its ICT group, if any, and its occurrence count.

    Each spelling of a code gets its own row, which exposes the variants that the rules miss.
    """
    return classify_distinct_codes(Inputs(spark, data_dir).publications)


def ict_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract international ICT publications with their primary group to Parquet.

    Each code is assigned to the first matching group, and the publication to the lowest of those groups.
    """
    extract = sectors.ict_extract(Inputs(spark, data_dir).publications)
    return stage_parquet(extract, create_scratch_path(spark, "ict-extract"))


def normalized_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication number with its normalized registry form.

    ``pct_nbr`` is null if the normalized number is too short to identify a patent.
    """
    return with_patent_number(
        Inputs(spark, data_dir).publications.select("publication_number")
    )


def sector_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one key per built-in sector and patent, and write a CSV output for each sector.

    The date and group come from the patent's lowest-numbered dated publication in the sector, so a patent
    can have different dates in different sectors.
    """
    return sink_csv(
        Inputs(spark, data_dir).keys(*BUILT_IN_SECTORS),
        create_scratch_path(spark, "keys"),
        ["sector"],
    )


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered registry text files, reporting rejected files and lines.

    The delimiter and the positions of the three columns are inferred from each file's header. Values remain
    raw strings.
    """
    return load_deliveries(
        Inputs(spark, data_dir).registry_lines, create_scratch_path(spark, "deliveries")
    )


def registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows that have a patent number and a country, with shares parsed as numbers.

    Shares that are not plain decimals become null, and their rows are retained. Rows are not deduplicated.
    """
    return Inputs(spark, data_dir).records()


def linked_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join registry records to each built-in sector's patent dates and categories, and write them to Parquet.

    ``counted`` flags the rows included in the counts: those with a positive share and a filing year.
    """
    inputs = Inputs(spark, data_dir)
    linked_records = link_inventors(
        inputs.records(), inputs.keys(*BUILT_IN_SECTORS)
    ).select(
        "sector",
        "pct_nbr",
        "ctry_code",
        "inv_share",
        "filing_date",
        "filing_year",
        "ict_category",
        "counted",
    )
    return stage_parquet(
        linked_records, create_scratch_path(spark, "linked"), ["sector"]
    )
