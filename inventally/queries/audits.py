"""Data quality queries for dropped records and mismatches between publications and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inventally.operators import quality
from inventally.operators.sectors import biotech_extract, ict_extract
from inventally.queries.inputs import Inputs


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each step from extract to counted records, per built-in sector.

    Extract rows are broken down into invalid numbers, null dates, duplicates and keys. Linked rows are broken
    down into invalid shares, invalid years and counted rows.
    """
    inputs = Inputs(spark, data_dir)
    return quality.build_selection_funnel(inputs.publications, inputs.records())


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICT patents whose publications conflict on date or group, so that deduplication affects the counts.

    Each row has the date range, the number of groups and the values retained in the key.
    """
    return quality.find_key_conflicts(
        ict_extract(Inputs(spark, data_dir).publications), "ict_category"
    )


def share_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patents that are over- or undercounted because their shares do not sum to 1.

    Only positive shares are summed, and the tolerance is 0.001.
    """
    return quality.audit_share_sums(Inputs(spark, data_dir).records())


def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry patents with no matching key in the international publications.

    The ``reason`` is ``null_date``, ``other_authority``, ``spelling`` (case or padding) or
    ``no_publication``.
    """
    inputs = Inputs(spark, data_dir)
    return quality.find_registry_orphans(inputs.publications, inputs.records())


def unmatched_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registry numbers for unmatched patents using their international application numbers.

    Returns one row per unmatched patent, with a suggestion only if exactly one registry patent qualifies.
    """
    inputs = Inputs(spark, data_dir)
    return quality.suggest_key_repairs(inputs.publications, inputs.registry)


def country_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inventor countries on biotechnology publications with those in the registry.

    For each country, counts the matched patents that list it in both sources or in only one. UK is normalized
    to GB.
    """
    inputs = Inputs(spark, data_dir)
    return quality.compare_country_sources(
        biotech_extract(inputs.publications), inputs.records()
    )


def biotech_dropped_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the biotechnology undercount from requiring an inventor country and treating NA as missing.

    The inclusive counts select their keys from more publications, so a patent can change year and an
    individual count can decrease.
    """
    inputs = Inputs(spark, data_dir)
    return quality.compare_inclusive_biotech_counts(
        inputs.publications, inputs.registry
    )
