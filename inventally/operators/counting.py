"""Fractional counting: each inventor's share of a patent is attributed to their country in the filing year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.functions.general import prevent_filter_pushdown
from inventally.functions.values import is_positive
from inventally.joins import fits_broadcast, materialize_with_size
from inventally.operators.keys import with_filing_year
from inventally.operators.sectors import filter_classified

COUNTRY_YEAR_COLUMNS = ("inventor_country", "filing_year")


def filter_positive_shares(df: DataFrame) -> DataFrame:
    """Keep the rows with a country and a share above zero. There is no upper bound."""
    with_country = df.filter("ctry_code IS NOT NULL").withColumn(
        "inv_share", prevent_filter_pushdown("inv_share")
    )
    return with_country.filter(is_positive("inv_share"))


def filter_valid_year(df: DataFrame) -> DataFrame:
    """Keep the rows with a ``filing_year``, deriving it from ``filing_date`` if the column is absent."""
    with_year = df if "filing_year" in df.columns else with_filing_year(df)
    return with_year.filter("filing_year IS NOT NULL")


def aggregate_country_shares(records: DataFrame) -> DataFrame:
    """Sum positive shares per patent and country as ``inv_share``, with the record count as ``n_rows``.

    Partial aggregation runs before the shuffle, and the result has at most one row per patent and country.
    """
    return (
        filter_positive_shares(records)
        .groupBy("pct_nbr", "ctry_code")
        .agg(F.sum("inv_share").alias("inv_share"), F.count("*").alias("n_rows"))
    )


def join_country_shares(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Join aggregated country shares to the ``keys`` that have a filing year.

    If the patent numbers are small enough to broadcast, unmatched records are dropped before the shuffle.
    """
    dated_keys, n_bytes = materialize_with_size(
        filter_valid_year(keys), "keys", "pct_nbr"
    )
    if fits_broadcast(records.sparkSession, n_bytes):
        records = records.join(
            F.broadcast(dated_keys.select("pct_nbr")), "pct_nbr", "left_semi"
        )
    return aggregate_country_shares(records).join(dated_keys, "pct_nbr")


def count_patents(
    records: DataFrame, keys: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute fractional counts for the patents in ``keys``, broadcasting small keys to avoid shuffling records."""
    dated_keys, n_bytes = materialize_with_size(
        filter_valid_year(keys).select("pct_nbr", "filing_year", *by), "keys"
    )
    if fits_broadcast(records.sparkSession, n_bytes):
        return compute_fractional_counts(
            records.join(F.broadcast(dated_keys), "pct_nbr"), by
        )
    return compute_fractional_counts(
        aggregate_country_shares(records).join(dated_keys, "pct_nbr"), by
    )


def compute_fractional_counts(
    df: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Sum linked rows or credited stakes into ``fractional_patents`` by country and year.

    ``by`` names further grouping columns and ``measures`` further aggregates.
    """
    return (
        filter_valid_year(filter_positive_shares(df))
        .groupBy(*by, F.col("ctry_code").alias("inventor_country"), "filing_year")
        .agg(
            F.sum("inv_share").alias("fractional_patents"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
    )


def compute_fractional_counts_by_category(
    df: DataFrame, category_column: str
) -> DataFrame:
    """Compute fractional counts for every non-null category in a single aggregation."""
    return compute_fractional_counts(
        filter_classified(df, category_column), by=[category_column]
    )


def roll_up_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum finer-grained counts, such as those per category, into one row per ``by``, country and year."""
    return counts.groupBy(*by, *COUNTRY_YEAR_COLUMNS).agg(
        F.sum("fractional_patents").alias("fractional_patents")
    )


def sort_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort by the ``by`` columns, then year ascending, count descending and country."""
    return counts.orderBy(
        *by, "filing_year", F.desc("fractional_patents"), "inventor_country"
    )


def pivot_count_versions(**versions: DataFrame) -> DataFrame:
    """Pivot versions of the same counts into one column each; null where a version lacks that country and year."""
    unioned = None
    for name, counts in versions.items():
        aliased = counts.select(
            *COUNTRY_YEAR_COLUMNS, F.col("fractional_patents").alias(name)
        )
        unioned = (
            aliased
            if unioned is None
            else unioned.unionByName(aliased, allowMissingColumns=True)
        )
    return unioned.groupBy(*COUNTRY_YEAR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in versions)
    )
