"""Metrics estimated from bounded-size summaries (sketches and histograms) or from a sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.definitions import REPORT_BLOCS, REST_OF_WORLD, Bloc
from inventally.functions.general import prevent_filter_pushdown
from inventally.functions.values import calendar_date
from inventally.joins import find_hot_keys, skew_join
from inventally.operators.counting import (
    COUNTRY_YEAR_COLUMNS,
    join_country_shares,
    filter_positive_shares,
    filter_valid_year,
    compute_fractional_counts,
)
from inventally.operators.keys import with_filing_year
from inventally.operators.registry import INVENTOR_KEY_COLUMNS, clean_registry
from inventally.operators.reporting import bloc_total_aggs, rest_of_world
from inventally.operators.trends import ALL_VALUES
from inventally.sources.scratch import materialize

# 2^14 buckets give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_PERCENTILES = (50, 90, 99)


def estimate_distinct_inventors(registry: DataFrame, keys: DataFrame) -> DataFrame:
    """Count eligible records and estimate distinct inventors by sector, country and year; year -1 is all years.

    Each year has a HyperLogLog sketch, and their union counts an inventor active in several years only once.
    """
    inventor_hash = F.when(
        F.expr("inv_name != '' AND address != ''"), F.xxhash64(*INVENTOR_KEY_COLUMNS)
    ).alias("inventor")
    records = filter_positive_shares(clean_registry(registry, INVENTOR_KEY_COLUMNS))
    inventor_records = records.select(
        "pct_nbr", F.col("ctry_code").alias("inventor_country"), inventor_hash
    )
    dated_keys = filter_valid_year(keys).select("pct_nbr", "sector", "filing_year")
    return (
        skew_join(
            inventor_records,
            dated_keys,
            ["pct_nbr"],
            hot_keys=find_hot_keys(registry, "pct_nbr"),
        )
        # Sketches use sort-based aggregation, which is faster with a leading hash than a low-cardinality string.
        .groupBy(
            F.xxhash64("sector", *COUNTRY_YEAR_COLUMNS), "sector", *COUNTRY_YEAR_COLUMNS
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("inventor", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("filing_year", F.explode(F.array("filing_year", F.lit(ALL_VALUES))))
        .groupBy("sector", *COUNTRY_YEAR_COLUMNS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_inventors"),
        )
    )


def compute_publication_lag_quantiles(publications: DataFrame) -> DataFrame:
    """Compute quantiles of days from filing to publication, by authority and filing year, for valid dates only.

    Lags are whole days, so their histogram is as small as a quantile sketch, cheaper to build, and exact.
    """
    filed_on = calendar_date("filing_date")
    published_on = calendar_date("publication_date")
    lags = publications.select(
        "country_code",
        "filing_date",
        prevent_filter_pushdown(F.datediff(published_on, filed_on)).alias("lag"),
    )
    window = Window.partitionBy("country_code", "filing_year")
    cumulative_percent = (
        100 * F.sum("count").over(window.orderBy("lag")) / F.sum("count").over(window)
    )
    quantiles = [
        F.expr(f"min(if(percent >= {percent}, lag, NULL)) AS lag_p{percent}")
        for percent in _PERCENTILES
    ]
    return (
        with_filing_year(lags.dropna())
        .groupBy("country_code", "filing_year", "lag")
        .count()
        .withColumn("percent", cumulative_percent)
        .groupBy("country_code", "filing_year")
        .agg(F.sum("count").alias("n_rows"), *quantiles)
    )


def in_sample(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that deterministically samples a ``fraction`` of patents by hashing ``pct_nbr``."""
    return F.xxhash64(F.lit(seed), "pct_nbr") / 2.0**64 + 0.5 < fraction


def estimate_bloc_totals(
    records: DataFrame,
    keys: DataFrame,
    fraction: float = 0.1,
    blocs: Sequence[Bloc] = REPORT_BLOCS,
) -> DataFrame:
    """Estimate one sector's bloc totals over all years from a sample of its patents.

    Both inputs are filtered with the same sampling predicate before any shuffle.
    """
    sampled_keys = materialize(
        keys.filter(in_sample(fraction)).select("pct_nbr", "filing_year"),
        "sampled-keys",
    )
    country_shares = join_country_shares(
        records.filter(in_sample(fraction)), sampled_keys
    )
    totals = compute_fractional_counts(country_shares).agg(
        *bloc_total_aggs(blocs), rest_of_world(blocs)
    )
    scaled = [
        (F.col(bloc.column) / fraction).alias(bloc.label)
        for bloc in (*blocs, REST_OF_WORLD)
    ]
    return (
        totals.select(*scaled)
        .unpivot([], None, "bloc", "estimated_patents")
        .withColumn("n_sampled_keys", sampled_keys.agg(F.count("*")).scalar())
    )
