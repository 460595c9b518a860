"""Diagnostics for how well a sector's keys match the registry.

``linked`` is the result of linking ``keys``. ``flag_matched`` and ``match_coverage`` also accept the
full set of cleaned records instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.functions.values import unchecked_year
from inventally.operators.ranking import sort_with_row_number

RECENT_YEARS = 15


def flag_matched(keys: DataFrame, linked: DataFrame) -> DataFrame:
    """Add a ``matched`` flag indicating whether each key has any registry record."""
    matched_keys = (
        linked.select("pct_nbr").distinct().withColumn("matched", F.lit(True))
    )
    return keys.join(matched_keys, "pct_nbr", "left").fillna({"matched": False})


def match_coverage(keys: DataFrame, linked: DataFrame) -> DataFrame:
    """Count unmatched and matched keys per filing year. Unknown dates are reported as year 0."""
    return (
        flag_matched(keys, linked)
        .groupBy(unchecked_year("filing_date").alias("filing_year"))
        .agg(
            F.count_if(~F.col("matched")).alias("n_unmatched"),
            F.count_if("matched").alias("n_matched"),
        )
    )


def get_latest_years(yearly: DataFrame, n: int = RECENT_YEARS) -> DataFrame:
    """Return the latest ``n`` years of a table with one row per filing year, in ascending order."""
    return yearly.orderBy(F.desc("filing_year")).limit(n).orderBy("filing_year")


def match_audit(keys: DataFrame, linked: DataFrame) -> DataFrame:
    """Return one row per linked inventor record, plus one row per unmatched key with ``matched`` false.

    Linked rows already include their key's date, so they pass through without a shuffle.
    """
    matched = linked.select(
        "pct_nbr", "filing_date", "ctry_code", "inv_share", F.lit(True).alias("matched")
    )
    unmatched = keys.join(
        linked.select("pct_nbr").distinct(), "pct_nbr", "left_anti"
    ).select("pct_nbr", "filing_date", F.lit(False).alias("matched"))
    year = unchecked_year("filing_date").alias("filing_year")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "pct_nbr", "filing_date", year, "ctry_code", "inv_share", "matched"
    )


def country_row_counts(linked: DataFrame) -> DataFrame:
    """Rank country codes by unweighted record count. Cardinality can be very high if registry columns are shifted."""
    row_counts = linked.groupBy("ctry_code").agg(F.count("*").alias("n_rows"))
    return sort_with_row_number(
        row_counts, "country_rank", F.desc("n_rows"), "ctry_code"
    )
