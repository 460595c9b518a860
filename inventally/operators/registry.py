"""Clean and validate the inventor registry.

Rows are never deduplicated, since identical rows may represent different co-inventors. Shares are never rescaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.definitions import MISSING_TOKENS, NAMIBIA_COUNTRY_CODE
from inventally.functions.countries import is_country_code, unify_britain
from inventally.functions.general import digest
from inventally.functions.values import is_missing, parse_share
from inventally.schemas import REGISTRY_COLUMNS, require_columns

INVENTOR_KEY_COLUMNS = ("inv_name", "address")
QUARANTINED_STATUSES = (
    "missing_key",
    "country_na",
    "missing_country",
    "unreadable_share",
    "share_not_positive",
)


def has_key_and_country(keep_namibia: bool = False) -> Column:
    """Return whether ``pct_nbr`` and ``ctry_code`` are present. Country NA counts as missing unless ``keep_namibia``."""
    missing_country_tokens = [
        token
        for token in MISSING_TOKENS
        if not (keep_namibia and token == NAMIBIA_COUNTRY_CODE)
    ]
    return ~is_missing("pct_nbr") & ~is_missing("ctry_code", missing_country_tokens)


def inventor_hash() -> Column:
    """Return a 16-byte hash of the exact inventor name and address, or null if either is null or empty."""
    composite_key = F.concat_ws("|", F.length("inv_name"), *INVENTOR_KEY_COLUMNS)
    return F.when(F.expr("inv_name != '' AND address != ''"), digest(composite_key))


def filter_registry_nulls(registry: DataFrame, keep_namibia: bool = False) -> DataFrame:
    """Drop rows with a missing patent number or country. Rows with a missing share are kept."""
    return registry.filter(has_key_and_country(keep_namibia))


def clean_registry(
    registry: DataFrame, extra_columns: Sequence[str] = (), keep_namibia: bool = False
) -> DataFrame:
    """Return the registry rows that have a patent number and a country, with the share parsed as a number."""
    df = require_columns(registry, [*REGISTRY_COLUMNS, *extra_columns], "The registry")
    share = parse_share("inv_share").alias("inv_share")
    return filter_registry_nulls(df, keep_namibia).select(
        "pct_nbr", "ctry_code", share, *extra_columns
    )


def normalize_uk_to_gb(records: DataFrame) -> DataFrame:
    """Replace country code UK with GB."""
    return records.withColumn("ctry_code", unify_britain("ctry_code"))


def union_registry_parts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union registry parts, ignoring column order and extra columns. Duplicates are kept."""
    string_columns = [F.col(name).cast("string") for name in REGISTRY_COLUMNS]
    parts = (
        require_columns(part, REGISTRY_COLUMNS, "A part of the registry")
        for part in (first, *others)
    )
    return reduce(DataFrame.union, (part.select(*string_columns) for part in parts))


def validate_registry(registry: DataFrame) -> DataFrame:
    """Add a validation ``status`` to the raw rows and flag those that can never be counted as ``quarantined``."""
    key = F.col("pct_nbr")
    country = F.col("ctry_code")
    share = F.col("_share")
    status = (
        F.when(is_missing(key), "missing_key")
        .when(country == NAMIBIA_COUNTRY_CODE, "country_na")
        .when(is_missing(country), "missing_country")
        .when(share.isNull(), "unreadable_share")
        .when(share <= 0, "share_not_positive")
        .when(~key.rlike(r"^WO[0-9]{10,}\z"), "odd_key")
        .when(~is_country_code(country), "odd_country")
        .when(share > 1, "share_above_one")
        .otherwise("ok")
    )
    return (
        require_columns(registry, REGISTRY_COLUMNS, "The registry")
        .withColumn("_share", parse_share("inv_share"))
        .withColumn("status", status)
        .withColumn("quarantined", F.col("status").isin(*QUARANTINED_STATUSES))
        .drop("_share")
    )
