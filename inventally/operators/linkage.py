"""Row-level joins between registry records and a sector's keys.

The registry assigns all unidentified records to a single patent number, so these joins salt hot
keys. Where only sums are needed, ``counting.join_country_shares`` is cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.functions.values import is_positive
from inventally.joins import lookup_join, materialize_with_size


def semi_join_registry(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the registry records of the patents in ``keys``, unchanged."""
    patent_numbers, n_bytes = materialize_with_size(keys.select("pct_nbr"), "keys")
    return lookup_join(records, patent_numbers, ["pct_nbr"], "left_semi", n_bytes)


def link_inventors(
    records: DataFrame, keys: DataFrame, key_bytes: int | None = None
) -> DataFrame:
    """Join registry records to the patents in ``keys``, adding each key's date, year and category.

    ``counted`` flags the rows included in the counts: those with a positive share and a filing year.
    The keys are materialized and measured first, unless ``key_bytes`` gives their size. If they are small
    enough to broadcast, the registry is not shuffled.
    """
    keys = keys.drop("publication_number")
    if key_bytes is None:
        keys, key_bytes = materialize_with_size(keys, "keys")
    linked = lookup_join(records, keys, ["pct_nbr"], n_bytes=key_bytes)
    return linked.withColumn(
        "counted", is_positive("inv_share") & F.isnotnull("filing_year")
    )
