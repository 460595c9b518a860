"""Co-occurrence of low-cardinality values, such as countries, subclasses or sectors.

Pairs are generated from a patent's distinct values rather than its rows. The pairs per patent are therefore
bounded by the number of rows in the result, regardless of how many records or documents the patent has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explode_pairs(
    df: DataFrame, array_column: str, with_self: bool = False
) -> DataFrame:
    """Explode a sorted array into one row per pair of elements, in columns ``a`` and ``b``."""
    remaining_elements = F.slice(
        array_column, F.col("_position") + (1 if with_self else 2), F.size(array_column)
    )
    exploded = df.select("*", F.posexplode(array_column).alias("_position", "a"))
    return exploded.withColumn("b", F.explode(remaining_elements)).drop(
        array_column, "_position"
    )


def with_marginal_counts(pairs: DataFrame, count_column: str) -> DataFrame:
    """Add marginal counts ``n_a`` and ``n_b`` from each self-pair's ``count_column``, then drop the self-pairs."""
    self_pair_count = F.max(F.when(F.col("a") == F.col("b"), F.col(count_column)))
    marginals = {
        f"n_{side}": self_pair_count.over(Window.partitionBy(side))
        for side in ("a", "b")
    }
    return pairs.withColumns(marginals).filter(F.col("a") != F.col("b"))
