"""Deduplicate publications into keys: one row per patent, identified by its registry patent number.

A patent is often published several times, and its documents may disagree on date and category. The
document with the smallest publication number is selected, with ties broken by smallest date, then smallest
category, so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from inventally.functions.general import prevent_filter_pushdown
from inventally.functions.numbers import complete_stem, number_stem
from inventally.functions.values import filing_year
from inventally.operators.sectors import (
    ICT,
    BUILT_IN_SECTORS,
    filter_authority,
    with_sector_flags,
)
from inventally.schemas import EXTRACT_COLUMNS, require_columns


def with_patent_number(
    df: DataFrame,
    input_column: str = "publication_number",
    output_column: str = "pct_nbr",
) -> DataFrame:
    """Add the number in ``input_column`` normalized to the registry format; null if it cannot be parsed."""
    # Use two steps, because a single expression would evaluate the stem three times.
    with_stem = df.withColumn("_stem", number_stem(input_column))
    return with_stem.withColumn(
        output_column, prevent_filter_pushdown(complete_stem("_stem"))
    ).drop("_stem")


def with_filing_year(df: DataFrame, date_column: str = "filing_date") -> DataFrame:
    """Add ``filing_year``; null if the date does not start with four digits."""
    return df.withColumn("filing_year", filing_year(date_column))


def select_patent_documents(publications: DataFrame, **fields: str) -> DataFrame:
    """Select international publications with a valid ``pct_nbr``, regardless of their dates.

    ``fields`` projects nested fields to columns early enough for the scan to prune the others.
    """
    projections = (f"{field} AS {name}" for name, field in fields.items())
    return with_patent_number(
        filter_authority(publications).selectExpr("*", *projections)
    ).filter("pct_nbr IS NOT NULL")


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null patent number and filing date. A date of 0 is allowed."""
    return df.filter("pct_nbr IS NOT NULL AND filing_date IS NOT NULL")


def keep_first_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group, with all its columns.

    Spark applies the window group limit before and after the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def dedup_keys(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``pct_nbr`` and ``partition_by``, keeping the first row by ``order_by`` (ascending, nulls last)."""
    return keep_first_per_group(
        df, ["pct_nbr", *partition_by], [F.asc_nulls_last(name) for name in order_by]
    )


def build_keys(
    extract: DataFrame, extras: Sequence[str] = (), partition_by: Sequence[str] = ()
) -> DataFrame:
    """Build keys from any extract, with the selected document's number, date, year and ``extras``.

    With ``partition_by``, such as a sector column, each group is deduplicated separately.
    """
    df = require_columns(
        extract, [*partition_by, *EXTRACT_COLUMNS, *extras], "The extract"
    )
    if isinstance(df.schema["filing_date"].dataType, FractionalType):
        # Cast to a string, a floating-point date would become 2.0100315E7.
        df = df.withColumn("filing_date", F.col("filing_date").try_cast("bigint"))
    keys = dedup_keys(
        filter_valid_keys(with_patent_number(df)),
        [*EXTRACT_COLUMNS, *extras],
        partition_by,
    )
    return with_filing_year(keys).select(
        *partition_by, "pct_nbr", *EXTRACT_COLUMNS, "filing_year", *extras
    )


def key_document_agg(*extras: str, among: Column | None = None) -> Column:
    """Aggregate a patent's rows to a struct of its key document's number, date and ``extras``; null if it has none."""
    candidate = F.when(F.isnotnull("filing_date"), F.struct(*EXTRACT_COLUMNS, *extras))
    return F.min(candidate if among is None else F.when(among, candidate))


def sector_keys(
    publications: DataFrame, sectors: Sequence[str] = BUILT_IN_SECTORS
) -> DataFrame:
    """Build keys for built-in sectors, one row per ``sector`` and patent, with one scan and one shuffle.

    The result is partitioned by ``pct_nbr`` alone, so a downstream join on that key reuses the partitioning.
    """
    selected = with_sector_flags(publications, sectors).filter(
        " OR ".join(f"in_{sector}" for sector in sectors)
    )
    key_aggs = [
        key_document_agg("ict_category", among=F.col(f"in_{sector}"))
        for sector in sectors
    ]
    keys = (
        filter_valid_keys(with_patent_number(selected))
        .groupBy("pct_nbr")
        .agg(
            F.map_from_arrays(F.lit(list(sectors)), F.array(*key_aggs)).alias(
                "by_sector"
            )
        )
        .selectExpr("pct_nbr", "explode(by_sector) AS (sector, key)")
        .filter("key IS NOT NULL")
        .select("sector", "pct_nbr", "key.*")
    )
    category_expr = f"if(sector = '{ICT}', ict_category, NULL) AS ict_category"
    return with_filing_year(keys).selectExpr(
        "sector", "pct_nbr", *EXTRACT_COLUMNS, "filing_year", category_expr
    )


def get_sector_members(
    publications: DataFrame, sectors: Sequence[str] = BUILT_IN_SECTORS
) -> DataFrame:
    """Return the ``sector`` and ``pct_nbr`` pairs of ``sector_keys`` without a shuffle, so duplicates may remain."""
    sector_exprs = ", ".join(f"if(in_{sector}, '{sector}', NULL)" for sector in sectors)
    documents = with_sector_flags(publications, sectors).selectExpr(
        f"explode(array({sector_exprs})) AS sector", *EXTRACT_COLUMNS
    )
    return filter_valid_keys(
        with_patent_number(documents.filter("sector IS NOT NULL"))
    ).select("sector", "pct_nbr")


def build_keys_with_attributes(documents: DataFrame, **attributes: Column) -> DataFrame:
    """Build keys with their ``filing_year`` and aggregates over all their documents, including undated ones.

    ``documents`` must have ``pct_nbr``, ``publication_number`` and ``filing_date``. The attributes are
    computed in the same aggregation as the keys, so they need no extra shuffle.
    """
    return (
        documents.filter("pct_nbr IS NOT NULL")
        .groupBy("pct_nbr")
        .agg(
            key_document_agg().alias("key"),
            *(agg.alias(name) for name, agg in attributes.items()),
        )
        .filter("key IS NOT NULL")
        .select(
            "pct_nbr", filing_year("key.filing_date").alias("filing_year"), *attributes
        )
    )
