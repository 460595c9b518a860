"""Alternative patent weighting methods to the standard fractional count.

``records`` are clean registry records, ``keys`` are the keys of one or more sectors, and ``shares`` is the
output of ``counting.join_country_shares``, which has one row per sector, patent and country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.definitions import ICT_TAXONOMY, INTERNATIONAL_OFFICE_CODE, CodeGroup
from inventally.functions.codes import code_groups
from inventally.functions.countries import is_country_code, unify_britain
from inventally.functions.general import sum_where
from inventally.joins import skew_join
from inventally.operators.classification import patent_subclasses
from inventally.operators.counting import join_country_shares, compute_fractional_counts
from inventally.operators.keys import (
    build_keys_with_attributes,
    select_patent_documents,
    with_patent_number,
)
from inventally.operators.registry import normalize_uk_to_gb
from inventally.operators.sectors import (
    IPC_CODES,
    biotech_extract,
    filter_authority,
    filter_classified,
)
from inventally.sources.scratch import materialize

TRIADIC_OFFICES = ("US", "EP", "JP")
UNKNOWN_COUNTRY = "unknown"


def split_shares(
    shares: DataFrame, parts: Column, output_column: str, otherwise: str | None = None
) -> DataFrame:
    """Explode the ``parts`` array into ``output_column``, splitting each share equally among its elements.

    If the array is null or empty, the whole share is assigned to ``otherwise``.
    """
    with_parts = shares.withColumn(
        "_parts", F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit(otherwise)))
    )
    allocated = with_parts.withColumn(
        "inv_share", F.col("inv_share") / F.size("_parts")
    )
    return allocated.withColumn(output_column, F.explode("_parts")).drop("_parts")


def compare_counting_methods(shares: DataFrame) -> DataFrame:
    """Compute fractional counts, whole counts, counts rescaled to 1 per patent, and counts of multi-country patents."""
    patent_window = Window.partitionBy("pct_nbr", "sector")
    country = unify_britain("ctry_code")
    enriched = shares.withColumns(
        {
            "rescaled": F.col("inv_share") / F.sum("inv_share").over(patent_window),
            "international": F.min(country).over(patent_window)
            != F.max(country).over(patent_window),
        }
    )
    return compute_fractional_counts(
        enriched,
        by=["sector"],
        whole_patents=F.count("*"),
        rescaled_patents=F.sum("rescaled"),
        international_patents=F.count_if("international"),
    )


def compute_split_group_counts(
    publications: DataFrame,
    records: DataFrame,
    taxonomy: Sequence[CodeGroup] = ICT_TAXONOMY,
) -> DataFrame:
    """Compute ICT counts, splitting each patent among all its groups instead of assigning it to the lowest."""
    exploded = filter_authority(publications).withColumn(
        "group", F.explode(code_groups(IPC_CODES, taxonomy))
    )
    keys = build_keys_with_attributes(
        with_patent_number(filter_classified(exploded, "group")),
        groups=F.collect_set("group"),
    )
    group_shares = split_shares(
        join_country_shares(records, keys), F.col("groups"), "ict_group"
    )
    return compute_fractional_counts(group_shares, by=["ict_group"])


def compute_subclass_counts(publications: DataFrame, records: DataFrame) -> DataFrame:
    """Compute counts per IPC subclass, splitting each patent among its subclasses and defaulting to ``none``."""
    shares = join_country_shares(records, patent_subclasses(publications))
    return compute_fractional_counts(
        split_shares(shares, F.col("subclasses"), "subclass", otherwise="none"),
        by=["subclass"],
    )


def compute_intensity_counts(publications: DataFrame, records: DataFrame) -> DataFrame:
    """Compute biotechnology counts, both unweighted and weighted by each patent's fraction of biotechnology codes.

    ``core_patents`` counts patents with at least one document that has only biotechnology codes.
    """
    biotech_fraction = F.least(
        F.col("matched_ipc_count") / F.col("total_ipc_count"), F.lit(1.0)
    )
    keys = build_keys_with_attributes(
        with_patent_number(biotech_extract(publications)),
        intensity=F.max(biotech_fraction),
    )
    return compute_fractional_counts(
        join_country_shares(records, keys),
        weighted_patents=F.sum(F.col("inv_share") * F.col("intensity")),
        core_patents=sum_where(F.col("intensity") == 1, "inv_share"),
    )


def get_party_countries(publications: DataFrame, party_column: str) -> DataFrame:
    """Return one row per patent and distinct country in ``party_column``, with ``n_countries``. UK is mapped to GB."""
    return (
        select_patent_documents(publications, listed=f"{party_column}.country_code")
        .select("pct_nbr", F.explode("listed").alias("country"))
        .filter("country != ''")
        .select("pct_nbr", unify_britain("country").alias("country"))
        .distinct()
        .withColumn("n_countries", F.count("*").over(Window.partitionBy("pct_nbr")))
    )


def split_shares_by_country(
    shares: DataFrame, party_countries: DataFrame, output_column: str
) -> DataFrame:
    """Split each share equally among its patent's countries from ``get_party_countries``.

    ``output_column`` holds the country, or ``unknown`` if the patent has none.
    """
    joined = shares.join(party_countries, "pct_nbr", "left").fillna(
        {"country": UNKNOWN_COUNTRY, "n_countries": 1}
    )
    allocated = joined.withColumn(
        "inv_share", F.col("inv_share") / F.col("n_countries")
    )
    return allocated.withColumnRenamed("country", output_column).drop("n_countries")


def compute_gap_filled_counts(
    publications: DataFrame, records: DataFrame, keys: DataFrame
) -> DataFrame:
    """Compute counts that compensate for registry lag by imputing shares for patents with no usable record.

    Such a patent is split equally among the inventor countries on its publications, or assigned to ``unknown``.
    ``filled_patents`` is the imputed part of a count. UK is normalized to GB so that both sources agree.
    """
    keys = materialize(keys.select("pct_nbr", "sector", "filing_year"), "keys")
    matched = materialize(
        join_country_shares(normalize_uk_to_gb(records), keys).drop("n_rows"), "stakes"
    )
    unmatched = keys.join(matched.select("pct_nbr"), "pct_nbr", "left_anti").withColumn(
        "inv_share", F.lit(1.0)
    )
    imputed = split_shares_by_country(
        unmatched, get_party_countries(publications, "inventor_harmonized"), "ctry_code"
    )
    shares = matched.withColumn("filled", F.lit(False)).unionByName(
        imputed.withColumn("filled", F.lit(True))
    )
    return compute_fractional_counts(
        shares, by=["sector"], filled_patents=sum_where(F.col("filled"), "inv_share")
    )


def get_patent_offices(publications: DataFrame) -> DataFrame:
    """Return national-phase patents with their ``offices``. Two-letter codes limit the array to 676 elements."""
    authority = F.col("country_code")
    has_pct_number = F.col("pct_number") != ""
    applications = (
        publications.filter(
            has_pct_number
            & (authority != INTERNATIONAL_OFFICE_CODE)
            & is_country_code(authority)
        )
        .groupBy("pct_number")
        .agg(F.collect_set(authority).alias("offices"))
    )
    documents = (
        select_patent_documents(publications)
        .filter(has_pct_number)
        .select("pct_nbr", "pct_number")
    )
    return (
        skew_join(documents, applications, ["pct_number"])
        .select("pct_nbr", F.explode("offices").alias("office"))
        .groupBy("pct_nbr")
        .agg(F.collect_set("office").alias("offices"))
    )


def compute_multi_office_counts(
    publications: DataFrame, records: DataFrame, keys: DataFrame
) -> DataFrame:
    """Compute counts of all patents, national-phase patents, and triadic patents (filed at US, EP and JP)."""
    is_triadic = F.size(F.array_except(F.lit(list(TRIADIC_OFFICES)), "offices")) == 0
    triadic_flags = get_patent_offices(publications).select(
        "pct_nbr", is_triadic.alias("triadic")
    )
    return compute_fractional_counts(
        join_country_shares(records, keys.join(triadic_flags, "pct_nbr", "left")),
        by=["sector"],
        national_patents=sum_where(F.col("triadic").isNotNull(), "inv_share"),
        triadic_patents=sum_where(F.col("triadic"), "inv_share"),
    )
