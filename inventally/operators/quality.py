"""Data quality audits for rows excluded from the counts and mismatches between the two sources.

``records`` refers to cleaned registry records. Every audit aggregates each side to one row per patent
before joining.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.definitions import (
    BIOTECH_RULES,
    INTERNATIONAL_OFFICE_CODE,
    NAMIBIA_COUNTRY_CODE,
)
from inventally.functions.countries import unify_britain
from inventally.functions.general import RANKING_DECIMALS, sum_where
from inventally.functions.text import non_empty
from inventally.functions.values import filing_year, is_missing, is_positive
from inventally.joins import (
    lookup_join,
    materialize_keyed,
    materialize_with_size,
    skew_join,
)
from inventally.operators.counting import join_country_shares
from inventally.operators.keys import (
    key_document_agg,
    filter_valid_keys,
    select_patent_documents,
    with_patent_number,
)
from inventally.operators.linkage import semi_join_registry
from inventally.operators.registry import clean_registry, filter_registry_nulls
from inventally.operators.sectors import (
    BIOTECH,
    BUILT_IN_SECTORS,
    filter_any_code,
    filter_authority,
    inventor_countries,
    with_sector_flags,
)
from inventally.schemas import EXTRACT_COLUMNS
from inventally.session import run_concurrently
from inventally.sources.scratch import materialize

SHARE_SUM_RANGE = (0.999, 1.001)

_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def compute_share_sums(records: DataFrame) -> DataFrame:
    """Return each patent's record count, count of records without a positive share, and sum of positive shares."""
    has_positive_share = is_positive("inv_share")
    return records.groupBy("pct_nbr").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_positive_share).alias("n_unusable"),
        sum_where(has_positive_share, "inv_share").alias("share_sum"),
    )


def audit_share_sums(records: DataFrame) -> DataFrame:
    """Return the patents whose shares do not sum to 1, with a ``verdict`` of ``under`` or ``over``."""
    lower_bound, upper_bound = SHARE_SUM_RANGE
    total = F.round("share_sum", RANKING_DECIMALS)
    verdict = F.when(total < lower_bound, "under").when(total > upper_bound, "over")
    return (
        compute_share_sums(records)
        .withColumn("verdict", verdict)
        .filter(F.col("verdict").isNotNull())
    )


def build_selection_funnel(
    publications: DataFrame,
    records: DataFrame,
    sectors: Sequence[str] = BUILT_IN_SECTORS,
) -> DataFrame:
    """Count the rows kept and dropped at each stage from extract to counts, per built-in sector, even if empty."""
    # Extract rows produced per publication: biotech has one per inventor country.
    rows_per_publication = {
        sector: F.size(inventor_countries()) if sector == BIOTECH else F.lit(1)
        for sector in sectors
    }
    sector_row_counts = F.array(
        *(
            F.struct(
                F.lit(sector).alias("sector"),
                F.when(F.col(f"in_{sector}"), n).alias("copies"),
            )
            for sector, n in rows_per_publication.items()
        )
    )
    patents = (
        with_patent_number(with_sector_flags(publications, sectors))
        .select("pct_nbr", *EXTRACT_COLUMNS, F.inline(sector_row_counts))
        .filter(F.col("copies") > 0)
        .groupBy("pct_nbr", "sector")
        .agg(
            F.sum("copies").alias("n_source"),
            sum_where(F.col("filing_date").isNull(), "copies").alias("n_undated"),
            key_document_agg().alias("key"),
        )
    )
    has_number = F.col("pct_nbr").isNotNull()
    is_key = has_number & F.col("key").isNotNull()
    has_year = filing_year("key.filing_date").isNotNull()
    n_usable = F.col("n_rows") - F.col("n_unusable")
    funnel = (
        patents.join(compute_share_sums(records), "pct_nbr", "left")
        .groupBy("sector")
        .agg(
            F.sum("n_source").alias("n_source"),
            sum_where(~has_number, "n_source").alias("n_bad_number"),
            sum_where(has_number, "n_undated").alias("n_null_date"),
            sum_where(is_key, F.col("n_source") - F.col("n_undated") - 1).alias(
                "n_duplicate"
            ),
            F.count_if(is_key).alias("n_keys"),
            F.count_if(is_key & F.col("n_rows").isNull()).alias("n_unmatched"),
            sum_where(is_key, "n_rows").alias("n_linked"),
            sum_where(is_key, "n_unusable").alias("n_bad_share"),
            sum_where(is_key & ~has_year, n_usable).alias("n_bad_year"),
            sum_where(is_key & has_year, n_usable).alias("n_counted"),
        )
    )
    all_sectors = publications.sparkSession.range(1).select(
        F.explode(F.lit(list(sectors))).alias("sector")
    )
    return all_sectors.join(funnel, "sector", "left").fillna(0)


def find_key_conflicts(extract: DataFrame, category_column: str) -> DataFrame:
    """Return the patents whose documents have conflicting dates or categories, with the values kept for their key."""
    return (
        filter_valid_keys(with_patent_number(extract))
        .groupBy("pct_nbr")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("filing_date").alias("min_filing_date"),
            F.max("filing_date").alias("max_filing_date"),
            F.size(F.collect_set(category_column)).alias("n_categories"),
            key_document_agg(category_column).alias("key"),
        )
        .filter(
            (F.col("min_filing_date") < F.col("max_filing_date"))
            | (F.col("n_categories") > 1)
        )
        .withColumns(
            {
                "kept_filing_date": F.col("key.filing_date"),
                "kept_category": F.col("key")[category_column],
            }
        )
        .drop("key")
    )


def find_registry_orphans(publications: DataFrame, records: DataFrame) -> DataFrame:
    """Return the registry patents with no matching key in the international publications, with the ``reason``."""
    # Publication status codes for a patent number, from best to worst.
    valid_key, null_date, other_authority = 0, 1, 2
    is_international = F.col("country_code").eqNullSafe(INTERNATIONAL_OFFICE_CODE)
    status = (
        F.when(~is_international, other_authority)
        .when(F.col("filing_date").isNull(), null_date)
        .otherwise(valid_key)
    )
    # The first join infers this filter from the records. Applying it explicitly lets both joins reuse one shuffle.
    keyed_publications = with_patent_number(publications).filter(~is_missing("pct_nbr"))
    best_statuses = keyed_publications.groupBy("pct_nbr").agg(
        F.min(status).alias("standing")
    )
    reason = (
        F.when(F.col("standing") == null_date, "null_date")
        .when(F.col("standing") == other_authority, "other_authority")
        .when(F.col("respelled_standing") == valid_key, "spelling")
        .otherwise("no_publication")
    )
    return (
        records.groupBy("pct_nbr")
        .agg(F.count("*").alias("n_rows"))
        .join(best_statuses, "pct_nbr", "left")
        .filter(~F.col("standing").eqNullSafe(valid_key))
        .withColumn(
            "respelled",
            F.translate(F.trim("pct_nbr"), _LOWER_CASE, _LOWER_CASE.upper()),
        )
        .join(
            best_statuses.toDF("respelled", "respelled_standing"), "respelled", "left"
        )
        .select("pct_nbr", "n_rows", reason.alias("reason"))
    )


def suggest_key_repairs(publications: DataFrame, registry: DataFrame) -> DataFrame:
    """For each patent missing from the registry, count the registry patents that share an application number.

    ``proposed_pct_nbr`` is set when there is exactly one candidate. A placeholder application number can
    be a hot key on both sides, so candidates for a patent's most frequent number are counted without
    being enumerated. Only candidates for its other numbers are enumerated, to find additional matches, and
    only once per distinct set of application numbers.
    """
    records = filter_registry_nulls(registry).selectExpr(
        "pct_nbr", "intl_appln_nr AS application"
    )
    documents = select_patent_documents(publications).selectExpr(
        "pct_nbr", "filing_date", "pct_number AS application"
    )
    distinct_records, (documents, hot_keys) = run_concurrently(
        registry.sparkSession,
        partial(materialize, records.distinct(), "entries"),
        partial(materialize_keyed, documents, "documents", "pct_nbr", "application"),
    )
    candidates = distinct_records.filter("application != ''").withColumnRenamed(
        "pct_nbr", "candidate"
    )
    candidate_counts = candidates.groupBy("application").agg(
        F.count("*").alias("size"), F.min("candidate").alias("first")
    )

    patents = filter_valid_keys(documents).select("pct_nbr").distinct()
    unmatched = materialize(
        patents.join(
            distinct_records.select("pct_nbr").distinct(), "pct_nbr", "left_anti"
        ),
        "unmatched",
    )
    applications = documents.filter("application != ''").drop("filing_date")
    applications = skew_join(
        applications, unmatched, ["pct_nbr"], "left_semi", hot_keys["pct_nbr"]
    ).distinct()
    matches = materialize(
        skew_join(
            applications,
            candidate_counts,
            ["application"],
            hot_keys=hot_keys["application"],
        ),
        "leads",
    )

    application_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "application")) for seed in range(2))
    ).alias("numbers")
    top_application = F.max(F.struct("size", "application", "first")).alias("main")
    primary_matches = materialize(
        matches.groupBy("pct_nbr").agg(top_application, application_set_hash),
        "main-leads",
    )
    representatives = primary_matches.groupBy("numbers", "main").agg(
        F.min("pct_nbr").alias("pct_nbr")
    )
    secondary_matches = (
        skew_join(matches, representatives, ["pct_nbr"], hot_keys=hot_keys["pct_nbr"])
        .filter(F.col("application") != F.col("main.application"))
        .select(
            "numbers",
            "application",
            F.col("main.application").alias("main_application"),
        )
    )
    additional_counts = (
        skew_join(candidates, secondary_matches, ["application"])
        .select("numbers", F.col("main_application").alias("application"), "candidate")
        .join(candidates, ["application", "candidate"], "left_anti")
        .groupBy("numbers")
        .agg(F.count_distinct("candidate").alias("n_added"))
    )
    n_candidates = F.coalesce("main.size", F.lit(0)) + F.coalesce("n_added", F.lit(0))
    return unmatched.join(
        skew_join(primary_matches, additional_counts, ["numbers"], "left"),
        "pct_nbr",
        "left",
    ).select(
        "pct_nbr",
        n_candidates.alias("n_candidates"),
        F.when(n_candidates == 1, F.col("main.first")).alias("proposed_pct_nbr"),
    )


def compare_country_sources(extract: DataFrame, records: DataFrame) -> DataFrame:
    """For each country, count the matched patents that list it in the publications only, the registry only, or both.

    ``extract`` has one row per publication and ``inventor_country``. UK is normalized to GB on both sides.
    """
    documents = with_patent_number(extract)
    linked = semi_join_registry(
        records, filter_valid_keys(documents).select("pct_nbr").distinct()
    )
    registry_countries = linked.select(
        "pct_nbr", unify_britain("ctry_code").alias("country")
    ).distinct()
    registry_countries, n_bytes = materialize_with_size(
        registry_countries, "registered-countries", "pct_nbr"
    )
    publication_countries = documents.select(
        "pct_nbr", unify_britain(non_empty("inventor_country")).alias("country")
    ).dropna()
    matched = lookup_join(
        publication_countries,
        registry_countries.select("pct_nbr"),
        ["pct_nbr"],
        "left_semi",
        n_bytes,
    )
    on_publication = F.col("on_publication")
    in_registry = F.col("in_registry")
    return (
        matched.withColumn("published", F.lit(True))
        .unionByName(registry_countries.withColumn("published", F.lit(False)))
        .groupBy("pct_nbr", "country")
        .agg(
            F.expr("bool_or(published) AS on_publication"),
            F.expr("bool_or(NOT published) AS in_registry"),
        )
        .groupBy("country")
        .agg(
            F.count_if(on_publication & in_registry).alias("n_both"),
            F.count_if(~in_registry).alias("n_publication_only"),
            F.count_if(~on_publication).alias("n_registry_only"),
        )
    )


def compare_inclusive_biotech_counts(
    publications: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute standard and inclusive biotechnology counts in a single pass over each input.

    The inclusive counts also cover publications without an inventor country and treat NA as Namibia.
    """
    version_filters = {
        "standard": F.size(inventor_countries()) > 0,
        "inclusive": F.lit(True),
    }
    date_aggs = [
        F.struct(
            F.lit(version).alias("version"),
            key_document_agg(among=condition)["filing_date"].alias("filing_date"),
        )
        for version, condition in version_filters.items()
    ]
    keys = (
        filter_valid_keys(
            with_patent_number(
                filter_any_code(filter_authority(publications), BIOTECH_RULES)
            )
        )
        .groupBy("pct_nbr")
        .agg(F.array(*date_aggs).alias("dates"))
        .select("pct_nbr", F.inline("dates"))
    )
    is_standard = F.col("version") == "standard"
    return (
        join_country_shares(clean_registry(registry, keep_namibia=True), keys)
        .filter(~(is_standard & (F.col("ctry_code") == NAMIBIA_COUNTRY_CODE)))
        .groupBy(F.col("ctry_code").alias("inventor_country"), "filing_year")
        .agg(
            sum_where(is_standard, "inv_share").alias("fractional_standard"),
            sum_where(~is_standard, "inv_share").alias("fractional_inclusive"),
        )
    )
