"""Co-invention and patent ownership metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.general import rounded_desc
from inventally.graphs.neighbours import find_nearest_neighbours
from inventally.joins import find_hot_keys, skew_join
from inventally.operators.classification import patent_subclasses
from inventally.operators.counting import (
    aggregate_country_shares,
    join_country_shares,
    filter_valid_year,
    compute_fractional_counts,
)
from inventally.operators.keys import select_patent_documents
from inventally.operators.pairs import explode_pairs
from inventally.operators.registry import normalize_uk_to_gb
from inventally.operators.weighting import get_party_countries, split_shares_by_country


def count_coinvention_pairs(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Count co-invented patents per country pair, sector and year. UK is normalized to GB.

    ``pair_weight`` sums the products of the two countries' shares.
    """
    multi_country_patents = (
        aggregate_country_shares(normalize_uk_to_gb(records))
        .groupBy("pct_nbr")
        .agg(
            F.sort_array(F.collect_list(F.struct("ctry_code", "inv_share"))).alias(
                "countries"
            )
        )
        .filter(F.size("countries") > 1)
        .join(filter_valid_year(keys), "pct_nbr")
    )
    return (
        explode_pairs(multi_country_patents, "countries")
        .groupBy(
            "sector",
            "filing_year",
            F.expr("a.ctry_code AS country_a"),
            F.expr("b.ctry_code AS country_b"),
        )
        .agg(
            F.count("*").alias("n_patents"),
            F.sum(F.col("a.inv_share") * F.col("b.inv_share")).alias("pair_weight"),
        )
    )


def compute_ownership_flows(
    publications: DataFrame, records: DataFrame, keys: DataFrame
) -> DataFrame:
    """Compute fractional counts by inventor and applicant country, split equally among applicant countries."""
    owner_countries = get_party_countries(publications, "assignee_harmonized")
    split_shares = split_shares_by_country(
        join_country_shares(normalize_uk_to_gb(records), keys),
        owner_countries,
        "owner_country",
    )
    return compute_fractional_counts(
        split_shares, by=["sector", "owner_country"]
    ).select(
        "sector",
        "filing_year",
        "inventor_country",
        "owner_country",
        "fractional_patents",
    )


def get_patent_applicants(publications: DataFrame) -> DataFrame:
    """Return one row per patent and distinct ``applicant`` across all its documents.

    Names are trimmed and upper-cased. Applicants per patent are unbounded, so they are not collected into an array.
    """
    return (
        select_patent_documents(publications, names="assignee_harmonized.name")
        .select("pct_nbr", F.explode("names").alias("name"))
        .filter(F.trim("name") != "")
        .select("pct_nbr", F.upper(F.trim("name")).alias("applicant"))
        .distinct()
    )


def get_top_applicants(
    publications: DataFrame, keys: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` applicants per sector, splitting jointly owned patents equally among their owners."""
    documents = select_patent_documents(publications)
    applicants = get_patent_applicants(publications)
    patents = (
        filter_valid_year(keys)
        .select("pct_nbr", "sector")
        .join(applicants.groupBy("pct_nbr").count(), "pct_nbr")
    )
    rank_window = Window.partitionBy("sector").orderBy(
        rounded_desc("fractional_patents"), "applicant"
    )
    return (
        skew_join(
            applicants,
            patents,
            ["pct_nbr"],
            hot_keys=find_hot_keys(documents, "pct_nbr"),
        )
        .groupBy("sector", "applicant")
        .agg(
            F.sum(1 / F.col("count")).alias("fractional_patents"),
            F.count("*").alias("n_patents"),
        )
        .withColumn("applicant_rank", F.row_number().over(rank_window))
        .filter(F.col("applicant_rank") <= n)
        .select(
            "sector", "applicant", "applicant_rank", "fractional_patents", "n_patents"
        )
    )


def applicant_rivals(publications: DataFrame, n: int = 10) -> DataFrame:
    """Find each applicant's ``n`` nearest rivals by technological proximity (Jaffe, 1986).

    A portfolio counts an applicant's patents with a filing year per subclass; jointly owned patents count in full.
    ``proximity`` is the cosine similarity of two portfolios. Pairs that share no subclass are excluded.
    """
    patents = filter_valid_year(patent_subclasses(publications)).select(
        "pct_nbr", "subclasses"
    )
    hot_keys = find_hot_keys(select_patent_documents(publications), "pct_nbr")
    portfolios = (
        skew_join(
            get_patent_applicants(publications), patents, ["pct_nbr"], hot_keys=hot_keys
        )
        .selectExpr("applicant AS item", "explode(subclasses) AS feature")
        .groupBy("item", "feature")
        .count()
    )
    rivals = find_nearest_neighbours(portfolios, n)
    return rivals.toDF(
        "applicant", "rival", "rival_rank", "proximity", "n_shared_subclasses"
    )
