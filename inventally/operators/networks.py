"""Group patents into families and inventor networks using connected components."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventally.graphs.components import connected_components, build_star_edges
from inventally.joins import materialize_keyed, skew_join
from inventally.operators.counting import join_country_shares, compute_fractional_counts
from inventally.operators.keys import (
    build_keys_with_attributes,
    select_patent_documents,
)
from inventally.operators.registry import filter_registry_nulls, inventor_hash
from inventally.session import run_concurrently
from inventally.sources.scratch import materialize


def build_patent_families(publications: DataFrame) -> DataFrame:
    """Return every patent with its ``filing_year`` and its family, the patents connected by shared priority filings.

    A family's key is its smallest ``pct_nbr`` and its year is its earliest filing year.
    """
    documents = select_patent_documents(publications)
    priority_claims = documents.select(
        "pct_nbr", F.explode("priority_numbers").alias("priority")
    ).filter("priority != ''")
    patents, (priority_claims, hot_keys) = run_concurrently(
        publications.sparkSession,
        partial(materialize, build_keys_with_attributes(documents), "patents"),
        partial(
            materialize_keyed, priority_claims, "priorities", "pct_nbr", "priority"
        ),
    )
    # A number without a dated document is not a valid patent and must not connect two families.
    priority_claims = skew_join(
        priority_claims,
        patents.select("pct_nbr"),
        ["pct_nbr"],
        "left_semi",
        hot_keys["pct_nbr"],
    )
    components = connected_components(
        build_star_edges(priority_claims, "pct_nbr", "priority", hot_keys["priority"])
    )

    members, hot_components = _with_component(patents, components)
    families = members.groupBy("component").agg(
        F.min("pct_nbr").alias("family_key"),
        F.count("*").alias("family_size"),
        F.min("filing_year").alias("family_year"),
    )
    return skew_join(members, families, ["component"], hot_keys=hot_components).drop(
        "component"
    )


def compute_family_counts(families: DataFrame, records: DataFrame) -> DataFrame:
    """Compute fractional patent and family counts, attributed to each family's earliest filing year.

    ``fractional_families`` counts each family once, split among countries in proportion to their total shares in it.
    """
    country_shares = (
        join_country_shares(records, families)
        .groupBy("family_key", F.col("family_year").alias("filing_year"), "ctry_code")
        .agg(F.sum("inv_share").alias("inv_share"))
        .withColumn(
            "fraction",
            F.col("inv_share")
            / F.sum("inv_share").over(Window.partitionBy("family_key")),
        )
    )
    return compute_fractional_counts(
        country_shares, fractional_families=F.sum("fraction")
    )


def build_inventor_networks(registry: DataFrame) -> DataFrame:
    """Assign every registry patent to a network of patents connected by shared inventors.

    Inventors are identified by exact name and address. A network's key is its smallest ``pct_nbr``.
    """
    hashed_records = filter_registry_nulls(registry).select(
        "pct_nbr", "ctry_code", inventor_hash().alias("inventor")
    )
    records, hot_keys = materialize_keyed(
        hashed_records, "inventor-records", "inventor", "pct_nbr"
    )
    inventor_records = records.filter("inventor IS NOT NULL")
    # An inventor's patents all belong to one network, so count each inventor once, on their smallest pct_nbr.
    inventor_counts = (
        inventor_records.groupBy("inventor")
        .agg(F.min("pct_nbr").alias("pct_nbr"))
        .groupBy("pct_nbr")
        .count()
    )
    patents = records.select("pct_nbr").distinct()
    patents, components = run_concurrently(
        registry.sparkSession,
        partial(
            materialize,
            patents.join(inventor_counts, "pct_nbr", "left").fillna(0),
            "patents",
        ),
        partial(
            connected_components,
            build_star_edges(
                inventor_records, "pct_nbr", "inventor", hot_keys["inventor"]
            ),
        ),
    )

    members, hot_components = _with_component(patents, components)
    network_sizes = members.groupBy("component").agg(
        F.min("pct_nbr").alias("network_key"),
        F.count("*").alias("n_patents"),
        F.sum("count").alias("n_inventors"),
    )
    countries = records.select("pct_nbr", "ctry_code").distinct()
    member_countries = skew_join(
        countries, members, ["pct_nbr"], hot_keys=hot_keys["pct_nbr"]
    )
    country_counts = member_countries.groupBy("component").agg(
        F.count_distinct("ctry_code").alias("n_countries")
    )
    networks = network_sizes.join(country_counts, "component")
    patent_networks = skew_join(
        members.select("pct_nbr", "component"),
        networks,
        ["component"],
        hot_keys=hot_components,
    )
    return patent_networks.drop("component")


def _with_component(
    patents: DataFrame, components: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return the patents with a ``component`` column, and its hot keys. An isolated patent is its own component."""
    labelled = patents.join(
        components.withColumnRenamed("node", "pct_nbr"), "pct_nbr", "left"
    )
    members, hot_keys = materialize_keyed(
        labelled.withColumn("component", F.coalesce("component", "pct_nbr")),
        "members",
        "component",
    )
    return members, hot_keys["component"]
