"""Queries for citations, patent families and inventor networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators import citations, localization, networks
from inventally.operators.sectors import ALL, BIOTECH, BUILT_IN_SECTORS
from inventally.plans.quality_table import write_quality_table
from inventally.queries.inputs import Inputs
from inventally.sources.scratch import materialize, create_scratch_path


def citation_weighted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute biotechnology and ICT counts weighted by each patent's forward citations within five years.

    ``fractional_citations`` multiplies each share by the citation count, and ``cited_patents`` counts only
    patents with at least one such citation.
    """
    inputs = Inputs(spark, data_dir)
    keys = materialize(
        inputs.keys(*BUILT_IN_SECTORS).select("sector", "pct_nbr", "filing_year"),
        "keys",
    )
    all_patent_keys = keys.filter(F.col("sector") == ALL)
    sector_keys = keys.filter(F.col("sector") != ALL)
    return citations.compute_citation_weighted_counts(
        inputs.publications, inputs.records(), all_patent_keys, sector_keys
    )


def citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure knowledge flows as citations between the inventor countries of citing and cited patents.

    ``fractional_citations`` weights each citation by the product of the two countries' shares.
    """
    inputs = Inputs(spark, data_dir)
    return citations.compute_citation_flows(
        inputs.publications, inputs.records(), inputs.keys(ALL)
    )


def citation_localization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure country and region overlap between citing and cited inventors, by citation lag in years.

    ``control_overlap`` is the same metric for other patents with the citing patent's year and first subclass.
    Any excess in ``observed_overlap`` is not explained by the technology's geographic concentration.
    """
    inputs = Inputs(spark, data_dir)
    return localization.citation_localization(
        inputs.publications, inputs.registry, inputs.inventor_regions
    )


def patent_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patent's scope, reach and citations relative to its sector and year, and write the table.

    ``quality_index`` ranges from 0 towards 1, and ``breakthrough`` flags the top 1% by citations.
    """
    return write_quality_table(
        Inputs(spark, data_dir).publications, create_scratch_path(spark, "research")
    )


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's PageRank in the citation graph.

    ``score`` is the result of twenty iterations with a damping factor of 0.85, and has a mean of 1.
    """
    inputs = Inputs(spark, data_dir)
    return citations.compute_citation_pagerank(inputs.publications, inputs.keys(ALL))


def biotech_citation_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of the shortest citation path from each patent to a biotechnology patent.

    ``hops`` is 0 for biotechnology patents and null if no path exists.
    """
    inputs = Inputs(spark, data_dir)
    return citations.compute_citation_distance(
        inputs.publications, inputs.keys(ALL), inputs.keys(BIOTECH)
    )


def patent_originality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the technological diversity of each patent's backward and forward citations.

    Both metrics range from 0 (a single subclass) towards 1, and are null if there are no such citations.
    """
    return citations.compute_patent_originality(Inputs(spark, data_dir).publications)


def patent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patents into families by shared priority filings.

    Membership is transitive. Each row has the family's lowest patent number, size and first filing year.
    """
    return networks.build_patent_families(Inputs(spark, data_dir).publications).drop(
        "filing_year"
    )


def family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional counts of patent families, counting each family once in its first filing year.

    Comparing ``fractional_patents`` with ``fractional_families`` shows which countries file several patents
    per invention.
    """
    inputs = Inputs(spark, data_dir)
    return networks.compute_family_counts(
        networks.build_patent_families(inputs.publications), inputs.records()
    )


def inventor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patents into networks by shared inventors, with the countries that each network spans.

    Inventors are matched on exact name and address; see ``inventor_disambiguation`` for fuzzy matching.
    """
    return networks.build_inventor_networks(Inputs(spark, data_dir).registry)
