"""Machine learning queries over the patent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inventally.models import clusters, inventors
from inventally.models.countries import impute_countries
from inventally.models.themes import assign_patent_themes, count_themes
from inventally.models.titles import predict_groups, titled_patents
from inventally.operators.classification import patent_subclasses
from inventally.operators.sectors import ALL, TECHNOLOGY_SECTORS
from inventally.queries.inputs import Inputs


def ict_group_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ICT groups from titles, training on the classified patents filed before 2020.

    Returns all other patents with a title, so rows with a ``known_category`` can be used to measure accuracy.
    Group 0 means non-ICT.
    """
    return predict_groups(
        titled_patents(Inputs(spark, data_dir).publications), train_before=2020
    )


def inventor_country_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute inventor countries from name and address, training on the patents published before 2021.

    Returns all other records, so rows with a ``known_country`` can be used to measure accuracy.
    """
    return impute_countries(Inputs(spark, data_dir).registry, train_before="WO2021")


def technology_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patents into twenty sectors by their subclasses, as a cross-check on hand-written rules.

    Returns every patent that has a subclass, with its k-means cluster and squared distance to the centroid.
    """
    return clusters.cluster_patents(
        patent_subclasses(Inputs(spark, data_dir).publications)
    )


def inventor_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign inventor IDs to registry records, allowing for initials, misspellings and address changes.

    Records with the same name are linked only if they share a street, an employer, a co-inventor or a town
    where the name is rare. Records without a name have no ID.
    """
    return inventors.disambiguate_inventors(Inputs(spark, data_dir).registry)


def inventor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-time and newly arrived inventors by country and filing year.

    Uses the IDs from ``inventor_disambiguation``, so a spelling variant does not count as a new inventor.
    """
    inputs = Inputs(spark, data_dir)
    return inventors.count_inventor_cohorts(
        inventors.disambiguate_inventors(inputs.registry), inputs.keys(ALL)
    )


def sector_title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from biotechnology and ICT titles and compute their fractional counts by country and year.

    ``theme_words`` describes each topic, and patents with uninformative titles get topic -1. A sector's
    topic counts sum to its standard counts.
    """
    inputs = Inputs(spark, data_dir)
    return count_themes(
        assign_patent_themes(inputs.publications, inputs.keys(*TECHNOLOGY_SECTORS)),
        inputs.records(),
    )
