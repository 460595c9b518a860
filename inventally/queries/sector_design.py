"""Queries for running user-defined sectors and for developing and validating sector definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators import classification, rules
from inventally.operators.keys import get_sector_members
from inventally.operators.sectors import TECHNOLOGY_SECTORS
from inventally.plans.rule_run import RuleRun
from inventally.queries.inputs import Inputs
from inventally.sources.scratch import create_scratch_path


def rule_sector_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the publications for every sector in the rule table, with the deciding rule and category.

    Returns one row per publication and matching sector. Exclusions apply to individual codes, not to the
    whole publication.
    """
    inputs = Inputs(spark, data_dir)
    return rules.build_rule_sector_extract(inputs.publications, inputs.sector_rules)


def rule_sectors_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fractional counts for every sector in the rule table, with outputs named by sector.

    Keys, joins and counts follow the main job's conventions, and each sector's rules apply independently.
    """
    return _create_rule_run(spark, data_dir).write_counts(
        create_scratch_path(spark, "rule-run")
    )


def category_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fractional counts for every category in the rule table, using filesystem-safe names.

    Categories with the same ``slug`` share a directory but keep separate rows.
    """
    return _create_rule_run(spark, data_dir).write_categories(
        create_scratch_path(spark, "rule-run")
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage statistics per rule to identify unused and shadowed rules.

    ``n_codes`` and ``n_publications`` count raw matches; ``n_decided`` counts the publications whose category
    was assigned by the rule.
    """
    inputs = Inputs(spark, data_dir)
    return rules.compute_rule_usage(inputs.publications, inputs.sector_rules)


def sector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patents shared by each pair of built-in or user-defined (``user:``) sectors.

    Summing sector totals would double-count these patents. Returns one row per overlapping pair, with both
    sector sizes and the Jaccard index.
    """
    inputs = Inputs(spark, data_dir)
    built_in = get_sector_members(inputs.publications, TECHNOLOGY_SECTORS)
    user_defined = rules.get_rule_sector_members(
        inputs.publications, inputs.sector_rules
    )
    return classification.compute_sector_overlap(
        built_in.union(
            user_defined.select(F.concat(F.lit("user:"), "sector"), "pct_nbr")
        )
    )


def ict_strict_prefix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the publications that would change ICT group if loose prefixes had to match whole main groups.

    The prefix ``1`` also matches main groups 10 to 19, so some rules shadow later ones. Returns one row per
    pair of current and strict group, where 0 means no group.
    """
    return classification.compute_strict_prefix_impact(
        Inputs(spark, data_dir).publications
    )


def biotech_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest codes outside the biotechnology rules that mostly occur on biotechnology patents.

    ``confidence`` is the biotechnology fraction of a code's patents, and ``lift`` compares it with that
    fraction among all patents.
    """
    return classification.suggest_codes(Inputs(spark, data_dir).publications)


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent codes that neither the biotechnology nor the ICT sector covers.

    Returns codes that account for at least 0.2% of the uncovered entries. Despite the query name, the counts
    are exact.
    """
    return classification.find_frequent_uncovered_codes(
        Inputs(spark, data_dir).publications
    )


def subclass_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of subclasses on the same patent.

    Returns one row per observed pair, with the first filing year in which it occurred.
    """
    return classification.compute_subclass_cooccurrence(
        Inputs(spark, data_dir).publications
    )


def _create_rule_run(spark: SparkSession, data_dir: str) -> RuleRun:
    inputs = Inputs(spark, data_dir)
    return RuleRun(inputs.publications, inputs.records(), inputs.sector_rules)
