"""Classification code analyses for maintaining sector definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.definitions import BIOTECH_RULES, ICT_TAXONOMY, CodeGroup, CodeRule
from inventally.functions.codes import (
    any_code_matches,
    classify_code,
    matches_rules,
    primary_category,
    subclass_of,
)
from inventally.functions.general import prevent_filter_pushdown
from inventally.joins import find_hot_keys, skew_join
from inventally.operators.keys import (
    build_keys_with_attributes,
    select_patent_documents,
)
from inventally.operators.pairs import explode_pairs, with_marginal_counts
from inventally.operators.sectors import IPC_CODES, filter_authority
from inventally.session import run_concurrently
from inventally.sources.scratch import materialize


def code_frequencies(publications: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct non-null ``code``."""
    codes = publications.select(F.explode(IPC_CODES).alias("code")).dropna()
    return codes.groupBy("code").agg(F.count("*").alias("n_entries"))


def classify_distinct_codes(
    publications: DataFrame, taxonomy: Sequence[CodeGroup] = ICT_TAXONOMY
) -> DataFrame:
    """Map each code in use to its taxonomy group. Aggregating first means each code is classified once."""
    group = classify_code("code", taxonomy).alias("ict_group")
    return code_frequencies(publications).select("code", group, "n_entries")


def find_frequent_uncovered_codes(
    publications: DataFrame, min_per_mille: int = 2
) -> DataFrame:
    """Find the most frequent codes in international publications that neither built-in sector covers.

    Codes have low cardinality relative to the row count, so map-side counting is as cheap as a sketch, and exact.
    """
    code = F.col("code")
    is_uncovered = (
        (code != "")
        & ~matches_rules(code, BIOTECH_RULES)
        & classify_code(code, ICT_TAXONOMY).isNull()
    )
    frequencies = materialize(
        code_frequencies(filter_authority(publications)), "code-frequencies"
    ).filter(is_uncovered)
    total = frequencies.agg(F.sum("n_entries")).scalar()
    return frequencies.select(
        code, F.col("n_entries").alias("approx_entries"), total.alias("total_entries")
    ).filter(F.col("approx_entries") * 1000 >= F.col("total_entries") * min_per_mille)


def to_strict_taxonomy(taxonomy: Sequence[CodeGroup]) -> tuple[CodeGroup, ...]:
    """Append a slash to each bare main group prefix, so that ``1`` no longer matches ``15/00``."""

    def to_strict_rules(rules: Sequence[CodeRule]) -> tuple[CodeRule, ...]:
        return tuple(
            replace(
                rule,
                prefixes=tuple(
                    prefix if "/" in prefix else f"{prefix}/"
                    for prefix in rule.prefixes
                ),
            )
            for rule in rules
        )

    return tuple(
        replace(
            group,
            include=to_strict_rules(group.include),
            exclude=to_strict_rules(group.exclude),
        )
        for group in taxonomy
    )


def compute_strict_prefix_impact(
    publications: DataFrame, taxonomy: Sequence[CodeGroup] = ICT_TAXONOMY
) -> DataFrame:
    """Count international publications by category under the original and strict taxonomies; 0 is unclassified."""
    taxonomies = {
        "loose_category": taxonomy,
        "strict_category": to_strict_taxonomy(taxonomy),
    }
    categories = [
        F.coalesce(primary_category(IPC_CODES, groups), F.lit(0)).alias(name)
        for name, groups in taxonomies.items()
    ]
    return (
        filter_authority(publications)
        .groupBy(*categories)
        .agg(F.count("*").alias("n_publications"))
    )


def patent_subclasses(publications: DataFrame) -> DataFrame:
    """Return each patent with its ``filing_year`` and the sorted distinct ``subclasses`` of all its documents."""
    prefixes = F.array_distinct(
        F.transform("codes", lambda code: F.substring(code, 1, 4))
    )
    entries = select_patent_documents(publications, codes=IPC_CODES).withColumn(
        "start", F.explode_outer(prefixes)
    )
    return build_keys_with_attributes(
        entries, subclasses=F.sort_array(F.collect_set(subclass_of("start")))
    )


def compute_subclass_cooccurrence(publications: DataFrame) -> DataFrame:
    """Count subclass pairs that occur on the same patent, with their lift and first filing year."""
    aggregations = (
        F.sum("n_patents").alias("n_patents"),
        F.min("first_year").alias("first_year"),
    )
    patents = patent_subclasses(publications).filter(F.size("subclasses") > 0)
    combinations = materialize(
        patents.select(
            "subclasses",
            F.lit(1).alias("n_patents"),
            F.col("filing_year").alias("first_year"),
        )
        .groupBy("subclasses")
        .agg(*aggregations),
        "subclass-combinations",
    )
    total_patents = combinations.agg(F.sum("n_patents")).scalar()
    pairs = (
        explode_pairs(combinations, "subclasses", with_self=True)
        .groupBy("a", "b")
        .agg(*aggregations)
    )
    return with_marginal_counts(pairs, "n_patents").select(
        F.col("a").alias("subclass_a"),
        F.col("b").alias("subclass_b"),
        "n_patents",
        (F.col("n_patents") / F.col("n_a") * total_patents / F.col("n_b")).alias(
            "lift"
        ),
        "first_year",
    )


def compute_sector_overlap(keys: DataFrame) -> DataFrame:
    """Compute the sizes, shared patent count and Jaccard index of each overlapping pair of sectors in ``keys``."""
    memberships = keys.groupBy("pct_nbr").agg(
        F.sort_array(F.collect_set("sector")).alias("sectors")
    )
    pairs = (
        explode_pairs(memberships.groupBy("sectors").count(), "sectors", with_self=True)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_shared"))
    )
    return with_marginal_counts(pairs, "n_shared").select(
        F.col("a").alias("sector_a"),
        F.col("b").alias("sector_b"),
        "n_a",
        "n_b",
        "n_shared",
        (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias(
            "jaccard"
        ),
    )


def suggest_codes(
    publications: DataFrame,
    rules: Sequence[CodeRule] = BIOTECH_RULES,
    min_patents: int = 2,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Suggest codes that do not match the biotechnology rules but mostly occur on patents that do."""
    documents = select_patent_documents(publications, codes=IPC_CODES)
    flagged = documents.withColumn(
        "inside", prevent_filter_pushdown(any_code_matches("codes", rules))
    )
    patents, hot_keys = run_concurrently(
        publications.sparkSession,
        partial(
            materialize,
            build_keys_with_attributes(flagged, inside=F.bool_or("inside")).drop(
                "filing_year"
            ),
            "patents",
        ),
        partial(find_hot_keys, documents, "pct_nbr"),
    )
    base_rate = patents.agg(F.avg(F.col("inside").cast("double"))).scalar()
    codes = documents.select("pct_nbr", F.explode("codes").alias("code"))
    unmatched_codes = codes.filter(
        (F.col("code") != "") & ~matches_rules("code", rules)
    )
    return (
        skew_join(unmatched_codes, patents, ["pct_nbr"], hot_keys=hot_keys)
        .distinct()
        .groupBy("code")
        .agg(F.count("*").alias("n_patents"), F.count_if("inside").alias("n_biotech"))
        .withColumn("confidence", F.col("n_biotech") / F.col("n_patents"))
        .filter(
            (F.col("n_biotech") >= min_patents)
            & (F.col("confidence") >= min_confidence)
        )
        .withColumn("lift", F.col("confidence") / base_rate)
    )
