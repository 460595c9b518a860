"""Classify publications into any number of sectors at once, using a table of code rules.

A rule has ``rule_id`` (lower takes precedence), ``sector``, ``category``, ``subclass``,
``group_prefix``, ``skip_zeros`` and ``is_exclusion``. A rule *matches* a code by string comparison. It *applies*
to a matched code if it is not an exclusion and the code matches no exclusion of the same sector and category.

Codes have low cardinality, so the rules are evaluated once per distinct code and the results are
joined back to the publications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.codes import matches_stored_rule
from inventally.joins import lookup_join, materialize_with_size, size_in_bytes
from inventally.operators.keys import build_keys, filter_valid_keys, with_patent_number
from inventally.operators.sectors import IPC_CODES, filter_authority
from inventally.schemas import EXTRACT_COLUMNS
from inventally.sources.scratch import ROW_ID_COLUMNS, with_row_id


def match_rules(codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per ``code`` and matching rule; ``decides`` flags its first applicable rule in each sector.

    Codes and rules are equi-joined on a prefix whose length is that of the shortest subclass.
    """
    prefix_length, n_bytes = rules.agg(
        F.min(F.length("subclass")), size_in_bytes(rules)
    ).first()
    prefixes = {
        column: F.substring(column, 1, prefix_length or 0)
        for column in ("code", "subclass")
    }
    codes = codes.withColumn("stem", prefixes["code"])
    rules = rules.withColumn("stem", prefixes["subclass"])
    is_excluded = F.bool_or("is_exclusion").over(
        Window.partitionBy("code", "sector", "category")
    )
    min_rule_id = F.min("fitted").over(Window.partitionBy("code", "sector"))
    return (
        lookup_join(codes, rules, ["stem"], n_bytes=n_bytes)
        .filter(
            matches_stored_rule(
                *map(F.col, ("code", "subclass", "group_prefix", "skip_zeros"))
            )
        )
        .withColumn("fitted", F.when(~is_excluded, F.col("rule_id")))
        .select(
            "code",
            "rule_id",
            "sector",
            "category",
            min_rule_id.eqNullSafe(F.col("rule_id")).alias("decides"),
        )
    )


def build_rule_sector_extract(publications: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per international publication and matching sector, with the lowest applicable ``rule_id``."""
    return (
        _join_first_matching_rules(
            with_row_id(filter_authority(publications)), rules, *ROW_ID_COLUMNS
        )
        .groupBy(*ROW_ID_COLUMNS, "sector", *EXTRACT_COLUMNS)
        .agg(
            F.min_by("category", "rule_id").alias("category"),
            F.min("rule_id").alias("rule_id"),
        )
        .drop(*ROW_ID_COLUMNS)
    )


def build_rule_sector_keys(publications: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the keys of all sectors in ``rules``, each with the ``rule_id`` and ``category`` of its deciding rule.

    Key deduplication also selects the lowest ``rule_id``, so the extract does not need to be built first.
    """
    return build_keys(
        _join_first_matching_rules(filter_authority(publications), rules),
        ["rule_id", "category"],
        ["sector"],
    )


def get_rule_sector_members(publications: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``sector`` and ``pct_nbr`` of ``build_rule_sector_keys``, keeping duplicates to avoid a shuffle."""
    documents = with_patent_number(
        _join_first_matching_rules(filter_authority(publications), rules)
    )
    return filter_valid_keys(documents).select("sector", "pct_nbr")


def compute_rule_usage(publications: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the distinct codes and publications each rule matches, and the publications it is the deciding rule for.

    A rule with no matches is unused. A rule that matches but is never selected is shadowed or is an exclusion.
    """
    codes = with_row_id(filter_authority(publications)).select(
        *ROW_ID_COLUMNS, F.explode(IPC_CODES).alias("code")
    )
    matches, n_bytes = _materialize_rule_matches(codes, rules)
    deciding_rule_id = F.min(F.when(F.col("decides"), F.col("rule_id")))
    publication_matches = (
        lookup_join(codes, matches, ["code"], n_bytes=n_bytes)
        .groupBy(*ROW_ID_COLUMNS, "sector")
        .agg(
            F.collect_set("rule_id").alias("matched"),
            deciding_rule_id.alias("deciding"),
        )
        .select("sector", F.explode("matched").alias("rule_id"), "deciding")
        .selectExpr("rule_id", "sector", "rule_id <=> deciding AS decided")
    )
    return (
        rules.select("rule_id", "sector")
        .unionByName(
            matches.select("rule_id", "sector", "code"), allowMissingColumns=True
        )
        .unionByName(publication_matches, allowMissingColumns=True)
        .groupBy("rule_id", "sector")
        .agg(
            F.count("code").alias("n_codes"),
            F.count("decided").alias("n_publications"),
            F.count_if("decided").alias("n_decided"),
        )
    )


def _join_first_matching_rules(
    publications: DataFrame, rules: DataFrame, *extra_columns: str
) -> DataFrame:
    """Explode the publications' codes and join each to its first applicable rule in every sector that has one."""
    codes = publications.select(
        *extra_columns, *EXTRACT_COLUMNS, F.explode(IPC_CODES).alias("code")
    )
    matches, n_bytes = _materialize_rule_matches(codes, rules)
    return lookup_join(codes, matches.filter("decides"), ["code"], n_bytes=n_bytes)


def _materialize_rule_matches(
    codes: DataFrame, rules: DataFrame
) -> tuple[DataFrame, int]:
    return materialize_with_size(
        match_rules(codes.select("code").distinct(), rules), "rule-matches"
    )
