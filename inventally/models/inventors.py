"""Entity resolution for inventor registry records.

Records are first grouped into *profiles* by name and street, both normalized for case, accents and
punctuation. Profiles with a full name are then linked if they share a match key:

* Street keys: the same street and names at most one typo apart. A name without a comma may be in either order.
* Global keys: the same name tokens and the same employer ("c/o" line), co-inventor or town. The town is used
  only if nobody else there has the family name, because different people often share a name in large towns.

Each connected component is one person. An initial-only profile is then assigned to the matching person at its
street, if the match is unique. Keys are matched by equality instead of pairwise record comparison, which avoids
quadratic cost for common names, shared addresses and large teams.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.general import digest, prevent_filter_pushdown
from inventally.functions.text import non_empty, plain_letters
from inventally.functions.values import is_missing
from inventally.graphs.components import connected_components, build_star_edges
from inventally.graphs.cycles import wedges
from inventally.joins import (
    lookup_join,
    materialize_keyed,
    materialize_with_size,
    skew_join,
)
from inventally.operators.counting import filter_valid_year
from inventally.operators.registry import (
    INVENTOR_KEY_COLUMNS,
    clean_registry,
    normalize_uk_to_gb,
)
from inventally.session import run_concurrently
from inventally.sources.scratch import materialize

_APPLICATION_COLUMNS = ("appln_id", "intl_appln_nr")
_NAME_COLUMNS = ("family", "given", "order_known")
_NICKNAME_PATTERN = r'\([^()]*+\)|"[^"]*+"'
_CARE_OF_PATTERN = r"^\s*c/o\s([^,]*+)"
_NON_INITIAL_PATTERN = r"\S\S"


def build_inventor_profiles(records: DataFrame) -> DataFrame:
    """Add ``family``, ``given``, ``street``, ``town``, ``employer`` and a ``profile`` key (null without a name).

    ``order_known`` is true if the name has a comma; otherwise the first word is provisionally the family name.
    The street is the address line with the most words, preferring lines with a digit. The town is the last line,
    unless that is the street. Records without a street are keyed by patent instead, to avoid merging different
    people with the same name.
    """
    name = F.col("_name")
    address = F.col("_address")
    lines = F.col("_lines")
    family = F.when(name.contains(","), F.substring_index(name, ",", 1)).otherwise(
        F.substring_index(name, " ", 1)
    )
    all_lines = F.transform(
        F.split(F.regexp_replace(address, _CARE_OF_PATTERN, ""), r"[,;|\t\n]"),
        _normalize_separators,
    )
    scored_lines = F.transform(
        lines,
        lambda line: F.struct(
            line.rlike("[0-9]"), F.size(F.split(line, " ")), line.alias("line")
        ),
    )
    last_line = F.try_element_at(lines, F.lit(-1))
    return (
        records.withColumn(
            "_name",
            prevent_filter_pushdown(
                F.trim(
                    F.regexp_replace(_fold_letters("inv_name"), _NICKNAME_PATTERN, "")
                )
            ),
        )
        .withColumn("_address", prevent_filter_pushdown(_fold_letters("address")))
        .withColumn("_lines", prevent_filter_pushdown(F.array_remove(all_lines, "")))
        .withColumns(
            {
                "family": non_empty(_normalize_separators(family)),
                "given": _normalize_separators(
                    name.substr(F.length(family) + 1, F.length(name))
                ),
                "order_known": name.contains(","),
                "street": F.array_max(scored_lines)["line"],
                "employer": non_empty(
                    _normalize_separators(
                        F.regexp_extract(address, _CARE_OF_PATTERN, 1)
                    )
                ),
            }
        )
        .withColumns(
            {
                "town": F.when(last_line != F.col("street"), last_line),
                "profile": F.when(
                    F.isnotnull("family"),
                    digest("family", "given", F.coalesce("street", "pct_nbr")),
                ),
            }
        )
        .drop("_name", "_address", "_lines")
    )


def disambiguate_inventors(registry: DataFrame) -> DataFrame:
    """Return the cleaned registry records with a resolved ``inventor_id``, which is null if the name is missing."""
    name_tokens = F.array_sort(F.split(F.concat_ws(" ", "family", "given"), " "))
    blocking_keys = {
        "full_name": F.xxhash64(name_tokens),
        "team": _co_inventor_key(registry),
    }
    extra_columns = [
        *INVENTOR_KEY_COLUMNS,
        *(name for name in _APPLICATION_COLUMNS if name in registry.columns),
    ]
    profiles = build_inventor_profiles(
        clean_registry(registry, extra_columns)
    ).withColumns(blocking_keys)
    records = materialize(profiles.drop(*_APPLICATION_COLUMNS), "profiles")
    named = records.filter("profile IS NOT NULL")
    street_profiles, global_keys = run_concurrently(
        registry.sparkSession,
        partial(_find_same_street_profiles, named),
        partial(_build_global_match_keys, named),
    )
    match_keys, hot_keys = materialize_keyed(
        _build_street_match_keys(street_profiles).union(global_keys),
        "evidence",
        "token",
    )
    edges = build_star_edges(
        _filter_match_candidates(match_keys, "token"),
        "profile",
        "token",
        hot_keys["token"],
    )
    components = connected_components(edges).toDF("profile", "person")
    resolved_profiles = components.union(_resolve_initials(street_profiles, components))
    id_mapping, n_bytes = materialize_with_size(
        resolved_profiles.filter("person != profile"), "people"
    )
    return lookup_join(records, id_mapping, ["profile"], "left", n_bytes).select(
        "pct_nbr",
        *INVENTOR_KEY_COLUMNS,
        "ctry_code",
        "inv_share",
        F.hex(F.coalesce("person", "profile")).alias("inventor_id"),
    )


def count_inventor_cohorts(inventors: DataFrame, patents: DataFrame) -> DataFrame:
    """Count active inventors, newcomers and arrivals per country and filing year.

    ``inventors`` is the output of ``disambiguate_inventors``. A newcomer has no earlier patents; an
    arrival has earlier patents, but only from other countries. UK is normalized to GB.
    """
    named = (
        normalize_uk_to_gb(inventors)
        .select("pct_nbr", "inventor_id", "ctry_code")
        .dropna()
    )
    named = named.withColumn("inventor_id", digest("inventor_id"))
    year = F.col("filing_year")
    first_year = F.min(year).over(Window.partitionBy("inventor_id"))
    first_year_in_country = F.min(year).over(
        Window.partitionBy("inventor_id", "ctry_code")
    )
    return (
        skew_join(
            named, filter_valid_year(patents).select("pct_nbr", year), ["pct_nbr"]
        )
        .drop("pct_nbr")
        .distinct()
        .withColumn("is_new", year == first_year)
        .withColumn("has_arrived", (year == first_year_in_country) & ~F.col("is_new"))
        .groupBy(F.col("ctry_code").alias("inventor_country"), year)
        .agg(
            F.count("*").alias("n_inventors"),
            F.count_if("is_new").alias("n_newcomers"),
            F.count_if("has_arrived").alias("n_arrivals"),
        )
    )


def _co_inventor_key(registry: DataFrame) -> Column:
    """Return the key shared by a patent's co-inventors, or null for records without an application ID.

    The registry groups those unmatched records under a single patent number. If no record has an application ID,
    unmatched records cannot be identified, so every record gets a key.
    """
    has_application_id = F.lit(False)
    for name in set(_APPLICATION_COLUMNS) & set(registry.columns):
        has_application_id |= ~is_missing(F.col(name).cast("string"))
    return F.when(
        has_application_id | F.lit(registry.filter(has_application_id).isEmpty()),
        F.xxhash64("pct_nbr"),
    )


def _has_full_given_name() -> Column:
    """Check that the given name is more than initials. If the name order is unknown, both parts must be."""
    is_spelled_out = [
        F.col(part).rlike(_NON_INITIAL_PATTERN) for part in ("given", "family")
    ]
    return is_spelled_out[0] & (F.col("order_known") | is_spelled_out[1])


def _explode_name_orders() -> Column:
    """Explode a name into one (``family``, ``given``) row per possible name order."""
    family, given = F.col("family"), F.col("given")
    last_word = F.substring_index(given, " ", -1)
    other_words = F.trim(
        F.concat_ws(" ", family, F.left(given, F.length(given) - F.length(last_word)))
    )
    may_be_reversed = ~F.col("order_known") & last_word.rlike(_NON_INITIAL_PATTERN)
    name_orders = F.array(
        F.when(
            ~may_be_reversed | family.rlike(_NON_INITIAL_PATTERN),
            F.struct(family, given),
        ),
        F.when(
            may_be_reversed,
            F.struct(last_word.alias("family"), other_words.alias("given")),
        ),
    )
    return F.inline(F.array_compact(name_orders))


def _find_same_street_profiles(named: DataFrame) -> DataFrame:
    """Return profiles that share a street with another profile, with one row per possible name order."""
    candidates = _filter_match_candidates(
        named.select("profile", "street", *_NAME_COLUMNS), "street"
    )
    exploded = candidates.select(
        "profile",
        "street",
        _has_full_given_name().alias("in_full"),
        _explode_name_orders(),
    )
    return materialize(exploded.distinct(), "neighbours")


def _filter_unique_in_town(candidates: DataFrame, all_profiles: DataFrame) -> DataFrame:
    """Keep candidates whose family name occurs with only one given name in their town.

    All name orders and spelling variants are considered; otherwise a typo would make a common name look rare.
    Variants from other profiles are only relevant when they match a candidate's.
    """

    def explode_family_keys(rows: DataFrame) -> DataFrame:
        exploded = rows.filter("town IS NOT NULL").select(
            "profile", "full_name", "town", _explode_name_orders()
        )
        family_keys = F.transform(
            _deletion_variants(F.col("family")),
            lambda variant: F.xxhash64("town", variant),
        )
        return exploded.withColumn("clan", F.explode(family_keys))

    candidates, town_bytes = materialize_with_size(
        candidates.distinct(), "namesakes", "town"
    )
    town_profiles = lookup_join(
        all_profiles,
        candidates.select("town").distinct(),
        ["town"],
        "left_semi",
        town_bytes,
    )
    candidate_keys, key_bytes = materialize_with_size(
        explode_family_keys(candidates).select("clan").distinct(), "own-clans"
    )
    matches = lookup_join(
        explode_family_keys(town_profiles).select("clan", "given"),
        candidate_keys,
        ["clan"],
        "left_semi",
        key_bytes,
    )
    ambiguous_keys, n_bytes = materialize_with_size(
        _find_multi_value_blocks(matches, "clan", "given"), "clans"
    )
    flagged = lookup_join(
        explode_family_keys(candidates), ambiguous_keys, ["clan"], "left", n_bytes
    )
    return (
        flagged.groupBy("profile", "full_name", "town")
        .agg(F.count("varied").alias("n"))
        .filter("n = 0")
    )


def _build_street_match_keys(street_profiles: DataFrame) -> DataFrame:
    """Build match keys for full names at the same street that are at most one typo apart.

    A given name's first and last letters must match, to distinguish Mario from Maria and Dario. A single typo
    leaves the other name part unchanged, so variants are only generated when another profile at the street
    shares that part.
    """
    family, given = F.col("family"), F.col("given")

    def explode_match_keys(exact_column: str, keys: Column) -> DataFrame:
        candidates = _filter_match_candidates(
            street_profiles.filter("in_full"), "street", exact_column
        )
        return candidates.select("profile", F.explode(keys).alias("token"))

    family_keys = F.transform(
        _deletion_variants(family),
        lambda variant: digest("street", variant, given, F.lit("family")),
    )
    given_keys = F.transform(
        _deletion_variants(given, spared=1),
        lambda variant: digest("street", family, variant),
    )
    return explode_match_keys("given", family_keys).union(
        explode_match_keys("family", given_keys)
    )


def _build_global_match_keys(named: DataFrame) -> DataFrame:
    """Build match keys that combine the full name with a town, employer or co-inventor.

    Most names repeat in a large registry, so town and employer candidates are first narrowed to profiles that
    share both the name and that attribute.
    """
    fully_named = named.filter(_has_full_given_name())

    def build_match_keys(rows: DataFrame, attribute: str) -> DataFrame:
        match_key = digest(
            F.hex("full_name"), F.lit(attribute), F.col(attribute).cast("string")
        )
        return rows.select("profile", match_key.alias("token"))

    town_profiles = fully_named.select("profile", *_NAME_COLUMNS, "full_name", "town")
    town_matches, employer_matches, co_inventor_wedges = run_concurrently(
        named.sparkSession,
        lambda: _filter_unique_in_town(
            _filter_match_candidates(town_profiles, "full_name", "town"), town_profiles
        ),
        partial(
            _filter_match_candidates,
            fully_named.select("profile", "full_name", "employer"),
            "full_name",
            "employer",
        ),
        partial(wedges, fully_named.filter("team IS NOT NULL"), "full_name", "team"),
    )
    address_keys = build_match_keys(town_matches, "town").union(
        build_match_keys(employer_matches, "employer")
    )
    return address_keys.union(
        build_match_keys(
            fully_named.join(co_inventor_wedges, ["full_name", "team"]), "wedge"
        )
    ).distinct()


def _resolve_initials(street_profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Resolve ``person`` for initial-only profiles.

    If no full name matches, profiles with a matching street, family name and initial are treated as one person.
    """
    initial = F.substring("given", 1, 1)
    match_keys = F.transform(
        _deletion_variants(F.col("family")),
        lambda variant: digest("street", variant, initial),
    )
    candidates = _filter_match_candidates(
        street_profiles.withColumn("initial", initial),
        "street",
        "initial",
        one_of_them="NOT in_full",
    )
    keyed_profiles = candidates.join(components, "profile", "left").select(
        "profile",
        F.expr("coalesce(person, if(in_full, profile, NULL)) AS person"),
        F.explode(match_keys).alias("door"),
    )
    keyed_profiles, hot_keys = materialize_keyed(keyed_profiles, "bearers", "door")
    matches = keyed_profiles.groupBy("door").agg(
        *map(F.expr, ("min(person) first", "max(person) last", "min(profile) any"))
    )
    return (
        skew_join(
            keyed_profiles.filter("person IS NULL"),
            matches,
            ["door"],
            hot_keys=hot_keys["door"],
        )
        .groupBy("profile")
        .agg(
            F.expr(
                "if(min(first) <=> max(last), coalesce(min(first), min(any)), NULL) AS person"
            )
        )
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that checks whether ``column`` has more than one distinct value."""
    return F.min(F.xxhash64(column)) < F.max(F.xxhash64(column))


def _find_multi_value_blocks(
    rows: DataFrame, blocking_key: str, column: str
) -> DataFrame:
    return (
        rows.groupBy(blocking_key)
        .agg(_has_multiple_values(column).alias("varied"))
        .filter("varied")
    )


def _filter_match_candidates(
    rows: DataFrame, *columns: str, one_of_them: str = "true"
) -> DataFrame:
    """Keep rows that match another profile on all ``columns``.

    At least one row in each block must satisfy the SQL predicate ``one_of_them``. Only hashes are shuffled to
    find the blocks. A collision between block hashes can add false positives but never drops a match.
    """
    keyed_rows = rows.dropna(subset=list(columns)).withColumn(
        "block", F.xxhash64(*columns)
    )
    blocks = keyed_rows.groupBy("block").agg(
        (_has_multiple_values("profile") & F.bool_or(F.expr(one_of_them))).alias(
            "is_shared"
        )
    )
    shared_blocks, n_bytes = materialize_with_size(
        blocks.filter("is_shared").select("block"), "shared"
    )
    return lookup_join(keyed_rows, shared_blocks, ["block"], "left_semi", n_bytes).drop(
        "block"
    )


def _deletion_variants(name: Column, spared: int = 0) -> Column:
    """Return ``name`` and its single-character deletions, preserving ``spared`` characters at each end.

    Names that are one edit apart share a variant.
    """
    length = F.length(name)
    positions = F.filter(
        F.sequence(F.lit(0), length),
        lambda pos: (pos > spared) & (pos <= length - spared),
    )
    return F.array_append(
        F.transform(positions, lambda pos: F.overlay(name, F.lit(""), pos, F.lit(1))),
        name,
    )


def _fold_letters(column: str) -> Column:
    return F.when(~is_missing(column), plain_letters(column))


def _normalize_separators(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))
