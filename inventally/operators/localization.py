"""Geographic localization of patent citations (Jaffe, Trajtenberg and Henderson, 1993).

A patent's location weights sum to 1, and the overlap of two patents is the dot product of their weights. A citation's
controls are the patents in the citing patent's cohort (same filing year and first subclass), excluding the citing and
cited patents. Overlap is linear, so it is computed for all controls at once from the cohort's summed weights.

Most patents have a single location. It is denormalized onto their citations, which avoids a join to get the weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.general import sum_where
from inventally.joins import find_hot_keys, materialize_keyed, skew_join
from inventally.operators.citations import citations
from inventally.operators.classification import patent_subclasses
from inventally.operators.counting import filter_valid_year
from inventally.operators.regions import UNKNOWN_REGION, allocate_records_to_regions
from inventally.operators.registry import normalize_uk_to_gb
from inventally.sources.scratch import materialize

_GEO_LEVELS = ("country", "region")
_COHORT_COLUMNS = ("level", "filing_year", "subclass")
# Citations with the same values in these columns have the same lag and number of controls.
_CITATION_GROUP_COLUMNS = (*_COHORT_COLUMNS, "lag_years", "cited_in_cohort")


def citation_localization(
    publications: DataFrame, registry: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the mean overlap of cited patents with their citing patents and controls, by ``level`` and lag.

    The levels are ``country`` and ``region``. Citations with no controls are excluded.
    """
    locations = materialize(
        _annotate_locations(patent_places(publications, registry, regions)),
        "patent-places",
    )
    patents = locations.filter("is_first")
    edges, hot_keys = materialize_keyed(
        _get_citations_with_locations(publications, patents),
        "placed-citations",
        "citing",
        "cited",
    )
    citation_groups = (
        _compute_cohort_overlap(edges, locations, hot_keys)
        .join(
            _compute_citation_overlap(edges, locations, hot_keys),
            list(_CITATION_GROUP_COLUMNS),
            "left",
        )
        .fillna(0.0, ["with_citing", "with_cohort"])
        .join(
            patents.groupBy(*_COHORT_COLUMNS).agg(F.count("*").alias("n_patents")),
            list(_COHORT_COLUMNS),
        )
        .withColumn("n_controls", F.expr("n_patents - 1 - int(cited_in_cohort)"))
        .filter("n_controls > 0")
    )
    control_overlap = F.expr("greatest(with_cohort - with_citing, 0) / n_controls")
    return citation_groups.groupBy("level", "lag_years").agg(
        F.sum("n_citations").alias("n_citations"),
        (F.sum("with_citing") / F.sum("n_citations")).alias("observed_overlap"),
        (F.sum(control_overlap) / F.sum("n_citations")).alias("control_overlap"),
    )


def patent_places(
    publications: DataFrame, registry: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the ``weight`` of each ``place`` per dated, classified patent at both levels. UK is normalized to GB."""
    unpivot_expr = "stack(2, 'country', ctry_code, inv_share, 'region', up_reg_code, regional_share) AS (level, place, share)"
    classified = filter_valid_year(patent_subclasses(publications)).filter(
        "size(subclasses) > 0"
    )
    return (
        normalize_uk_to_gb(allocate_records_to_regions(registry, regions))
        .selectExpr("pct_nbr", unpivot_expr)
        .filter(f"share > 0 AND (level = 'country' OR place != '{UNKNOWN_REGION}')")
        .groupBy("pct_nbr", "level", "place")
        .agg(F.sum("share").alias("weight"))
        .join(
            classified.selectExpr(
                "pct_nbr", "filing_year", "array_min(subclasses) AS subclass"
            ),
            "pct_nbr",
        )
        .withColumn(
            "weight",
            F.col("weight")
            / F.sum("weight").over(Window.partitionBy("pct_nbr", "level")),
        )
    )


def _annotate_locations(locations: DataFrame) -> DataFrame:
    """Add ``is_first`` (true for one row per patent and level) and ``sole_place`` (null for multiple locations)."""
    patent_window = Window.partitionBy("pct_nbr", "level")
    is_single_location = (F.count("*").over(patent_window) == 1) & (
        F.col("weight") == 1
    )
    return locations.withColumns(
        {
            "is_first": F.col("place") == F.min("place").over(patent_window),
            "sole_place": F.when(is_single_location, F.col("place")),
        }
    )


def _get_citations_with_locations(
    publications: DataFrame, patents: DataFrame
) -> DataFrame:
    """Return each citation's grouping columns and each side's ``sole_place``, per level where both are in ``patents``.

    The levels are pivoted into one row per patent for the citation join and unpivoted afterwards.
    """
    agg_exprs = [F.min(name).alias(name) for name in ("filing_year", "subclass")]
    for level in _GEO_LEVELS:
        agg_exprs.append(F.expr(f"any(level = '{level}') AS has_{level}"))
        agg_exprs.append(
            F.expr(f"min(sole_place) FILTER (WHERE level = '{level}') AS {level}")
        )
    stack_args = (
        f"'{name}', citing_has_{name} AND cited_has_{name}, citing_{name}, cited_{name}"
        for name in _GEO_LEVELS
    )
    return (
        citations(publications, patents.groupBy("pct_nbr").agg(*agg_exprs))
        .selectExpr(
            "citing",
            "cited",
            "citing_filing_year AS filing_year",
            "citing_subclass AS subclass",
            "citing_filing_year - cited_filing_year AS lag_years",
            "citing_filing_year = cited_filing_year AND citing_subclass = cited_subclass AS cited_in_cohort",
            f"stack({len(_GEO_LEVELS)}, {', '.join(stack_args)}) AS (level, both_placed, citing_place, cited_place)",
        )
        .filter("both_placed")
        .drop("both_placed")
    )


def _compute_citation_overlap(
    edges: DataFrame, locations: DataFrame, hot_keys: dict[str, list[int]]
) -> DataFrame:
    """Sum the overlap between cited and citing patents for each citation group.

    Overlap is symmetric, so if exactly one side has a single location, it is looked up in the other side's weights.
    """
    same_location = edges.filter("citing_place = cited_place").selectExpr(
        *_CITATION_GROUP_COLUMNS, "1D AS overlap"
    )
    one_multi_location = edges.filter(
        "isnull(citing_place) != isnull(cited_place)"
    ).selectExpr(
        *_CITATION_GROUP_COLUMNS,
        "if(isnull(cited_place), cited, citing) AS other",
        "coalesce(citing_place, cited_place) AS place",
        "1D AS weight",
    )
    both_multi_location = skew_join(
        edges.filter("isnull(citing_place) AND isnull(cited_place)"),
        _select_multi_locations(locations, "citing"),
        ["citing"],
        hot_keys=hot_keys["citing"],
        also_on=["level"],
    ).selectExpr(
        *_CITATION_GROUP_COLUMNS, "cited AS other", "place", "citing_weight AS weight"
    )
    weighted_overlaps = skew_join(
        one_multi_location.unionByName(both_multi_location),
        _select_multi_locations(locations, "other"),
        ["other"],
        hot_keys=hot_keys["citing"] + hot_keys["cited"],
        also_on=["level", "place"],
    ).selectExpr(*_CITATION_GROUP_COLUMNS, "weight * other_weight AS overlap")
    return (
        same_location.unionByName(weighted_overlaps)
        .groupBy(*_CITATION_GROUP_COLUMNS)
        .agg(F.sum("overlap").alias("with_citing"))
    )


def _compute_cohort_overlap(
    edges: DataFrame, locations: DataFrame, hot_keys: dict[str, list[int]]
) -> DataFrame:
    """Count the citations in each group and sum the cited patents' overlap with all other patents in the cohort.

    Citations are pre-aggregated by cited location, or by cited patent if it has multiple locations.
    """
    n_citations = F.count("*").alias("n_citations")
    single_location = (
        edges.filter("cited_place IS NOT NULL")
        .groupBy(*_CITATION_GROUP_COLUMNS, F.col("cited_place").alias("place"))
        .agg(n_citations)
        .withColumns({"is_first": F.lit(True), "cited_weight": F.lit(1.0)})
    )
    citation_counts = (
        edges.filter("cited_place IS NULL")
        .groupBy(*_CITATION_GROUP_COLUMNS, "cited")
        .agg(n_citations)
    )
    multi_location = skew_join(
        citation_counts,
        _select_multi_locations(locations, "cited"),
        ["cited"],
        hot_keys=hot_keys["cited"],
        also_on=["level"],
    )
    multi_location = materialize(multi_location.drop("cited"), "cited-places")

    join_keys = [*_COHORT_COLUMNS, "place"]
    cohort_weights = locations.groupBy(*join_keys).agg(
        F.sum("weight").alias("cohort_weight")
    )
    weight = F.col("n_citations") * F.col("cited_weight")
    self_overlap = sum_where(F.col("cited_in_cohort"), weight * F.col("cited_weight"))
    return (
        skew_join(
            single_location.unionByName(multi_location),
            cohort_weights,
            join_keys,
            "left",
            hot_keys=find_hot_keys(multi_location, *join_keys),
        )
        .groupBy(*_CITATION_GROUP_COLUMNS)
        .agg(
            sum_where(F.col("is_first"), "n_citations").alias("n_citations"),
            (F.sum(weight * F.col("cohort_weight")) - self_overlap).alias(
                "with_cohort"
            ),
        )
    )


def _select_multi_locations(locations: DataFrame, side: str) -> DataFrame:
    """Select the locations of multi-location patents, with columns aliased for one side of a citation."""
    multi_location = locations.filter("sole_place IS NULL")
    return multi_location.selectExpr(
        f"pct_nbr AS {side}", "level", "place", "is_first", f"weight AS {side}_weight"
    )
