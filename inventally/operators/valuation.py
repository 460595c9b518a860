"""Score individual patents on scope, geographic coverage and citations, relative to their sector and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventally.joins import lookup_join, materialize_with_size
from inventally.operators.citations import count_citations
from inventally.operators.classification import patent_subclasses
from inventally.operators.weighting import get_patent_offices
from inventally.sources.scratch import materialize

MEASURES = ("n_subclasses", "n_offices", "n_cited", "n_timely_citing")
BREAKTHROUGH_PERCENT = 1

_COHORT_COLUMNS = ("sector", "filing_year")


def compute_patent_measures(publications: DataFrame) -> DataFrame:
    """Count each patent's subclasses, national offices, backward citations and timely forward citations (0 if none)."""
    patents = materialize(
        patent_subclasses(publications).selectExpr(
            "pct_nbr", "filing_year", "size(subclasses) AS n_subclasses"
        ),
        "patents",
    )
    office_counts = get_patent_offices(publications).selectExpr(
        "pct_nbr", "size(offices) AS n_offices"
    )
    return (
        patents.join(office_counts, "pct_nbr", "left")
        .join(count_citations(publications, patents), "pct_nbr", "left")
        .select("pct_nbr", *MEASURES)
        .fillna(0)
    )


def quality_index(keys: DataFrame, measures: DataFrame) -> DataFrame:
    """Join the keys to ``compute_patent_measures`` output and add ``quality_index`` and a ``breakthrough`` flag.

    A patent's percentile rank on a measure is the fraction of its cohort (same sector and filing year) with a smaller
    value. The index is the mean of these ranks. A patent is a breakthrough if it has timely citations and less than one
    percent of its cohort has more. Both columns are null for a patent without a filing year.
    """
    scored = materialize(
        keys.select("sector", "pct_nbr", "filing_year").join(measures, "pct_nbr"),
        "measured-keys",
    )
    cohort_ranks, n_bytes = materialize_with_size(
        _compute_cohort_ranks(scored), "standings"
    )
    for name in MEASURES:
        measure_ranks = cohort_ranks.filter(F.col("measure") == name).selectExpr(
            *_COHORT_COLUMNS,
            f"value AS {name}",
            f"standing AS standing_{name}",
            f"leading AS leading_{name}",
        )
        scored = lookup_join(
            scored, measure_ranks, [*_COHORT_COLUMNS, name], "left", n_bytes
        )
    mean_rank = sum(F.col(f"standing_{name}") for name in MEASURES) / len(MEASURES)
    score_columns = mean_rank.alias("quality_index"), F.col(
        "leading_n_timely_citing"
    ).alias("breakthrough")
    return scored.select("sector", "pct_nbr", "filing_year", *MEASURES, *score_columns)


def _compute_cohort_ranks(measures: DataFrame) -> DataFrame:
    """Compute each measure value's percentile rank per cohort. Only histograms are sorted, not the patent rows."""
    cohort_window = Window.partitionBy(*_COHORT_COLUMNS, "measure")
    n_total = F.sum("count").over(cohort_window)
    n_cumulative = F.sum("count").over(cohort_window.orderBy("value"))
    is_top_percentile = (F.col("value") > 0) & (
        (n_total - n_cumulative) * 100 < n_total * BREAKTHROUGH_PERCENT
    )
    return (
        measures.filter("filing_year IS NOT NULL")
        .unpivot(list(_COHORT_COLUMNS), list(MEASURES), "measure", "value")
        .groupBy(*_COHORT_COLUMNS, "measure", "value")
        .count()
        .withColumns(
            {
                "standing": (n_cumulative - F.col("count")) / n_total,
                "leading": is_top_percentile,
            }
        )
        .drop("count")
    )
