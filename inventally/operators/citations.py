"""Citation network metrics for international patents.

A citation is a distinct pair of different patents where a document of one cites a document of the other.
``patents`` holds the keys of all international publications; patent numbers not in it are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.functions.general import sum_where
from inventally.graphs.walks import find_nearest_origins, page_rank
from inventally.joins import materialize_keyed, skew_join
from inventally.operators.classification import patent_subclasses
from inventally.operators.counting import join_country_shares, compute_fractional_counts
from inventally.operators.keys import select_patent_documents, with_patent_number
from inventally.schemas import REGISTRY_COLUMNS
from inventally.session import run_concurrently
from inventally.sources.scratch import materialize

CITATION_YEARS = 5

_CITATION_SIDES = ("cited", "citing")


def cited_numbers(publications: DataFrame) -> DataFrame:
    """Explode citation lists into ``citing`` and ``cited`` pairs, dropping self-citations and keeping duplicates."""
    entries = select_patent_documents(publications).select(
        F.col("pct_nbr").alias("citing"), F.explode("cited_numbers").alias("entry")
    )
    return (
        with_patent_number(entries, "entry", "cited")
        .drop("entry")
        .filter(F.col("citing") != F.col("cited"))
    )


def citations(publications: DataFrame, patents: DataFrame) -> DataFrame:
    """Return distinct citations, with each non-key column of ``patents`` as ``citing_NAME`` and ``cited_NAME``."""
    return _known_patent_citations(publications, patents).distinct()


def _known_patent_citations(publications: DataFrame, patents: DataFrame) -> DataFrame:
    pairs, hot_keys = materialize_keyed(
        cited_numbers(publications), "cited-numbers", *_CITATION_SIDES
    )
    for side in _CITATION_SIDES:
        side_patents = patents.toDF(
            *(
                side if name == "pct_nbr" else f"{side}_{name}"
                for name in patents.columns
            )
        )
        pairs = skew_join(pairs, side_patents, [side], hot_keys=hot_keys[side])
    return pairs


def count_citations(
    publications: DataFrame, patents: DataFrame, within_years: int = CITATION_YEARS
) -> DataFrame:
    """Count citations for each patent that cites or is cited.

    ``n_cited`` counts citations made, and ``n_timely_citing`` those received within ``within_years`` of filing.
    """
    in_window = f"citing_year - cited_year BETWEEN 0 AND {within_years}"
    return (
        citations(publications, patents.selectExpr("pct_nbr", "filing_year AS year"))
        .selectExpr(
            f"stack(2, citing, true, false, cited, false, {in_window}) AS (pct_nbr, made, received)"
        )
        .groupBy("pct_nbr")
        .agg(
            F.count_if("made").alias("n_cited"),
            F.count_if("received").alias("n_timely_citing"),
        )
    )


def compute_citation_weighted_counts(
    publications: DataFrame,
    records: DataFrame,
    patents: DataFrame,
    keys: DataFrame,
    within_years: int = CITATION_YEARS,
) -> DataFrame:
    """Compute counts for the sectors in ``keys``, weighted by citations received within ``within_years`` of filing."""
    with_years = citations(
        publications, patents.selectExpr("pct_nbr", "filing_year AS year")
    )
    window_citations = with_years.filter(
        (F.col("citing_year") - F.col("cited_year")).between(0, within_years)
    )
    citation_counts = window_citations.groupBy(F.col("cited").alias("pct_nbr")).agg(
        F.count("*").alias("n_citations")
    )
    is_cited = F.col("n_citations") > 0
    return compute_fractional_counts(
        join_country_shares(records, keys.join(citation_counts, "pct_nbr", "left")),
        by=["sector"],
        fractional_citations=sum_where(
            is_cited, F.col("inv_share") * F.col("n_citations")
        ),
        cited_patents=sum_where(is_cited, "inv_share"),
    )


def compute_citation_flows(
    publications: DataFrame, records: DataFrame, patents: DataFrame
) -> DataFrame:
    """Count citations between countries, both unweighted and weighted by the product of the two country shares.

    The citing side is pre-aggregated per cited patent, so a highly cited patent is joined to its own
    countries once per citing country rather than once per citation.
    """
    country_shares, (pairs, hot_keys) = run_concurrently(
        publications.sparkSession,
        lambda: materialize(
            join_country_shares(records, patents).select(*REGISTRY_COLUMNS), "stakes"
        ),
        lambda: materialize_keyed(
            cited_numbers(publications).distinct(), "cited-numbers", "citing"
        ),
    )
    citing_shares = country_shares.toDF("citing", "citing_country", "citing_stake")
    citing_totals = (
        skew_join(pairs, citing_shares, ["citing"], hot_keys=hot_keys["citing"])
        .groupBy("cited", "citing_country")
        .agg(
            F.count("*").alias("n_citations"),
            F.sum("citing_stake").alias("citing_stake"),
        )
    )
    return (
        citing_totals.join(
            country_shares.toDF("cited", "cited_country", "cited_stake"), "cited"
        )
        .groupBy("citing_country", "cited_country")
        .agg(
            F.sum("n_citations").alias("n_citations"),
            F.sum(F.col("citing_stake") * F.col("cited_stake")).alias(
                "fractional_citations"
            ),
        )
    )


def compute_patent_originality(publications: DataFrame) -> DataFrame:
    """Compute each patent's ``originality`` (backward citations) and ``generality`` (forward citations).

    Each is one minus the Herfindahl index over the subclasses of the patents that it cites, or is cited
    by (Trajtenberg, Henderson and Jaffe, 1997). Those patents are split equally among their subclasses,
    and the metric is null if none of them has a subclass.
    """
    patents = materialize(patent_subclasses(publications), "patent-subclasses")
    stack_expr = "stack(2, citing, true, cited_subclasses, cited, false, citing_subclasses) AS (pct_nbr, backward, others)"
    diversity_scores = (
        citations(publications, patents.select("pct_nbr", "subclasses"))
        .selectExpr(stack_expr)
        .selectExpr(
            "pct_nbr",
            "backward",
            "explode(others) AS subclass",
            "try_divide(1, size(others)) AS weight",
        )
        .groupBy("pct_nbr", "backward", "subclass")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pct_nbr")
        .agg(
            _diversity_index(F.col("backward")).alias("originality"),
            _diversity_index(~F.col("backward")).alias("generality"),
        )
    )
    return patents.select("pct_nbr", "filing_year").join(
        diversity_scores, "pct_nbr", "left"
    )


def _diversity_index(condition: Column) -> Column:
    weight = F.when(condition, F.col("weight"))
    return 1 - F.sum(weight * weight) / (F.sum(weight) * F.sum(weight))


def compute_citation_pagerank(
    publications: DataFrame, patents: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each patent's PageRank ``score`` and the number of patents that cite it."""
    nodes, edges = _build_indexed_graph(
        publications, patents, source="citing", target="cited"
    )
    return page_rank(nodes, edges, iterations).selectExpr(
        "pct_nbr", "score", "in_degree AS n_citing"
    )


def compute_citation_distance(
    publications: DataFrame, patents: DataFrame, origins: DataFrame
) -> DataFrame:
    """Find each patent's nearest origin in ``origins`` and the citation hops back to it; null if unreachable."""
    nodes, edges = _build_indexed_graph(
        publications, patents, source="cited", target="citing"
    )
    origin_nodes = nodes.join(origins, "pct_nbr", "left_semi").withColumnRenamed(
        "pct_nbr", "origin"
    )
    distances = nodes.join(find_nearest_origins(origin_nodes, edges), "node", "left")
    return distances.selectExpr("pct_nbr", "hops", "origin AS nearest_origin")


def _build_indexed_graph(
    publications: DataFrame, patents: DataFrame, source: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Build nodes and edges with numeric IDs, which are much cheaper to shuffle repeatedly than string keys.

    The hint forces a sort-merge join. The node files are so compact that Spark would broadcast them for each join.
    """
    indexed = patents.select("pct_nbr", F.monotonically_increasing_id().alias("node"))
    nodes = materialize(indexed, "patents").hint("merge")
    edges = _known_patent_citations(publications, nodes).select(
        f"{source}_node", f"{target}_node"
    )
    return nodes, edges.toDF("source", "target").distinct()
