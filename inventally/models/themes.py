"""Extract themes from each sector's patent titles, at a finer granularity than the classification codes.

Themes are extracted per ``field`` (a subclass within a sector), so they never span subclasses. Each word starts
as its own term. Terms that co-occur far more often than expected by chance are merged and retested until no pair
qualifies. A theme is either a multi-word term or a single keyword that distinguishes its subclass from the rest
of the sector. Any word can therefore seed a theme, and the number of themes is determined by the data. The model
is a word-to-term DataFrame that is never collected to the driver.

Each pair of terms is tested on all the titles they share, unless their frequencies alone rule out the required
correlation. Cost is linear in the number of patents and quadratic in the number of terms in one patent's titles.
All pairs are counted once; after a merge, only pairs involving the merged terms are recounted.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.codes import subclass_of
from inventally.functions.text import words
from inventally.graphs.components import connected_components
from inventally.joins import lookup_join, materialize_with_size, size_in_bytes
from inventally.operators.counting import count_patents, filter_valid_year
from inventally.operators.keys import select_patent_documents
from inventally.operators.ranking import sort_with_row_number
from inventally.operators.sectors import IPC_CODES
from inventally.session import get_shuffle_partitions
from inventally.sources.scratch import Workspace, materialize

NO_THEME = -1
# With millions of titles, any dependence is statistically significant, so also require a minimum correlation.
MIN_CORRELATION = 0.15

_PATENT_KEY = ("sector", "pct_nbr")
_TITLE_KEY = ("field", "n_titles", "pct_nbr")
_LABEL_WORDS = 5
# Long titles are split into blocks of this many terms to bound row size. Counts are unaffected.
_TERMS_PER_BLOCK = 128


def assign_patent_themes(
    publications: DataFrame, keys: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Assign a ``subclass``, ``theme`` and ``theme_words`` (the theme's top words) to each key with a filing year.

    All of a patent's titles are used. The patent is assigned the multi-word theme matching the most title words,
    falling back to the theme of its most distinctive keyword. The remaining patents in each subclass form a
    catch-all theme. A patent that shares no words with any other in its subclass gets theme -1.
    """
    subclass = F.get(
        F.array_compact(F.transform("codes", lambda code: subclass_of(code))), 0
    ).alias("subclass")
    documents = select_patent_documents(publications, codes=IPC_CODES).select(
        "pct_nbr", subclass, "title"
    )
    titles = materialize(
        documents.join(
            filter_valid_year(keys).select(*_PATENT_KEY, "filing_year"), "pct_nbr"
        ),
        "titles",
    )
    patents = titles.groupBy(*_PATENT_KEY, "filing_year").agg(
        F.mode("subclass", deterministic=True).alias("subclass")
    )
    patents = materialize(
        patents.withColumn("field", F.xxhash64("sector", "subclass")), "fields"
    )
    tokens = (
        titles.select(*_PATENT_KEY, F.explode(words("title")).alias("word"))
        .distinct()
        .join(patents, list(_PATENT_KEY))
    )
    tokens = tokens.select(
        *_PATENT_KEY, "field", "word", F.xxhash64("field", "word").alias("term")
    )

    tokens = materialize(tokens, "mentions")
    field_sizes = tokens.groupBy("field").agg(
        F.count_distinct("pct_nbr").alias("n_titles")
    )
    field_sizes, field_bytes = materialize_with_size(field_sizes, "field-sizes")
    tokens = _merge_terms(
        lookup_join(tokens, field_sizes, ["field"], n_bytes=field_bytes),
        min_correlation,
    )

    assignments = materialize(_select_topic_terms(tokens), "chosen-terms")
    themes = lookup_join(assignments, _label_topics(tokens, assignments), ["choice"])
    return patents.join(themes, list(_PATENT_KEY), "left").select(
        *_PATENT_KEY,
        "filing_year",
        "subclass",
        F.coalesce("theme", F.lit(NO_THEME)).alias("theme"),
        "theme_words",
    )


def count_themes(themes: DataFrame, records: DataFrame) -> DataFrame:
    """Compute fractional patent counts per theme from the output of ``assign_patent_themes``.

    A sector's theme counts sum to its standard counts.
    """
    return count_patents(
        records, themes, by=["sector", "subclass", "theme", "theme_words"]
    )


def _merge_terms(tokens: DataFrame, min_correlation: float) -> DataFrame:
    """Merge correlated terms until convergence and return ``tokens`` with the updated ``term``.

    Only the vocabulary is updated between iterations. It has one row per repeated word, with its initial term
    (``seed``), its current ``term``, that term's title count (``n``) and the merge ``generation`` that created it.
    """
    with Workspace(tokens.sparkSession, "terms") as workspace:
        occurrences = tokens.select(*_TITLE_KEY, F.col("term").alias("seed"))
        seeds = (
            _deduplicate_per_title(occurrences)
            .groupBy("field", "seed")
            .agg(F.count("*").alias("n"))
            .filter("n > 1")
        )
        seeds, n_bytes = _save_with_size(seeds, workspace)
        occurrences = workspace.save(
            lookup_join(occurrences, seeds, ["field", "seed"], n_bytes=n_bytes)
        )
        vocabulary = seeds.withColumns({"term": F.col("seed"), "generation": F.lit(0)})
        scored_pairs, merged_bytes = None, 0
        for generation in itertools.count():
            merged_terms = vocabulary.filter("generation > 0").selectExpr(
                "seed", "term", "n AS n_merged", "generation"
            )
            changed_fields, field_bytes = _save_with_size(
                _find_changed_fields(vocabulary, generation), workspace
            )
            active_occurrences = lookup_join(
                occurrences, changed_fields, ["field"], "left_semi", field_bytes
            )
            mapped_occurrences = lookup_join(
                active_occurrences, merged_terms, ["seed"], "left", merged_bytes
            )
            new_pairs = _find_correlated_pairs(
                mapped_occurrences, generation, min_correlation, workspace
            )
            scored_pairs = (
                new_pairs if scored_pairs is None else scored_pairs.union(new_pairs)
            )

            # The significance threshold drops as terms are merged, so a pair scored earlier may now exceed it.
            edges = lookup_join(
                scored_pairs, changed_fields, ["field"], n_bytes=field_bytes
            ).filter("evidence > by_chance")
            edges, metrics = workspace.save_measured(
                _drop_stale_pairs(edges, merged_terms, merged_bytes),
                n_links=F.count("*"),
            )
            if not metrics["n_links"]:
                break
            vocabulary = _merge_linked_terms(
                vocabulary, edges, occurrences, generation + 1, workspace
            )
            vocabulary, merged_bytes = _save_with_size(
                vocabulary, workspace, "generation > 0"
            )

        term_mapping = merged_terms.selectExpr("seed AS term", "term AS merged")
        mapped_tokens = lookup_join(
            tokens, term_mapping, ["term"], "left", merged_bytes
        )
        return materialize(
            mapped_tokens.withColumn("term", F.coalesce("merged", "term")).drop(
                "merged"
            ),
            "mentions",
        )


def _save_with_size(
    df: DataFrame, workspace: Workspace, size_filter: str = "true"
) -> tuple[DataFrame, int]:
    saved, metrics = workspace.save_measured(df, n_bytes=size_in_bytes(df, size_filter))
    return saved, metrics["n_bytes"]


def _deduplicate_per_title(occurrences: DataFrame) -> DataFrame:
    """Deduplicate rows, partitioning by title so later per-title operations can reuse the shuffle."""
    return occurrences.repartition(*_TITLE_KEY).distinct()


def _find_changed_fields(vocabulary: DataFrame, generation: int) -> DataFrame:
    """Return the fields with a term created in ``generation``, and their significance threshold ``by_chance``.

    About one term pair per field is expected to reach the threshold by chance.
    """
    threshold = 2 * F.log(F.count_if(F.col("seed") == F.col("term")))
    fields = vocabulary.groupBy("field").agg(
        threshold.alias("by_chance"), F.max("generation").alias("latest")
    )
    return fields.filter(F.col("latest") == generation).drop("latest")


def _find_correlated_pairs(
    occurrences: DataFrame,
    generation: int,
    min_correlation: float,
    workspace: Workspace,
) -> DataFrame:
    """Return correlated pairs involving a term from ``generation``, with their log-likelihood ratio (``evidence``)."""
    title_terms = occurrences.selectExpr(
        *_TITLE_KEY,
        "coalesce(term, seed) AS term",
        "coalesce(n_merged, n) AS n",
        f"coalesce(generation, 0) = {generation} AS is_new",
    )
    has_new_term = F.max("is_new").over(Window.partitionBy(*_TITLE_KEY))
    title_terms = (
        _deduplicate_per_title(title_terms)
        .withColumn("affected", has_new_term)
        .filter("affected")
    )
    correlation, llr = _term_association_scores(
        *map(F.col, ("together", "n", "other.n", "n_titles"))
    )
    return workspace.save(
        _count_cooccurrences(title_terms, min_correlation, workspace, wanted="is_new")
        .filter(correlation >= min_correlation)
        .select("field", "term", "other.term", llr, F.lit(generation))
        .toDF("field", "source", "target", "evidence", "counted_in")
    )


def _drop_stale_pairs(
    pairs: DataFrame, merged_terms: DataFrame, n_bytes: int
) -> DataFrame:
    """Drop pairs in which either term has been merged since the pair was counted."""
    for endpoint in ("source", "target"):
        with_generation = lookup_join(
            pairs,
            merged_terms.selectExpr(f"seed AS {endpoint}", "generation"),
            [endpoint],
            "left",
            n_bytes,
        )
        pairs = with_generation.filter("coalesce(generation, 0) <= counted_in").drop(
            "generation"
        )
    return pairs.select("source", "target")


def _merge_linked_terms(
    vocabulary: DataFrame,
    edges: DataFrame,
    occurrences: DataFrame,
    generation: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the vocabulary with each connected component merged into a single term of the new ``generation``."""
    term_mapping = lookup_join(
        vocabulary, connected_components(edges).toDF("term", "merged"), ["term"]
    )
    term_mapping, n_bytes = _save_with_size(
        term_mapping.selectExpr("field", "seed", "merged AS term"), workspace
    )
    merged_occurrences = lookup_join(
        occurrences, term_mapping, ["field", "seed"], n_bytes=n_bytes
    )
    term_counts = merged_occurrences.groupBy("term").agg(
        F.count_distinct("pct_nbr").alias("n")
    )
    new_terms = lookup_join(
        term_mapping, term_counts, ["term"], n_bytes=n_bytes
    ).withColumn("generation", F.lit(generation))
    return lookup_join(
        vocabulary, term_mapping, ["seed"], "left_anti", n_bytes
    ).unionByName(new_terms)


def _count_cooccurrences(
    title_terms: DataFrame,
    min_correlation: float,
    workspace: Workspace,
    wanted: str = "true",
) -> DataFrame:
    """Count the titles (``together``) in which each ``term`` co-occurs with a more frequent ``other`` term.

    A pair is counted only if it could reach ``min_correlation`` and at least one of its terms satisfies the SQL
    predicate ``wanted``.

    This is the Gram matrix of the sparse title-term matrix. Pairs are aggregated map-side, so only blocks and
    partial sums are shuffled. Cross-block pairs from long titles are distributed across all tasks.
    """
    title_key = list(_TITLE_KEY)
    term = F.struct("n", "term", "wanted")
    term_index = (
        F.row_number().over(Window.partitionBy(*title_key).orderBy("n", "term")) - 1
    )
    with_block = title_terms.withColumns(
        {"block": F.floor(term_index / _TERMS_PER_BLOCK), "wanted": F.expr(wanted)}
    )
    blocks = workspace.save(
        with_block.groupBy(*title_key, "block").agg(F.collect_list(term).alias("terms"))
    )
    other_blocks = blocks.filter("block > 0").withColumnsRenamed(
        {"block": "other_block", "terms": "others"}
    )
    block_pairs = (
        blocks.join(other_blocks, title_key)
        .filter("block < other_block")
        .repartition(
            get_shuffle_partitions(title_terms.sparkSession),
            *title_key,
            "block",
            "other_block",
        )
        .drop("other_block")
    )
    # Upper bound: correlation is highest when the more frequent term occurs in every title containing the rarer one.
    max_correlation, _ = _term_association_scores(
        *map(F.col, ("n", "n", "other.n", "n_titles"))
    )
    return (
        blocks.withColumn("others", F.col("terms"))
        .unionByName(block_pairs)
        .select("field", "n_titles", "others", F.inline("terms"))
        .withColumn("other", F.explode("others"))
        .filter(
            F.expr("wanted OR other.wanted")
            & (term < F.col("other"))
            & (max_correlation >= min_correlation)
        )
        .groupBy(
            "field",
            "n_titles",
            "term",
            "n",
            F.expr("other.n AS other_n"),
            F.expr("other.term AS other_term"),
        )
        .agg(F.count("*").alias("together"))
        .withColumn("other", F.expr("struct(other_n AS n, other_term AS term)"))
        .drop("other_n", "other_term")
    )


def _term_association_scores(
    n_ab: Column, n_a: Column, n_b: Column, total: Column
) -> tuple[Column, Column]:
    """Return two terms' correlation (phi coefficient) across titles and log-likelihood ratio against independence."""
    n_ab, n_a, n_b, total = (count.cast("double") for count in (n_ab, n_a, n_b, total))
    marginals = [n_a, total - n_a, n_b, total - n_b]
    cells = [n_ab, n_a - n_ab, n_b - n_ab, total - n_a - n_b + n_ab]

    def sum_xlogx(counts: list[Column]) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1.0))) for count in counts)

    denominator = F.sqrt(marginals[0] * marginals[1] * marginals[2] * marginals[3])
    return F.try_divide(n_ab * total - n_a * n_b, denominator), sum_xlogx(
        [*cells, total]
    ) - sum_xlogx(marginals)


def _extract_keywords(tokens: DataFrame) -> DataFrame:
    """Compute ``keyness`` for terms with a word significantly overrepresented in its field relative to the sector."""
    word_counts = tokens.groupBy("sector", "field", "n_titles", "term", "word").agg(
        F.count("*").alias("n_uses")
    )
    word_counts = materialize(word_counts, "word-uses")
    sector_word_counts = word_counts.groupBy("sector", "word").agg(
        F.sum("n_uses").alias("n_sector_uses")
    )
    sector_sizes = (
        word_counts.select("sector", "field", "n_titles")
        .distinct()
        .groupBy("sector")
        .agg(F.sum("n_titles").alias("n"))
    )
    correlation, llr = _term_association_scores(
        *map(F.col, ("n_uses", "n_sector_uses", "n_titles", "n"))
    )
    return (
        lookup_join(word_counts, sector_sizes, ["sector"])
        .join(sector_word_counts, ["sector", "word"])
        .filter((correlation > 0) & (llr > F.log("n")))
        .groupBy("term")
        .agg(F.max(llr).alias("keyness"))
    )


def _select_topic_terms(tokens: DataFrame) -> DataFrame:
    """Select each patent's top-ranked theme term as its ``choice``, falling back to its field."""
    terms = tokens.groupBy("term").agg(
        F.expr("min(word) < max(word) AS is_merged"), F.count("*").alias("n_mentions")
    )
    terms, n_bytes = materialize_with_size(
        terms.filter("n_mentions > 1").join(_extract_keywords(tokens), "term", "left"),
        "terms",
    )
    term_counts = tokens.groupBy(*_PATENT_KEY, "field", "term").agg(
        F.count("*").alias("n_words")
    )
    best_term_expr = "max_by(if(is_merged OR keyness > 0, term, field), struct(is_merged, n_words, keyness, term)) AS choice"
    return (
        lookup_join(term_counts, terms, ["term"], n_bytes=n_bytes)
        .groupBy(*_PATENT_KEY)
        .agg(F.expr(best_term_expr))
    )


def _label_topics(tokens: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each ``choice`` a theme ID and label it with its own words that are most frequent in its patents."""
    frequency_window = Window.partitionBy("choice").orderBy(F.desc("count"), "word")
    labels = (
        tokens.join(assignments, list(_PATENT_KEY))
        .filter("choice IN (term, field)")
        .groupBy("choice", "word")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _LABEL_WORDS)
        .groupBy("choice")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS theme_words"
            )
        )
    )
    return sort_with_row_number(labels, "theme", "theme_words", "choice")
