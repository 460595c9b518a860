"""Test model accuracy on held-out rows and recovery of known structure in synthetic data.

All names, addresses and titles are synthetic.
"""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from inventally.models.countries import impute_countries
from inventally.models.inventors import disambiguate_inventors, count_inventor_cohorts
from inventally.models.themes import (
    MIN_CORRELATION,
    NO_THEME,
    _count_cooccurrences,
    assign_patent_themes,
)
from inventally.models.titles import predict_groups
from inventally.operators.keys import sector_keys
from inventally.queries import learning
from inventally.sources.scratch import Workspace
from tests.brute_force import group_by_key
from tests.building import frame, make_publication, record, table
from tests.comparing import assert_same_rows, fetch_sql_rows

TITLES_SCHEMA = "pct_nbr string, filing_year int, title string, known_category int"

# Synthetic inventors, each mapped to their (name, address) variants.
PEOPLE = {
    "varied spellings": [
        ("Lindqvist, Märta", "12 Birch Lane, 100 Aville"),
        ("LINDQVIST, MARTA", "12 BIRCH LANE, 100 AVILLE"),
        ("Lindqvist, M.", "c/o Acme, 12 Birch Lane, 100 Aville"),
        ("Lindqvist  Märta", "12 Birch Lane"),
        ("Lindvist, Märta", "12 Birch Lane, 100 Aville"),
        ("Lindqvist, Mrata", "12 Birch Lane, 100 Aville"),
        ("Lindqvist, Matra", "12 Birch Lane, 100 Aville"),
        ("Marta Lindqvist", "12 Birch Lane, 100 Aville"),
        ("M. Lindqvist", "12 Birch Lane, 100 Aville"),
    ],
    "short family name": [
        ("Ito, Haruki", "2 Elm Walk, 600 Fen"),
        ("Itoh, Haruki", "2 Elm Walk, 600 Fen"),
    ],
    "only ever an initial": [
        ("Varga, P.", "6 Oak Yard, 600 Fen"),
        ("P Vagra", "6 Oak Yard, 600 Fen"),
    ],
    "one spouse": [("Rossi, Mario", "3 Via Alta, 700 Gela")],
    "other spouse": [("Rossi, Maria", "3 Via Alta, 700 Gela")],
    "relative in the same house": [("Lindqvist, Olof", "12 Birch Lane, 100 Aville")],
    "namesake where the name is common": [
        ("Lindqvist, Märta", "7 Mill Road, 100 Aville")
    ],
    "namesake elsewhere": [("Lindqvist, Märta", "3 Quay Side, 200 Beton")],
    "moved within a town": [
        ("Okonjo, Ife", "1 Hill Top, 200 Beton"),
        ("Okonjo, Ife", "9 Low Vale, 200 Beton"),
    ],
    "moved with an employer": [
        ("Tanabe, Rei", "c/o Brill, 4 Pine Row, 300 Cester"),
        ("Tanabe, Rei", "C/O BRILL, 8 Sea View, 400 Dover"),
    ],
    "first sibling": [("Moreau, Jean", "5 Rue Haute, 500 Eton")],
    "second sibling": [("Moreau, Julie", "5 Rue Haute, 500 Eton")],
    "either sibling": [("Moreau, J.", "5 Rue Haute, 500 Eton")],
    "no address": [("Smith, Lee", None)],
    "no address either": [("Smith, Lee", "N/A")],
}


def test_title_classifier_beats_majority_class_baseline(spark, data_dir):
    held_out = (
        learning.ict_group_from_title(spark, str(data_dir / "sf0.1")).dropna().collect()
    )
    majority_count = max(Counter(row.known_category for row in held_out).values())
    assert sum(
        row.known_category == row.predicted_category for row in held_out
    ) >= majority_count + 0.1 * len(held_out)


def test_title_classifier_covers_all_non_training_patents(spark, tables):
    has_code_sql = "bool_or(len([entry FOR entry IN ipc IF entry.code <> '']) > 0)"
    titled_patents = fetch_sql_rows(
        tables,
        "wo_documents",
        f"pct_nbr, {has_code_sql}",
        "GROUP BY ALL HAVING bool_or(title <> '')",
    )
    years = dict(fetch_sql_rows(tables, "all_patents"))
    groups = dict(
        fetch_sql_rows(
            tables, "sector_keys", "pct_nbr, ict_category", "WHERE sector = 'ict'"
        )
    )
    labels = {
        patent: groups.get(patent, 0 if has_code else None)
        for patent, has_code in titled_patents
        if patent in years
    }
    expected = [
        (patent, label)
        for patent, label in labels.items()
        if label is None or (years[patent] or 2020) >= 2020
    ]
    assert_same_rows(
        learning.ict_group_from_title(spark, tables).drop("predicted_category"),
        expected,
    )


def test_title_prediction_ignores_case_and_known_label(spark):
    train_rows = [("a", 2000, "radio mast", 2), ("b", 2000, "secret key", 3)]
    test_rows = [
        ("c", 2021, "RADIO", 3),
        ("d", None, "Secret", 13),
        ("e", 2000, "radio", None),
    ]
    predictions = predict_groups(
        frame(spark, TITLES_SCHEMA, train_rows + test_rows), train_before=2020
    )
    assert_same_rows(predictions, [("c", 3, 2), ("d", 13, 3), ("e", None, 2)])
    untrained_predictions = predict_groups(
        frame(spark, TITLES_SCHEMA, test_rows), train_before=2020
    )
    assert {row.predicted_category for row in untrained_predictions.collect()} == {0}


def test_country_imputation_accuracy_on_held_out_patents(spark, data_dir):
    predictions = learning.inventor_country_imputation(spark, str(data_dir / "sf0.01"))
    rows = predictions.dropna(subset="known_country").collect()
    assert sum(row.known_country == row.predicted_country for row in rows) >= 0.8 * len(
        rows
    )


def test_country_imputation_covers_all_non_training_rows(spark, tables):
    train_filter = "coalesce(regexp_full_match(ctry_code, '[A-Z]{2}'), false) AND pct_nbr < 'WO2021'"
    expected = fetch_sql_rows(
        tables,
        "read_registry",
        "pct_nbr, inv_name, address",
        f"WHERE has_key AND NOT ({train_filter})",
    )
    rows = learning.inventor_country_imputation(spark, tables).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    by_text = group_by_key(
        (f"{row.inv_name or ''}\n{row.address or ''}".lower(), row.predicted_country)
        for row in rows
    )
    assert all(
        len(countries) == 1 and None not in countries for countries in by_text.values()
    )


def test_country_imputation_returns_null_without_training_rows(spark):
    registry = table(
        spark,
        "registry",
        [record("WO2022000001", "UK", inv_name="Vel, Ana", address="Aville")],
    )
    assert impute_countries(registry, "WO2021").select(
        "known_country", "predicted_country"
    ).collect() == [("GB", None)]


def test_clusters_are_compact_and_converged(spark, tables):
    subclasses = group_by_key(
        fetch_sql_rows(tables, "patent_subclasses", "pct_nbr, subclass")
    )
    rows = learning.technology_clusters(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(patent, len(codes)) for patent, codes in subclasses.items()],
    )
    if not rows:
        return
    features = sorted(set().union(*subclasses.values()))
    vectors = np.array(
        [[feature in subclasses[row.pct_nbr] for feature in features] for row in rows],
        dtype=float,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cluster_ids, assignments = np.unique(
        [row.cluster_id for row in rows], return_inverse=True
    )
    centroids = [
        vectors[assignments == i].mean(axis=0) for i in range(len(cluster_ids))
    ]
    distances = np.column_stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[np.arange(len(rows)), assignments]

    assert set(cluster_ids) <= set(range(20))
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.95
    assert (
        assigned_distances.sum() <= 0.75 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_disambiguation_groups_records_by_inventor(spark):
    mentions = [
        (person, *mention)
        for person, variants in PEOPLE.items()
        for mention in variants
    ]
    records = [
        record(f"{n}:{person}", inv_name=name, address=address)
        for n, (person, name, address) in enumerate(mentions)
    ]
    unnamed_records = [
        record("nobody", inv_name=name, address="12 Birch Lane")
        for name in (None, "", "NULL", "?")
    ]
    rows = disambiguate_inventors(
        table(spark, "registry", records + unnamed_records)
    ).collect()
    people_by_id = group_by_key(
        (row.inventor_id, row.pct_nbr.split(":")[-1]) for row in rows
    )
    assert people_by_id.pop(None) == {"nobody"}
    assert sorted(map(sorted, people_by_id.values())) == sorted(
        [person] for person in PEOPLE
    )


def test_shared_co_inventor_links_records_unless_application_id_is_missing(spark):
    def make_team_records(patent, names, **kwargs):
        address = f"1 {patent} Way, {patent}"
        return [
            record(patent, share="?", inv_name=name, address=address, **kwargs)
            for name in names
        ]

    records, expected = [], {}
    for case, team_size in enumerate([2, 3, 8, 51] * 5):
        relocated_names = [f"Mover{case}, Ana", f"Partner{case}, Jo"]
        expected |= dict.fromkeys(relocated_names, 1)
        for patent in (f"A{case}", f"B{case}"):
            records += make_team_records(
                patent,
                [
                    *relocated_names,
                    *(f"{patent}x{n}, N{n}{n}" for n in range(team_size - 2)),
                ],
                appln_id=case,
            )
    expected |= {"Roy, Eli": 2, "Sato, Mei": 2}
    records += make_team_records(
        "P1", ["Roy, Eli", "Sato, Mei"], appln_id=99
    ) + make_team_records("lump", ["Roy, Eli", "Sato, Mei"])
    rows = disambiguate_inventors(table(spark, "registry", records)).collect()
    ids_by_name = group_by_key((row.inv_name, row.inventor_id) for row in rows)
    assert {name: len(ids_by_name[name]) for name in expected} == expected


def test_no_match_evidence_is_materialized_for_unrelated_same_name_records(
    spark, scratch_rows
):
    addresses = [
        *(f"c/o Firm{n}, {n} Birch Lane, Town{n}" for n in range(200)),
        "1 Other Road, Town0",
    ]
    records = [
        record(f"P{n}", inv_name="Velasquez, Ana", address=address)
        for n, address in enumerate(addresses)
    ]
    records[0]["appln_id"] = 1
    id_by_patent = dict(
        disambiguate_inventors(table(spark, "registry", records))
        .select("pct_nbr", "inventor_id")
        .collect()
    )
    assert (
        id_by_patent["P0"] == id_by_patent["P200"]
        and len(set(id_by_patent.values())) == 200
    )
    assert len(records) <= sum(scratch_rows) < 1.5 * len(records)


def test_disambiguation_pairwise_precision_and_recall(spark):
    rng = Random(3)

    def generate_word():
        return "".join(
            rng.choice("bdgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def add_typo(name):
        return name[:2] + name[3:]

    family_names, given_names, towns = (
        [generate_word() for _ in range(n)] for n in (40, 30, 5)
    )
    choice = rng.choice
    people = [
        (
            choice(family_names),
            choice(given_names),
            [generate_word(), generate_word()],
            choice(towns),
        )
        for _ in range(300)
    ]
    records = []
    for patent in range(900):
        for person in rng.sample(range(patent % 60 * 5, patent % 60 * 5 + 5), 3):
            family_name, given_name, streets, town = people[person]
            typos = [
                f"{add_typo(family_name)}, {given_name}",
                f"{family_name}, {add_typo(given_name)}",
            ]
            variants = [
                f"{family_name}, {given_name[0]}.",
                f"{given_name} {family_name}",
                *typos,
            ]
            name = rng.choice([f"{family_name}, {given_name}"] * 12 + variants)
            address = f"{person} {streets[patent >= 500]} Road, {town}"
            records.append(
                record(f"P{patent}", share=str(person), inv_name=name, address=address)
            )

    rows = disambiguate_inventors(table(spark, "registry", records)).collect()

    def get_matching_pairs(column):
        groups = group_by_key((row[column], i) for i, row in enumerate(rows))
        return {
            pair
            for indices in groups.values()
            for pair in combinations(sorted(indices), 2)
        }

    expected = get_matching_pairs("inv_share")
    predicted = get_matching_pairs("inventor_id")
    # Three pairs of same-name inventors are indistinguishable: two share co-inventors, and one is alone in its town.
    assert len(expected & predicted) >= 0.97 * len(predicted) and len(
        expected & predicted
    ) >= 0.93 * len(expected)


def test_fuzzy_matching_skips_unrelated_names_at_same_address(spark, scratch_rows):
    names = [
        *(f"Family{n}, Given{n}" for n in range(200)),
        "Velasquez, Ana",
        "Velsquez, Ana",
        "Velasquez, A.",
    ]
    records = [
        record(f"P{n}", inv_name=name, address="12 Birch Lane")
        for n, name in enumerate(names)
    ]
    id_by_name = dict(
        disambiguate_inventors(table(spark, "registry", records))
        .select("inv_name", "inventor_id")
        .collect()
    )
    assert (
        len({id_by_name[name] for name in names[200:]}) == 1
        and len(set(id_by_name.values())) == 201
    )
    assert len(records) <= sum(scratch_rows) < 5 * len(records)


def test_disambiguation_preserves_records_and_matches_cohort_counts(spark, tables):
    rows = learning.inventor_disambiguation(spark, tables).collect()
    expected = fetch_sql_rows(
        tables, "registry_records", "pct_nbr, inv_name, address, ctry_code, inv_share"
    )
    assert_same_rows([row[:5] for row in rows], expected)

    years = dict(fetch_sql_rows(tables, "all_patents"))
    ids_by_cohort = group_by_key(
        (
            ("GB" if row.ctry_code == "UK" else row.ctry_code, years[row.pct_nbr]),
            row.inventor_id,
        )
        for row in rows
        if row.inventor_id and years.get(row.pct_nbr)
    )
    cohorts = learning.inventor_cohorts(spark, tables).select(
        "inventor_country", "filing_year", "n_inventors"
    )
    assert_same_rows(
        cohorts,
        [(*key, len(inventor_ids)) for key, inventor_ids in ids_by_cohort.items()],
    )


def test_cohorts_distinguish_new_from_relocated_inventors(spark):
    records = [
        ("P1", "a", "UK"),
        ("P1", "a", "UK"),
        ("P2", "a", "GB"),
        ("P3", "a", "US"),
        ("P3", "b", "US"),
    ]
    inventors = frame(
        spark,
        "pct_nbr string, inventor_id string, ctry_code string",
        [*records, ("P3", None, "US")],
    )
    patents = frame(
        spark,
        "pct_nbr string, filing_year int",
        [("P1", 2001), ("P2", 2002), ("P3", 2003)],
    )
    expected = [("GB", 2001, 1, 1, 0), ("GB", 2002, 1, 0, 0), ("US", 2003, 2, 1, 1)]
    assert_same_rows(count_inventor_cohorts(inventors, patents), expected)


def collect_themes(spark, titles):
    documents = [
        make_publication(f"WO-2010{n:06d}-A1", title=title)
        for n, title in enumerate(titles)
    ]
    publications = table(spark, "publications", documents)
    return (
        assign_patent_themes(publications, sector_keys(publications, ["biotech"]))
        .orderBy("pct_nbr")
        .collect()
    )


@pytest.mark.parametrize("stems", [("gene", "radio", "rotor"), ("gene", "yeast")])
def test_synthetic_themes_are_recovered_within_single_ipc_code(spark, stems):
    rng = Random(5)
    topics = [[f"{stem}{i}" for i in range(8)] for stem in stems]
    titles = [
        " ".join(["method", "for", *rng.sample(topics[n % len(stems)], 4)])
        for n in range(300)
    ]
    rows = collect_themes(spark, [*titles, "unique", None])

    assert [row.theme for row in rows[300:]] == [NO_THEME, NO_THEME]
    for i, topic in enumerate(topics):
        (label,) = {row.theme_words for row in rows[i : 300 : len(stems)]}
        assert set(label.split()) <= set(topic)


def test_rare_themes_are_recovered_despite_frequent_terms_and_large_vocabulary(spark):
    rng = Random(6)
    topics = [[f"{stem}{i}" for i in range(6)] for stem in ("gene", "radio", "rotor")]
    titles = [[f"common{i}" for i in rng.sample(range(450), 8)] for _ in range(6000)]
    for i in range(51_000):
        for title in rng.sample(titles, 2):
            title.append(f"rare{i}")
    for n in range(120):
        titles[n] += rng.sample(topics[n % 3], 4)
    rows = collect_themes(spark, [" ".join(title) for title in titles])

    for i, topic in enumerate(topics):
        ((label, n_titles),) = Counter(
            row.theme_words for row in rows[i:120:3]
        ).most_common(1)
        assert set(label.split()) <= set(topic) and n_titles >= 38


def test_theme_terms_merge_when_not_adjacent_in_frequency_rank(spark):
    topics = ["engine piston"] * 40 + ["engine"] * 80 + [""] * 280
    rows = collect_themes(
        spark, [f"{topic} filler{n % 5}" for n, topic in enumerate(topics)]
    )

    assert {row.theme_words for row in rows[:120]} == {"engine piston"}
    assert rows[0].theme not in {row.theme for row in rows[120:]}


def test_term_merge_does_not_rewrite_unaffected_titles(spark, scratch_rows):
    titles = ["engine piston"] * 20 + [f"filler{n % 5}" for n in range(1000)]
    rows = collect_themes(spark, titles)
    n_rows_with_merge = sum(scratch_rows)
    scratch_rows.clear()
    collect_themes(spark, titles[20:])

    assert {row.theme_words for row in rows[:20]} == {"engine piston"}
    assert 0 < n_rows_with_merge - sum(scratch_rows) < len(titles) / 2


def test_terms_merge_after_earlier_merges_lower_threshold(spark):
    # The pair's evidence score is 5.7; the merge threshold is 7.5 with 43 terms and 2.8 with 4.
    long_title = " ".join(f"word{n}" for n in range(40))
    rows = collect_themes(
        spark, ["engine piston"] * 2 + [long_title] * 6 + ["filler"] * 6
    )
    assert {row.theme_words for row in rows[:2]} == {"engine piston"}


def test_cooccurrence_counts_are_exact_and_pruned_only_by_correlation_bound(spark):
    rng = Random(7)
    titles = [
        rng.sample(range(1, 400), length)
        for length in [300, 257, 128, 127, 1, *[6] * 55]
    ]
    for title in titles[:50]:
        title.append(0)
    doc_freq = Counter(term for title in titles for term in title)
    odds = {term: count / (len(titles) - count) for term, count in doc_freq.items()}
    pair_counts = Counter(
        pair
        for title in titles
        for pair in combinations(sorted(title, key=lambda t: (doc_freq[t], t)), 2)
    )
    expected = [
        (a, b, count)
        for (a, b), count in pair_counts.items()
        if odds[a] >= MIN_CORRELATION**2 * odds[b]
    ]
    assert 0 < len(expected) < len(pair_counts)

    rows = [
        (1, len(titles), f"P{i}", term, doc_freq[term])
        for i, title in enumerate(titles)
        for term in title
    ]
    occurrences = frame(
        spark, "field long, n_titles long, pct_nbr string, term long, n long", rows
    )
    with Workspace(spark, "pairs") as workspace:
        pairs = _count_cooccurrences(occurrences, MIN_CORRELATION, workspace).select(
            "term", "other.term", "together"
        )
        assert sorted(pairs.collect()) == sorted(expected)


def test_themes_are_more_granular_than_subclasses(spark, data_dir):
    publications = spark.read.parquet(str(data_dir / "sf0.1" / "publications.parquet"))
    rows = (
        assign_patent_themes(publications, sector_keys(publications, ["biotech"]))
        .filter(f"theme != {NO_THEME}")
        .collect()
    )
    assert all(
        len(codes) == 1
        for codes in group_by_key((row.theme, row.subclass) for row in rows).values()
    )
    theme_sizes, subclass_sizes = (
        Counter(row[column] for row in rows).values()
        for column in ("theme", "subclass")
    )
    assert sum(size >= 30 for size in theme_sizes) > 1.5 * sum(
        size >= 30 for size in subclass_sizes
    )


def test_theme_totals_match_sector_counts(spark, tables):
    grouped = learning.sector_title_topics(spark, tables).groupBy(
        "sector", "inventor_country", "filing_year"
    )
    assert_same_rows(
        grouped.sum("fractional_patents"),
        fetch_sql_rows(tables, "sector_counts", "*", "WHERE sector <> 'all'"),
    )
