"""Tests for the iterative queries against brute-force results computed from DuckDB input rows."""

from collections import Counter, defaultdict

import pytest

from inventally.queries import indicators, networks
from tests import brute_force
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def years(tables):
    return dict(fetch_sql_rows(tables, "all_patents"))


@pytest.fixture(scope="module")
def families(tables, years):
    claims = fetch_sql_rows(tables, "wo_documents", "pct_nbr, unnest(priority_numbers)")
    components = brute_force.find_connected_components(
        set(years), [claim for claim in claims if claim[1]]
    )
    return [
        (family, min(filter(None, map(years.get, family)), default=None))
        for family in components
    ]


def test_citation_rank(spark, tables, years):
    citations = fetch_sql_rows(tables, "citations", "citing, cited")
    n_citing = Counter(cited for _, cited in citations)
    scores = brute_force.page_rank(list(years), citations)
    expected = [(patent, score, n_citing[patent]) for patent, score in scores.items()]
    assert_same_rows(networks.citation_rank(spark, tables), expected)


def test_biotech_citation_distance(spark, tables, years):
    origins = [
        patent
        for (patent,) in fetch_sql_rows(
            tables, "sector_keys", "pct_nbr", "WHERE sector = 'biotech'"
        )
    ]
    nearest = brute_force.nearest_origins(
        origins, fetch_sql_rows(tables, "citations", "cited, citing")
    )
    expected = [(patent, *nearest.get(patent, (None, None))) for patent in years]
    assert_same_rows(networks.biotech_citation_distance(spark, tables), expected)


def test_citation_distances_are_not_broadcast(spark, example_tables, capsys):
    networks.biotech_citation_distance(spark, example_tables).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_patent_families(spark, tables, families):
    expected = [
        (patent, min(family), len(family), year)
        for family, year in families
        for patent in family
    ]
    assert_same_rows(networks.patent_families(spark, tables), expected)


def test_family_counts(spark, tables, families):
    shares = defaultdict(list)
    for patent, *share in fetch_sql_rows(
        tables, "counted_rows", "pct_nbr, ctry_code, inv_share", "WHERE sector = 'all'"
    ):
        shares[patent].append(share)
    patent_counts = Counter()
    invention_counts = Counter()
    for family, year in families:
        country_shares = [
            country_share for patent in family for country_share in shares[patent]
        ]
        total = sum(share for _, share in country_shares)
        for country, share in country_shares:
            patent_counts[country, year] += share
            invention_counts[country, year] += share / total
    expected = [
        (*key, patent_counts[key], invention_counts[key]) for key in patent_counts
    ]
    assert_same_rows(networks.family_counts(spark, tables), expected)


def test_inventor_networks(spark, tables):
    records = fetch_sql_rows(
        tables, "registry_records", "pct_nbr, ctry_code, inv_name, address"
    )
    inventor_edges = [
        (patent, (name, address))
        for patent, _, name, address in records
        if name and address
    ]
    countries = brute_force.group_by_key(row[:2] for row in records)
    inventors = brute_force.group_by_key(inventor_edges)
    expected = []
    for component in brute_force.find_connected_components(
        set(countries), inventor_edges
    ):
        distinct_counts = [
            len(set().union(*(lookup[patent] for patent in component)))
            for lookup in (inventors, countries)
        ]
        network_id = min(component)
        expected += [
            (patent, network_id, len(component), *distinct_counts)
            for patent in component
        ]
    assert_same_rows(networks.inventor_networks(spark, tables), expected)


def test_region_complexity(spark, tables):
    region_filter = (
        "WHERE sector = 'all' AND reg_code IN (SELECT reg_code FROM inventor_regions)"
    )
    region_patents = fetch_sql_rows(
        tables, "counted_rows", "DISTINCT reg_code, pct_nbr", region_filter
    )
    subclasses = brute_force.group_by_key(
        fetch_sql_rows(tables, "patent_subclasses", "pct_nbr, subclass")
    )
    counts = Counter(
        (region, subclass)
        for region, patent in region_patents
        for subclass in subclasses[patent]
    )
    assert_same_rows(
        indicators.region_complexity(spark, tables),
        brute_force.compute_region_fitness(counts),
    )
