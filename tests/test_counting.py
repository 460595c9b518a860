"""Test the main job's operators against the hand-computed example."""

import re

import pytest
from pyspark.sql import functions as F

from inventally.joins import BROADCAST_CONFIG_KEY
from inventally.operators import counting, diagnostics, keys, sectors
from inventally.operators.linkage import link_inventors
from inventally.operators.registry import clean_registry
from inventally.queries.catalog import find_query
from inventally.queries.inputs import Inputs
from inventally.sources import scratch
from tests import example
from tests.building import frame
from tests.comparing import assert_same_rows, get_physical_plan
from tests.settings import session_settings


@pytest.fixture(scope="module")
def inputs(spark, example_tables):
    return Inputs(spark, example_tables)


def test_biotech_extract_has_one_row_per_inventor_country(inputs):
    extract_df = sectors.biotech_extract(inputs.publications)
    assert_same_rows(
        extract_df.select(
            "publication_number",
            "inventor_country",
            "total_ipc_count",
            "matched_ipc_count",
        ),
        [
            ("WO-9912345-A2", "US", 1, 2),
            ("WO-9912345-A2", "DE", 1, 2),
            ("WO-9912345-A3", "US", 1, 1),
            ("WO-0123456-A1", "GB", 2, 1),
            ("WO-2012000002-A1", "JP", 1, 1),
            ("WO-2013000003-A1", "FR", 1, 1),
            ("WO-2014000004-A1", "US", 1, 1),
        ],
    )


def test_ict_extract_does_not_require_inventor_country(inputs):
    expected = [("WO-0123456-A1", 3), ("WO-2010123456-A1", 1), ("WO-2011000001-A1", 8)]
    assert_same_rows(
        sectors.ict_extract(inputs.publications).drop("filing_date"), expected
    )


@pytest.mark.parametrize(
    ("sector", "expected"),
    [("biotech", example.BIOTECH_COUNTS), ("ict", example.ICT_COUNTS)],
)
def test_sorted_counts_match_expected(inputs, sector, expected):
    assert counting.sort_counts(inputs.counts(sector)).collect() == expected


def test_keep_namibia_retains_na_country_code(inputs):
    shares_df = counting.join_country_shares(
        clean_registry(inputs.registry, keep_namibia=True), inputs.keys("ict")
    )
    assert_same_rows(
        counting.compute_fractional_counts(shares_df),
        [*example.ICT_COUNTS, ("NA", 2010, 0.25)],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_build_keys_selects_lowest_dated_publication_regardless_of_row_order(
    spark, step
):
    rows = [
        ("WO-2010000001-A1", None, "a"),
        ("WO-2010000001-A2", 20100101, None),
        ("WO-2010000001-A2", 20100101, "c"),
        ("WO-2010000001-A2", 20110101, "b"),
        ("WO-2010000001-A3", 20090101, "a"),
    ]
    extract_df = frame(
        spark,
        "publication_number string, filing_date bigint, label string",
        rows[::step],
    )
    assert keys.build_keys(extract_df, ["label"]).collect() == [
        ("WO2010000001", "WO-2010000001-A2", 20100101, 2010, "c")
    ]


def test_extracts_filing_year_from_floating_point_dates(spark):
    rows = [("WO-2010000001-A1", 20100315.0), ("WO-2010000002-A1", float("nan"))]
    extract_df = frame(spark, "publication_number string, filing_date double", rows)
    assert keys.build_keys(extract_df).select("filing_year").collect() == [(2010,)]


def test_coverage_shows_unknown_dates_as_year_zero(inputs):
    keys_df = inputs.keys("biotech")
    coverage_df = diagnostics.match_coverage(
        keys_df, link_inventors(inputs.records(), keys_df)
    )
    assert_same_rows(coverage_df, [(0, 0, 1), (1998, 0, 1), (2000, 0, 1), (2012, 1, 0)])
    assert diagnostics.get_latest_years(coverage_df, 2).collect() == [
        (2000, 0, 1),
        (2012, 1, 0),
    ]


def test_rejects_unknown_sector(inputs):
    with pytest.raises(ValueError, match="nanotech"):
        inputs.keys("nanotech")


@pytest.mark.parametrize("extract", [sectors.biotech_extract, sectors.ict_extract])
def test_extracts_push_down_filters_and_do_not_shuffle(inputs, extract):
    plan = get_physical_plan(extract(inputs.publications))
    assert "Exchange" not in plan and "EqualTo(country_code,WO)" in plan
    assert not re.search("ReadSchema.*(title|inventive|name:)", plan)


@pytest.fixture
def scans(monkeypatch):
    """Return a function that lists (table name, read schema) for each input scan, including materialized stages."""
    plans = []

    def capture_plan_and_write(df, *args, write=scratch.sink_parquet):
        plans.append(get_physical_plan(df))
        write(df, *args)

    def get_scans(result_df):
        plans.append(get_physical_plan(result_df))
        return re.findall(
            r"(?s)Location: [^\n]*/(\w+)\.parquet\].*?ReadSchema: ([^\n]*)",
            "".join(plans),
        )

    monkeypatch.setattr(scratch, "sink_parquet", capture_plan_and_write)
    return get_scans


@pytest.mark.parametrize(
    "name",
    ["sector_counts", "ict_match_flags", "ict_match_audit", "last_decade_coverage"],
)
def test_each_input_is_scanned_once_with_column_pruning(
    spark, example_tables, scans, name
):
    input_scans = scans(find_query(name)(spark, example_tables))
    assert sorted(table for table, _ in input_scans) == ["publications", "registry"]
    assert not re.search(
        "title|inventive|name:|address", "".join(columns for _, columns in input_scans)
    )


@pytest.mark.parametrize("limit, is_filtered", [("1000000", True), ("0", False)])
def test_broadcast_keys_filter_registry_before_shuffle(
    spark, inputs, limit, is_filtered
):
    with session_settings(spark, {BROADCAST_CONFIG_KEY: limit}):
        shares_df = inputs.stakes("ict")
        counts_df = inputs.counts("ict")
    assert (
        bool(
            re.search(
                r"(?s)\+- Exchange .*BroadcastHashJoin LeftSemi",
                get_physical_plan(shares_df),
            )
        )
        == is_filtered
    )
    assert ("hashpartitioning(pct_nbr" in get_physical_plan(counts_df)) != is_filtered
    assert_same_rows(counting.compute_fractional_counts(shares_df), example.ICT_COUNTS)
    assert_same_rows(counts_df, example.ICT_COUNTS)


def test_deduplicates_publications_but_not_registry_records(spark, tables):
    inputs = Inputs(spark, tables)
    publications_df = inputs.publications.union(inputs.publications).repartition(
        7, "title"
    )
    records_df = inputs.records().union(inputs.records())
    linked_df = link_inventors(
        records_df, keys.build_keys(sectors.biotech_extract(publications_df))
    )
    expected_df = inputs.counts("biotech").withColumn(
        "fractional_patents", 2 * F.col("fractional_patents")
    )
    assert_same_rows(counting.compute_fractional_counts(linked_df), expected_df)


def test_category_counts_roll_up_to_total(spark, tables):
    shares_df = Inputs(spark, tables).stakes("ict")
    category_counts_df = counting.compute_fractional_counts_by_category(
        shares_df.repartition(5, F.col("inv_share")), "ict_category"
    )
    assert_same_rows(
        counting.roll_up_counts(category_counts_df),
        counting.compute_fractional_counts(shares_df),
    )
