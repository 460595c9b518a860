"""Tests for sectors defined by a rules table."""

from inventally.operators.registry import clean_registry
from inventally.operators.rules import build_rule_sector_extract, compute_rule_usage
from inventally.plans.rule_run import RuleRun
from tests.building import make_publication, record, rule, table
from tests.comparing import assert_same_rows, read_csv_rows

RULES = [
    rule(1, "energy", "Storage", "H01M"),
    rule(2, "energy", "Storage", "H01M", "8/", skip_zeros=True, is_exclusion=True),
    rule(3, "energy", "Fuel cells", "H01M", "8/", skip_zeros=True),
    rule(4, "energy", "Shadowed", "H01M", "10/"),
    rule(5, "space travel", None, "B64G"),
]
PUBLICATIONS = [
    make_publication("WO-2010000001-A1", codes=["H01M 008/10"]),
    *[make_publication("WO-2010000002-A1", codes=["H01M8/10", "H01M10/05"])] * 2,
    make_publication("WO-2010000003-A1", codes=["H01M10/05"], authority="EP"),
]


def test_extract_applies_exclusions_per_code_and_preserves_duplicates(spark):
    extract = build_rule_sector_extract(
        table(spark, "publications", PUBLICATIONS), table(spark, "sector_rules", RULES)
    )
    expected = [
        ("WO-2010000001-A1", "Fuel cells"),
        ("WO-2010000002-A1", "Storage"),
        ("WO-2010000002-A1", "Storage"),
    ]
    assert_same_rows(extract.select("publication_number", "category"), expected)


def test_usage_reports_unmatched_and_shadowed_rules(spark):
    usage = compute_rule_usage(
        table(spark, "publications", PUBLICATIONS), table(spark, "sector_rules", RULES)
    )
    assert_same_rows(
        usage.drop("sector"),
        [(1, 3, 3, 2), (2, 2, 3, 0), (3, 2, 3, 1), (4, 1, 2, 0), (5, 0, 0, 0)],
    )


def test_run_records_output_paths(spark, tmp_path):
    registry = table(
        spark, "registry", [record("WO2010000001"), record("WO2010000002", "JP", "bad")]
    )
    publications = table(spark, "publications", PUBLICATIONS)
    rules = table(spark, "sector_rules", RULES)
    run = RuleRun(publications, clean_registry(registry), rules)
    run.write_counts(str(tmp_path))
    run.write_categories(str(tmp_path))

    energy, space = (
        spark.read.json(str(tmp_path / "manifest")).orderBy("sector").collect()
    )
    assert (energy.n_pct_unique, energy.n_registry_rows_kept) == (2, 2)
    assert (space.n_pct_unique, space.n_registry_rows_kept, space.counts) == (
        0,
        0,
        None,
    )
    assert read_csv_rows(energy.counts)[1:] == [["energy", "US", "2010", "1.0"]]
    (category,) = spark.read.json(str(tmp_path / "category_paths")).collect()
    assert read_csv_rows(category.path)[1:] == [
        ["energy", "Fuel cells", "fuel_cells", "US", "2010", "1.0"]
    ]
