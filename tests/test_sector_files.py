"""Tests that the bundled SQL files match the built-in rules and that edited copies take effect."""

import pytest

from inventally.definitions import BIOTECH_RULES, ICT_TAXONOMY
from inventally.operators.sectors import BUILT_IN_EXTRACTS, TECHNOLOGY_SECTORS
from inventally.plans.sector_sql import copy_sector_sql
from inventally.plans.settings import ConfigError
from inventally.queries.runs import edited_sector_run
from inventally.sources.sql_files import run_sql_extract
from tests.building import make_publication, record, table, write_tables
from tests.comparing import assert_same_rows


def generate_rule_boundary_codes():
    rules = [
        *BIOTECH_RULES,
        *(rule for group in ICT_TAXONOMY for rule in group.include + group.exclude),
    ]
    codes = set()
    for rule in rules:
        for prefix in rule.prefixes or ("",):
            codes |= {
                rule.subclass + padding + prefix
                for padding in ("", " \t\f", "\r\n", "\v", "\xa0", "00", " 0", "0 ")
            }
            codes |= {
                rule.subclass + prefix[:-1] + suffix for suffix in ("", *"0123456789")
            }
            codes |= {
                f" {rule.subclass}{prefix}",
                f"\n{rule.subclass}{prefix}",
                rule.subclass.lower() + prefix,
            }
    return sorted(codes)


@pytest.mark.parametrize("sector", TECHNOLOGY_SECTORS)
def test_sql_file_matches_built_in_rules(spark, tmp_path, sector):
    rows = [
        make_publication(code, codes=(code, None, code))
        for code in generate_rule_boundary_codes()
    ]
    publications = table(spark, "publications", rows)
    query_path = copy_sector_sql(spark, sector, str(tmp_path / "copy.sql"))
    assert_same_rows(
        run_sql_extract(publications, query_path),
        BUILT_IN_EXTRACTS[sector](publications),
    )


@pytest.mark.parametrize("passage", ["Z99Z", "A61K"])
def test_sql_edit_must_match_exactly_once(spark, tmp_path, passage):
    with pytest.raises(ConfigError, match="instead of once"):
        copy_sector_sql(spark, "biotech", str(tmp_path / "copy.sql"), {passage: ""})


def test_sql_edits_add_remove_and_reclassify_patents(spark, tmp_path):
    codes = [
        ("G01N33/53",),
        ("C07K1/00",),
        ("C12N1/00",),
        ("G06F8/30", "G06T1/00"),
        ("G06F16/00",),
    ]
    publications = [
        make_publication(f"WO-201100000{n}-A1", codes=patent_codes)
        for n, patent_codes in enumerate(codes)
    ]
    registry = [record(f"WO201100000{n}", share=str(n + 1)) for n in range(len(codes))]
    diff = edited_sector_run(
        spark, write_tables(tmp_path, publications=publications, registry=registry)
    )
    expected = [
        ("biotech", 0, 4.0, 5.0, 1, 1),
        ("ict", 5, 0.0, 4.0, 1, 0),
        ("ict", 10, 4.0, 0.0, 0, 1),
        ("ict", 7, 0.0, 5.0, 1, 0),
        ("ict", 13, 5.0, 0.0, 0, 1),
    ]
    assert_same_rows(diff.drop("inventor_country", "filing_year"), expected)
