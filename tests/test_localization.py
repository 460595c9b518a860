"""Test citation localization for patents with zero, one or multiple locations. All rows are synthetic."""

from itertools import product

import pytest

from inventally.queries.networks import citation_localization
from inventally.queries.sql import build_statement
from tests.building import make_publication, record, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, measure_shuffle_sizes
from tests.settings import session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REGIONS = [
    {"reg_code": f"{code}0", "up_reg_code": code, "ctry_code": code[:2]}
    for code in ("US1", "US2", "GB1")
]
TEAMS = [
    [("US", "1", "US10")],
    [("US", "0.5", "US20"), ("US", "0.5", "US20")],
    [("US", "0.25", "US10"), ("US", "0.75", "US20")],
    [("US", "2", "US10"), ("GB", "1", "GB10")],
    [("US", "0.5", "US10"), ("DE", "0.5", None)],
    [("UK", "0.5", "GB10"), ("GB", "0.5", "GB10")],
    [("US", "1", "US10"), ("GB", "1e-30", "GB10")],
    [("JP", "1", "unlisted")],
    [(None, "1", "US10"), ("US", None, "US10"), ("US", "0", "US10")],
    [],
]


def make_citing_publication(serial, cited_serials, **kwargs):
    return make_publication(
        f"WO-2010{serial:06d}-A1",
        cited_numbers=[f"WO-2010{n:06d}-A1" for n in cited_serials],
        **kwargs,
    )


def make_inventor_records(serial, team):
    return [
        record(f"WO2010{serial:06d}", country, share, reg_code=region)
        for country, share, region in team
    ]


@pytest.mark.parametrize("hub", [None, 0, 3])
def test_localization_matches_sql_for_all_team_pairs(spark, tmp_path, hub):
    patents = list(product([20080101, 20090101], ["C12N15/09", "G06F1/00"], TEAMS))
    patents += [
        (0, "G06F1/00", TEAMS[0]),
        (20080101, None, TEAMS[0]),
        (20050101, "A01B1/00", TEAMS[3]),
    ]
    publications = [
        make_publication(None),
        make_publication(
            "WO-2010000000-A2", cited_numbers=[None, "", "WO-1999000001-A1"]
        ),
    ]
    registry = [record(None), record("")]
    for serial, (date, code, team) in enumerate(patents):
        cited_serials = range(len(patents)) if hub in (None, serial) else [hub, hub]
        publications += [
            make_citing_publication(serial, cited_serials, date=date, codes=[code])
        ] * 2
        registry += make_inventor_records(serial, team)
    tables_dir = write_tables(
        tmp_path, publications=publications, registry=registry, inventor_regions=REGIONS
    )
    with session_settings(spark, NO_BROADCASTS):
        assert_matches_sql(
            citation_localization(spark, tables_dir),
            build_statement("citation_localization"),
            tables_dir,
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert citation_localization(spark, write_tables(tmp_path)).count() == 0


def test_single_location_citations_are_shuffled_once_per_endpoint(
    spark, tmp_path, scratch_shuffles
):
    serials, n_citations = range(60), 60 * 59
    tables_dir = write_tables(
        tmp_path,
        publications=[make_citing_publication(serial, serials) for serial in serials],
        registry=[
            row for serial in serials for row in make_inventor_records(serial, TEAMS[0])
        ],
        inventor_regions=REGIONS,
    )
    with session_settings(spark, NO_BROADCASTS):
        result = citation_localization(spark, tables_dir)
        shuffles = scratch_shuffles + measure_shuffle_sizes(result)
    assert_same_rows(
        result, [(level, 0, n_citations, 1.0, 1.0) for level in ("country", "region")]
    )
    assert (
        n_citations <= sum(shuffle.n_rows for shuffle in shuffles) < 2.5 * n_citations
    )
