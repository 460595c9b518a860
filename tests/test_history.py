"""Test that publication history is unaffected by arrival order, duplicate changes and interrupted batches."""

from datetime import timedelta

import pytest

from inventally.joins import BROADCAST_CONFIG_KEY
from inventally.operators.history import get_publications_as_of
from inventally.plans.stores import HistoryStore
from tests.building import BASE_TIMESTAMP, change, make_publication, table
from tests.comparing import assert_same_rows
from tests.settings import session_settings

INITIAL_SNAPSHOT = [
    make_publication("A", 1),
    make_publication("A", 1),
    make_publication("B", 2),
    make_publication(None, 3),
]
CHANGES = [
    change(9, 1, "A", date=10),
    change(2, 2, "A", "delete"),
    change(3, 4, "A", date=11),
    change(4, 4, "A", date=12, codes=("G06T7/00", None)),
    change(5, 3, "C", "delete"),
]
# Publication number, version, change ID, valid_from and valid_to (hours since BASE_TIMESTAMP), and filing date.
EXPECTED_VERSIONS = [
    *[("A", 0, None, None, 1, 1)] * 2,
    ("A", 1, 9, 1, 2, 10),
    ("A", 2, 2, 2, 4, None),
    ("A", 3, 3, 4, 4, 11),
    ("A", 4, 4, 4, None, 12),
    ("B", 0, None, None, None, 2),
    ("C", 1, 5, 3, None, None),
    (None, 0, None, None, None, 3),
]


def build_store(spark, folder, *batches):
    for batch in batches:
        store = HistoryStore(
            table(spark, "publications", INITIAL_SNAPSHOT), str(folder)
        )
        store.merge(table(spark, "publication_changes", batch))
    return store


def select_versions(store):
    hour_offsets = [
        f"(unix_seconds({column}) - {int(BASE_TIMESTAMP.timestamp())}) DIV 3600"
        for column in ("valid_from", "valid_to")
    ]
    return store.history().selectExpr(
        "publication_number", "version", "change_id", *hour_offsets, "filing_date"
    )


@pytest.mark.parametrize(
    "batches, broadcast_bytes",
    [([CHANGES * 2, []], 2**20), ([CHANGES[3:], CHANGES[:1], CHANGES], -1)],
)
def test_merge_handles_late_and_duplicate_changes(
    spark, tmp_path, batches, broadcast_bytes
):
    with session_settings(spark, {BROADCAST_CONFIG_KEY: str(broadcast_bytes)}):
        store = build_store(spark, tmp_path, *batches)
        assert_same_rows(select_versions(store), EXPECTED_VERSIONS)
        assert store.history().filter("change_id = 4").select(
            "ipc.code"
        ).first().code == ["G06T7/00", None]


def test_validity_interval_includes_start_and_excludes_end(spark, tmp_path):
    history = build_store(spark, tmp_path, CHANGES).history()
    for hour, expected_dates in {
        0: [1, 1, 2, 3],
        1: [2, 3, 10],
        2: [2, 3],
        4: [2, 3, 12],
    }.items():
        snapshot = get_publications_as_of(
            history, BASE_TIMESTAMP + timedelta(hours=hour)
        )
        assert snapshot.columns == table(spark, "publications", []).columns
        assert sorted(row.filing_date for row in snapshot.collect()) == expected_dates


def test_merge_writes_only_changed_publications(spark, tmp_path):
    build_store(spark, tmp_path, CHANGES)
    existing_files = set(tmp_path.rglob("*.parquet"))
    build_store(spark, tmp_path, [*CHANGES, change(6, 5, "B")])
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert_same_rows(
        spark.read.parquet(*map(str, new_files)).select(
            "publication_number", "version"
        ),
        [("B", 0), ("B", 1)],
    )


def test_interrupted_merge_leaves_history_unchanged(spark, tmp_path, stop_next_version):
    store = build_store(spark, tmp_path, CHANGES)
    with stop_next_version():
        build_store(spark, tmp_path, [change(6, 0, "A")])
    assert_same_rows(select_versions(store), EXPECTED_VERSIONS)
