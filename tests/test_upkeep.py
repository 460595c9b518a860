"""Load, merge and refresh tests: results must not depend on ordering, replays or interruptions."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inventally.joins import BROADCAST_CONFIG_KEY
from inventally.operators.counting import join_country_shares, compute_fractional_counts
from inventally.plans import refresh as refresh_plan
from inventally.plans.loading import (
    load_publications,
    load_registry,
    load_country_shares,
)
from inventally.plans.refresh import CountsRefresh
from inventally.plans.saved_run import (
    KEYED_STAGE_TABLES,
    COUNTS,
    KEYS,
    SavedRun,
    UnfinishedStageError,
)
from inventally.plans.sector_run import run_sector
from inventally.plans.settings import ConfigError
from inventally.plans.stores import PublicationStore, RegistryStore
from inventally.queries.inputs import Inputs
from inventally.schemas import PUBLICATIONS_SCHEMA, SchemaError
from inventally.sources.tables import scan_table
from inventally.streaming.replay import split_into_batches
from tests import example
from tests.building import (
    change,
    make_delivery,
    make_publication,
    record,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, get_physical_plan, count_scanned_rows
from tests.settings import session_settings

HEADER = "pct_nbr|ctry_code|inv_share"


def test_load_preserves_rows_and_overwrites_previous_load(spark, tmp_path):
    load_publications(
        table(spark, "publications", [make_publication("JP-1", authority="JP")]),
        str(tmp_path),
    )
    rows = [
        make_publication("WO-1", codes=["A", None]),
        make_publication(""),
        make_publication("WO-2", authority="WO\n"),
    ]
    loaded = load_publications(table(spark, "publications", rows), str(tmp_path))
    assert_same_rows(
        loaded.select(*PUBLICATIONS_SCHEMA.names), table(spark, "publications", rows)
    )
    expected = [
        ("WO-1", "WO", False),
        ("", "no_number", True),
        ("WO-2", "bad_authority", True),
    ]
    assert_same_rows(
        loaded.select("publication_number", "destination", "quarantined"), expected
    )


def test_loads_validate_columns_and_nested_fields(spark, tmp_path):
    invalid_columns = {
        "ipc": F.expr("array(struct('A' AS symbol))"),
        "filing_date": F.lit("2010"),
    }
    with pytest.raises(SchemaError, match="filing_date is string.*ipc.code is missing"):
        load_publications(
            table(spark, "publications", []).withColumns(invalid_columns), str(tmp_path)
        )
    with pytest.raises(SchemaError, match="lacks inv_share"):
        load_registry(table(spark, "registry", []).drop("inv_share"), str(tmp_path))


def test_stale_change_does_not_overwrite_newer_or_restore_deleted_rows(
    spark, tmp_path, stop_next_version
):
    initial = table(
        spark,
        "publications",
        [make_publication(number, 1) for number in ("A", "A", "B", "C", "C", None)],
    )
    newer = [
        change(2, 5, "A", date=2),
        change(3, 5, "B", "delete"),
        change(4, 5, "unknown", "delete"),
    ]
    older = [
        change(1, 5, "A", date=3),
        change(9, 4, "B", date=3),
        change(8, 4, "D", date=3),
    ]
    store = PublicationStore(initial, str(tmp_path))
    store.merge(table(spark, "publication_changes", newer))
    expected = [("A", 2, 2), ("C", 1, None), ("C", 1, None), (None, 1, None)]

    with stop_next_version():
        store.merge(table(spark, "publication_changes", older))
    assert_same_rows(
        store.publications().select("publication_number", "filing_date", "change_id"),
        expected,
    )

    for batch in (older, newer):
        PublicationStore(initial, str(tmp_path)).merge(
            table(spark, "publication_changes", batch)
        )
    merged = store.publications()
    assert_same_rows(
        merged.select("publication_number", "filing_date", "change_id"),
        [*expected, ("D", 3, 8)],
    )
    assert merged.select("ipc.code").distinct().collect() == [(["C12N15/09"],)]


def test_last_file_by_name_replaces_patent_regardless_of_arrival_order(spark, tmp_path):
    store = RegistryStore(
        table(spark, "registry", [record("P1"), record("P2"), record("P2")]),
        str(tmp_path),
    )
    later = make_delivery("b", HEADER, "P1|JP|0.5", "P1|JP|0.5", "P2|NA|1")
    earlier = make_delivery("a", HEADER, "P1|DE|1", "P3|DE|x") + make_delivery(
        "c", "pct_nbr", "P2"
    )
    for lines in (later, earlier + later):
        store.merge(table(spark, "registry_lines", lines))
    expected = [("P1", "JP", 0.5, "b"), ("P2", "US", 1.0, None)] * 2 + [
        ("P3", "DE", None, "a")
    ]
    assert_same_rows(store.records(), expected)
    assert_same_rows(
        store.files().select("file_name", "accepted"),
        [("a", True), ("b", True), ("c", False)],
    )


def test_bucketed_country_shares_give_same_counts_without_being_shuffled(
    spark, example_tables
):
    inputs = Inputs(spark, example_tables)
    country_shares = load_country_shares(inputs.records(), "example_stakes")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = compute_fractional_counts(
            join_country_shares(country_shares, inputs.keys("ict"))
        )
        # One shuffle partitions the keys to match the buckets, and one aggregates the counts.
        assert get_physical_plan(counts).count("hashpartitioning") == 2
        assert_same_rows(counts, example.ICT_COUNTS)


@pytest.mark.parametrize("kind", ["publications", "registry"])
def test_incremental_merge_writes_only_changed_rows(spark, tmp_path, kind):
    def merge_and_get_mtimes(n_changes):
        if kind == "publications":
            initial = table(
                spark, kind, [make_publication(f"P{n}") for n in range(100)]
            )
            batch = table(
                spark,
                "publication_changes",
                [change(n, 1, f"P{n}") for n in range(n_changes)],
            )
            PublicationStore(initial, str(tmp_path)).merge(batch)
        else:
            lines = [
                line
                for n in range(n_changes)
                for line in make_delivery(f"file{n}", HEADER, f"P{n}|JP|1")
            ]
            initial = table(spark, kind, [record(f"P{n}") for n in range(100)])
            RegistryStore(initial, str(tmp_path)).merge(
                table(spark, "registry_lines", lines)
            )
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("records*/*/*.parquet")
        }

    before = merge_and_get_mtimes(20)
    after = merge_and_get_mtimes(21)
    assert before.items() <= after.items()
    assert (
        sum(pq.read_metadata(file).num_rows for file in after.keys() - before.keys())
        == 1
    )
    assert scan_table(spark, f"store:{tmp_path}").count() == 100


def test_refresh_applies_patent_inserts_deletes_and_date_updates(spark, example_tables):
    settings = Inputs(spark, example_tables).settings("biotech")
    with pytest.raises(ConfigError, match="before refreshing"):
        CountsRefresh(spark, settings)
    run = run_sector(spark, settings)
    with pytest.raises(ConfigError, match="have changed"):
        CountsRefresh(spark, replace(settings, keep_namibia=True))
    refresh = CountsRefresh(spark, settings)
    assert_same_rows(run.counts(), example.BIOTECH_COUNTS)

    first_batch = [
        change(1, 9, "WO-9912345-A2", "delete"),
        change(2, 9, "WO-2020999999-A1", date=20190101),
    ]
    refresh.apply(table(spark, "publication_changes", first_batch))
    expected = [("DE", 1999, 0.5), ("US", 1999, 0.5), ("US", 2019, 1.0)]
    assert_same_rows(run.counts(), expected + example.BIOTECH_COUNTS[2:])

    second_batch = [
        *first_batch,
        change(3, 1, "WO-9912345-A2"),
        change(4, 9, "WO-0123456-A1", codes=["B60R21/00"]),
    ]
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "-1"}):
        CountsRefresh(spark, settings).apply(
            table(spark, "publication_changes", second_batch)
        )
    assert_same_rows(run.counts(), expected)
    amended = KEYED_STAGE_TABLES[KEYS].amendments(run.refreshes().current())
    assert {row.pct_nbr for row in amended.collect()} == {
        "WO1999012345",
        "WO2020999999",
        "WO2001023456",
    }

    keys = run.keys().collect()
    stamp = run.record(COUNTS)["stamp"]
    refresh.apply(table(spark, "publication_changes", second_batch))
    assert_same_rows(run.keys(), keys)
    assert run.record(COUNTS)["stamp"] == stamp


def test_incremental_refresh_matches_full_run_after_every_batch(
    spark, tables, tmp_path
):
    inputs = Inputs(spark, tables)
    settings = inputs.settings("ict", category_column="ict_category")
    refreshed_run = run_sector(spark, settings)
    store = PublicationStore(inputs.publications, str(tmp_path))
    for batch in split_into_batches(
        inputs.publication_changes, F.unix_micros("received_at"), 2
    ):
        CountsRefresh(spark, settings).apply(batch)
        store.merge(batch)
        full_run = inputs.run(
            "ict", category_column="ict_category", publications=f"store:{tmp_path}"
        )
        for stage in (
            SavedRun.extract,
            SavedRun.keys,
            SavedRun.linked,
            SavedRun.counts,
            SavedRun.category_counts,
        ):
            assert_same_rows(stage(refreshed_run), stage(full_run))
        actual, expected = refreshed_run.manifest(), full_run.manifest()
        assert all(
            actual[name] == expected[name]
            for name in ("n_pct_unique", "n_registry_rows_kept")
        )
        assert actual["categories"].keys() == expected["categories"].keys()


def test_small_batch_avoids_full_registry_scan(spark, tmp_path, monkeypatch):
    documents = [make_publication(f"WO-2010{n:06d}-A1") for n in range(0, 200_000, 100)]
    folder = write_tables(
        tmp_path,
        publications=documents,
        registry=[record(f"WO2010{n:06d}") for n in range(200_000)],
    )
    settings = Inputs(spark, folder).settings("biotech")
    run = run_sector(spark, settings)
    CountsRefresh(spark, settings).apply(table(spark, "publication_changes", []))

    scanned_row_counts = []

    def measure_and_link(records, *args, link=refresh_plan.link_inventors):
        scanned_row_counts.append(count_scanned_rows(records))
        return link(records, *args)

    monkeypatch.setattr(refresh_plan, "link_inventors", measure_and_link)
    CountsRefresh(spark, settings).apply(
        table(spark, "publication_changes", [change(1, 0, "WO-2010000007-A1")])
    )
    assert 0 < sum(scanned_row_counts) <= 40_000
    assert run.counts().collect() == [("US", 2010, len(documents) + 1)]


def test_stale_counts_are_rejected_after_interrupted_refresh(
    spark, example_tables, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    settings = Inputs(spark, example_tables).settings("biotech")
    run = run_sector(spark, settings)
    monkeypatch.setattr(refresh_plan, "write_counts", raise_interrupt)
    delete_batch = table(
        spark, "publication_changes", [change(1, 0, "WO-0123456-A1", "delete")]
    )
    with pytest.raises(KeyboardInterrupt):
        CountsRefresh(spark, settings).apply(delete_batch)
    with pytest.raises(UnfinishedStageError):
        run.counts()
    assert_same_rows(
        run_sector(spark, settings, resume=True).counts(), example.BIOTECH_COUNTS[:2]
    )
