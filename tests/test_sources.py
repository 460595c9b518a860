"""Tests for readers and writers: round trips and rejection of malformed input.

The names and corrupted lines are synthetic test data.
"""

import os
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from inventally.operators.deliveries import (
    delivered_rows,
    parse_lines,
    parse_text_lines,
    rejected_files,
    rejected_lines,
)
from inventally.schemas import REGISTRY_COLUMNS, SchemaError
from inventally.sources import versions
from inventally.sources.files import scan_counts_csv, sink_by_category, sink_csv
from inventally.sources.registry_text import (
    restore_deliveries,
    scan_registry,
    scan_text_lines,
    restore_line_lineage,
)
from inventally.sources.scratch import (
    CHECKPOINT_SETTING,
    Workspace,
    materialize,
    get_checkpoint_dir,
)
from inventally.sources.sql_files import run_sql_extract
from inventally.sources.tables import (
    PatentTables,
    scan_table,
    compute_source_fingerprint,
)
from tests.building import make_delivery, frame, table
from tests.comparing import assert_same_rows
from tests.settings import session_settings

EDGE_CASE_TEXT_STRATEGY = st.none() | st.text(' \t\r\n",\\#|aé𝟗', max_size=5)


@settings(max_examples=6, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=100,
        max_size=200,
    )
)
@example(
    rows=[
        ("first", "second"),
        ("NA", "null"),
        ('""', '"'),
        ("\ufeffa", "a\\"),
        ("", ""),
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    df = frame(spark, "first string, second string, number int", indexed_rows)
    assert_same_rows(sink_csv(df, str(tmp_path_factory.mktemp("csv"))), indexed_rows)


def test_counts_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "counts.csv"
    path.write_text(
        "note,fractional_patents,filing_year,inventor_country\r\nx,1.5,2010.0,NA\r\n"
    )
    assert scan_counts_csv(spark, str(path)).collect() == [("NA", 2010, 1.5)]


@pytest.mark.parametrize(
    ("second", "message"),
    [
        ("inventor_country,fractional_patents,filing_year\nDE,3,2012\n", "same header"),
        (
            "inventor_country,filing_year,fractional_patents\nFR,,4\nFR,2010,x\n",
            "2 rows",
        ),
    ],
)
def test_rejects_counts_with_mismatched_headers_or_invalid_rows(
    spark, tmp_path, second, message
):
    (tmp_path / "a.csv").write_text(
        "inventor_country,filing_year,fractional_patents\nUS,2010,1.5\n"
    )
    (tmp_path / "b.csv").write_text(second)
    with pytest.raises(SchemaError, match=message):
        scan_counts_csv(spark, str(tmp_path))


def test_categories_with_colliding_slugs_remain_distinct(spark, tmp_path):
    rows = [
        ("A-B", "US", 2010, 1.0),
        ("a b", "US", 2010, 2.0),
        ("007", "US", 2010, 3.0),
    ]
    counts = frame(
        spark,
        "category string, inventor_country string, filing_year int, fractional_patents double",
        rows,
    )
    slugs = ["a_b", "a_b", "007"]
    assert_same_rows(
        sink_by_category(counts, str(tmp_path)),
        [(*row, slug) for row, slug in zip(rows, slugs)],
    )


def test_registry_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "registry.txt"
    path.write_text(
        'inv_share|inv_name|ctry_code|pct_nbr\n0.5|"Vel, ""A|B"""|NA|WO1\n||US|WO2\n'
    )
    assert scan_registry(spark, str(path), "|").collect() == [
        ("WO1", "NA", "0.5"),
        ("WO2", "US", None),
    ]
    with pytest.raises(SchemaError, match="lacks pct_nbr, ctry_code, inv_share"):
        scan_registry(spark, str(path))


def test_delivery_parsing_reports_rejected_files_and_lines(spark):
    lines = [
        *make_delivery(
            "good",
            "ctry_code\tpct_nbr\tinv_share",
            "US\tWO1\t1\textra",
            "",
            '"US\tWO2',
            "NA",
        ),
        *make_delivery("lacking", "pct_nbr|country", "WO3|US"),
    ]
    parsed = parse_lines(table(spark, "registry_lines", lines))
    assert_same_rows(
        delivered_rows(parsed),
        [("good", 2, "WO1", "US", "1"), ("good", 5, None, "NA", None)],
    )
    assert_same_rows(rejected_files(parsed), [("lacking", "ctry_code,inv_share")])
    assert ("good", 4, "broken_quoting", '"US\tWO2') in rejected_lines(parsed).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "pct_nbr|ctry_code|inv_share",
        *(f"WO{number}|US|1|stray\rreturn" for number in range(2, 400)),
    ]
    (tmp_path / "long delivery.txt").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    ), Workspace(spark, "test") as workspace:
        raw_lines = scan_text_lines(spark, str(tmp_path))
        assert raw_lines.select("block").distinct().count() > 5
        rows = delivered_rows(parse_text_lines(raw_lines, workspace)).select(
            "line_no", "pct_nbr"
        )
        assert_same_rows(rows, [(number, f"WO{number}") for number in range(2, 400)])


def test_restored_deliveries_match_archived_rows(spark, tables, tmp_path):
    archive = PatentTables(spark, tables).registry_lines
    restore_dir = str(tmp_path / "files")
    restore_deliveries(archive, restore_dir, lines_per_part=50)
    with Workspace(spark, "test") as workspace:
        restored = parse_text_lines(scan_text_lines(spark, restore_dir), workspace)
        assert_same_rows(
            *(
                delivered_rows(df).select(*REGISTRY_COLUMNS)
                for df in (restored, parse_lines(archive))
            )
        )


def test_restored_lines_preserve_content_and_lineage(spark, tmp_path):
    header = "pct_nbr|inv_share|ctry_code"
    lines = [
        *make_delivery(
            "return in a line", header, "WO1|1|US\r", "\r", "\ufeffWO5|1|US"
        ),
        *make_delivery("return in the header", header + "\r", "WO2|1|JP\r"),
        *make_delivery("marked", "\ufeff" + header, *["WO3|1|DE"] * 9),
        *make_delivery("with gaps", header, *["WO4|1|FR", '"open'] * 12)[::3],
        *make_delivery("headless", header, "WO6|1|SE")[1:],
    ]
    archive = table(spark, "registry_lines", lines)
    restore_dir = str(tmp_path / "files")
    restore_deliveries(archive, restore_dir, lines_per_part=7)
    with Workspace(spark, "test") as workspace:
        restored = restore_line_lineage(
            parse_text_lines(scan_text_lines(spark, restore_dir), workspace),
            restore_dir,
        )
        for view in (delivered_rows, rejected_lines, rejected_files):
            assert_same_rows(view(restored), view(parse_lines(archive)))


def test_sql_files_support_comments_and_ctes(spark, example_tables, tmp_path):
    path = tmp_path / "sector.sql"
    path.write_text(
        "-- {braces}; and a semicolon\nWITH national AS (SELECT * FROM publications WHERE country_code = 'EP')\n"
        "SELECT publication_number, filing_date, 'Éolien' AS kind FROM national; -- done\n",
        encoding="utf-8",
    )
    publications = PatentTables(spark, example_tables).publications
    assert run_sql_extract(publications, str(path), "kind").collect() == [
        ("EP-12345678-A1", 20010101, "Éolien")
    ]
    assert run_sql_extract(publications, path.as_uri()).count() == 1
    with pytest.raises(SchemaError, match="lacks colour"):
        run_sql_extract(publications, str(path), "colour")


@pytest.mark.parametrize("n_files", [1, 40])
def test_source_fingerprint_detects_modified_files(spark, tmp_path, n_files):
    source_dir = tmp_path / "odd name 100%"
    spark.range(40, numPartitions=n_files).write.parquet(str(source_dir))

    def get_fingerprint():
        return compute_source_fingerprint(
            scan_table(spark, str(source_dir)), str(source_dir)
        )

    original_fingerprint = get_fingerprint()
    assert get_fingerprint() == original_fingerprint
    os.utime(next(source_dir.glob("*.parquet")), (1, 1))
    assert get_fingerprint() != original_fingerprint


def test_workspace_writes_to_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    materialized = materialize(spark.range(3), "kept")
    with Workspace(spark, "passing") as workspace:
        temp_file = get_first_input_file(workspace.save(spark.range(3)))
        assert temp_file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert get_first_input_file(materialized).exists() and not temp_file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///scratch"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///scratch"


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="local[4]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=sc)
    assert (
        get_checkpoint_dir(local_session)
        == get_checkpoint_dir(local_session)
        == str(next(tmp_path.iterdir()))
    )


def test_version_commit_is_atomic(spark, tmp_path):
    tables = versions.VersionedTables(spark, str(tmp_path))
    with tables.update() as transaction:
        transaction.replace("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), tables.update() as transaction:
        transaction.append("numbers", spark.range(100))
        raise KeyboardInterrupt
    assert tables.read("numbers").count() == 2

    with versions.VersionedTables(spark, str(tmp_path)).update() as transaction:
        transaction.append("numbers", spark.range(3))
    assert tables.read("numbers").count() == 5


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    first, second = (versions.VersionedTables(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(FileExistsError), first.update(writer="first"), second.update(
        writer="second"
    ):
        pass
    assert first.current().notes == {"writer": "second"}


def test_appends_preserve_existing_files_until_compaction(spark, tmp_path):
    tables = versions.VersionedTables(spark, str(tmp_path))
    for number in range(4):
        previous_dirs = tables.current().folders()
        with tables.update() as transaction:
            transaction.append(
                "numbers", spark.range(number, number + 1, numPartitions=1)
            )
        assert previous_dirs < tables.current().folders()
    tables.compact()
    assert len(tables.current().folders()) == 1
    assert_same_rows(tables.read("numbers"), spark.range(4))
    tables.compact()
    assert len(list((tmp_path / "numbers").iterdir())) == 1
