"""Test the CLI end to end, from argument parsing to job output files."""

import json
import shlex
import shutil
from unittest.mock import Mock

import pytest

from inventally import cli
from inventally.cli import main
from inventally.operators.sectors import BUILT_IN_EXTRACTS
from inventally.sources.sql_files import run_sql_extract
from inventally.sources.tables import PatentTables, scan_table
from tests import example
from tests.building import change, make_delivery, rule, write_tables
from tests.comparing import assert_same_rows, read_csv_rows

INPUT_ARGS = (
    "--publications {tables}/publications.parquet --registry {tables}/registry.parquet"
)


@pytest.fixture
def command(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        publications=example.PUBLICATIONS,
        registry=example.REGISTRY,
        publication_changes=[change(1, 0, "WO-0123456-A1", "delete")],
        registry_lines=make_delivery("a", "pct_nbr|ctry_code|inv_share", "WO1|US|1"),
        sector_rules=[rule(1, "vision", "Images", "G06T")],
    )
    return lambda line: main(
        [arg.format(tables=tables_dir, out=tmp_path) for arg in shlex.split(line)]
    )


def test_run_then_report_diagnose_and_refresh(command, tmp_path):
    assert (
        command(
            f"run --sector biotech {INPUT_ARGS} --out-dir {{out}}/biotech --cache-dir {{out}}/cache"
        )
        == 0
    )
    assert (
        command(
            "report --counts {out}/biotech/counts --out-dir {out}/report --start-year 2000"
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "report/bloc_series")[1:] == [
        ["2000", "0.0", "0.0", "0.0", "0.75", "0.0", "0.25"]
    ]
    assert command("diagnose --out-dir {out}/biotech --cache-dir {out}/cache") == 0
    assert len(read_csv_rows(tmp_path / "biotech/diagnostics/match_audit")) == 1 + 8

    input_paths = {
        name: f"{tmp_path}/tables/{name}.parquet"
        for name in ("publications", "registry")
    }
    sector_config = {
        "query": "biotech",
        "out_dir": f"{tmp_path}/biotech",
        "cache_dir": f"{tmp_path}/cache",
    }
    (tmp_path / "sectors.json").write_text(
        json.dumps({"defaults": input_paths, "sectors": {"biotech": sector_config}})
    )
    assert command("run-config {out}/sectors.json --resume") == 0
    assert (
        command(
            "refresh {out}/sectors.json biotech --changes {tables}/publication_changes.parquet"
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "biotech/counts")[1:] == [
        ["DE", "1998", "0.5"],
        ["US", "1998", "0.5"],
    ]


@pytest.mark.parametrize("sector", ["biotech", "ict"])
def test_exported_sector_sql_matches_built_in_extract(
    spark, tables, tmp_path, capsys, sector
):
    assert main(["sector-sql", sector]) == 0
    (tmp_path / "copy.sql").write_text(capsys.readouterr().out)
    publications_df = PatentTables(spark, tables).publications
    actual_df = run_sql_extract(publications_df, str(tmp_path / "copy.sql"))
    expected_df = BUILT_IN_EXTRACTS[sector](publications_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_run_and_report_use_default_directories(command, monkeypatch, tmp_path):
    mock_run_sector, mock_run_report = Mock(), Mock()
    monkeypatch.setattr(cli, "run_sector", mock_run_sector)
    monkeypatch.setattr(cli, "run_report", mock_run_report)
    monkeypatch.setenv("HOME", str(tmp_path))
    assert (
        command("run --sector ict --publications p.parquet --registry ~/registry.txt")
        == 0
    )
    settings = mock_run_sector.call_args.args[1]
    assert (settings.out_dir, settings.cache_dir) == ("data/output", "data/processed")
    assert settings.registry == f"{tmp_path}/registry.txt"
    assert command("report") == 0
    assert mock_run_report.call_args.args[1:3] == ("data/output/counts", "reports")


def test_runs_sector_on_point_in_time_snapshot(command, tmp_path):
    change_args = "--publications {tables}/publications.parquet --changes {tables}/publication_changes.parquet"
    assert command(f"merge-history {change_args} --store {{out}}/history") == 0
    years_by_snapshot = {}
    for name, timestamp in (("before", "2024-12-31T23:59"), ("after", "2025-01-01")):
        assert (
            command(
                f"as-of --store {{out}}/history --moment {timestamp} --out-dir {{out}}/{name}"
            )
            == 0
        )
        input_args = (
            f"--publications {{out}}/{name} --registry {{tables}}/registry.parquet"
        )
        assert (
            command(
                f"run --sector biotech {input_args} --out-dir {{out}}/run --cache-dir {{out}}/cache"
            )
            == 0
        )
        years_by_snapshot[name] = {
            row[1] for row in read_csv_rows(tmp_path / "run/counts")[1:]
        }
    assert years_by_snapshot == {"before": {"1998", "2000"}, "after": {"1998"}}


def test_score_patents_rerun_overwrites_output(spark, command, tmp_path):
    for _ in range(2):
        assert (
            command(
                "score-patents --publications {tables}/publications.parquet --out-dir {out}/research"
            )
            == 0
        )
    scored_df = spark.read.parquet(f"{tmp_path}/research/patent_quality")
    assert (
        scored_df.count()
        == scored_df.select("sector", "pct_nbr").distinct().count()
        > 0
    )


def test_run_rules(command, tmp_path):
    assert (
        command(
            f"run-rules {INPUT_ARGS} --rules {{tables}}/sector_rules.parquet --out-dir {{out}}/rules"
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "rules/counts/sector_name=vision")[1:] == [
        ["vision", "JP", "2010", "1.0"]
    ]


def test_load_and_merge(spark, command, tmp_path, capsys):
    assert command(f"load {INPUT_ARGS} --out-dir {{out}}/loaded") == 0
    assert "unreadable_share" in capsys.readouterr().out
    change_args = "--publications {tables}/publications.parquet --changes {tables}/publication_changes.parquet"
    assert command(f"merge-publications {change_args} --store {{out}}/p") == 0
    lines_arg = "--lines {tables}/registry_lines.parquet"
    assert (
        command(
            f"merge-registry --registry {{tables}}/registry.parquet {lines_arg} --store {{out}}/r"
        )
        == 0
    )
    assert command("compact --store {out}/r") == 0
    assert scan_table(spark, f"store:{tmp_path}/r").count() == 12

    store_args = "--publications store:{out}/p --registry store:{out}/r"
    assert (
        command(
            f"run --sector biotech {store_args} --out-dir {{out}}/biotech --cache-dir {{out}}/cache"
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "biotech/counts")[1:] == [
        ["DE", "1998", "0.5"],
        ["US", "1998", "0.5"],
    ]


def test_landing_files_are_ingested_and_counted(command, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.txt").write_text(
        "pct_nbr|ctry_code|inv_share\nWO2013000003|FR|1\n"
    )
    assert command("ingest --landing {out}/landing --store {out}/store") == 0
    input_args = (
        "--publications {tables}/publications.parquet --registry store:{out}/store"
    )
    assert (
        command(
            f"run --sector biotech {input_args} --out-dir {{out}}/biotech --cache-dir {{out}}/cache"
        )
        == 0
    )
    assert read_csv_rows(tmp_path / "biotech/counts")[1:] == [["FR", "2012", "1.0"]]


def test_follow_consumes_change_feed(command, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    shutil.copy(tmp_path / "tables/publication_changes.parquet", tmp_path / "landing")
    assert (
        command("follow weekly-changes --landing {out}/landing --store {out}/store")
        == 0
    )
    assert "2024-12-30" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, command, tmp_path, capsys):
    assert command("queries") == 0
    assert "ict_counts " in capsys.readouterr().out
    assert command("query ict_counts --tables {tables} --out {out}/result") == 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), example.ICT_COUNTS)


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("query biotec_run --tables {tables}", "closest are biotech_run"),
        ("diagnose --out-dir {out}/none --cache-dir {out}/none", "no complete stage"),
        ("report --counts {out}/none --out-dir {out}/report", "does not exist"),
        ("run-config {out}/none.toml", "No such file"),
    ],
)
def test_user_errors_exit_with_short_message(command, capsys, line, message):
    assert command(line) == 2
    assert message in capsys.readouterr().err
