"""Tests for the main sector job: outputs, resume behaviour and configuration."""

import json
from dataclasses import replace
from datetime import datetime, timedelta
from importlib.resources import files
from pathlib import Path

import pytest

from inventally.plans import sector_run
from inventally.plans.saved_run import (
    COUNTS,
    EXTRACT,
    KEYS,
    LINKED,
    STAGES,
    SavedRun,
    UnfinishedStageError,
)
from inventally.plans.sector_run import run_configuration, run_sector
from inventally.plans.settings import (
    DELIVERIES,
    ConfigError,
    RunSettings,
    load_config,
    resolve_sectors,
)
from inventally.schemas import COUNTS_COLUMNS, SchemaError
from inventally.sources import storage
from tests import example
from tests.building import make_publication, record, write_tables
from tests.comparing import assert_same_rows, read_csv_rows
from tests.settings import session_settings


@pytest.fixture
def defaults(example_tables, tmp_path):
    return {
        "publications": f"{example_tables}/publications.parquet",
        "registry": f"{example_tables}/registry.parquet",
        "out_dir": str(tmp_path / "out"),
        "cache_dir": str(tmp_path / "cache"),
    }


def to_csv_rows(counts):
    return [list(COUNTS_COLUMNS), *([str(value) for value in row] for row in counts)]


def registry_text(separator, *columns, records=example.REGISTRY):
    return "\n".join(
        separator.join(line)
        for line in [columns, *([row[name] for name in columns] for row in records)]
    )


def get_stage_stamps(run):
    return {stage: run.record(stage)["stamp"] for stage in STAGES if run.record(stage)}


def find_rerun_stages(previous_stamps, run):
    return [
        stage
        for stage, stamp in get_stage_stamps(run).items()
        if previous_stamps.get(stage) != stamp
    ]


def test_run_saves_all_stages_and_rerun_overwrites_them(spark, defaults):
    run = run_sector(
        spark, RunSettings(sector="ict", category_column="ict_category", **defaults)
    )
    manifest = run.manifest()
    assert read_csv_rows(manifest["outputs"][COUNTS]) == to_csv_rows(example.ICT_COUNTS)
    assert read_csv_rows(manifest["categories"]["8"]) == [
        ["category", *COUNTS_COLUMNS],
        ["8", "JP", "2010", "1.0"],
    ]
    assert sorted(manifest["categories"]) == ["1", "3", "8"]
    assert run.extract().count() == 3
    assert manifest["n_pct_unique"] == len(read_csv_rows(run.path(KEYS))) - 1 == 3
    assert manifest["n_registry_rows_kept"] == run.linked().count() == 6
    assert manifest["inputs"]["registry"] == defaults["registry"]
    assert datetime.fromisoformat(manifest["run_utc"]).utcoffset() == timedelta(0)

    rerun = run_sector(spark, RunSettings(sector="biotech", **defaults))
    assert read_csv_rows(rerun.path(COUNTS)) == to_csv_rows(example.BIOTECH_COUNTS)
    assert (
        rerun.manifest()["categories"] == {}
        and not Path(manifest["categories"]["8"]).exists()
    )


def test_category_without_counts_writes_header_only_csv(spark, defaults, tmp_path):
    undated = [make_publication("WO-2010000001-A1", 0, ["H04W72/04"])]
    tables_dir = write_tables(
        tmp_path / "tables", publications=undated, registry=[record("WO2010000001")]
    )
    inputs = {
        name: f"{tables_dir}/{name}.parquet" for name in ("publications", "registry")
    }
    run = run_sector(
        spark,
        RunSettings(sector="ict", category_column="ict_category", **defaults | inputs),
    )
    assert read_csv_rows(run.path(COUNTS)) == to_csv_rows([])
    assert read_csv_rows(run.manifest()["categories"]["2"]) == [
        ["category", *COUNTS_COLUMNS]
    ]
    assert run.category_counts().collect() == []


def test_manifest_includes_category_paths_from_multiple_tasks(
    spark, defaults, tmp_path
):
    titles = [f'Kind "{n}" \\ é' for n in range(60)]
    publications = [
        make_publication(f"WO-2010{n:06d}-A1", 20100101 * (n % 2), title=title)
        for n, title in enumerate(titles)
    ]
    records = [record(f"WO2010{n:06d}") for n in range(60)]
    tables_dir = write_tables(
        tmp_path / "tables", publications=publications, registry=records
    )
    (tmp_path / "kinds.sql").write_text(
        "SELECT publication_number, filing_date, title FROM publications"
    )
    inputs = {
        name: f"{tables_dir}/{name}.parquet" for name in ("publications", "registry")
    }
    inputs["query"] = str(tmp_path / "kinds.sql")
    settings = RunSettings(sector="kinds", category_column="title", **defaults | inputs)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        paths = run_sector(spark, settings).manifest()["categories"]
    assert sorted(paths) == sorted(titles)
    for n, title in enumerate(titles):
        assert read_csv_rows(paths[title])[1:] == [[title, "US", "2010", "1.0"]] * (
            n % 2
        )


def test_rejects_local_paths_on_cluster(spark, defaults, monkeypatch):
    monkeypatch.setattr(storage, "runs_locally", lambda _: False)
    with pytest.raises(ConfigError, match="every machine"):
        run_sector(
            spark,
            RunSettings(sector="biotech", **defaults | {"cache_dir": "data/processed"}),
        )


def test_reads_catalog_table_and_delimited_text_inputs(spark, defaults, tmp_path):
    spark.read.parquet(defaults["publications"]).write.mode("overwrite").saveAsTable(
        "example_publications"
    )
    path = tmp_path / "registry.txt"
    path.write_text(registry_text("|", "inv_share", "pct_nbr", "ctry_code"))
    inputs = {"publications": "table:example_publications", "registry": str(path)}
    run = run_sector(
        spark, RunSettings(sector="ict", separator="|", **defaults | inputs)
    )
    assert_same_rows(run.counts(), example.ICT_COUNTS)


def test_reads_registry_files_with_different_layouts(spark, defaults, tmp_path):
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()
    first = example.REGISTRY[:4]
    rest = example.REGISTRY[4:]
    # The line with an unclosed quote is synthetic test data.
    (deliveries_dir / "a.txt").write_text(
        registry_text("|", "pct_nbr", "ctry_code", "inv_share", records=first)
        + '\n"open'
    )
    (deliveries_dir / "b.txt").write_text(
        registry_text("\t", "inv_share", "ctry_code", "pct_nbr", records=rest)
    )
    (deliveries_dir / "c.txt").write_text(registry_text("|", "pct_nbr", "ctry_code"))
    inputs = {"registry": str(deliveries_dir), "registry_format": DELIVERIES}
    run = run_sector(spark, RunSettings(sector="biotech", **defaults | inputs))

    assert_same_rows(run.counts(), example.BIOTECH_COUNTS)
    _, (rejected_file, missing_columns) = read_csv_rows(f"{run.out_dir}/rejected_files")
    assert rejected_file.endswith("c.txt") and missing_columns == "inv_share"
    malformed_lines = spark.read.parquet(f"{run.out_dir}/rejected_lines").filter(
        "reason = 'broken_quoting'"
    )
    assert malformed_lines.select("line_no", "line_text").collect() == [(6, '"open')]


def test_rejects_invalid_inputs_before_writing(
    spark, defaults, example_tables, tmp_path
):
    query_path = tmp_path / "undated.sql"
    query_path.write_text("SELECT publication_number FROM publications")
    error_cases = {
        "lacks pct_nbr, inv_share": {
            "registry": f"{example_tables}/bloc_members.parquet"
        },
        "lacks publication_number": {"publications": defaults["registry"]},
        "lacks ict_category": {"category_column": "ict_category"},
        "lacks filing_date": {"query": str(query_path)},
    }
    for message, overrides in error_cases.items():
        with pytest.raises(SchemaError, match=message):
            run_sector(spark, RunSettings(sector="biotech", **defaults | overrides))
    assert list(tmp_path.iterdir()) == [query_path]


def test_resume_recomputes_unfinished_stages(spark, defaults):
    settings = RunSettings(sector="biotech", **defaults)
    partial_run = run_sector(spark, settings, until=KEYS)
    spark.range(5).write.parquet(partial_run.path(LINKED))
    with pytest.raises(UnfinishedStageError):
        partial_run.linked()
    assert not Path(partial_run.manifest_path).exists()

    previous_stamps = get_stage_stamps(partial_run)
    resumed_run = run_sector(spark, settings, resume=True)
    assert find_rerun_stages(previous_stamps, resumed_run) == [LINKED, COUNTS]
    assert (
        find_rerun_stages(
            get_stage_stamps(resumed_run), run_sector(spark, settings, resume=True)
        )
        == []
    )
    assert_same_rows(resumed_run.counts(), example.BIOTECH_COUNTS)


def test_resume_recomputes_stages_with_changed_inputs(spark, defaults, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", registry=example.REGISTRY[:1])
    settings = RunSettings(
        sector="biotech", **defaults | {"registry": f"{tables_dir}/registry.parquet"}
    )
    run = run_sector(spark, settings)

    write_tables(tmp_path / "tables", registry=example.REGISTRY)
    assert find_rerun_stages(
        get_stage_stamps(run), run_sector(spark, settings, resume=True)
    ) == [LINKED, COUNTS]
    assert find_rerun_stages(
        get_stage_stamps(run),
        run_sector(spark, replace(settings, query="ict"), resume=True),
    ) == list(STAGES)
    assert_same_rows(run.counts(), example.ICT_COUNTS)


def test_interrupted_rerun_invalidates_stale_outputs(spark, defaults, monkeypatch):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    run_sector(spark, RunSettings(sector="biotech", **defaults))
    monkeypatch.setattr(sector_run, "link_inventors", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_sector(spark, RunSettings(sector="ict", **defaults))

    partial_run = SavedRun(spark, defaults["out_dir"], defaults["cache_dir"])
    assert list(get_stage_stamps(partial_run)) == [EXTRACT, KEYS]
    for read_stale_output in (
        partial_run.linked,
        partial_run.counts,
        partial_run.manifest,
    ):
        with pytest.raises(UnfinishedStageError):
            read_stale_output()


def test_sectors_run_together_or_individually_with_isolated_outputs(spark, defaults):
    sectors = {
        "bio": {"query": "biotech"},
        "tech": {"query": "ict", "category_column": "ict_category"},
    }
    config = {"defaults": defaults, "sectors": sectors}
    runs = run_configuration(spark, config)
    assert_same_rows(runs["bio"].counts(), example.BIOTECH_COUNTS)
    expected_rows = runs["tech"].linked().collect()
    previous_stamps = get_stage_stamps(runs["bio"])

    selected_runs = run_configuration(spark, config, "tech")
    assert (
        list(selected_runs) == ["tech"]
        and find_rerun_stages(previous_stamps, runs["bio"]) == []
    )
    assert_same_rows(selected_runs["tech"].linked(), expected_rows)


def test_settings_precedence_is_sector_then_defaults_then_library():
    sectors = {
        "a": {"query": "ict", "separator": ";", "out_dir": "mine"},
        "b": {"query": "biotech"},
    }
    a, b = resolve_sectors(
        {"defaults": {"separator": "|", "out_dir": "shared"}, "sectors": sectors}
    )
    assert (a.separator, a.out_dir, a.cache_dir) == (";", "mine", "data/processed/a")
    assert (b.separator, b.out_dir, b.registry_format) == ("|", "shared/b", "text")


@pytest.mark.parametrize(
    ("sectors", "name", "message"),
    [
        ({}, None, "no sectors"),
        ({"a": {}}, None, "'a' has no query"),
        (
            {"a": {"query": "ict"}, "b": {"query": "ict"}},
            "c",
            "Unknown sector 'c'.* a, b",
        ),
        (
            {"a": {"query": "nano"}},
            None,
            "neither one of biotech, ict, all nor a SQL file",
        ),
        ({"a": {"query": "ict", "seperator": "|"}}, None, "seperator"),
        ({"a": {"query": "ict", "registry_format": "xml"}}, None, "registry format"),
        (
            {name: {"query": "ict", "out_dir": "same"} for name in "ab"},
            None,
            "same out_dir",
        ),
    ],
)
def test_rejects_invalid_config(sectors, name, message):
    with pytest.raises(ConfigError, match=message):
        resolve_sectors({"sectors": sectors}, name)


def test_loads_config_from_toml_json_and_yaml(tmp_path):
    config = load_config(str(files("inventally") / "examples" / "sectors.toml"))
    assert [settings.sector for settings in resolve_sectors(config)] == [
        "biotech",
        "ict",
        "clean_energy",
    ]
    (tmp_path / "sectors.json").write_text(json.dumps(config))
    assert load_config(str(tmp_path / "sectors.json")) == config
    (tmp_path / "sectors.yml").write_text(pytest.importorskip("yaml").safe_dump(config))
    assert load_config(str(tmp_path / "sectors.yml")) == config
