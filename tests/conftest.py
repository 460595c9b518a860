"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from inventally.session import build_session
from inventally.sources import scratch, versions
from tests import awkward, example
from tests.building import SCHEMAS, write_tables
from tests.comparing import ShuffleSize, measure_shuffle_sizes


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="mixed",
        help="what the queries are checked on: mixed (sf0.001 and awkward rows), empty, or a folder in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    # Allow two attempts per task so tests can inject a failure into the first.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_dir, tmp_path_factory) -> str:
    """Return the input directory that every query is tested against, as selected by ``--tables``."""
    dataset = request.config.getoption("--tables", "mixed")
    if dataset == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    if dataset != "mixed":
        return str(data_dir / dataset)
    dirty_rows = awkward.tables()
    rows = {
        name: pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").to_pylist()
        + dirty_rows[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **rows)


@pytest.fixture(scope="session")
def example_tables(tmp_path_factory) -> str:
    """Write the small ``example`` dataset, which has hand-calculated results, and return its directory."""
    folder = tmp_path_factory.mktemp("example")
    return write_tables(
        folder, publications=example.PUBLICATIONS, registry=example.REGISTRY
    )


@pytest.fixture
def scratch_rows(monkeypatch) -> list[int]:
    """Record the row count of every intermediate table written during the test."""
    row_counts = []
    original_write = scratch.sink_parquet

    def write_and_count_rows(df, path, *options):
        original_write(df, path, *options)
        row_counts.append(
            sum(
                pq.read_metadata(part).num_rows
                for part in Path(urlparse(path).path).rglob("*.parquet")
            )
        )

    monkeypatch.setattr(scratch, "sink_parquet", write_and_count_rows)
    return row_counts


@pytest.fixture
def scratch_shuffles(monkeypatch) -> list[ShuffleSize]:
    """Record the shuffle sizes for every intermediate table written during the test."""
    shuffle_sizes = []
    original_write = scratch.sink_parquet

    def write_and_measure_shuffles(df, path, *options):
        original_write(df, path, *options)
        shuffle_sizes.extend(measure_shuffle_sizes(df))

    monkeypatch.setattr(scratch, "sink_parquet", write_and_measure_shuffles)
    return shuffle_sizes


@pytest.fixture
def stop_next_version(monkeypatch):
    """Return a context manager that fails a job after it writes its rows, just before it commits the version."""

    def fail_publish(*_):
        raise OSError("stopped by the test")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(versions, "publish_json", fail_publish)
            yield

    return inject_commit_failure
