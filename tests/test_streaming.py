"""Tests for the streaming jobs: late, duplicate and out-of-order events, and failure recovery.

The feeds, including the corrupted lines, are synthetic test data.
"""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from inventally.sources import versions
from inventally.streaming.matching import MatchWaitStream
from inventally.streaming.publications import (
    IctExtractStream,
    LiveGroupTotalsStream,
    NewKeysStream,
    WeeklyChangesStream,
)
from inventally.streaming.registry import (
    FractionalCountsStream,
    RegistryIngestStream,
    watch_text_files,
)
from inventally.streaming.replay import replay, split_into_batches
from tests.building import change, make_delivery, frame, record, table
from tests.comparing import assert_same_rows, count_scanned_rows
from tests.settings import session_settings

HEADER = "pct_nbr|ctry_code|inv_share"
FIRST = "WO-2025000001-A1"
SECOND = "WO-2025000002-A1"
MOBILE = {"codes": ["H04W72/04"]}
SECURITY = {"codes": ["H04L9/32"]}


def replay_batches(job, folder: Path, *batches, name="publication_changes"):
    return replay(
        job,
        str(folder / "landing"),
        [table(job.spark, name, batch) for batch in batches],
    )


@pytest.mark.parametrize("n_rows", [0, 100])
def test_split_into_batches_preserves_rows_and_order(spark, n_rows):
    batches = split_into_batches(spark.range(n_rows), F.floor(F.col("id") / 10), 3)
    assert len(batches) == 3 and [
        row.id for batch in batches for row in batch.collect()
    ] == list(range(n_rows))


def test_retry_of_written_but_unacknowledged_batch_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def publish_then_fail(*args, publish=versions.publish_json):
        publish(*args)
        raise OSError("stopped by the test")

    first_change = change(1, 0, FIRST, **MOBILE)
    second_change = change(2, 0, SECOND, **SECURITY)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(versions, "publish_json", publish_then_fail)
        replay_batches(
            IctExtractStream(spark, str(tmp_path)),
            tmp_path,
            [first_change, first_change],
        )
    extract = replay_batches(
        IctExtractStream(spark, str(tmp_path)), tmp_path, [second_change, first_change]
    )
    assert_same_rows(extract.select("change_id", "ict_category"), [(1, 2), (2, 3)])


def test_interrupted_batch_is_reprocessed(spark, tmp_path, stop_next_version):
    keys = frame(
        spark,
        "sector string, pct_nbr string, filing_year int",
        [("ict", "P1", 2010), ("ict", "P2", None)],
    )
    job = FractionalCountsStream(spark, str(tmp_path), keys)
    batch = [record("P1", share="0.25"), record("P2")]
    assert replay_batches(job, tmp_path, batch, name="registry").collect() == [
        ("ict", "US", 2010, 0.25, 1)
    ]
    with stop_next_version():
        replay_batches(job, tmp_path, batch, name="registry")
    assert replay_batches(job, tmp_path, batch, name="registry").collect() == [
        ("ict", "US", 2010, 0.75, 3)
    ]


def test_late_arriving_earlier_change_replaces_new_key_record(spark, tmp_path):
    job = NewKeysStream(
        spark, str(tmp_path), frame(spark, "pct_nbr string", [("WO2025000002",)])
    )
    later = change(1, 50, FIRST)
    earlier = change(2, 10, "WO-2025000001-A3", date=20240101)
    keys = replay_batches(
        job,
        tmp_path,
        [later, change(3, 0, SECOND)],
        [earlier, later, change(4, 60, FIRST, "delete")],
    )
    assert keys.collect() == [("WO2025000001", 2, "WO-2025000001-A3", 20240101, 2)]


def test_new_keys_are_stored_as_plain_rows(spark, tmp_path):
    job = NewKeysStream(spark, str(tmp_path), frame(spark, "pct_nbr string", []))
    keys = replay_batches(job, tmp_path, [change(1, 0, FIRST)], [change(1, 0, FIRST)])
    assert keys.select("pct_nbr", "n_changes").collect() == [("WO2025000001", 1)]
    assert {
        tuple(pq.read_schema(file).names) for file in tmp_path.glob("keys*/*/*.parquet")
    } == {tuple(keys.columns)}


def test_small_batch_prunes_known_keys_scan(spark, tmp_path):
    job = NewKeysStream(
        spark,
        str(tmp_path),
        spark.range(6400).selectExpr("concat('WO', 2025000000 + id) AS pct_nbr"),
    )
    frame(spark, "pct_nbr string, n_changes long", [("WO2025000001", 1)]).write.parquet(
        str(tmp_path / "updated")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        known_keys = job._known_among(
            spark.read.parquet(str(tmp_path / "updated")), n_bytes=100
        )
        assert 0 < count_scanned_rows(known_keys) <= 200
        assert [row.pct_nbr for row in known_keys.collect()] == ["WO2025000001"]


def test_weeks_start_on_monday_utc_regardless_of_session_time_zone(spark, tmp_path):
    sunday = change(1, 119, FIRST, delay=168)
    monday = change(2, 120, FIRST, delay=169, authority="EP")
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        weekly_counts = replay_batches(
            WeeklyChangesStream(spark, str(tmp_path)),
            tmp_path,
            [monday],
            [sunday, monday],
        )
        assert_same_rows(
            weekly_counts,
            [
                (date(2024, 12, 30), "upsert", 1, 1, 0),
                (date(2025, 1, 6), "upsert", 1, 0, 1),
            ],
        )


def test_totals_retract_reclassified_and_deleted_publications(spark, tmp_path):
    job = LiveGroupTotalsStream(spark, str(tmp_path))
    inserts = [change(1, 10, FIRST, **MOBILE), change(2, 10, SECOND, **MOBILE)]
    assert replay_batches(job, tmp_path, inserts).collect() == [(2, 2)]
    corrections = [change(3, 10, FIRST, **SECURITY), change(4, 20, SECOND, "delete")]
    assert replay_batches(job, tmp_path, corrections).collect() == [(3, 1)]
    assert replay_batches(
        job, tmp_path, [*inserts, change(5, 15, SECOND)]
    ).collect() == [(3, 1)]


def test_match_window_is_inclusive_regardless_of_arrival_order(spark, tmp_path):
    line = "WO2025000001|US|1"
    change_batches = [
        [change(1, 0, FIRST), change(2, 0, SECOND)],
        [change(3, 1, FIRST), change(1, 0, FIRST)],
    ]
    delivery_batches = [
        make_delivery("late", HEADER, line, line, hour=2161),
        make_delivery("prompt", HEADER, line, hour=0)
        + make_delivery("just in time", HEADER, line, hour=2160),
    ]
    matches = replay(
        MatchWaitStream(spark, str(tmp_path)),
        str(tmp_path / "landing"),
        [table(spark, "publication_changes", batch) for batch in change_batches],
        [table(spark, "registry_lines", batch) for batch in delivery_batches],
    )
    assert_same_rows(matches.drop("pct_nbr"), [(1, 2, 0), (2, 0, None), (3, 3, 2159)])


def test_text_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RegistryIngestStream(spark, str(tmp_path / "store"))
    (landing_dir / "a.txt").write_text(f'{HEADER}\nP1|US|1\n\nP2|NA|1\n"P3\n')
    job.catch_up(watch_text_files(spark, str(landing_dir)))
    (landing_dir / "b.txt").write_text("ctry_code\tinv_share\tpct_nbr\nJP\tx\tP4\n")
    (landing_dir / "c.txt").write_text("pct_nbr\nP5\n")
    job.catch_up(watch_text_files(spark, str(landing_dir)))

    ingest_stats = (
        job.result().orderBy("file_name").drop("file_name", "missing_columns")
    )
    assert ingest_stats.collect() == [
        (True, 4, 1, 1, 1, 1),
        (True, 1, 0, 0, 0, 1),
        (False, 1, 0, 1, 0, 0),
    ]
    assert_same_rows(
        job.tables.read("records").drop("file_name"),
        [("P1", "US", 1.0, 2), ("P4", "JP", None, 2)],
    )
    assert_same_rows(
        job.tables.read("quarantine").select("line_text"),
        [('"P3',), ("pct_nbr",), ("P5",)],
    )
