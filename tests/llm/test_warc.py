"""Test WARC archive write/read round trips. All pages are synthetic."""

import base64
import hashlib
import io
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException

from inventally.llm.seekable import SeekableReader, SeekableWriter
from inventally.llm.warc import write_archive
from inventally.llm.warc_records import format_record, parse_record
from inventally.session import create_isolated_session
from tests.llm.samples import (
    NO_BROADCASTS,
    collect_row_counts,
    by_id,
    documents,
    generate_text,
    make_rows_with_edge_cases,
)

FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = make_rows_with_edge_cases(
    [
        *(generate_text(n % 25, 100) for n in range(60)),
        FAKE_WARC_HEADER,
        generate_text(0, 100_000),
        "x",
    ]
)


def pages(spark, rows):
    df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    return df.selectExpr(
        "*",
        "concat('http://a.example/é ', page_id, '\\r\\n') AS url",
        "'other' AS payload",
    )


def build_expected_records(min_revisit_bytes):
    first_id_by_payload, records = {}, Counter()
    for page_id, html in sorted(ROWS, key=lambda row: by_id(row[0])):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        records[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    return records


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    return archive_dir, write_archive(
        pages(spark, ROWS), str(archive_dir), frame_bytes=4000, frames_per_bundle=3
    )


@pytest.mark.parametrize("min_revisit_bytes, settings", [(0, {}), (2, NO_BROADCASTS)])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, min_revisit_bytes, settings
):
    pages_df = pages(create_isolated_session(spark, settings), ROWS)
    records_df = write_archive(
        pages_df, str(tmp_path), min_revisit_bytes=min_revisit_bytes
    ).records()
    actual = collect_row_counts(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == build_expected_records(min_revisit_bytes)


def test_pages_round_trip(written):
    def build_expected_url(page_id):
        return None if page_id is None else f"http://a.example/é%20{page_id}%0D%0A"

    _, archive = written
    assert collect_row_counts(archive.pages()) == Counter(
        (i, build_expected_url(i), (html or "").encode()) for i, html in ROWS
    )
    page_id, html = max(ROWS[3:60:25])
    single_page_df = archive.pages(archive.index.filter(f"page_id = {page_id}"))
    assert collect_row_counts(single_page_df) == {
        (page_id, build_expected_url(page_id), html.encode()): 1
    }


def test_bundles_are_readable_by_standard_zstd_decompressor(written):
    archive_dir, archive = written
    record_ids = []
    for bundle in (archive_dir / "bundles").iterdir():
        assert bundle.name.endswith(".warc.zst")
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            remaining = remaining[
                int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4 :
            ]
            record_ids.append(
                re.search(rb"WARC-Record-ID: <(urn:uuid:[-0-9a-f]{36})>", header)[
                    1
                ].decode()
            )
    assert len(set(record_ids)) == len(ROWS) and collect_row_counts(
        archive.index, "record_id"
    ) == Counter(zip(record_ids))
    assert max(collect_row_counts(archive.index, "bundle", "frame").values()) > 1


def test_task_retries_do_not_duplicate_bundles(spark, tmp_path):
    pages(spark, ROWS).write.parquet(str(tmp_path / "pages"))
    pages_df = spark.read.parquet(str(tmp_path / "pages"))
    captured_at = datetime(2020, 1, 1, tzinfo=UTC)
    bundles_by_attempt = []
    for attempt in range(2):
        write_archive(
            pages_df,
            str(tmp_path / "archive"),
            captured_at=captured_at,
            frame_bytes=4000,
            frames_per_bundle=3,
        )
        bundles_by_attempt.append(set((tmp_path / "archive" / "bundles").iterdir()))
        # Simulate a job failure before the index is committed.
        (tmp_path / "archive" / "index").rename(tmp_path / f"uncommitted-{attempt}")
    assert bundles_by_attempt[0] == bundles_by_attempt[1]


def test_seekable_reader_reads_frames_independently():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    assert [
        writer.add_frame(content) for content in (b"first" * 9, b"second", b"third")
    ] == [0, 1, 2]
    writer.finish()
    # The first frame is corrupted on purpose.
    reader = SeekableReader(io.BytesIO(bytes(8) + stream.getvalue()[8:]))
    assert (len(reader), reader.frame(2), reader.frame(1)) == (3, b"third", b"second")
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))


def test_rejects_corrupt_and_truncated_records():
    page = {"record_id": "urn:x", "page_id": 1, "url": None}
    record = format_record(page, b"<p>body</p>", None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"body", b"bode"))
    with pytest.raises(ValueError, match="whole"):
        parse_record(record[:-5])


def test_write_archive_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).records().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages(spark, ROWS), str(tmp_path))
