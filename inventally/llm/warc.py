"""Web archives stored as seekable Zstandard bundles, with random access to individual records.

An archive is a directory. ``bundles/`` contains ``.warc.zst`` files, each made of independent frames of a few
dozen records, followed by a seek table. ``index/`` is a Parquet table that maps each record to its bundle,
frame and offset within the frame.

Tasks write bundles directly through PyArrow file systems. Each bundle is written to a temporary file and
renamed to its content digest once complete, so task retries are idempotent. The archive becomes visible when
Spark commits the index.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inventally.joins import lookup_join, skew_join
from inventally.llm.buffers import blocks
from inventally.llm.corpus import (
    ROW_ID_COLUMNS,
    Corpus,
    StagedWorkspace,
    row_order_key,
    ship_library,
)
from inventally.llm.seekable import SeekableReader, SeekableWriter
from inventally.llm.warc_records import REVISIT, format_record, parse_record
from inventally.session import get_shuffle_partitions
from inventally.sources.storage import join_path, qualify_path

FRAME_BYTES = 2**18
FRAMES_PER_BUNDLE = 1024

_INDEX_ENTRY_SCHEMA = "record_id string, page_id string, frame int, offset long, length long, bundle string"
_RECORD_SCHEMA = (
    "record_id string, page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to string, refers_to_record string, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    frames_per_bundle: int = FRAMES_PER_BUNDLE,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> Archive:
    """Write one record per row to ``folder``, which must be on shared storage and not already contain an archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes the response
    record, and the others, including duplicate rows, become revisit records. Null payloads are written as empty,
    and a payload larger than ``frame_bytes`` produces an oversized frame. Whitespace and control characters in URLs
    are percent-encoded, and null or empty URLs are read back as null. ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = Corpus(pages).select(page_id=id_column, url=url_column, payload=payload_column)
    record_hash = F.md5(F.concat_ws("/", F.lit(folder), F.lit(date), *ROW_ID_COLUMNS))
    df = df.withColumns(
        {
            "url": F.make_valid_utf8(F.col("url").cast("string")),
            "payload": F.coalesce(F.col("payload").cast("binary"), F.lit(b"")),
            "record_id": F.regexp_replace(
                record_hash,
                "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
                "urn:uuid:$1-$2-3$3-8$4-$5",
            ),
        }
    )
    schema = StructType.fromDDL(_INDEX_ENTRY_SCHEMA)
    writer = _BundleWriter(
        _bundle_folder(spark, folder),
        date,
        frame_bytes,
        frames_per_bundle,
        to_arrow_schema(schema),
    )
    index = _with_originals(df, min_revisit_bytes).mapInArrow(writer.write, schema)
    id_type = df.schema["page_id"].dataType
    index.withColumn("page_id", F.col("page_id").cast(id_type)).write.parquet(
        _index_path(folder)
    )
    return Archive(spark, folder)


def _with_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` record that each revisit refers to, and sort each partition deterministically."""
    # Records store SHA-1 digests, but deduplicate on SHA-256 because SHA-1 has known collisions.
    df = df.withColumn("content_key", F.sha2("payload", 256))
    original = F.min_by(
        F.struct("record_id", "page_id", "url"), row_order_key("page_id")
    ).alias("original")
    with StagedWorkspace(df.sparkSession, "originals") as workspace:
        originals = workspace.keep(
            df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content_key")
            .agg(original, F.count("*").alias("n_copies"))
            .where("n_copies > 1")
        )
    revisit_target = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    ).alias("original")
    sorted_df = lookup_join(
        df, originals, ["content_key"], "left"
    ).sortWithinPartitions(*ROW_ID_COLUMNS)
    return sorted_df.select("record_id", "page_id", "url", "payload", revisit_target)


class Archive:
    """An archive reader. ``index`` maps each ``record_id`` and ``page_id`` to a bundle, frame, offset and length."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_library(spark)
        self.index = spark.read.parquet(_index_path(folder))
        self._bundles = _bundle_folder(spark, folder)

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read and verify all records, or only those in ``entries`` (index rows), reading just the frames needed.

        Each record has ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``.
        Responses also have a ``payload``; revisits identify the original with ``refers_to`` and ``refers_to_record``.
        """
        schema = StructType.fromDDL(_RECORD_SCHEMA)
        records = (
            (self.index if entries is None else entries)
            .select("bundle", "frame", "offset", "length")
            .repartitionByRange(
                get_shuffle_partitions(self.index.sparkSession), "bundle", "frame"
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                partial(
                    _read_records, folder=self._bundles, schema=to_arrow_schema(schema)
                ),
                schema,
            )
        )
        id_type = self.index.schema["page_id"].dataType
        return records.withColumns(
            {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
        )

    def pages(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``page_id``, ``url`` and ``payload`` for the selected records, resolving revisits to the original payload."""
        records = self.records(entries)
        with StagedWorkspace(records.sparkSession, "revisits") as workspace:
            revisits = records.where(F.col("record_type") == REVISIT)
            revisits = workspace.keep(
                revisits.selectExpr("page_id", "url", "refers_to_record AS record_id")
            )
        original_entries = self.index.join(
            revisits.select("record_id").distinct(), "record_id"
        )
        resolved_revisits = skew_join(
            revisits,
            self.records(original_entries).select("record_id", "payload"),
            ["record_id"],
        )
        responses = records.where(F.col("record_type") != REVISIT)
        return responses.select("page_id", "url", "payload").unionByName(
            resolved_revisits.drop("record_id")
        )


@dataclass(frozen=True)
class _BundleWriter:
    """Writes a partition's pages to bundles, buffering one frame at a time, and yields their index entries."""

    folder: str
    date: str
    frame_bytes: int
    frames_per_bundle: int
    schema: pa.Schema

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = self._frames(batches)
        for first_frame in frames:
            yield from self._write_bundle(
                chain([first_frame], islice(frames, self.frames_per_bundle - 1))
            )

    def _frames(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[bytearray, list[dict]]]:
        content, entries = bytearray(), []
        for page in chain.from_iterable(
            block.to_pylist() for block in blocks(batches, "payload")
        ):
            record = format_record(page, page["payload"], page["original"], self.date)
            page_id = None if page["page_id"] is None else str(page["page_id"])
            entries.append(
                dict(
                    record_id=page["record_id"],
                    page_id=page_id,
                    offset=len(content),
                    length=len(record),
                )
            )
            content += record
            if len(content) >= self.frame_bytes:
                yield content, entries
                content, entries = bytearray(), []
        if entries:
            yield content, entries

    def _write_bundle(
        self, frames: Iterable[tuple[bytearray, list[dict]]]
    ) -> list[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(self.folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        index_batches = []
        with fs.open_output_stream(temp_path, compression=None) as stream:
            writer = SeekableWriter(stream)
            for content, entries in frames:
                frame_number = writer.add_frame(content)
                digest.update(content)
                index_batches.append(
                    pa.RecordBatch.from_pylist(
                        [entry | {"frame": frame_number} for entry in entries],
                        self.schema,
                    )
                )
            writer.finish()
        bundle_name = f"{digest.hexdigest()[:32]}.warc.zst"
        if fs.get_file_info(f"{folder}/{bundle_name}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{bundle_name}")
        else:
            fs.delete_file(temp_path)
        entries = (
            pa.Table.from_batches(index_batches).combine_chunks().drop_columns("bundle")
        )
        return entries.append_column(
            "bundle", pa.repeat(bundle_name, len(entries))
        ).to_batches(2**14)


def _read_records(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle_name}") as stream:
            reader = SeekableReader(stream)
            for frame_number, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_number)
                records = (
                    frame[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_record, records)), schema
                )


def _index_path(folder: str) -> str:
    return join_path(folder, "index")


def _bundle_folder(spark: SparkSession, folder: str) -> str:
    return quote(qualify_path(spark, join_path(folder, "bundles")), safe=":/@")
