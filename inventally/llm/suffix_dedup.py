"""Exact substring deduplication with suffix arrays, without building a single array over the whole corpus.

A window is a substring of ``min_bytes`` bytes within a document. Its minimizer is the smallest hash among its
shorter, fixed-length substrings. Equal windows have the same minimizer, so bucketing by minimizer co-locates
all their occurrences. Adjacent windows usually share a minimizer and are shuffled together as one run. Buckets
with a single non-periodic run cannot contain a duplicate, so their text is never fetched. In the other buckets,
suffixes are sorted, and each one's longest previous factor shows whether and where its window occurred earlier.

A bucket too large for one block is salted into shards. The first occurrences in each shard are searched again
with longer minimizers, which partition them more finely, until no bucket needs sharding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.joins import lookup_join, skew_join
from inventally.llm.buffers import (
    RaggedArray,
    split_balanced_ranges,
    blocks,
    project_batch,
    list_sizes,
    concat_ranges,
    rolling_hashes,
    reduce_sliding_windows,
)
from inventally.llm.corpus import (
    ROW_ID_COLUMNS,
    Corpus,
    StagedWorkspace,
    build_output_schema,
    ship_library,
)
from inventally.llm.suffix_arrays import longest_previous_factors

MIN_BYTES = 200
BLOCK_BYTES = 2**16

_WINDOW_BATCH_SIZE = 2**15
_POSITION_COLUMNS = [*ROW_ID_COLUMNS, "start"]

Batches = Iterable[pa.RecordBatch]


def find_repeated_spans(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts earlier, either
    in a document with a smaller id or in the same document. If ``keep_first`` is false, first occurrences
    are removed as well. Matches may overlap, never cross documents, and are always evaluated against the
    original input. ``spans`` are the maximal removed ranges, from ``start`` to ``end`` (exclusive).

    Null and short texts are unchanged. Duplicate rows match each other, and one is treated as the first.
    ``block_bytes`` is the approximate limit on bytes sorted at once and does not affect the result.
    """
    texts = Corpus(documents).texts(id_column, text_column)
    with_spans = lookup_join(
        texts,
        _find_spans_by_document(texts, min_bytes, keep_first, block_bytes),
        ROW_ID_COLUMNS,
        "left",
    )
    return with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(F.col("text").cast("binary"), as_text=False).alias("kept"),
    )


def drop_repeated_spans(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows with the spans found by ``find_repeated_spans`` removed from their text.

    Partially removed characters are dropped entirely. A text may become empty, and nulls are preserved.
    """
    corpus = Corpus(documents)
    spans = _find_spans_by_document(
        corpus.texts(id_column, text_column), min_bytes, keep_first, BLOCK_BYTES
    )
    return corpus.rewrite(
        spans, {text_column: _remove_spans(corpus.column(text_column), as_text=True)}
    )


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """One search pass over document segments. A segment is the ``content`` at offset ``start`` in a row's text."""

    min_bytes: int
    keep_first: bool
    block_bytes: int
    depth: int

    @property
    def minimizer_bytes(self) -> int:
        lengths = (self.min_bytes // 4, self.min_bytes * 7 // 8, self.min_bytes)
        return max(lengths[min(self.depth, len(lengths) - 1)], 1)

    def run(
        self, segments: DataFrame, workspace: StagedWorkspace
    ) -> tuple[DataFrame, int]:
        """Return the spans to remove (null ``content``) and segments to search again, plus the count of those segments."""
        schema = build_output_schema(
            segments,
            ROW_ID_COLUMNS,
            "start int, offset int, size int, bucket long, periodic boolean",
        )
        with StagedWorkspace(segments.sparkSession, "runs") as runs_workspace:
            runs = runs_workspace.save(
                segments.select(*_POSITION_COLUMNS, "content").mapInArrow(
                    self.cut_runs, schema
                )
            )
            candidate_runs = workspace.save(self._runs_worth_fetching(runs))

        schema = build_output_schema(
            segments,
            [*ROW_ID_COLUMNS, "doc_id"],
            "start int, content binary, group long, shared boolean",
        )
        fetched = segments.join(candidate_runs, _POSITION_COLUMNS).mapInArrow(
            self.fetch_runs, schema
        )
        grouped = fetched.repartition("group").sortWithinPartitions("group")
        schema = build_output_schema(
            segments, [*ROW_ID_COLUMNS, "doc_id"], "start int, end int, content binary"
        )
        result, metrics = workspace.save_measured(
            grouped.mapInArrow(self.compare, schema), n_open=F.count("content")
        )
        return result, metrics["n_open"]

    def _runs_worth_fetching(self, runs: DataFrame) -> DataFrame:
        buckets = (
            runs.groupBy("bucket")
            .agg(
                F.sum("size").alias("n_bytes"),
                F.sum(F.col("periodic").cast("int") + 1).alias("n_places"),
            )
            .filter("n_places > 1")
            .select(
                "bucket",
                F.ceil(
                    F.col("n_bytes") / max(self.block_bytes, 4 * self.min_bytes)
                ).alias("n_shares"),
            )
        )
        salt = F.pmod(
            F.xxhash64(F.lit(self.depth), *_POSITION_COLUMNS, "offset"), "n_shares"
        )
        run = F.struct(
            "offset",
            "size",
            F.xxhash64("bucket", salt).alias("group"),
            F.expr("n_shares > 1 AS shared"),
        )
        return (
            skew_join(runs, buckets, ["bucket"])
            .groupBy(*_POSITION_COLUMNS)
            .agg(F.collect_list(run).alias("runs"))
        )

    def cut_runs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield runs of windows sharing a minimizer. Only ``periodic`` runs, where it recurs, can match themselves."""
        for block in blocks(batches, "content"):
            segments = RaggedArray.of_bytes(block["content"])
            window_stops = segments.ends - self.min_bytes + 1
            run_batches = [
                self._runs_from(
                    batch_start, segments, np.append(segments.starts, window_stops)
                )
                for batch_start in range(0, window_stops[-1], _WINDOW_BATCH_SIZE)
            ]
            if run_batches:
                starts, n_windows, buckets, periodic = map(
                    np.concatenate, zip(*run_batches)
                )
                row_indices = np.searchsorted(segments.offsets, starts, "right") - 1
                offset = (starts - segments.starts[row_indices]).astype(np.int32)
                size = (n_windows + self.min_bytes - 1).astype(np.int32)
                runs = project_batch(
                    block,
                    _POSITION_COLUMNS,
                    row_indices,
                    offset=offset,
                    size=size,
                    bucket=buckets,
                    periodic=periodic,
                )
                yield runs.filter(starts < window_stops[row_indices])

    def _runs_from(
        self, batch_start: int, segments: RaggedArray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        text = segments.values[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + self.min_bytes - 1
        ]
        hashes = rolling_hashes(text, self.minimizer_bytes, self.depth)
        # Pack each hash's position into its low bits, so that a window's minimum also gives the minimizer's position.
        position_mask = np.uint64(2 ** len(text).bit_length() - 1)
        keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minima = reduce_sliding_windows(
            keys,
            self.min_bytes - self.minimizer_bytes + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        positions = (minima & position_mask).view(np.int64)
        buckets = hashes.view(np.int64)[positions]
        is_run_start = np.append(True, buckets[1:] != buckets[:-1])
        is_run_start[
            boundaries[
                (boundaries >= batch_start)
                & (boundaries < batch_start + len(is_run_start))
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        n_windows = np.diff(starts, append=len(is_run_start))
        return (
            starts + batch_start,
            n_windows,
            buckets[starts],
            positions[starts] != positions[starts + n_windows - 1],
        )

    def fetch_runs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Extract each candidate run as a separate segment."""
        for block in blocks(batches, "content"):
            segments = RaggedArray.of_bytes(block["content"])
            runs = block["runs"].flatten()
            parent_indices = np.repeat(np.arange(len(block)), list_sizes(block["runs"]))
            for first, stop in split_balanced_ranges(
                runs.field("size").to_numpy(), 4 * BLOCK_BYTES
            ):
                row_indices, (offsets, sizes, groups, is_sharded) = (
                    parent_indices[first:stop],
                    runs[first:stop].flatten(),
                )
                run_starts = segments.starts[row_indices] + offsets.to_numpy()
                content = segments.spans(
                    run_starts, run_starts + sizes.to_numpy()
                ).to_binary()
                start = block["start"].to_numpy()[row_indices] + offsets.to_numpy()
                yield project_batch(
                    block,
                    [*ROW_ID_COLUMNS, "doc_id"],
                    row_indices,
                    start=start,
                    content=content,
                    group=groups,
                    shared=is_sharded,
                )

    def compare(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows in blocks of complete groups, with segments sorted in corpus order."""
        for block in _rebatch_by_group(batches, self.block_bytes):
            block = block.sort_by(
                [(name, "ascending") for name in ("doc_id", *_POSITION_COLUMNS)]
            )
            segments = RaggedArray.of_bytes(block["content"])
            n_windows = segments.sizes - self.min_bytes + 1
            window_starts = concat_ranges(segments.starts, n_windows)
            occurs_earlier, is_repeated = self._judge_windows(
                block["content"], n_windows
            )
            to_remove = window_starts[
                occurs_earlier if self.keep_first else is_repeated
            ]
            unresolved = window_starts[
                ~occurs_earlier
                & np.repeat(block["shared"].to_numpy(zero_copy_only=False), n_windows)
            ]
            yield pa.concat_batches(
                [
                    self._spans(block, to_remove, False),
                    self._spans(block, unresolved, True),
                ]
            )

    def _judge_windows(
        self, contents: pa.Array, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of windows that occur earlier and that occur anywhere else. Equal segments are sorted only once."""
        encoded = contents.dictionary_encode()
        _, first_indices, n_copies = np.unique(
            encoded.indices.to_numpy(), return_index=True, return_counts=True
        )
        distinct = RaggedArray.of_bytes(encoded.dictionary)
        positions = concat_ranges(distinct.starts, n_windows[first_indices])
        lengths, sources = longest_previous_factors(
            distinct.values, positions, self.min_bytes
        )
        occurs_earlier = lengths == self.min_bytes
        is_repeated = occurs_earlier | np.repeat(n_copies > 1, n_windows[first_indices])
        is_repeated[sources[occurs_earlier]] = True

        masks = np.ones((2, n_windows.sum()), bool)
        masks[
            :,
            concat_ranges(
                (np.cumsum(n_windows) - n_windows)[first_indices],
                n_windows[first_indices],
            ),
        ] = (occurs_earlier, is_repeated)
        return masks[0], masks[1]

    def _spans(
        self, block: pa.RecordBatch, window_starts: np.ndarray, with_content: bool
    ) -> pa.RecordBatch:
        """Merge consecutive windows within each segment into spans with document-relative offsets."""
        segments = RaggedArray.of_bytes(block["content"])
        is_segment_start = np.zeros(len(segments.values), bool)
        is_segment_start[segments.starts] = True
        is_span_start = (np.diff(window_starts, prepend=-2) > 1) | is_segment_start[
            window_starts
        ]
        span_starts = window_starts[is_span_start]
        span_ends = window_starts[np.roll(is_span_start, -1)] + self.min_bytes
        row_indices = np.searchsorted(segments.offsets, span_starts, "right") - 1
        shift = block["start"].to_numpy()[row_indices] - segments.starts[row_indices]
        content = (
            segments.spans(span_starts, span_ends).to_binary()
            if with_content
            else pa.nulls(len(row_indices), pa.large_binary())
        )
        start = (span_starts + shift).astype(np.int32)
        end = (span_ends + shift).astype(np.int32)
        return project_batch(
            block,
            [*ROW_ID_COLUMNS, "doc_id"],
            row_indices,
            start=start,
            end=end,
            content=content,
        )


def _find_spans_by_document(
    texts: DataFrame, min_bytes: int, keep_first: bool, block_bytes: int
) -> DataFrame:
    """Return ``ROW_ID_COLUMNS`` and ``spans`` for each document that has spans to remove."""
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    ship_library(texts.sparkSession)
    segments = texts.select(
        *ROW_ID_COLUMNS,
        "doc_id",
        F.lit(0).alias("start"),
        F.col("text").cast("binary").alias("content"),
    )
    with StagedWorkspace(texts.sparkSession, "repeats") as workspace:
        span_dfs = []
        for depth in count():
            result, n_unresolved = _RepeatedSpanSearch(
                min_bytes, keep_first, block_bytes, depth
            ).run(segments, workspace)
            span_dfs.append(
                result.filter("content IS NULL").select(*_POSITION_COLUMNS, "end")
            )
            if not n_unresolved:
                return workspace.keep(_merge_spans(reduce(DataFrame.union, span_dfs)))
            segments = result.filter("content IS NOT NULL").drop("end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*ROW_ID_COLUMNS).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            F.when(
                F.col("start") > F.coalesce(max_previous_end, F.lit(-1)), F.col("start")
            ),
        )
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("end").alias("end"))
        .groupBy(*ROW_ID_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _rebatch_by_group(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group`` into blocks of about ``block_bytes`` without splitting a group."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = rows["group"].to_numpy()
        boundaries = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        )
        group_sizes = np.diff(RaggedArray.of_bytes(rows["content"]).offsets[boundaries])
        *complete, last = (
            rows[boundaries[first] : boundaries[stop]]
            for first, stop in split_balanced_ranges(group_sizes, block_bytes)
        )
        yield from complete
        pending = [last]
    yield from pending


def _remove_spans(text: Column, as_text: bool) -> Column:
    """Remove each row's ``spans`` from its text. Only texts with spans are sent to the Python workers."""

    def remove_from_content(
        content: bytes | None, spans: list[dict] | None
    ) -> bytes | str | None:
        if content is None:
            return None
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        parts = [content[start:end] for start, end in zip(starts, ends)]
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )

    @F.arrow_udf("string" if as_text else "binary")
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        deduplicated = list(
            map(remove_from_content, contents.to_pylist(), spans.to_pylist())
        )
        return pa.array(deduplicated, pa.string() if as_text else pa.binary())

    return F.coalesce(
        remove_spans_udf(
            F.when(F.col("spans").isNotNull(), text.cast("binary")), "spans"
        ),
        text,
    )
