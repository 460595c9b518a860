"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing treats pieces of equal length as interchangeable, as it does sequences with equal free space.
It can therefore run on counts, and the plan is as small for a trillion pieces as for a million. Pieces are
then ranked within each length and assigned to their planned slots by a join on that rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventally.joins import lookup_join
from inventally.llm.buffers import RaggedArray, blocks, project_batch, concat_ranges
from inventally.llm.corpus import (
    Corpus,
    StagedWorkspace,
    build_output_schema,
    select_texts,
    row_order_key,
    ship_library,
)
from inventally.llm.encoders import BATCH_BYTES, TokenizerFile
from inventally.schemas import require_columns
from inventally.session import get_shuffle_partitions

CAPACITY = 2048

_RANKING_GROUPS_PER_PARTITION = 8
_BYTES_PER_NUMBER = 16


class SlotRange(NamedTuple):
    """Slots for the pieces of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences from ``first_sequence``, ``per_sequence`` each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces only if it exceeds ``capacity``.

    Each piece has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces one piece containing only ``end_id``.
    Duplicate rows each produce their own pieces.
    """
    ship_library(documents.sparkSession)
    texts = select_texts(documents, id_column, text_column)
    encode_and_split = partial(
        _encode_and_split_blocks,
        tokenizer=TokenizerFile.read(tokenizer),
        end_id=end_id,
        capacity=capacity,
    )
    return texts.mapInArrow(
        encode_and_split,
        build_output_schema(
            texts, ["doc_id"], "piece int, start long, length long, ids binary"
        ),
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id`` and a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously; best-fit decreasing determines how many are needed.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others pass through. Pieces of equal
    length are interchangeable. Raises ``ValueError`` if any length is null or out of range.
    """
    pieces = require_columns(pieces, ["doc_id", "length"], "The pieces").drop(
        "sequence_id", "offset"
    )
    with StagedWorkspace(pieces.sparkSession, "pieces") as workspace:
        staged = Corpus(
            workspace.keep(
                pieces.select("doc_id", "length", F.struct("*").alias("content"))
            )
        )
    staged_df = staged.select(doc_id="doc_id", length="length", content="content")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    candidate_slots = _join_plan_table(
        _rank_within_length(staged_df, histogram),
        plan_slots(histogram, capacity),
        SlotRange._fields,
    )
    return candidate_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "content.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``ids``, ``doc_ids`` and ``lengths`` in offset order."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan slot ranges by running best-fit decreasing on the histogram of piece lengths.

    Open sequences are stored as runs of ``(free space, first sequence, count)``. The best-fitting run for a
    length takes as many of those pieces as it can, so each length splits at most two runs.
    """
    plan, runs, n_sequences = [], [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx == len(runs):
                n_new = -(-(n_pieces - rank) // (capacity // length))
                runs.append((capacity, n_sequences, n_new))
                n_sequences += n_new
            free_space, first_sequence, n_open = runs.pop(best_fit_idx)
            per_sequence = min(free_space // length, n_pieces - rank)
            n_filled = min(n_open, (n_pieces - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            if free_space > per_sequence * length:
                insort(
                    runs, (free_space - per_sequence * length, first_sequence, n_filled)
                )
            if n_filled < n_open:
                insort(runs, (free_space, first_sequence + n_filled, n_open - n_filled))
    return plan


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a contiguous, zero-based ``rank`` per length, salting frequent lengths into small groups to avoid skew."""
    group_size = (
        sum(histogram.values())
        // (_RANKING_GROUPS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    n_groups = {
        length: -(-n_pieces // group_size) for length, n_pieces in histogram.items()
    }
    salted = _join_plan_table(df, list(n_groups.items()), ("length", "n_groups"))
    salted = salted.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "row_index"), "n_groups")
    )
    cumulative_window = Window.partitionBy("length").orderBy("group")
    offsets = salted.groupBy("length", "group").count()
    offsets = offsets.select(
        "length",
        "group",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("base"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy(row_order_key())
    )
    n_bytes = _BYTES_PER_NUMBER * len(offsets.columns) * sum(n_groups.values())
    ranked = lookup_join(
        salted.withColumn("place", row_number),
        offsets,
        ["length", "group"],
        n_bytes=n_bytes,
    )
    return ranked.selectExpr("content", "length", "base + place - 1 AS rank")


def _join_plan_table(
    df: DataFrame, plan_rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> DataFrame:
    """Join ``df`` on ``length`` to a lookup table built from ``plan_rows``."""
    plan_df = _create_plan_table(df.sparkSession, plan_rows, column_names)
    return lookup_join(
        df,
        plan_df,
        ["length"],
        n_bytes=_BYTES_PER_NUMBER * len(column_names) * len(plan_rows),
    )


def _create_plan_table(
    spark: SparkSession, plan_rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(plan_rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))


def _encode_and_split_blocks(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", BATCH_BYTES):
        ids = tokenizer.encoder().encode(RaggedArray.of_bytes(block["text"]))
        terminated_ids = RaggedArray.of_sizes(
            np.insert(ids.values.astype("<u4"), ids.ends, end_id), ids.sizes + 1
        )
        n_pieces = -(-terminated_ids.sizes // capacity)
        doc_idx = np.repeat(np.arange(len(terminated_ids)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            terminated_ids.sizes[doc_idx] - piece_idx * capacity, capacity
        )
        pieces = {
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
        }
        yield project_batch(
            block,
            ["doc_id"],
            doc_idx,
            **pieces,
            ids=RaggedArray.of_sizes(terminated_ids.values, lengths).to_binary(),
        )
