"""Tests for histogram-based sequence packing against a piece-by-piece best-fit decreasing reference."""

import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inventally.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from tests.building import frame
from tests.llm.samples import (
    collect_row_counts,
    documents,
    generate_text,
    get_tokenizer_path,
    make_rows_with_edge_cases,
)

TOKENIZER = "word_bpe_49k.json"


def best_fit_decreasing(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths.remove(max(candidates))
        sequence_lengths.append(max(candidates, default=0) + length)
    return sorted(sequence_lengths)


def check_contiguous_fills(placements):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    placements = []
    for slots in plan_slots(Counter(lengths), 20):
        for relative_rank in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(relative_rank, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence_index,
                    slots.first_offset + slot_index * slots.length,
                    slots.length,
                )
            )
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert check_contiguous_fills(placements) == best_fit_decreasing(lengths, 20)


def test_every_token_is_packed_exactly_once(spark):
    text_at_capacity = " ".join(["a"] * 63)
    rows = make_rows_with_edge_cases(
        [
            *(generate_text(n, n) for n in range(40)),
            generate_text(0, 5000),
            text_at_capacity,
            text_at_capacity + " a",
        ]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece = token_ids[start : start + 64]
            expected[
                doc_id,
                piece_index,
                start,
                len(piece),
                struct.pack(f"<{len(piece)}I", *piece),
            ] += 1

    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), TOKENIZER, end_id=7, capacity=64), 64
    )
    pieces = packed_df.collect()
    assert Counter(tuple(piece)[:5] for piece in pieces) == expected
    sequence_lengths = check_contiguous_fills(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert sequence_lengths == best_fit_decreasing(
        [piece.length for piece in pieces], 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_packs_pieces_with_identical_length_and_doc_id(spark):
    pieces_df = spark.range(3000).selectExpr(
        "bigint(NULL) AS doc_id", "3 AS length", "'mine' AS rank", "id AS offset"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert (
        check_contiguous_fills(
            collect_row_counts(packed_df, "sequence_id", "offset", "length").elements()
        )
        == [9] * 1000
    )
    assert collect_row_counts(packed_df, "rank") == {("mine",): 3000}


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), TOKENIZER, end_id=0)
        ).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            frame(
                spark, "doc_id long, length int", [(1, 0), (2, None), (3, 11), (4, 10)]
            ),
            10,
        )
