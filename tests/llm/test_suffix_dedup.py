"""Test repeated-span detection against a brute-force dictionary of all sliding windows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inventally.llm.suffix_arrays import longest_previous_factors, previous_smaller
from inventally.llm.suffix_dedup import drop_repeated_spans, find_repeated_spans
from tests.llm.brute_force import repeated_spans
from tests.llm.samples import (
    collect_row_counts,
    documents,
    generate_text,
    make_rows_with_edge_cases,
)

PASSAGE = generate_text(1, 80)
LETTERS = "".join(random.Random(0).choices("abcdefgh", k=900))
ROWS = make_rows_with_edge_cases(
    [
        *(
            generate_text(100 + n, n) + PASSAGE[n:] + generate_text(200 + n, 40)
            for n in range(40)
        ),
        generate_text(2, 60) + "|" + generate_text(2, 60),
        *("q" * 200, "r" * 201, "st" * 40_000, "語" * 100),
        *(
            f"<{LETTERS[:200]}>",
            f"[{LETTERS[:200]}]",
            f"<{LETTERS[200:399]}>",
            f"[{LETTERS[200:399]}]",
        ),
        *(LETTERS[400:550], LETTERS[550:700], LETTERS[400:700]),
        generate_text(3, 12_000) + PASSAGE,
    ]
)


def collect_spans(spark, rows, **options):
    result_rows = find_repeated_spans(documents(spark, rows), **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 99), unique=True))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=20, max_size=70).map(bytes),
    st.integers(1, 20),
)
def test_longest_previous_factors(text, limit):
    def common_prefix_length(i, j):
        return len(os.path.commonprefix([text[i : i + limit], text[j : j + limit]]))

    positions = np.arange(len(text) - limit + 1)
    lengths, sources = longest_previous_factors(
        np.frombuffer(text, np.uint8), positions, limit
    )
    assert lengths.tolist() == [
        max((common_prefix_length(i, j) for j in range(i)), default=0)
        for i in positions
    ]
    assert all(
        sources[i] < i and common_prefix_length(i, sources[i]) == lengths[i]
        for i in positions
        if lengths[i]
    )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("block_bytes", [2**20, 2000])
def test_spans_match_brute_force_regardless_of_block_size(
    spark, keep_first, block_bytes
):
    actual = collect_spans(spark, ROWS, keep_first=keep_first, block_bytes=block_bytes)
    assert actual == repeated_spans(ROWS, 200, keep_first)


def test_short_windows_with_small_alphabet(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(60)]
    assert collect_spans(spark, rows, min_bytes=8, block_bytes=500) == repeated_spans(
        rows, 8, True
    )


def test_span_removal_preserves_columns_and_utf8_boundaries(spark):
    # The two accented letters share their first UTF-8 byte, so that byte is part of the repeated span.
    first_text = f"one {LETTERS}é"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, f"two:{LETTERS}è!"),
        (3, None),
        (None, "short"),
    ]
    expected = [(1, first_text), (1, ""), (2, "two:!"), (3, None), (None, "short")]
    assert collect_row_counts(
        drop_repeated_spans(documents(spark, rows))
    ) == collect_row_counts(documents(spark, expected))


def test_empty_input_returns_no_spans(spark):
    assert collect_spans(spark, []) == {}
