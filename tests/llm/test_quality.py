"""Test quality signals against plain Python, binomial bounds against exact sums, and the guarantee on held-out texts."""

from collections import Counter
from fractions import Fraction
from math import comb

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inventally.llm.binomial import max_allowed_errors, upper_confidence_bound
from inventally.llm.quality import drop_low_quality, evaluate_quality
from inventally.llm.text_signals import SIGNALS, compute_text_signals
from tests.building import frame
from tests.llm.brute_force import signals
from tests.llm.samples import (
    collect_row_counts,
    documents,
    generate_text,
    make_rows_with_edge_cases,
)

EIGHT_WORDS = "a b c d e f g h "
FRAGMENTS = [EIGHT_WORDS, "a ", "a", "\n", "\r", " ", "é#", "\u00a0"]
LABELS_SCHEMA = "doc_id long, quality int"


def binomial_cdf(k, n, rate):
    return sum(
        comb(n, i) * Fraction(rate) ** i * (1 - Fraction(rate)) ** (n - i)
        for i in range(k + 1)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_signals_match_reference(texts):
    actual = compute_text_signals(pa.array(texts))
    assert list(zip(*(actual[name] for name in SIGNALS[:5]))) == list(
        map(signals, texts)
    )


@pytest.mark.parametrize(
    "n, rate, doubt",
    [(10, 0.05, 0.05), (59, 0.05, 0.05), (400, 0.125, 1e-4), (0, 0.5, 0.1)],
)
def test_binomial_bounds_are_exact(n, rate, doubt):
    max_errors = max_allowed_errors(n, rate, doubt)
    assert (
        binomial_cdf(max_errors, n, rate)
        <= doubt
        < binomial_cdf(max_errors + 1, n, rate)
    )
    assert upper_confidence_bound(max_errors + 1, n, doubt) > rate
    if max_errors >= 0:
        assert float(
            binomial_cdf(max_errors, n, upper_confidence_bound(max_errors, n, doubt))
        ) == pytest.approx(doubt)


def test_only_base_rules_apply_with_insufficient_labels(spark):
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        EIGHT_WORDS * 3 + generate_text(2, 56),
        EIGHT_WORDS * 3 + generate_text(2, 55),
    ]
    rows = make_rows_with_edge_cases(
        [*boundary_texts, generate_text(3, 50).upper(), generate_text(4, 200_000)]
    )
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (rows[1][0], None), (rows[2][0], 1), (rows[4][0], 0)] * 2,
    )
    expected, passing_rows = Counter(), []
    for doc_id, text in rows:
        counts = signals(text or "")
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected[doc_id, *counts, failed, not failed] += 1
        passing_rows += [] if failed else [(doc_id, text)]
    assert (
        collect_row_counts(
            evaluate_quality(documents(spark, rows), labels_df),
            "doc_id",
            *SIGNALS[:5],
            "base_failed",
            "kept",
        )
        == expected
    )
    assert collect_row_counts(
        drop_low_quality(documents(spark, rows), labels_df)
    ) == collect_row_counts(documents(spark, passing_rows))


def test_rule_applies_only_to_strata_within_false_rejection_bound(spark):
    rows = []
    for language, n_texts, good_uppercase_pct in [
        ("calm", 1600, 0),
        (None, 1600, 0),
        ("loud", 1600, 8),
        ("rare", 100, 0),
    ]:
        for n in range(n_texts):
            is_good = n % 100 < 70
            is_uppercase = not is_good or n % 100 < good_uppercase_pct
            rows.append(
                (
                    len(rows),
                    (
                        generate_text(n, 40).upper()
                        if is_uppercase
                        else generate_text(n, 40)
                    ),
                    language,
                    int(is_good),
                )
            )
    df = frame(spark, "doc_id long, text string, lang string, quality int", rows)
    evaluated_df = evaluate_quality(df, df.filter("doc_id % 2 = 0"))
    held_out_df = evaluated_df.join(df.filter("doc_id % 2 = 1"), "doc_id")
    assert collect_row_counts(held_out_df.filter("NOT kept"), "lang", "quality") == {
        ("calm", 0): 240,
        (None, 0): 240,
    }
    calibration = {
        stratum: values
        for stratum, *values in collect_row_counts(
            evaluated_df, "stratum", "cutoffs.capitals", "false_rejection_bound"
        )
    }
    assert calibration["loud"] == calibration["rare"] == [None, 0.0]
    assert calibration["calm"][0] == 0.5 and 0 < calibration["calm"][1] <= 0.05


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    rows = [
        (
            n,
            generate_text(0, 40) if n % 4 else generate_text(0, 40).upper(),
            "en",
            int(n % 4 > 0),
        )
        for n in range(2000)
    ]
    df = frame(spark, "doc_id long, text string, lang string, quality int", rows)
    assert collect_row_counts(evaluate_quality(df, df), "kept") == {(True,): 2000}


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            documents(spark, []), frame(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )
