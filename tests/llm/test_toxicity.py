"""Test the toxicity model's gradients, held-out accuracy and threshold calibration. The insults are fictional."""

import numpy as np
import pyarrow as pa
import pytest

from inventally.llm.convnet import ConvNetConfig, fit, hash_words
from inventally.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    drop_toxic,
    score_toxicity,
)
from tests.building import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    generate_text,
)

INSULTS = ["grubwort", "snarkle", "blöthead", "fizzwit"]
LABELS_SCHEMA = "doc_id long, toxic int"
FAST_SETTINGS = ToxicitySettings(architecture=ConvNetConfig(steps=200))


def example(n):
    return f"{generate_text(n, 30)} {INSULTS[n // 5 % 4] if n % 5 == 0 else ''} {generate_text(5000 + n, 30)}"


def test_gradients_match_finite_differences():
    texts = pa.array([example(n) for n in range(40)])
    labels = (np.arange(40) % 5 == 0).astype(int)
    word_hashes = hash_words(texts)
    network = fit(word_hashes, labels, ConvNetConfig(steps=5))
    dense_gradients, row_gradients, embedding_rows = network.gradients(
        [network.rows_of(hashes) for hashes in word_hashes], labels
    )
    embedding_gradient = np.zeros(network.embeddings.shape)
    np.add.at(embedding_gradient, embedding_rows, row_gradients)
    embedding_gradient[0] = 0

    def compute_perturbed_loss(weights, index, delta):
        weights.flat[index] += delta
        scores = network.scores(texts)
        weights.flat[index] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(
        [*network.dense_parameters, network.embeddings],
        [*dense_gradients, embedding_gradient],
    ):
        index = np.abs(gradient).argmax()
        numerical_gradient = (
            compute_perturbed_loss(weights, index, 1e-3)
            - compute_perturbed_loss(weights, index, -1e-3)
        ) / 2e-3
        assert numerical_gradient == pytest.approx(gradient.flat[index], rel=0.05)


def test_wide_filters_learn_word_order():
    texts = [
        f"{generate_text(n, 6)} {'mud eater' if n % 2 else 'eater mud'} {generate_text(5000 + n, 6)}"
        for n in range(500)
    ]
    labels = np.arange(500) % 2
    network = fit(hash_words(pa.array(texts[:400])), labels[:400])
    assert (
        (network.scores(pa.array(texts[400:])) >= 0.5) == labels[400:]
    ).mean() > 0.95


def test_held_out_documents_are_scored_on_full_text(spark):
    long_text = generate_text(0, 50_000)
    toxic_rows = [
        (1000, f"{long_text} «GRUBWORT»!"),
        (1001, "Blöthead."),
        (None, example(5)),
        *[(405, example(405))] * 2,
    ]
    clean_rows = [
        (1002, long_text),
        (None, example(6)),
        *enumerate(EDGE_CASE_TEXTS, 2000),
    ]
    rows = [*((n, example(n)) for n in range(500)), *toxic_rows, *clean_rows]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [
            *label_rows,
            *label_rows[:9],
            (1, 1),
            (None, 1),
            (2, None),
            (2000, 0),
            (9999, 1),
        ],
    )

    scored_rows = score_toxicity(
        documents(spark, rows), labels_df, FAST_SETTINGS
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id == 405}) == 1
    expected = [*((n, example(n)) for n in range(500) if n % 5), *clean_rows]
    assert collect_row_counts(
        drop_toxic(documents(spark, rows), labels_df, FAST_SETTINGS)
    ) == collect_row_counts(documents(spark, expected))


def test_thresholds_minimize_errors_per_language(spark):
    scores = {
        "high": (0.605, 0.9),
        "low": (0.02, 0.105),
        "plain": (0.1, 1.0),
        None: (0.605, 0.9),
    }
    rows = [
        (language, score_by_label[label], label)
        for language, score_by_label in scores.items()
        for label in (0, 1)
    ] * 10
    rows += [("rare", 0.7, 0), ("rare", 0.9, 1)]
    scored_df = frame(spark, "language string, score double, label int", rows)
    assert dict(calibrate_thresholds(scored_df, FAST_SETTINGS).collect()) == {
        "high": 0.61,
        "low": 0.1,
        "plain": 0.3,
    }


def test_nothing_is_rejected_without_toxic_examples(spark):
    empty_labels_df = frame(spark, LABELS_SCHEMA, [])
    assert collect_row_counts(
        score_toxicity(documents(spark, [(1, example(5)), (2, None)]), empty_labels_df),
        "rejected",
    ) == {(False,): 2}
    assert score_toxicity(documents(spark, []), empty_labels_df).collect() == []
