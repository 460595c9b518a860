"""Toxicity scoring with a convolutional network, and filtering with per-language thresholds.

The network is trained on a bounded sample of the labelled documents, with text as its only input. The
remaining labelled documents are held out to calibrate a threshold for each language, since a score of 0.4 may
mean something different in a language that is underrepresented in the training data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.joins import lookup_join
from inventally.llm.buffers import BLOCK_BYTES, RaggedArray, blocks, project_batch
from inventally.llm.convnet import ConvNetConfig, ConvNet, fit, hash_words
from inventally.llm.corpus import (
    ROW_ID_COLUMNS,
    Corpus,
    StagedWorkspace,
    build_output_schema,
    ship_library,
)
from inventally.llm.labels import clean_labels

_THRESHOLD_STEPS = 100
_PASSTHROUGH_COLUMNS = [*ROW_ID_COLUMNS, "doc_id", "language"]


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training sample size and per-language threshold calibration.

    The network is trained on at most ``max_examples_per_label`` documents per label and ``max_words`` words in
    total. ``calibration_share`` is the fraction of labelled documents that is always held out. A language uses
    ``default_threshold`` unless it has at least ``min_calibration_examples`` held-out examples of each label.
    """

    max_examples_per_label: int = 5000
    max_words: int = 5_000_000
    calibration_share: float = 0.15
    min_calibration_examples: int = 10
    default_threshold: float = 0.3
    architecture: ConvNetConfig = ConvNetConfig()


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    label_column: str = "toxic",
    language_column: str | None = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, the language's ``threshold`` and ``rejected`` for each row.

    ``labels`` marks toxic documents with 1 and clean ones with 0; null and conflicting labels are ignored.
    Scores depend only on the text, and a row is rejected if its score is at or above the threshold. Null and empty
    texts score the same as fully out-of-vocabulary text, and a null language uses the default threshold. Without
    toxic examples, nothing is rejected. Duplicate rows are preserved, but training data is deduplicated by id.
    """
    texts = Corpus(documents).texts(id_column, text_column, language=language_column)
    return _classify_toxicity(
        texts, clean_labels(labels, id_column, label_column), settings
    ).drop(*ROW_ID_COLUMNS)


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    label_column: str = "toxic",
    language_column: str | None = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` rejects and return the rest unchanged."""
    corpus = Corpus(documents)
    texts = corpus.texts(id_column, text_column, language=language_column)
    return corpus.without(
        _classify_toxicity(
            texts, clean_labels(labels, id_column, label_column), settings
        ).filter("rejected")
    )


def calibrate_thresholds(scored: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return the ``threshold`` on ``score`` that minimizes errors against ``label``, per ``language`` with enough rows.

    Candidate thresholds are multiples of 0.01. Ties are broken by distance to the default threshold.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    label_counts = [
        F.count_if(F.col("label") == 1).alias("n_toxic"),
        F.count_if(F.col("label") == 0).alias("n_clean"),
    ]
    minority_count = F.least(F.sum("n_toxic"), F.sum("n_clean")).alias("n_rarer")
    histograms = (
        scored.filter("language IS NOT NULL")
        .groupBy("language", score_bin)
        .agg(*label_counts)
        .groupBy("language")
        .agg(
            F.collect_list(F.struct("step", "n_toxic", "n_clean")).alias("bins"),
            minority_count,
        )
        .filter(F.col("n_rarer") >= settings.min_calibration_examples)
    )
    n_errors = F.expr(
        "aggregate(bins, 0L, (wrong, bin) -> wrong + if(bin.step < cut, bin.n_toxic, bin.n_clean))"
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    sort_key = F.struct(
        n_errors, F.abs(threshold - settings.default_threshold), threshold
    )
    candidates = histograms.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    return candidates.groupBy("language").agg(
        F.min_by(threshold, sort_key).alias("threshold")
    )


def _classify_toxicity(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    ship_library(texts.sparkSession)
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    with StagedWorkspace(texts.sparkSession, "toxicity") as workspace:
        first_row_per_id = texts.groupBy("doc_id").agg(
            F.min(F.struct(*ROW_ID_COLUMNS)).alias("row")
        )
        labelled = workspace.save(
            first_row_per_id.join(labels, "doc_id").select(
                "row.*", "label", _deterministic_uniform().alias("draw")
            )
        )
        examples = workspace.save(_sample_examples(texts, labelled, settings))
        network = _fit_network(examples, settings)
        schema = build_output_schema(texts, _PASSTHROUGH_COLUMNS, "score double")
        scores = workspace.keep(
            texts.mapInArrow(partial(_score_blocks, network=network), schema)
        )
        holdout = labelled.join(
            F.broadcast(examples.select(*ROW_ID_COLUMNS)), ROW_ID_COLUMNS, "left_anti"
        )
        thresholds = workspace.keep(
            calibrate_thresholds(scores.join(holdout, ROW_ID_COLUMNS), settings)
        )
    with_thresholds = lookup_join(scores, thresholds, ["language"], "left").fillna(
        {"threshold": settings.default_threshold}
    )
    return with_thresholds.selectExpr(
        *ROW_ID_COLUMNS,
        "doc_id",
        "score",
        "threshold",
        "score >= threshold AS rejected",
    )


def _deterministic_uniform() -> Column:
    """Hash ``doc_id`` to a uniform pseudorandom value in [0, 1) that is stable across runs."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53


def _sample_examples(
    texts: DataFrame, labelled: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample at most ``max_examples_per_label`` rows per label and return their hashed ``words``."""
    label_counts = dict(labelled.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        # Prefilter to about twice the sample size, because the final sort runs in a single task.
        fraction = 2 * settings.max_examples_per_label / label_counts.get(label, 1)
        is_candidate = F.col("draw").between(
            settings.calibration_share, settings.calibration_share + fraction
        )
        return (
            labelled.filter(is_candidate & (F.col("label") == label))
            .orderBy("draw")
            .limit(settings.max_examples_per_label)
        )

    sample = F.broadcast(sample_label(0).union(sample_label(1)))
    sampled_texts = texts.join(sample, ROW_ID_COLUMNS).select(
        *ROW_ID_COLUMNS, "label", "doc_id", "text"
    )
    return sampled_texts.mapInArrow(
        _hash_blocks,
        build_output_schema(sampled_texts, sampled_texts.columns[:-1], "words binary"),
    )


def _fit_network(examples: DataFrame, settings: ToxicitySettings) -> ConvNet:
    """Collect examples in pseudorandom order, up to ``max_words`` words in total, and train on them."""
    examples = examples.withColumn("turn", F.xxhash64(F.lit(1), "doc_id"))
    sizes = examples.select("turn", (F.length("words") / 8).alias("n_words")).collect()
    selected_keys, n_words = [], 0
    for sort_key, size in sorted(sizes):
        if n_words + size <= settings.max_words:
            selected_keys.append(sort_key)
            n_words += size
    keys_df = examples.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected_keys, pa.int64())})
    )
    sample = (
        examples.join(F.broadcast(keys_df), "turn")
        .select("turn", "label", "words")
        .toArrow()
    )
    texts = [
        text
        for chunk in sample["words"].chunks
        for text in RaggedArray.of_bytes(chunk, np.uint64)
    ]
    order = np.argsort(sample["turn"].to_numpy())
    return fit(
        [texts[index] for index in order],
        sample["label"].to_numpy()[order],
        settings.architecture,
    )


def _hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        yield project_batch(
            block, block.column_names[:-1], words=hash_words(block["text"]).to_binary()
        )


def _score_blocks(
    batches: Iterable[pa.RecordBatch], network: ConvNet
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", 4 * BLOCK_BYTES):
        yield project_batch(
            block, _PASSTHROUGH_COLUMNS, score=network.scores(block["text"])
        )
