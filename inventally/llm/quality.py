"""Quality rules with risk-controlled cutoffs, calibrated using Learn then Test (Angelopoulos et al., 2021).

Each rule has a few predefined candidate cutoffs. For each stratum, every combination of cutoffs is evaluated
on the labelled documents: an exact binomial test must show that its false rejection rate is below the limit.
A Bonferroni correction controls the family-wise error rate, so the guarantee holds simultaneously for all
passing combinations and each stratum can use the one with the fewest misclassifications.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.joins import lookup_join
from inventally.llm.binomial import max_allowed_errors, upper_confidence_bound
from inventally.llm.buffers import blocks, project_batch
from inventally.llm.corpus import (
    ROW_ID_COLUMNS,
    Corpus,
    StagedWorkspace,
    build_output_schema,
    ship_library,
)
from inventally.llm.labels import clean_labels
from inventally.llm.text_signals import SIGNALS, compute_text_signals

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_PASSTHROUGH_COLUMNS = [*ROW_ID_COLUMNS, "doc_id", "stratum", "text_hash"]


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts whose ``measure``, a SQL expression over the signals, exceeds the selected cutoff."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]

    @property
    def choices(self) -> list[float | None]:
        """Candidate cutoffs from strictest to most lenient, followed by None, which disables the rule."""
        return [*sorted(self.cutoffs), None]

    def n_exceeded(self) -> Column:
        return sum(
            (
                (F.expr(self.measure) > cutoff).eqNullSafe(True).cast("int")
                for cutoff in self.cutoffs
            ),
            F.lit(0),
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0.05, 0.1, 0.2, 0.4)),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", (0.2, 0.3, 0.5)),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", (0.15, 0.3, 0.5)),
    QualityRule("digits", "try_divide(n_digits, word_chars)", (0.15, 0.3, 0.5)),
    QualityRule("long_words", "try_divide(word_chars, n_words)", (10.0, 15.0)),
    QualityRule("short_words", "try_divide(n_words, word_chars)", (0.33, 0.5)),
)


@dataclass(frozen=True)
class RiskControl:
    """Limits the false rejection rate in every stratum to ``max_false_rejection``, with probability ``confidence``.

    The guarantee covers distinct texts that pass the base rules, assuming the labelled ones are a random sample.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: tuple[QualityRule, ...] = RULES

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "Risk control needs a rate between 0 and 1, a confidence between 0.5 and 1, and a rule"
            )

    def calibrate(self, signals: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the ``cutoffs``, in rule order, and their ``false_rejection_bound`` for each labelled ``stratum``."""
        cell = F.array(*(rule.n_exceeded() for rule in self.rules)).alias("cell")
        candidates = signals.filter("NOT base_failed").select(
            "doc_id", "stratum", "text_hash", cell
        )
        # Deduplicate because copies of a text are not independent trials.
        holdout = lookup_join(candidates, labels, ["doc_id"]).drop("doc_id").distinct()
        histogram = holdout.groupBy("stratum", "cell", "label").count()
        n_tests = max(holdout.select("stratum").distinct().count(), 1) * prod(
            len(rule.choices) for rule in self.rules
        )

        def select_cutoffs(cell_counts: pa.Table) -> pa.Table:
            return self._choose(cell_counts, (1 - self.confidence) / n_tests)

        schema = build_output_schema(
            signals, ["stratum"], "cutoffs array<double>, false_rejection_bound double"
        )
        return histogram.groupBy("stratum").applyInArrow(select_cutoffs, schema)

    def _choose(self, cell_counts: pa.Table, alpha: float) -> pa.Table:
        """Select the best cutoff combination from a stratum's histogram, which has at most two rows per combination."""
        pass_counts = np.zeros(
            (2, *(len(rule.choices) for rule in self.rules)), np.int64
        )
        pass_counts[
            cell_counts["label"].to_numpy(),
            *np.array(cell_counts["cell"].to_pylist()).T,
        ] = cell_counts["count"].to_numpy()
        for axis in range(1, pass_counts.ndim):
            pass_counts = pass_counts.cumsum(axis)
        n_good = int(pass_counts[1].max())
        false_accepts = pass_counts[0]
        false_rejects = n_good - pass_counts[1]

        is_valid = false_rejects <= max_allowed_errors(
            n_good, self.max_false_rejection, alpha
        )
        all_disabled_idx = is_valid.size - 1
        is_valid.flat[all_disabled_idx] = True
        leniency = np.indices(is_valid.shape).sum(axis=0)
        best_idx = np.lexsort(
            [
                key.ravel()
                for key in (-leniency, false_accepts + false_rejects, ~is_valid)
            ]
        )[0]
        cutoffs = [
            rule.choices[i]
            for rule, i in zip(self.rules, np.unravel_index(best_idx, is_valid.shape))
        ]
        bound = (
            0.0
            if best_idx == all_disabled_idx
            else upper_confidence_bound(
                int(false_rejects.flat[best_idx]), n_good, alpha
            )
        )
        result = {
            "cutoffs": pa.array([cutoffs], pa.list_(pa.float64())),
            "false_rejection_bound": [bound],
        }
        return pa.table({"stratum": cell_counts["stratum"][:1], **result})


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    *,
    label_column: str = "quality",
    stratum_column: str | None = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``text_signals`` counts, ``base_failed`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or if over
    ``MAX_REPEAT_PERCENT`` percent of its words repeat. Otherwise it is kept unless it has ``failed_rules`` under the
    ``cutoffs`` for its ``stratum``. ``false_rejection_bound`` is the upper bound on their false rejection rate.

    ``labels`` marks good documents with 1 and bad ones with 0; null and conflicting labels are ignored.
    Null is a separate stratum. If a stratum has too few labels to reach significance, only the base rules apply.
    Ties are broken in favour of the most lenient cutoffs. Duplicate rows are preserved.
    """
    texts = Corpus(documents).texts(id_column, text_column, stratum=stratum_column)
    return _apply_quality_rules(
        texts, clean_labels(labels, id_column, label_column), control
    ).drop(*ROW_ID_COLUMNS)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    *,
    label_column: str = "quality",
    stratum_column: str | None = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    corpus = Corpus(documents)
    texts = corpus.texts(id_column, text_column, stratum=stratum_column)
    return corpus.without(
        _apply_quality_rules(
            texts, clean_labels(labels, id_column, label_column), control
        ).filter("NOT kept")
    )


def _apply_quality_rules(
    texts: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    ship_library(texts.sparkSession)
    # Wrap the stratum in a struct to make it a null-safe join key.
    texts = texts.withColumns(
        {
            "stratum": F.struct(F.col("stratum").alias("name")),
            "text_hash": F.xxhash64("text"),
        }
    )
    schema = build_output_schema(
        texts, _PASSTHROUGH_COLUMNS, ", ".join(f"{name} long" for name in SIGNALS)
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    with StagedWorkspace(texts.sparkSession, "quality") as workspace:
        signals = workspace.keep(
            texts.mapInArrow(_compute_block_signals, schema).withColumn(
                "base_failed", base_failed
            )
        )
        stratum_cutoffs = workspace.keep(
            control.calibrate(signals, workspace.save(labels))
        )

    rule_cutoffs = {rule: F.col("cutoffs")[i] for i, rule in enumerate(control.rules)}
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(F.expr(r.measure) > cutoff, r.name)
                for r, cutoff in rule_cutoffs.items()
            )
        )
    )
    return lookup_join(signals, stratum_cutoffs, ["stratum"], "left").select(
        *ROW_ID_COLUMNS,
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        F.col("stratum.name").alias("stratum"),
        F.struct(
            *(cutoff.alias(rule.name) for rule, cutoff in rule_cutoffs.items())
        ).alias("cutoffs"),
        F.coalesce("false_rejection_bound", F.lit(0.0)).alias("false_rejection_bound"),
    )


def _compute_block_signals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        yield project_batch(
            block, _PASSTHROUGH_COLUMNS, **compute_text_signals(block["text"])
        )
