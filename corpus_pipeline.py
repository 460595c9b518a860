"""Clean, deduplicate and pack raw documents into training sequences using ``inventally.llm``.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.llm.corpus import StagedWorkspace
from inventally.llm.exact_dedup import drop_exact_duplicates
from inventally.llm.queries import (
    build_packing_layout,
    read_table,
    read_training_labels,
)
from inventally.llm.simhash import drop_near_duplicates
from inventally.llm.suffix_dedup import drop_repeated_spans
from inventally.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as empty."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text. All null and blank texts collapse to a single row."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 3) and keep one row per cluster, with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 200 bytes or more, keeping the first occurrence, and recompute ``n_chars``.

    No rows are dropped, even if all their text is removed. Null text stays null.
    """
    deduped_df = drop_repeated_spans(docs, min_bytes=200, keep_first=True)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. Null or empty text contributes only its end token."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with StagedWorkspace(spark, "pipeline") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return workspace.keep(last_stage(spark, docs, sf_dir))
