"""Predefined corpus jobs. Each takes a session and a folder of Parquet tables: ``documents``, ``labels``, ``pages``.

Jobs return sizes and digests instead of full texts, so runs are cheap to compare. The SQL constants are DuckDB
reference queries that the tests use to validate the output of some jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.llm.bpe import encode_documents
from inventally.llm.exact_dedup import find_exact_duplicates
from inventally.llm.packing import split_into_pieces, pack_pieces
from inventally.llm.quality import evaluate_quality
from inventally.llm.simhash import find_near_duplicates
from inventally.llm.suffix_dedup import find_repeated_spans
from inventally.llm.token_counts import count_tokens
from inventally.llm.toxicity import ToxicitySettings, score_toxicity
from inventally.llm.warc import write_archive
from inventally.sources.scratch import create_scratch_path
from inventally.sources.storage import join_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0
CONTEXT_LIMIT = 4096

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in a training sequence."""
    pieces = split_into_pieces(documents, WORD_TOKENIZER, end_id=END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(
        read_table(spark, sf_dir, "documents"), WORD_TOKENIZER, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    return evaluate_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    ).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "false_rejection_bound",
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences."""
    return build_packing_layout(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated 200-byte substrings, including first occurrences."""
    return find_repeated_spans(
        read_table(spark, sf_dir, "documents"), keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read them back as response or revisit records."""
    archive = write_archive(
        read_table(spark, sf_dir, "pages"), create_scratch_path(spark, "archive")
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 4096-token context limit."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), PIECE_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it using both the default and per-language thresholds."""
    settings = ToxicitySettings()
    return score_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
        settings,
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= settings.default_threshold).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
