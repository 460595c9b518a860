"""Tests for the built-in corpus jobs on the sample tables, and for the pipeline on a synthetic corpus."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from inventally.llm import queries
from inventally.session import create_isolated_session
from inventally.sources.scratch import materialize
from tests.building import frame
from tests.llm.brute_force import fingerprint, repeated_spans, signals
from tests.llm.samples import (
    NO_BROADCASTS,
    collect_row_counts,
    documents,
    generate_text,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def write_corpus(spark, folder, rows, labels):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_exact_duplicates_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert collect_row_counts(queries.exact_duplicates(spark, folder)) == Counter(
        connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    )


def test_round_trip_and_packing_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected_digests = Counter()
    expected_pieces = Counter()
    for doc_id, text in texts:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected_digests[
            doc_id, len(token_ids), *(sha256(value.encode()) for value in digest_inputs)
        ] += 1
        for piece_index, start in enumerate(range(0, len(token_ids) + 1, 2048)):
            piece = np.array([*token_ids, 0][start : start + 2048], "<u4")
            expected_pieces[
                doc_id, piece_index, start, len(piece), zlib.crc32(piece)
            ] += 1
    assert (
        collect_row_counts(queries.bpe_round_trip(spark, folder).drop("n_reused"))
        == expected_digests
    )
    assert (
        collect_row_counts(
            queries.packed_pieces(spark, folder).drop("sequence_id", "offset")
        )
        == expected_pieces
    )


def test_token_counts_flag_long_documents(spark, folder, texts):
    encode = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_TOKENIZER)
    ).encode
    expected = Counter(
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 4096)
        for doc_id, text in texts
    )
    assert collect_row_counts(queries.token_counts(spark, folder)) == expected


def test_fingerprints_and_quality_signals_match_full_text_reference(
    spark, folder, texts
):
    expected_fingerprints = Counter(
        (doc_id, f"{fingerprint(text) % 2**64:016x}") for doc_id, text in texts
    )
    assert (
        collect_row_counts(
            queries.near_copy_groups(spark, folder), "doc_id", "fingerprint"
        )
        == expected_fingerprints
    )
    quality_rows = queries.quality_verdicts(spark, folder).collect()
    assert Counter(row[:6] for row in quality_rows) == Counter(
        (doc_id, *signals(text)) for doc_id, text in texts
    )


def test_all_occurrences_of_repeated_passages_are_reported(spark, folder, texts):
    reference_rows = repeated_spans(texts, 200, keep_first=False)
    expected = Counter(
        (doc_id, size, size - len(cleaned_text), len(spans), sha256(cleaned_text))
        for doc_id, size, spans, cleaned_text in reference_rows
    )
    assert collect_row_counts(queries.repeated_passages(spark, folder)) == expected


def test_all_pages_are_archived(spark, folder):
    pages_df = queries.read_table(spark, folder, "pages").selectExpr(
        "page_id", "octet_length(html)"
    )
    assert collect_row_counts(
        queries.archived_pages(spark, folder), "page_id", "payload_bytes"
    ) == collect_row_counts(pages_df)


@pytest.mark.parametrize(
    "name",
    ["quality_verdicts", "near_copy_groups", "packed_pieces", "repeated_passages"],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(spark, folder, name):
    job = getattr(queries, name)
    session = create_isolated_session(spark, NO_BROADCASTS)
    assert collect_row_counts(job(session, folder)) == collect_row_counts(
        job(spark, folder)
    )


def test_toxicity_precision_and_recall_on_holdout_set(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, folder)
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    precision, recall = (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[error])
        for error in [(0, 1), (1, 0)]
    )
    assert precision >= 0.93 and recall >= 0.93


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 60)) for n in range(200)]
    # "grubwort" is a made-up insult that serves as the toxic term.
    toxic_rows = [(n, generate_text(n, 60) + " grubwort") for n in range(200, 240)]
    long_text = generate_text(300, 5000)
    passage = generate_text(301, 70)
    other_rows = [
        (300, long_text),
        (301, passage),
        (302, f"{generate_text(302, 200)}|{passage}"),
        (303, None),
        (None, generate_text(304, 60)),
    ]
    exact_duplicates = [
        clean_rows[0],
        (310, clean_rows[1][1].replace(" ", "", 1)),
        (311, ""),
    ]
    near_duplicates = [(320, long_text + " more")]
    labels = [(n, int(n >= 200)) for n in range(235)]
    folder = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *other_rows, *exact_duplicates, *near_duplicates],
        labels,
    )

    # Run each stage with broadcasts disabled to simulate a large corpus, then the full pipeline with them enabled.
    session = create_isolated_session(spark, NO_BROADCASTS)
    docs_df = queries.read_table(session, folder, "documents")
    for (_, stage), expected_removed in zip(
        corpus_pipeline.STAGES, [toxic_rows, exact_duplicates, near_duplicates, []]
    ):
        output_df = materialize(stage(session, docs_df, folder), "stage")
        assert output_df.dtypes == docs_df.dtypes
        assert collect_row_counts(output_df, "doc_id") + Counter(
            row[:1] for row in expected_removed
        ) == collect_row_counts(docs_df, "doc_id")
        docs_df = output_df
    other_rows[2] = (302, f"{generate_text(302, 200)}|")
    expected = Counter(
        (doc_id, text, text and len(text)) for doc_id, text in clean_rows + other_rows
    )
    assert collect_row_counts(docs_df, "doc_id", "text", "n_chars") == expected

    columns = ("doc_id", "piece", "length", "ids_crc32")
    assert collect_row_counts(
        corpus_pipeline.run(spark, folder), *columns
    ) == collect_row_counts(queries.build_packing_layout(docs_df), *columns)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
