"""Tests for corpus row ids and the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inventally.llm.buffers import (
    RaggedArray,
    split_balanced_ranges,
    rolling_hashes,
    reduce_sliding_windows,
    split_words,
)
from inventally.llm.corpus import ROW_ID_COLUMNS, Corpus, select_texts
from inventally.schemas import SchemaError
from tests.building import frame


def test_row_ids_are_unique_for_any_source(spark, tmp_path):
    path = str(tmp_path / "same")
    frame(spark, "doc_id long, text string", [(1, "a")] * 3).write.parquet(path)
    parquet_df = spark.read.parquet(path)
    for df in (
        parquet_df,
        parquet_df.selectExpr("*", "explode(array(1, 2))"),
        spark.read.parquet(path, path),
    ):
        assert Corpus(df).select().distinct().count() == df.count()
    assert (
        Corpus(parquet_df).texts("doc_id", "text").inputFiles()
        == parquet_df.inputFiles()
    )
    assert Corpus(parquet_df).select().columns == ROW_ID_COLUMNS


def test_supports_arbitrary_column_names_and_null_types(spark):
    df = spark.range(2).selectExpr(
        "id", "NULL AS text", "1 AS TEXT", "2 AS `a.b`", "3 AS twice", "NULL AS twice"
    )
    corpus = Corpus(df)
    texts_df = corpus.texts("id", "text")
    assert (
        texts_df.drop(*ROW_ID_COLUMNS).orderBy("doc_id").collect()
        == select_texts(df, "id", "text").collect()
    )
    filtered_df = corpus.without(texts_df.filter("doc_id = 0"))
    assert filtered_df.columns == df.columns and filtered_df.collect() == [
        (1, None, 1, 2, 3, None)
    ]


def test_single_large_file_is_split_for_parallelism(spark, tmp_path):
    df = spark.range(80_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    df.write.parquet(str(tmp_path / "one"))
    texts_df = Corpus(spark.read.parquet(str(tmp_path / "one"))).texts("id", "text")
    assert len(texts_df.inputFiles()) > 2 or spark.sparkContext.defaultParallelism <= 2
    assert (
        texts_df.drop(*ROW_ID_COLUMNS).exceptAll(df).isEmpty()
        and texts_df.select(*ROW_ID_COLUMNS).distinct().count() == 80_000
    )


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match="lacks text"):
        Corpus(spark.range(1)).texts("id", "text")


@settings(deadline=None)
@given(st.lists(st.text(" \n\x0bab\u00a0é", max_size=12), min_size=1))
def test_split_words_matches_bytes_split(texts):
    words, word_offsets = split_words(
        RaggedArray.of_bytes(pa.array(["skipped", *texts])[1:])
    )
    actual = pa.LargeListArray.from_arrays(word_offsets, words.to_binary()).to_pylist()
    assert actual == [text.encode().split() for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_ranges_cover_all_items_within_target_size(sizes, target_size):
    ranges = split_balanced_ranges(np.array(sizes, np.int64), target_size)
    assert [index for start, stop in ranges for index in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : stop - 1]) <= target_size for start, stop in ranges)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_windows(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    array = np.array(values, np.uint8)
    assert reduce_sliding_windows(
        array, window_size, lambda left, right, _: np.minimum(left, right)
    ).tolist() == list(map(min, windows))
    hashes = rolling_hashes(array, window_size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
