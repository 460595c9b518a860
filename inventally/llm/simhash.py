"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from inventally.graphs.components import connected_components
from inventally.joins import lookup_join
from inventally.llm.buffers import (
    RaggedArray,
    blocks,
    project_batch,
    concat_ranges,
    split_words,
)
from inventally.llm.corpus import (
    ROW_ID_COLUMNS,
    Corpus,
    StagedWorkspace,
    build_output_schema,
    row_order_key,
    ship_library,
)
from inventally.llm.gray_index import GrayIndex

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``; no such pair is missed.
    ``component_id`` is the smallest id in the connected component. Exactly one row with that id is ``kept``, even
    if rows are duplicated. Null, empty and blank texts have fingerprint 0, which is matched like any other.
    """
    return _flag_near_duplicates(
        Corpus(documents).texts(id_column, text_column), shingle_words, max_distance
    ).drop(*ROW_ID_COLUMNS)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as ``kept``, unchanged."""
    corpus = Corpus(documents)
    flagged = _flag_near_duplicates(
        corpus.texts(id_column, text_column), shingle_words, max_distance
    )
    return corpus.without(flagged.filter("NOT kept"))


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces. A shorter text forms a single shingle.
    """
    words, word_offsets = split_words(RaggedArray.of_bytes(pc.ascii_lower(texts)))
    delimited = RaggedArray.of_sizes(
        np.insert(words.values, words.ends, ord(" ")), words.sizes + 1
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_idx = concat_ranges(word_offsets[:-1], n_shingles)
    doc_idx = np.repeat(np.arange(len(texts)), n_shingles)
    starts = delimited.offsets[first_word_idx]
    ends = (
        delimited.offsets[first_word_idx + np.minimum(n_words, shingle_words)[doc_idx]]
        - 1
    )

    content = delimited.values.tobytes()
    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        bin_offsets = doc_idx[chunk] * 256
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            bit_counts[:, byte_idx] += (
                np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(
                    -1, 256
                )
                @ _BITS_OF_BYTE
            )
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _flag_near_duplicates(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    index = GrayIndex(max_distance)
    ship_library(texts.sparkSession)
    schema = build_output_schema(texts, [*ROW_ID_COLUMNS, "doc_id"], "fingerprint long")
    with StagedWorkspace(texts.sparkSession, "fingerprints") as workspace:
        fingerprint_df = workspace.keep(
            texts.mapInArrow(
                partial(_fingerprint_blocks, shingle_words=shingle_words), schema
            )
        )
        # Deduplicate fingerprints so each is indexed once, regardless of how many rows share it.
        groups = fingerprint_df.groupBy("fingerprint").agg(
            F.min(row_order_key()).alias("first"), F.count("*").alias("n_rows")
        )
        groups = workspace.save(groups)
        components = connected_components(
            index.links(groups.select("fingerprint"), workspace)
        )
        members = workspace.save(
            groups.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            )
            .filter("n_rows > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "first", "coalesce(component, fingerprint) AS component"
            )
        )
        canonical_df = members.groupBy("component").agg(F.min("first").alias("leader"))
        canonical_lookup = workspace.keep(
            lookup_join(members, canonical_df, ["component"]).select(
                "fingerprint", "leader"
            )
        )
    canonical_key = F.coalesce("leader", row_order_key())
    return lookup_join(
        fingerprint_df, canonical_lookup, ["fingerprint"], "left"
    ).select(
        *fingerprint_df.columns,
        canonical_key["doc_id"].alias("component_id"),
        canonical_key.eqNullSafe(row_order_key()).alias("kept"),
    )


def _fingerprint_blocks(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        yield project_batch(
            block,
            [*ROW_ID_COLUMNS, "doc_id"],
            fingerprint=fingerprints(block["text"], shingle_words),
        )
