"""Token counting in a single scan with no shuffle. Python workers return counts rather than tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inventally.llm.buffers import (
    RaggedArray,
    split_balanced_ranges,
    blocks,
    project_batch,
)
from inventally.llm.corpus import build_output_schema, select_texts, ship_library
from inventally.llm.encoders import BATCH_BYTES, Encoder, TokenizerFile


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    ``tokenizer`` is the path to a ``.json`` or ``.model`` file. Texts are encoded in batches of about
    ``batch_bytes``. Longer texts span several batches and are split only at safe token boundaries, so counts
    match those of the unsplit text. Null and empty texts have a count of 0, and duplicate rows are preserved.
    """
    ship_library(documents.sparkSession)
    texts = select_texts(documents, id_column, text_column)
    count_partition = partial(
        _count_block_tokens,
        tokenizer=TokenizerFile.read(tokenizer),
        batch_bytes=batch_bytes,
    )
    return texts.mapInArrow(
        count_partition,
        build_output_schema(texts, ["doc_id"], "n_bytes long, n_tokens long"),
    )


def count_tokens_per_text(
    encoder: Encoder, texts: RaggedArray, batch_bytes: int
) -> np.ndarray:
    """Count the tokens in each text, encoding evenly sized batches split at safe token boundaries."""
    segments, segment_offsets = encoder.split(texts)
    token_counts = np.zeros(len(segments), np.int64)
    for start, stop in split_balanced_ranges(segments.sizes, batch_bytes):
        token_counts[start:stop] = encoder.lengths(segments.between(start, stop))
    return RaggedArray(token_counts, segment_offsets).totals(token_counts)


def _count_block_tokens(
    batches: Iterable[pa.RecordBatch], tokenizer: TokenizerFile, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", batch_bytes):
        texts = RaggedArray.of_bytes(block["text"])
        n_tokens = count_tokens_per_text(tokenizer.encoder(), texts, batch_bytes)
        yield project_batch(block, ["doc_id"], n_bytes=texts.sizes, n_tokens=n_tokens)
