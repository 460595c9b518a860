"""BPE encoding that reuses the work on shared text, and decoding.

A rolling hash cuts every text into chunks whose borders depend only on the bytes before them, so a passage
gives the same chunks wherever it stands. Each chunk that occurs twice or more in the corpus is encoded once.
Documents take over those ids and encode the rest themselves. A border may fall inside a token, so the text
around it is encoded again, over a margin that widens until both encodings agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.joins import find_hot_keys, skew_join
from inventally.llm.buffers import (
    BLOCK_BYTES,
    RaggedArray,
    split_balanced_ranges,
    blocks,
    project_batch,
    list_sizes,
    rolling_hashes,
)
from inventally.llm.corpus import (
    ROW_ID_COLUMNS,
    Corpus,
    StagedWorkspace,
    build_output_schema,
    ship_library,
)
from inventally.llm.encoders import Encoder, TokenizerFile, find_word_boundaries

CHUNK_BYTES = 512
INITIAL_MARGIN = 16

_HASH_WINDOW = 16
_HASH_BATCH_SIZE = 2**15

Batches = Iterable[pa.RecordBatch]


class EncodedTexts(NamedTuple):
    """The ``ids`` of some texts, and how many of each text's came from shared chunks."""

    ids: RaggedArray
    n_reused: np.ndarray


def encode_documents(
    documents: DataFrame,
    tokenizer: str,
    *,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Give every row its ``doc_id``, its token ``ids`` and ``n_reused``: how many of them came from shared chunks.

    ``tokenizer`` is a ``.json`` file, and the ids are those that its library gives the whole text, with no
    special tokens added. With ``decode``, the column ``decoded`` holds what the library decodes them to.
    ``chunk_bytes`` is about the mean size of a chunk, and changes only ``n_reused``. Null and empty texts
    get no ids, and repeated rows are each returned.
    """
    file = TokenizerFile.read(tokenizer)
    if file.suffix != ".json":
        raise ValueError(
            f"Chunks can be reused only with a .json tokenizer, not with {tokenizer}"
        )
    ship_library(documents.sparkSession)
    texts = (
        Corpus(documents)
        .texts(id_column, text_column)
        .withColumn("text", F.make_valid_utf8("text"))
    )
    uses, hot_chunks = _find_shared_chunks(texts, chunk_bytes)

    # Both joins read all columns of this table, so that they share its one shuffle.
    packed = texts.mapInArrow(
        _compress_texts,
        build_output_schema(texts, [*ROW_ID_COLUMNS, "doc_id"], "packed binary"),
    ).repartition(*ROW_ID_COLUMNS)
    first_uses = _group_chunks_by_document(uses.filter("is_first"), "digest")
    encoded = packed.join(first_uses, ROW_ID_COLUMNS).mapInArrow(
        partial(_encode_chunks, file=file), "digest binary, ids binary"
    )
    reusable = _group_chunks_by_document(
        skew_join(uses, encoded, ["digest"], hot_keys=hot_chunks), "ids"
    )
    schema = build_output_schema(
        texts, ["doc_id"], "ids array<int>, n_reused long" + ", decoded string" * decode
    )
    return packed.join(reusable, ROW_ID_COLUMNS, "left").mapInArrow(
        partial(_encode_texts, file=file, decode=decode), schema
    )


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """The text of an array of token ids, special tokens included. Null gives null, and null ids are skipped."""
    file = TokenizerFile.read(tokenizer)
    ship_library(SparkSession.active())

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pc.if_else(
            lists.is_valid(), file.encoder().decode(RaggedArray.of_lists(lists)), None
        )

    return decoded(F.array_compact(ids))


def find_chunk_offsets(texts: RaggedArray, chunk_bytes: int) -> np.ndarray:
    """Where chunks begin and end: at the texts' borders, and where the hash of the last bytes is small."""
    limit = np.uint64((2**64 - 1) // chunk_bytes)
    found = [np.empty(0, np.int64)]
    for first in range(0, len(texts.values), _HASH_BATCH_SIZE):
        hashes = rolling_hashes(
            texts.values[:-1][first : first + _HASH_BATCH_SIZE + _HASH_WINDOW - 1],
            _HASH_WINDOW,
        )
        found.append(np.flatnonzero(hashes <= limit) + first + _HASH_WINDOW)
    cuts = np.concatenate(found)
    text_starts = texts.offsets[np.searchsorted(texts.offsets, cuts, "right") - 1]
    between_characters = texts.values[cuts] & 0xC0 != 0x80
    cuts = cuts[between_characters & (cuts - text_starts >= _HASH_WINDOW)]
    return np.union1d(texts.offsets, cuts)


def stitch_chunks(
    encoder: Encoder, texts: RaggedArray, chunks: pa.ListArray, margin: int | np.ndarray
) -> EncodedTexts:
    """The texts' exact ids, taken from their encoded ``chunks`` as far as possible.

    Where a chunk's joins do not agree, its margin is doubled and its text is done again. At the latest this
    ends when the margins have consumed the chunk.
    """
    sizes = list_sizes(chunks)
    margins = RaggedArray.of_sizes(np.full(sizes.sum(), margin), sizes)
    encoded, disagreeing = _splice_chunks(encoder, texts, chunks.flatten(), margins)
    if not len(disagreeing):
        return encoded
    margins.values[disagreeing] *= 2
    again = np.unique(margins.owners()[disagreeing])
    repaired = stitch_chunks(
        encoder, texts.take(again), chunks.take(again), margins.take(again).values
    )
    chosen = np.arange(len(texts))
    chosen[again] = len(texts) + np.arange(len(again))
    ids = RaggedArray.concat([encoded.ids, repaired.ids])
    n_reused = np.append(encoded.n_reused, repaired.n_reused)
    return EncodedTexts(ids.take(chosen), n_reused[chosen])


def _splice_chunks(
    encoder: Encoder, texts: RaggedArray, chunks: pa.StructArray, margins: RaggedArray
) -> tuple[EncodedTexts, np.ndarray]:
    """Keep the ids of every chunk's core, which is the chunk less its margins, and encode the gaps between cores.

    Also returns the chunks that disagree. A margin agrees if the chunk has a token border at its inner end, and
    if the gap's token at that border is the one that the chunk had there. Every pair of neighbouring tokens
    then comes from one valid encoding, and a BPE encoding is valid exactly if all such pairs are.
    """
    owners = margins.owners()
    starts, ends = (
        texts.starts[owners] + chunks.field(name).to_numpy()
        for name in ("start", "end")
    )
    words = np.concatenate(
        [[-1], find_word_boundaries(texts.values), [len(texts.values) + 1]]
    )
    core_starts = words.take(
        np.searchsorted(words, starts + margins.values), mode="clip"
    )
    core_ends = words.take(
        np.searchsorted(words, ends - margins.values, "right") - 1, mode="clip"
    )
    used = np.flatnonzero(core_starts < core_ends)
    owners, starts, core_starts, core_ends, ends = np.stack(
        [owners, starts, core_starts, core_ends, ends]
    )[:, used]
    known = RaggedArray.of_bytes(chunks.field("ids").take(used), encoder.dtype)

    heads = encoder.encode(texts.spans(starts, core_starts))
    tails = encoder.encode(texts.spans(core_ends, ends))
    gap_starts = np.sort(np.append(texts.starts, core_ends))
    gap_ends = np.sort(np.append(core_starts, texts.ends))
    gaps = encoder.encode(texts.spans(gap_starts, gap_ends))
    gap_before = np.arange(len(used)) + owners

    around = list(gaps)
    agreed = [
        _margin_matches(
            ids.tolist(), head.tolist(), tail.tolist(), around[gap], around[gap + 1]
        )
        for ids, head, tail, gap in zip(known, heads, tails, gap_before)
    ]
    first_kept = known.starts + heads.sizes
    cores = known.spans(first_kept, np.maximum(first_kept, known.ends - tails.sizes))

    order = np.argsort(np.append(2 * np.arange(len(gaps)), 2 * gap_before + 1))
    parts = RaggedArray.concat([gaps, cores]).take(order)
    by_text = RaggedArray.of_sizes(
        order, 2 * np.bincount(owners, minlength=len(texts)) + 1
    )
    n_reused = np.bincount(owners, cores.sizes, len(texts)).astype(np.int64)
    return (
        EncodedTexts(
            RaggedArray(parts.values, parts.offsets[by_text.offsets]), n_reused
        ),
        used[~np.array(agreed, bool)],
    )


def _margin_matches(
    ids: list[int],
    head: list[int],
    tail: list[int],
    before: np.ndarray,
    after: np.ndarray,
) -> bool:
    if not head or not tail or len(head) + len(tail) > len(ids):
        return False
    on_token_borders = ids[: len(head)] == head and ids[-len(tail) :] == tail
    return (
        on_token_borders
        and before[-1:].tolist() == head[-1:]
        and after[:1].tolist() == tail[:1]
    )


def _find_shared_chunks(
    texts: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Every place at which a repeated chunk stands, and the hot chunks. Only digests are shuffled."""
    schema = build_output_schema(
        texts, ROW_ID_COLUMNS, "start int, end int, digest binary"
    )
    place = F.struct(*ROW_ID_COLUMNS, "start")
    with StagedWorkspace(texts.sparkSession, "chunks") as stages:
        chunks = stages.save(
            texts.drop("doc_id").mapInArrow(
                partial(_split_into_chunks, chunk_bytes=chunk_bytes), schema
            )
        )
        shared = (
            chunks.groupBy("digest")
            .agg(F.min(place).alias("first"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        hot_chunks = find_hot_keys(chunks, "digest")
        uses = skew_join(chunks, shared, ["digest"], hot_keys=hot_chunks)
        return (
            stages.keep(
                uses.select(
                    *chunks.columns, (place == F.col("first")).alias("is_first")
                )
            ),
            hot_chunks,
        )


def _group_chunks_by_document(uses: DataFrame, payload: str) -> DataFrame:
    return uses.groupBy(*ROW_ID_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", payload))).alias("chunks")
    )


def _split_into_chunks(batches: Batches, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts = RaggedArray.of_bytes(block["text"])
        chunks = RaggedArray(texts.values, find_chunk_offsets(texts, chunk_bytes))
        # The margins would leave nothing of a shorter chunk to reuse.
        worthwhile = chunks.sizes > 3 * INITIAL_MARGIN
        starts, ends = chunks.starts[worthwhile], chunks.ends[worthwhile]
        owners = np.searchsorted(texts.offsets, starts, "right") - 1
        digests = [
            xxhash.xxh3_128_digest(texts.values[start:end])
            for start, end in zip(starts, ends)
        ]
        start, end = (
            (edge - texts.starts[owners]).astype(np.int32) for edge in (starts, ends)
        )
        yield project_batch(
            block,
            ROW_ID_COLUMNS,
            owners,
            start=start,
            end=end,
            digest=pa.array(digests, pa.binary()),
        )


def _compress_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Zstandard leaves a third less of prose than the shuffle's default codec does."""
    compressor = zstandard.ZstdCompressor(level=1)
    for block in blocks(batches, "text"):
        packed = [
            compressor.compress(text) for text in RaggedArray.of_bytes(block["text"])
        ]
        yield project_batch(
            block, [*ROW_ID_COLUMNS, "doc_id"], packed=pa.array(packed, pa.binary())
        )


def _decompress_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        packed = list(RaggedArray.of_bytes(batch["packed"]))
        sizes = np.array(
            [zstandard.frame_content_size(text) for text in packed], np.int64
        )
        for first, stop in split_balanced_ranges(sizes, BLOCK_BYTES):
            content = b"".join(map(decompressor.decompress, packed[first:stop]))
            yield batch.slice(first, stop - first), RaggedArray.of_sizes(
                np.frombuffer(content, np.uint8), sizes[first:stop]
            )


def _encode_chunks(batches: Batches, file: TokenizerFile) -> Iterator[pa.RecordBatch]:
    for block, texts in _decompress_blocks(batches):
        chunks = block["chunks"].flatten()
        base = np.repeat(texts.starts, list_sizes(block["chunks"]))
        shared = texts.spans(
            base + chunks.field("start").to_numpy(),
            base + chunks.field("end").to_numpy(),
        )
        yield pa.record_batch(
            {
                "digest": chunks.field("digest"),
                "ids": file.encoder().encode(shared).to_binary(),
            }
        )


def _encode_texts(
    batches: Batches, file: TokenizerFile, decode: bool
) -> Iterator[pa.RecordBatch]:
    for block, texts in _decompress_blocks(batches):
        encoder = file.encoder()
        ids, n_reused = stitch_chunks(
            encoder,
            texts,
            block["chunks"],
            max(INITIAL_MARGIN, encoder.longest_added_token),
        )
        decoded = {"decoded": encoder.decode(ids)} if decode else {}
        yield project_batch(
            block,
            ["doc_id"],
            ids=ids.to_lists().cast(pa.list_(pa.int32())),
            n_reused=n_reused,
            **decoded,
        )
