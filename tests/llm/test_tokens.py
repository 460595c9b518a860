"""Test encoding, decoding and token counts against the reference tokenizer libraries run on unchunked texts."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inventally.llm.bpe import (
    find_chunk_offsets,
    decode_ids,
    encode_documents,
    stitch_chunks,
)
from inventally.llm.buffers import RaggedArray
from inventally.llm.encoders import TokenizerFile
from inventally.llm.piece_cache import PieceCache
from inventally.llm.token_counts import count_tokens
from inventally.session import create_isolated_session
from tests.building import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    get_executed_plan,
    generate_text,
    get_tokenizer_path,
    make_rows_with_edge_cases,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
PASSAGE = (
    generate_text(1, 400)
    + " ".join(filter(None, EDGE_CASE_TEXTS))
    + "z" * 300
    + generate_text(2, 200)
)
ROWS = make_rows_with_edge_cases(
    [
        *(
            generate_text(n, 7 * n) + PASSAGE + generate_text(-n, n)
            for n in range(3, 12)
        ),
        PASSAGE * 30,
        "ab" * 5000,
    ]
)
FRAGMENTS = [*filter(None, EDGE_CASE_TEXTS), *" \n.,'!<|▁\u00a0\u0301s", "word", "  "]


def load_reference_encoder(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_splitting_at_safe_boundaries_preserves_tokens(name):
    encoder = TokenizerFile.read(name).encoder()
    reference_encode = load_reference_encoder(name)
    assert (
        len(encoder.split(RaggedArray.of_bytes(pa.array(["these are four words"])))[0])
        == 4
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(
            RaggedArray.of_bytes(pa.array(texts))
        ).to_lists().to_pylist() == list(map(reference_encode, texts))

    assert_matches_reference()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.text("a\x00", min_size=1, max_size=3)
            | st.text("ab", min_size=22, max_size=25)
        )
    )
)
def test_piece_cache_handles_slot_collisions(batches):
    def encode_every_third_byte(pieces):
        return RaggedArray.of_lists(
            pa.array([piece[::3].tolist() for piece in pieces], pa.list_(pa.uint16()))
        )

    cache = PieceCache(np.uint16, slot_bits=2)
    for batch in batches * 2:
        pieces = RaggedArray.of_bytes(pa.array(batch, pa.string()))
        assert (
            cache.encode(pieces, encode_every_third_byte).to_lists()
            == encode_every_third_byte(pieces).to_lists()
        )


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_token_counts_match_reference(spark, name):
    reference_encode = load_reference_encoder(name)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in ROWS
    )
    assert (
        collect_row_counts(count_tokens(documents(spark, ROWS), name, batch_bytes=2000))
        == expected
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_ids_and_decoded_texts_match_reference(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    reference_encode = load_reference_encoder(name)
    encoded_df = encode_documents(
        documents(spark, ROWS), name, decode=True, chunk_bytes=200
    )
    rows = encoded_df.withColumn("again", decode_ids("ids", name)).collect()
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (i, *reference_encode(text or "")) for i, text in ROWS
    )
    assert all(
        row.decoded == row.again == tokenizer.decode(row.ids, skip_special_tokens=False)
        for row in rows
    )
    assert sum(row.n_reused for row in rows) > 0.5 * sum(len(row.ids) for row in rows)


def test_stitching_repairs_unsafe_chunk_boundaries(tmp_path):
    # Synthetic vocabulary whose tokens can span spaces, except spaces that follow a "c".
    merges = [
        ["a", " "],
        ["a ", "a"],
        ["b", " "],
        ["b ", "b "],
        ["a", "b"],
        [" ", "ab"],
        ["b b ", "a a"],
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*"abc ", *map("".join, merges)])
    }
    path = tmp_path / "spanning.json"
    path.write_text(
        json.dumps(
            {
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": vocabulary, "merges": merges},
            }
        )
    )
    encoder = TokenizerFile.read(str(path)).encoder()
    reference_encode = load_reference_encoder(str(path))
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["a", "b", "b", "b", "ab", "c", "bc"], 300))
        for _ in range(30)
    ]

    def encode_chunks(text):
        for start in range(0, len(text) - 61, 61):
            yield {
                "start": start,
                "end": start + 61,
                "ids": np.array(
                    reference_encode(text[start:][:61]), np.uint16
                ).tobytes(),
            }

    ids, n_reused = stitch_chunks(
        encoder,
        RaggedArray.of_bytes(pa.array(texts)),
        pa.array([[*encode_chunks(t)] for t in texts]),
        1,
    )
    assert ids.to_lists().to_pylist() == list(map(reference_encode, texts))
    assert 0 < n_reused.sum() < len(ids.values)


def test_chunk_boundaries_are_independent_of_passage_offset():
    def split_into_chunks(text):
        texts = RaggedArray.of_bytes(pa.array([text]))
        return [
            chunk.tobytes().decode()
            for chunk in RaggedArray(texts.values, find_chunk_offsets(texts, 100))
        ]

    standalone_chunks = split_into_chunks(PASSAGE)
    assert len(standalone_chunks) > 20 and set(standalone_chunks[2:-1]) <= set(
        split_into_chunks(generate_text(5, 9000) + PASSAGE + " more")
    )


def test_texts_are_shuffled_once(spark):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = get_executed_plan(encode_documents(documents(session, ROWS), WORDS))
    assert any(
        "ReusedExchange" in line and "packed" in line for line in plan.splitlines()
    )


def test_handles_empty_input_and_null_ids(spark):
    empty_df = documents(spark, [])
    assert (
        encode_documents(empty_df, WORDS, decode=True).collect()
        == count_tokens(empty_df, PIECES).collect()
        == []
    )
    ids_df = frame(spark, "ids array<int>", [(None,), ([],), ([None, 320],)])
    assert collect_row_counts(ids_df.select(decode_ids("ids", WORDS))) == Counter(
        [(None,), ("",), ("a</w>",)]
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(documents(spark, []), "byte_bpe_50k.tiktoken")
