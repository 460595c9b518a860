"""Run third-party tokenizers in Spark tasks, splitting texts at token-preserving boundaries for speed."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from array import array
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inventally.llm.buffers import RaggedArray, split_balanced_ranges
from inventally.llm.piece_cache import PieceCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BATCH_BYTES = 2 * 2**20

_PIECES_PER_CALL = 256
_SPACE = ord(" ")
_SPACE_MARK = "▁"

# Published pre-tokenizer patterns for word-level BPE vocabularies. Matches never contain whitespace or
# continue from a letter into punctuation.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
# Normalizers that never use context across an ASCII space or punctuation mark.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. It is serialized with the tasks, so only the driver needs the file."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a ``.json`` or ``.model`` file. A bare filename is resolved against ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if os.sep in path
            else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        )
        if file.suffix not in _ENCODERS:
            raise ValueError(
                f"A tokenizer file must end in {' or '.join(_ENCODERS)}, unlike {path}"
            )
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> Encoder:
        """Return the loaded encoder, which each Python worker caches across tasks."""
        return _load_encoder(self)


class Encoder(ABC):
    """Encodes texts exactly as the tokenizer's library does, with no special tokens, truncation or padding.

    Texts are split at safe boundaries into roughly word-sized pieces, and the library is called only
    on cache misses. If the tokenizer definition does not guarantee any safe boundaries, each text is
    encoded as a single piece.
    """

    def __init__(self, vocab_size: int):
        self.dtype = np.uint16 if vocab_size <= 2**16 else np.uint32
        self._cache = PieceCache(self.dtype)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode UTF-8 texts as token ids."""
        pieces, piece_offsets = self.split(texts)
        batches = [
            pieces.between(*bounds)
            for bounds in split_balanced_ranges(pieces.sizes, BATCH_BYTES)
        ] or [pieces]
        ids = RaggedArray.concat(
            [
                distinct.take(indices)
                for distinct, indices in map(self._encode_distinct, batches)
            ]
        )
        return RaggedArray(ids.values, ids.offsets[piece_offsets])

    def lengths(self, pieces: RaggedArray) -> np.ndarray:
        """Count the tokens in each piece returned by ``split``."""
        distinct, indices = self._encode_distinct(pieces)
        return distinct.sizes[indices]

    @abstractmethod
    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split texts at safe boundaries. Return all pieces and each text's offset into them."""

    @abstractmethod
    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids to texts as the library does, including special tokens."""

    @abstractmethod
    def _call_library(self, pieces: list[str]) -> list[list[int]]: ...

    def _encode_distinct(self, pieces: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        dict_array = pieces.to_binary().dictionary_encode()
        return (
            self._cache.encode(
                RaggedArray.of_bytes(dict_array.dictionary), self._encode_unknown
            ),
            dict_array.indices.to_numpy(),
        )

    def _encode_unknown(self, pieces: RaggedArray) -> RaggedArray:
        ids = array(np.dtype(self.dtype).char)
        sizes = []
        binary = pieces.to_binary()
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = binary[start : start + _PIECES_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encoded = self._call_library(
                [piece.decode(errors="replace") for piece in batch]
            )
            ids.extend(chain.from_iterable(encoded))
            sizes.extend(map(len, encoded))
        return RaggedArray.of_sizes(np.array(ids, self.dtype), sizes)


class TokenizersEncoder(Encoder):
    """Encoder for a Hugging Face ``tokenizers`` ``.json`` definition."""

    def __init__(self, content: bytes):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        del config["model"]
        self._n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._openers = _get_safe_boundary_bytes(config)
        self.longest_added_token = max(
            (len(t["content"].encode()) for t in config["added_tokens"]), default=0
        )
        super().__init__(self._n_ids)

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        return _split_at_boundaries(
            texts, find_word_boundaries(texts.values, self._openers)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        if (
            self._tokenizer.decoder is None
            and not self._tokens.null_count
            and ids.values.max(initial=0) < self._n_ids
        ):
            # Without a decoder the library joins the tokens with spaces, which Arrow does far faster.
            return pc.binary_join(
                pa.LargeListArray.from_arrays(
                    ids.offsets, self._tokens.take(ids.values)
                ),
                " ",
            )
        return pa.array(
            [
                self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in ids
            ],
            pa.string(),
        )

    def _call_library(self, pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._n_ids)), pa.string()
        )


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece ``.model`` file.

    SentencePiece prepends a space to every input. Each piece includes that space, so it is stripped before the call.
    """

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        tokens = self._processor.id_to_piece(list(range(len(self._processor))))
        probe = " a  ﬁ\t \x01 "
        preserves_text = self._processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        leading_spaces_only = _SPACE_MARK in tokens and not any(
            _SPACE_MARK in t.lstrip(_SPACE_MARK) for t in tokens
        )
        self._openers = b" " if preserves_text and leading_spaces_only else b""
        super().__init__(len(tokens))

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        non_empty = texts.sizes > 0
        texts = RaggedArray.of_sizes(
            np.insert(texts.values, texts.starts[non_empty], _SPACE),
            texts.sizes + non_empty,
        )
        boundaries = find_word_boundaries(texts.values, self._openers)
        # Don't split off a single trailing space: it would be passed to the library as an empty string.
        return _split_at_boundaries(
            texts, boundaries[~np.isin(boundaries + 1, texts.ends, kind="table")]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        return pa.array(
            [self._processor.decode(row.tolist()) for row in ids], pa.string()
        )

    def _call_library(self, pieces: list[str]) -> list[list[int]]:
        return self._processor.encode([piece[1:] for piece in pieces], num_threads=1)


def find_word_boundaries(text: np.ndarray, delimiters: bytes = b" \n") -> np.ndarray:
    """Return the UTF-8 byte offsets at which one of the ``delimiters`` follows the end of a word.

    Whitespace may follow any character outside the Unicode ranges containing spaces and the SentencePiece
    space marker (U+0080 to U+00BF, U+1000 to U+3FFF). Punctuation must follow an ASCII letter.
    """
    is_delimiter = np.isin(np.arange(256), list(delimiters))
    positions = np.flatnonzero(is_delimiter[text[3:]]) + 3
    last = text[positions - 1]
    second_last = text[positions - 2]
    third_last = text[positions - 3]
    may_be_space = (
        (last <= _SPACE)
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_letter = ((last | 0x20) >= ord("a")) & ((last | 0x20) <= ord("z"))
    return positions[np.where(text[positions] <= _SPACE, ~may_be_space, is_letter)]


def _split_at_boundaries(
    texts: RaggedArray, boundaries: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    is_offset = np.zeros(len(texts.values) + 1, bool)
    is_offset[boundaries] = is_offset[texts.offsets] = True
    offsets = np.flatnonzero(is_offset)
    return RaggedArray(texts.values, offsets), np.searchsorted(offsets, texts.offsets)


def _get_safe_boundary_bytes(config: dict) -> bytes:
    """Return the bytes before which the tokenizer always ends a word. Empty unless every step is known to be safe."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config.get(component)
            else []
        )

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "Split":
            return (
                step["pattern"].get("Regex") in _WORD_PATTERNS
                and step["behavior"] == "Removed"
                and step["invert"]
            )
        return is_unprefixed_byte_level(step) and step.get("use_regex", True)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = config["added_tokens"]
    is_splittable = (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(map(is_word_splitter, pre_tokenizers[:1]))
        and all(map(is_unprefixed_byte_level, pre_tokenizers[1:]))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
    )
    added_token_bytes = "".join(token["content"] for token in added_tokens).encode()
    return bytes(
        delimiter
        for delimiter in b" \n.,;:!?"
        if is_splittable and delimiter not in added_token_bytes
    )


_ENCODERS = {".json": TokenizersEncoder, ".model": SentencePieceEncoder}


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> Encoder:
    return _ENCODERS[file.suffix](file.content)
