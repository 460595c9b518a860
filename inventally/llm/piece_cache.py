"""Per-worker cache of token ids for short text pieces, backed by fixed-size arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from inventally.llm.buffers import RaggedArray

SLOT_BITS = 20

# Each row stores a length prefix followed by the values. Pieces that do not fit are never cached.
_PIECE_ROW, _IDS_ROW = 24, 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceCache:
    """Direct-mapped cache: each piece hashes to one slot and evicts the existing entry. Lookups compare all bytes."""

    def __init__(self, dtype: type, slot_bits: int = SLOT_BITS):
        self._slot_bits = slot_bits
        self._pieces = np.zeros((2**slot_bits, _PIECE_ROW), np.uint8).view(np.uint64)
        self._ids = np.zeros((2**slot_bits, _IDS_ROW), dtype)

    def encode(
        self, pieces: RaggedArray, encode_misses: Callable[[RaggedArray], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of non-empty pieces, calling ``encode_misses`` for cache misses."""
        keys = _to_padded_rows(pieces, _PIECE_ROW).view(np.uint64)
        slots = self._slots(keys)
        key_fits = pieces.sizes < _PIECE_ROW
        is_hit = key_fits & (self._pieces.take(slots, axis=0) == keys).all(axis=1)
        cached_ids = _from_padded_rows(self._ids.take(slots[is_hit], axis=0))
        miss_idx = np.flatnonzero(~is_hit)
        encoded_ids = encode_misses(pieces.take(miss_idx))

        cacheable_idx = np.flatnonzero(
            key_fits[miss_idx] & (encoded_ids.sizes < _IDS_ROW)
        )
        write_slots, first_idx = np.unique(
            slots[miss_idx[cacheable_idx]], return_index=True
        )
        self._pieces[write_slots] = keys[miss_idx[cacheable_idx[first_idx]]]
        self._ids[write_slots] = _to_padded_rows(encoded_ids, _IDS_ROW)[
            cacheable_idx[first_idx]
        ]
        output_order = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        return RaggedArray.concat([cached_ids, encoded_ids]).take(output_order)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = (hashes ^ hashes >> np.uint64(32) ^ column) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._slot_bits)).astype(np.int64)


def _to_padded_rows(sequences: RaggedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(sequences), width), sequences.values.dtype)
    rows[:, 0] = sizes = np.minimum(sequences.sizes, width - 1)
    rows[:, 1:][np.arange(width - 1) < rows[:, :1]] = sequences.spans(
        sequences.starts, sequences.starts + sizes
    ).values
    return rows


def _from_padded_rows(rows: np.ndarray) -> RaggedArray:
    return RaggedArray.of_sizes(
        rows[:, 1:][np.arange(rows.shape[1] - 1) < rows[:, :1]], rows[:, 0]
    )
