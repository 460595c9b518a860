"""Vectorized text processing within a task, using a flat values array and offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# Lookup table for ASCII whitespace: space, and tab through carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

BLOCK_BYTES = 2**20
_BYTES_PER_ROW = 256
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array, dtype: type = np.uint8) -> Self:
        """Create a zero-copy ``dtype`` view of the bytes in an Arrow string or binary array."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        return cls.of_sizes(lists.flatten().to_numpy(), list_sizes(lists))

    @classmethod
    def concat(cls, arrays: Sequence[RaggedArray]) -> Self:
        return cls.of_sizes(
            np.concatenate([a.values for a in arrays]),
            np.concatenate([a.sizes for a in arrays]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per sequence. ``weights`` must have one entry per value."""
        sums = np.zeros(len(self), np.int64)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.starts[non_empty], dtype=np.int64
        )
        return sums

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return the sequences from ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Gather slices of ``values`` into a new array with one sequence per slice."""
        return RaggedArray.of_sizes(
            self.values[concat_ranges(starts, ends - starts)], ends - starts
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        return self.spans(self.starts[indices], self.ends[indices])

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy()


def split_balanced_ranges(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into contiguous ranges of similar total size, exceeding ``target_size`` by at most one item."""
    offsets = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    split_points = np.linspace(0, total, total // target_size + 1, endpoint=False)
    return list(
        pairwise(
            np.union1d(np.searchsorted(offsets, split_points), [len(sizes)]).tolist()
        )
    )


def split_text_blocks(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges of about ``target_bytes`` each. A per-row overhead caps the row count for short texts."""
    return split_balanced_ranges(
        RaggedArray.of_bytes(texts).sizes + _BYTES_PER_ROW, target_bytes
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice each batch into the row ranges that ``split_text_blocks`` returns for ``column``."""
    for batch in batches:
        for start, stop in split_text_blocks(batch[column], target_bytes):
            yield batch.slice(start, stop - start)


def project_batch(
    batch: pa.RecordBatch,
    kept: Sequence[str],
    rows: np.ndarray | None = None,
    **new_columns,
) -> pa.RecordBatch:
    """Select the ``kept`` columns, optionally take only the given ``rows``, and append ``new_columns``."""
    batch = batch.select(list(kept))
    batch = batch if rows is None else batch.take(rows)
    return pa.record_batch({**dict(zip(kept, batch.columns)), **new_columns})


def split_words(
    texts: RaggedArray, is_separator: np.ndarray = IS_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Split texts on separator bytes. Return all words and each text's offset into them."""
    in_word = ~is_separator[texts.values]
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = texts.starts[texts.sizes > 0]
    is_word_start[text_starts] = in_word[text_starts]
    word_bytes = texts.values[in_word]
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.concatenate([[0], np.cumsum(texts.totals(is_word_start))])


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values in O(log width) passes.

    ``combine`` receives the results for two shorter, possibly overlapping windows and the offset between them.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def rolling_hashes(symbols: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every window of ``width`` symbols. Only the high bits are well mixed."""
    mixed = (symbols.astype(np.uint64) + np.uint64(1 + (seed << 32))) * np.uint64(
        _HASH_BASE
    )
    mixed ^= mixed >> np.uint64(29)
    return reduce_sliding_windows(
        mixed,
        width,
        lambda left, right, step: left * np.uint64(pow(_HASH_BASE, step, 2**64))
        + right,
    )
