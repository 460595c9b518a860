"""Vectorized text quality signals, computed for a batch of texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from inventally.llm.buffers import (
    IS_SPACE,
    RaggedArray,
    concat_ranges,
    rolling_hashes,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_LINE_FEED = np.arange(256) == ord("\n")


def compute_text_signals(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``SIGNALS`` for each text. A word is a sequence of non-whitespace characters.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by n-grams of ``REPEAT_WINDOW``
    words that occur at least twice in the text. Only ASCII uppercase letters and digits are counted as such.
    """
    texts = RaggedArray.of_bytes(column)
    words, word_offsets = split_words(texts)
    word_bytes = RaggedArray(words.values, words.offsets[word_offsets])
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": word_bytes.totals(word_bytes.values & 0xC0 != 0x80),
        "n_symbols": word_bytes.totals(_IS_SYMBOL[word_bytes.values]),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(
            RaggedArray(_codes(words), word_offsets)
        ),
        "n_lines": n_lines,
        "n_capitals": word_bytes.totals(
            (word_bytes.values >= ord("A")) & (word_bytes.values <= ord("Z"))
        ),
        "n_digits": word_bytes.totals(
            (word_bytes.values >= ord("0")) & (word_bytes.values <= ord("9"))
        ),
    }


def _codes(strings: RaggedArray) -> np.ndarray:
    return strings.to_binary().dictionary_encode().indices.to_numpy()


def _count_lines(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, line_offsets = split_words(texts, _IS_LINE_FEED)
    line_codes = RaggedArray(_codes(lines), line_offsets)
    keys = (line_codes.owners() << 32 | line_codes.values)[
        lines.totals(~IS_SPACE[lines.values]) > 0
    ]
    return np.bincount(keys >> 32, minlength=len(texts)), np.bincount(
        np.unique(keys) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count words in repeated n-grams per text. Only candidates with matching hashes are compared exactly."""
    row_indices = words.owners()
    starts = concat_ranges(words.starts, np.maximum(words.sizes - REPEAT_WINDOW + 1, 0))
    hashes = rolling_hashes(row_indices << 32 | words.values, REPEAT_WINDOW)[starts]
    candidates = starts[_is_duplicated(hashes)]
    ngrams = np.column_stack(
        [
            row_indices[candidates],
            *(words.values[candidates + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    repeat_starts = candidates[
        _is_duplicated(ngrams.astype(np.int32).view(f"V{4 * ngrams.shape[1]}").ravel())
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return words.totals(is_repeated)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[codes] > 1
