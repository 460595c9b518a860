"""Plain Python reference implementations of the corpus operators."""

import re
from collections import Counter

from xxhash import xxh64_intdigest

from tests.llm.samples import by_id

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def signals(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def repeated_spans(rows, window_size, keep_first):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(rows, key=lambda row: by_id(row[0]))
    ]
    window_counts = Counter(
        text[i : i + window_size]
        for _, text in texts
        for i in range(len(text) - window_size + 1)
    )
    seen, results = set(), Counter()
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            if window in seen or (not keep_first and window_counts[window] > 1):
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        cleaned_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[
            doc_id,
            len(text),
            tuple(match.span() for match in re.finditer(b"x+", duplicate_mask)),
            cleaned_text,
        ] += 1
    return results
