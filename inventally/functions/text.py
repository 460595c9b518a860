"""String expressions for slugs, directory names, normalization and tokenization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from inventally.functions.general import accepts_name

# File systems limit names to 255 bytes, and a partition directory needs some of those for the column name.
_MAX_NAME_BYTES = 240
# At up to four bytes per character, this length leaves room for a hash suffix.
_SHORTENED_LENGTH = 55

# Translation table from accented Latin-1 and Latin Extended-A letters to their base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


@accepts_name
def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


@accepts_name
def slugify(value: Column) -> Column:
    """Convert a value to a lowercase slug, replacing each run of non-alphanumeric characters with ``_``."""
    slug = F.lower(
        F.btrim(
            F.regexp_replace(value.cast("string"), r"[^\p{L}\p{N}]+", "_"), F.lit("_")
        )
    )
    return F.coalesce(non_empty(slug), F.lit("category"))


@accepts_name
def folder_name(label: Column) -> Column:
    """Return a filesystem-safe directory name that is unique per label.

    A label that is already a slug and fits the file name limit is unchanged. Any other label becomes its
    truncated slug plus a hash suffix.
    """
    slug = slugify(label)
    hashed_name = F.concat_ws(
        "-", F.substring(slug, 1, _SHORTENED_LENGTH), F.hex(F.xxhash64(label))
    )
    return F.when(
        (slug == label) & (F.octet_length(label) <= _MAX_NAME_BYTES), label
    ).otherwise(hashed_name)


@accepts_name
def fold_case(text: Column) -> Column:
    """Case-fold text for case-insensitive comparison, treating ``ß`` and ``SS`` as equal."""
    # The replace also stops Catalyst from collapsing the two case conversions into one.
    return F.lower(F.replace(F.upper(text), F.lit("ẞ"), F.lit("SS")))


@accepts_name
def strip_accents(text: Column) -> Column:
    """Strip accents from Latin letters, handling both precomposed characters and combining marks."""
    return F.regexp_replace(
        F.translate(text, _ACCENTED, _UNACCENTED), r"[\u0300-\u036f]", ""
    )


@accepts_name
def plain_letters(text: Column) -> Column:
    """Case-fold text and strip accents. Most input is ASCII and takes a lowercase-only fast path."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        strip_accents(fold_case(text))
    )


@accepts_name
def words(text: Column) -> Column:
    """Split text into case-folded alphanumeric tokens. Null input yields an empty array."""
    return F.regexp_extract_all(
        fold_case(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
