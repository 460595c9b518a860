"""URL-based page filtering in pure Spark SQL.

A small set of site rules takes precedence. Other pages are checked against a blocklist of any size: a blocked
Bloom filter rules out most of them map-side, and only possible matches are shuffled for an exact hash join.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.joins import lookup_join, skew_join
from inventally.llm.corpus import ROW_ID_COLUMNS, Corpus, StagedWorkspace
from inventally.schemas import require_columns

ALLOW, BLOCK = "allow", "block"
BITS_PER_URL = 16
MAX_FILTER_BYTES = 32 * 2**20

# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"A rule needs the verdict {ALLOW} or {BLOCK} and a lower-case host, unlike {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    *,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each row.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked
    if and only if ``blocklist`` has a ``url`` with the same ``canonical_url``. A URL that is null or lacks
    ``://`` has an empty host and path and is allowed; such blocklist entries are ignored. Duplicate rows are
    preserved. A blocklist too large for ``max_filter_bytes`` only sends more false positives to the exact join.
    """
    urls = Corpus(pages).select(page_id=id_column, url=url_column)
    return _apply_url_filters(urls, blocklist, rules, max_filter_bytes).drop(
        *ROW_ID_COLUMNS
    )


def drop_blocked(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    *,
    url_column: str = "url",
) -> DataFrame:
    """Drop the rows that ``evaluate_urls`` blocks and return the rest unchanged."""
    corpus = Corpus(pages)
    verdicts = _apply_url_filters(
        corpus.select(url=url_column), blocklist, rules, MAX_FILTER_BYTES
    )
    return corpus.without(verdicts.filter(F.col("verdict") == BLOCK))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, trailing dot or slash, duplicate slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)\A(?=.)", "?"
    )
    return F.concat(F.nullif(host, F.lit("")), path, query)


def build_bloom_filter(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter on ``canonical_url``. Each URL sets one bit in each 64-bit word of one ``block``."""
    words = [
        F.expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}")
        for word in range(_WORDS_PER_BLOCK)
    ]
    return _with_bloom_hashes(urls, n_blocks).groupBy("block").agg(*words)


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add a ``possible`` flag that is true for every ``canonical_url`` in the filter and for a few false positives."""
    all_bits_set = " AND ".join(
        f"word_{word} & {_bit_mask_sql(word)} != 0" for word in range(_WORDS_PER_BLOCK)
    )
    n_bytes = n_blocks * 8 * (_WORDS_PER_BLOCK + 2)
    probed = lookup_join(
        _with_bloom_hashes(df, n_blocks), bloom_filter, ["block"], "left", n_bytes
    )
    return probed.select(
        *df.columns,
        F.expr(f"canonical_url IS NOT NULL AND ({all_bits_set}) IS TRUE AS possible"),
    )


def _apply_url_filters(
    urls: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule],
    max_filter_bytes: int,
) -> DataFrame:
    url = F.col("url").cast("string")
    entries = require_columns(blocklist, ["url"], "The blocklist").select(
        canonical_url(url).alias("canonical_url")
    )
    parsed_urls = urls.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "canonical_url": canonical_url(url),
        }
    )
    with StagedWorkspace(urls.sparkSession, "urls") as workspace:
        blocked_urls = workspace.keep(entries.dropna().distinct())
        n_blocks = max(
            min(blocked_urls.count() * BITS_PER_URL // 8, max_filter_bytes)
            // (8 * _WORDS_PER_BLOCK),
            1,
        )
        probed = workspace.keep(
            probe_bloom_filter(
                parsed_urls.drop("url"),
                build_bloom_filter(blocked_urls, n_blocks),
                n_blocks,
            )
        )

    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked_candidates = skew_join(
        probed.filter("possible"), blocklist_lookup, ["canonical_url"], "left"
    )
    with_listed_flag = (
        probed.filter("NOT possible")
        .unionByName(checked_candidates, allowMissingColumns=True)
        .fillna({"listed": False})
    )
    return with_listed_flag.withColumn("fitting", _match_longest_rule(rules)).select(
        *urls.drop("url").columns,
        "host",
        "path",
        F.col("fitting")[0].alias("rule"),
        F.coalesce(
            F.col("fitting")[1], F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "canonical_url",
        "listed",
    )


def _match_longest_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _with_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    block = F.pmod(F.xxhash64("canonical_url"), F.lit(n_blocks))
    return df.withColumns(
        {"block": block, "bit_choice": F.xxhash64(F.lit(1), "canonical_url")}
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(bit_choice, {6 * word}) & 63))"
