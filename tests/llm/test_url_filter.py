"""Test URL allow/block decisions. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from inventally.llm.url_filter import (
    SiteRule,
    build_bloom_filter,
    canonical_url,
    drop_blocked,
    evaluate_urls,
    probe_bloom_filter,
)
from tests.building import frame
from tests.llm.samples import collect_row_counts, get_executed_plan

RULES = [
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
]
LISTED_URLS = [
    "https://www.bad.example.org/page/?b=2&a=1",
    "http://example.net/en/listed",
    None,
    "no scheme",
] * 2
EXPECTED_DECISIONS = [
    ("http://a.example.net/fr/1", "a.example.net", "/fr/1", "net/", "block"),
    (
        "http://A.Example.NET/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.net/en/1", "notexample.net", "/en/1", "net/", "block"),
    (
        "http://example.net/en/listed",
        "example.net",
        "/en/listed",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net?to=/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://cabinet/de/", "cabinet", "/de/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "x://É.example.com/de/a\nb://c",
        "É.example.com",
        "/de/a\nb://c",
        "example.com/de/",
        "block",
    ),
    (
        "http://BAD.example.org:80//page?a=1&utm_x=3&b=2#top",
        "bad.example.org:80",
        "//page",
        None,
        "block",
    ),
    ("http://bad.example.org/page?a=1", "bad.example.org", "/page", None, "allow"),
    (
        "http://example.org/" + "x" * 100_000,
        "example.org",
        "/" + "x" * 100_000,
        None,
        "allow",
    ),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    df = frame(
        spark,
        "page_id long, url string",
        [(index or None, url) for index, url in enumerate(urls)],
    )
    return df.selectExpr("*", "'other' AS host", "'other' AS verdict", "0 AS block")


def test_site_rules_take_precedence_over_blocklist(spark):
    pages_df = pages(spark, [url for url, *_ in EXPECTED_DECISIONS])
    evaluated_df = evaluate_urls(
        pages_df.union(pages_df), pages(spark, LISTED_URLS), RULES
    )
    expected = Counter(
        {
            (index or None, *decision): 2
            for index, (_, *decision) in enumerate(EXPECTED_DECISIONS)
        }
    )
    assert (
        collect_row_counts(evaluated_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert not any(
        operator in get_executed_plan(evaluated_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    allowed_ids = [
        index for index, case in enumerate(EXPECTED_DECISIONS) if case[-1] == "allow"
    ]
    assert collect_row_counts(
        drop_blocked(pages_df, pages(spark, LISTED_URLS), RULES)
    ) == collect_row_counts(pages_df.filter(F.col("page_id").isin(allowed_ids)))


def test_canonical_urls(spark):
    url_variants = [
        "https://user@WWW.a.example.:443/p//q/?z=1&gclid=2&&y=3#f",
        "ftp://a.example/p/q?y=3&z=1",
        "file:///p",
    ]
    actual = collect_row_counts(
        pages(spark, url_variants).select(canonical_url(F.col("url")))
    )
    assert actual == {("a.example/p/q?y=3&z=1",): 2, (None,): 1}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(40_000).selectExpr(
        "id < 4000 AS listed", "concat('a.example/', id) AS canonical_url"
    )
    counts = collect_row_counts(
        probe_bloom_filter(
            urls_df, build_bloom_filter(urls_df.filter("listed"), 125), 125
        ),
        "listed",
        "possible",
    )
    assert counts[True, True] == 4000 and counts[False, True] < 0.005 * 36_000


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls_df = spark.range(3000).selectExpr(
        "id AS page_id", "concat('http://a.example/', greatest(id, 1000)) AS url"
    )
    evaluated_df = evaluate_urls(
        urls_df, urls_df.filter("page_id < 2000"), max_filter_bytes=64
    )
    assert collect_row_counts(evaluated_df.selectExpr("page_id < 2000", "verdict")) == {
        (True, "block"): 2000,
        (False, "allow"): 1000,
    }


def test_handles_empty_input_and_empty_blocklist(spark):
    assert (
        evaluate_urls(pages(spark, []), pages(spark, LISTED_URLS), RULES).collect()
        == []
    )
    assert collect_row_counts(
        evaluate_urls(pages(spark, LISTED_URLS), pages(spark, [])), "verdict"
    ) == {("allow",): len(LISTED_URLS)}


def test_site_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        SiteRule("deny", "example.org")
