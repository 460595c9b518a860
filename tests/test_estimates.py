"""Test that approximate results stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from inventally.definitions import REPORT_BLOCS, REST_OF_WORLD
from inventally.operators.estimates import (
    estimate_distinct_inventors,
    estimate_bloc_totals,
)
from inventally.queries import indicators
from inventally.queries.inputs import Inputs
from tests.comparing import assert_same_rows, connect_duckdb, fetch_sql_rows

LAGS_SQL = """
    SELECT country_code, year(filed), list_sort(list(published - filed))
    FROM (
      SELECT country_code, try_strptime(filing_date::VARCHAR, '%Y%m%d')::DATE AS filed,
             try_strptime(publication_date::VARCHAR, '%Y%m%d')::DATE AS published
      FROM publications
      WHERE least(filing_date, publication_date) >= 10000000 AND greatest(filing_date, publication_date) <= 99999999
    )
    WHERE country_code IS NOT NULL AND published - filed IS NOT NULL
    GROUP BY ALL
"""


def test_approx_distinct_inventors_within_tolerance(spark, tables):
    distinct_count_sql = (
        "count(DISTINCT (inv_name, address)) FILTER (inv_name <> '' AND address <> '')"
    )
    columns = (
        f"sector, ctry_code, coalesce(filing_year, -1), count(*), {distinct_count_sql}"
    )
    groups = fetch_sql_rows(
        tables,
        "counted_rows",
        columns,
        "GROUP BY sector, ctry_code, ROLLUP (filing_year)",
    )
    exact_counts = {row[:4]: row[4] for row in groups}
    estimates = {
        row[:4]: row.approx_inventors
        for row in indicators.approx_distinct_inventors(spark, tables).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - exact) <= max(2, 0.05 * exact)
        for key, exact in exact_counts.items()
    )


def test_approx_distinct_inventors_at_high_cardinality(spark):
    registry = spark.range(300_000).selectExpr(
        "concat('P', id % 3) AS pct_nbr",
        "'US' AS ctry_code",
        "'1' AS inv_share",
        "concat('name', id % 100000) AS inv_name",
        "'somewhere' AS address",
    )
    keys = spark.range(3).selectExpr(
        "concat('P', id) AS pct_nbr", "'all' AS sector", "int(2000 + id) AS filing_year"
    )
    estimates = estimate_distinct_inventors(registry, keys).collect()
    assert len(estimates) == 4 and all(
        abs(row.approx_inventors - 100_000) < 5000 for row in estimates
    )


def test_publication_lag_quantiles_within_tolerance(spark, tables):
    with connect_duckdb(tables) as connection:
        exact_lags = {row[:2]: row[2] for row in connection.sql(LAGS_SQL).fetchall()}
    estimates = indicators.approx_publication_lag(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(lags)) for group, lags in exact_lags.items()],
    )
    for row in estimates:
        lags = exact_lags[row[:2]]
        for quantile, lag in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert lag in lags
            assert (
                bisect_left(lags, lag) / len(lags) - 0.005
                <= quantile
                <= bisect_right(lags, lag) / len(lags) + 0.005
            )


def test_sampled_preview_within_tolerance(spark, tables):
    bloc_by_country = {
        country: bloc.label for bloc in REPORT_BLOCS for country in bloc.countries
    }
    shares_by_bloc = {bloc.label: Counter() for bloc in (*REPORT_BLOCS, REST_OF_WORLD)}
    counted_rows = fetch_sql_rows(
        tables, "counted_rows", "pct_nbr, ctry_code, inv_share", "WHERE sector = 'ict'"
    )
    for patent, country, share in counted_rows:
        shares_by_bloc[bloc_by_country.get(country, REST_OF_WORLD.label)][
            patent
        ] += share
    ((n_keys,),) = fetch_sql_rows(
        tables, "sector_keys", "count(*)", "WHERE sector = 'ict'"
    )

    preview = indicators.sampled_counts_preview(spark, tables).collect()
    assert sorted(row.bloc for row in preview) == sorted(shares_by_bloc)
    for bloc, estimate, n_sampled in preview:
        assert abs(estimate - shares_by_bloc[bloc].total()) <= 18 * math.hypot(
            *shares_by_bloc[bloc].values()
        )
        assert abs(n_sampled - n_keys / 10) <= 1 + 1.5 * math.sqrt(n_keys)


def test_sampling_is_unbiased(spark):
    keys = spark.range(100_000).selectExpr(
        "concat('WO', 2010000000 + id) AS pct_nbr", "2010 AS filing_year"
    )
    records = keys.selectExpr("pct_nbr", "'JP' AS ctry_code", "0.5D AS inv_share")
    _, estimate, n_sampled = (
        estimate_bloc_totals(records, keys).filter("bloc = 'JP'").first()
    )
    assert abs(n_sampled - 10_000) < 400 and math.isclose(estimate, 5 * n_sampled)


def test_sampling_is_independent_of_row_order(spark, tables):
    inputs = Inputs(spark, tables)
    shuffled = estimate_bloc_totals(
        inputs.records().repartition(3), inputs.keys("ict").repartition(5)
    )
    assert_same_rows(shuffled, indicators.sampled_counts_preview(spark, tables))
