"""Time series indicators, mostly computed from counts by ``sector``, ``inventor_country`` and ``filing_year``.

Years have four digits, which bounds the size of every array or map of years in this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.countries import bloc_of
from inventally.functions.general import rounded_desc
from inventally.operators.reporting import filter_year_window
from inventally.sources.scratch import materialize

ALL_VALUES = -1
WORLD = "World"

_SERIES_COLUMNS = ("sector", "inventor_country")


def compute_growth_series(
    counts: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build a dense panel of each country's year-over-year growth, three-year moving average and running total."""
    value = F.col("fractional_patents")
    window = Window.partitionBy(*_SERIES_COLUMNS).orderBy("filing_year")
    return (
        filter_year_window(counts, first_year, last_year)
        .groupBy(*_SERIES_COLUMNS)
        .agg(_collect_counts_by_year().alias("by_year"))
        .withColumn(
            "filing_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
        )
        .select(
            *_SERIES_COLUMNS,
            "filing_year",
            _lookup_year_count().alias("fractional_patents"),
        )
        .withColumns(
            {
                "growth_ratio": F.try_divide(value, F.lag(value).over(window)),
                "average_3y": (
                    value + F.lag(value).over(window) + F.lag(value, 2).over(window)
                )
                / 3,
                "running_total": F.sum(value).over(window),
            }
        )
    )


def decompose_world_share(
    counts: DataFrame, field: str, period_years: int = 5
) -> DataFrame:
    """Compute a shift-share decomposition of each country's world share between consecutive periods.

    ``share_expected`` applies the country's earlier share of each ``field`` to that field's later total.
    New fields use their actual counts. A period is reported only if both it and the previous period have counts.
    """
    start = f"filing_year - pmod(filing_year, {period_years})"
    stack_expr = f"stack(2, {start}, NULL, fractional_patents, {start} + {period_years}, fractional_patents, NULL)"
    period_window = Window.partitionBy("period_start")
    field_window = Window.partitionBy("period_start", field)
    field_before = F.sum("before").over(field_window)
    field_after = F.sum("after").over(field_window)
    expected_count = F.try_divide("before", field_before) * field_after

    def compute_share(name: str, total_column: str) -> Column:
        return F.coalesce(F.try_divide(name, total_column), F.lit(0.0)).alias(
            f"share_{name}"
        )

    return (
        counts.selectExpr(
            field, "inventor_country", f"{stack_expr} AS (period_start, before, after)"
        )
        .groupBy("period_start", field, "inventor_country")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .withColumn(
            "expected",
            F.when(field_before.isNull(), F.col("after")).otherwise(expected_count),
        )
        .groupBy("period_start", "inventor_country")
        .agg(*(F.sum(name).alias(name) for name in ("before", "expected", "after")))
        .withColumns(
            {
                f"world_{name}": F.sum(name).over(period_window)
                for name in ("before", "after")
            }
        )
        .filter("world_before IS NOT NULL AND world_after IS NOT NULL")
        .select(
            "period_start",
            "inventor_country",
            compute_share("before", "world_before"),
            compute_share("expected", "world_after"),
            compute_share("after", "world_after"),
        )
    )


def get_yearly_top_countries(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries per sector and year, with their world share and previous year's rank."""
    year_window = Window.partitionBy("sector", "filing_year")
    previous_year_window = (
        Window.partitionBy(*_SERIES_COLUMNS).orderBy("filing_year").rangeBetween(-1, -1)
    )
    rank = F.row_number().over(
        year_window.orderBy(rounded_desc("fractional_patents"), "inventor_country")
    )
    return (
        counts.select(
            "sector",
            "filing_year",
            "inventor_country",
            rank.alias("country_rank"),
            "fractional_patents",
            (
                F.col("fractional_patents")
                / F.sum("fractional_patents").over(year_window)
            ).alias("world_share"),
        )
        .withColumn("previous_rank", F.max("country_rank").over(previous_year_window))
        .filter(F.col("country_rank") <= n)
    )


def compute_specialization_index(
    counts: DataFrame, baseline: str, period_years: int = 5
) -> DataFrame:
    """Compute revealed technological advantage: a country's share of a ``field`` divided by its ``baseline`` share."""
    period_start = F.col("filing_year") - F.col("filing_year") % period_years
    is_baseline = F.col("field") == baseline
    field_total = F.sum("fractional_patents").over(
        Window.partitionBy("field", "period_start")
    )
    country_period_window = Window.partitionBy("inventor_country", "period_start")
    baseline_share = F.max(F.when(is_baseline, F.col("field_share"))).over(
        country_period_window
    )
    return (
        counts.groupBy("field", "inventor_country", period_start.alias("period_start"))
        .agg(F.sum("fractional_patents").alias("fractional_patents"))
        .withColumn("field_share", F.col("fractional_patents") / field_total)
        .withColumn("advantage", F.try_divide("field_share", baseline_share))
        .filter(~is_baseline)
    )


def build_counts_cube(shares: DataFrame, category_column: str) -> DataFrame:
    """Compute one sector's fractional and whole counts for every grouping set of category, bloc and year.

    Rolled-up dimensions are labeled -1, or ``World`` for the bloc. A patent has one category and one year, so after
    counting it once per bloc and once for the world, whole counts are additive across categories and years.
    """
    total_aggs = (
        F.sum("fractional_patents").alias("fractional_patents"),
        F.sum("n_patents").alias("n_patents"),
    )
    dimensions = ("bloc", category_column, "filing_year")
    grouping_sets = [
        dimensions,
        ("bloc", category_column),
        ("bloc", "filing_year"),
        ("bloc",),
    ]
    return (
        shares.withColumn(
            "bloc", F.explode(F.array(bloc_of("ctry_code"), F.lit(WORLD)))
        )
        .groupBy("pct_nbr", *dimensions)
        .agg(
            F.sum("inv_share").alias("fractional_patents"), F.lit(1).alias("n_patents")
        )
        .groupBy(*dimensions)
        .agg(*total_aggs)
        .groupingSets(grouping_sets, *dimensions)
        .agg(*total_aggs)
        .fillna(ALL_VALUES, [category_column, "filing_year"])
        .select(
            category_column, "bloc", "filing_year", "fractional_patents", "n_patents"
        )
    )


def compute_custom_bloc_series(counts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute yearly totals and world shares for blocs with overlapping, time-varying membership.

    ``memberships`` has one row per ``bloc``, ``ctry_code`` and validity interval from ``from_year`` to ``to_year``,
    where null means unbounded. Every bloc gets a row for every year that has counts.
    """
    counts = materialize(counts, "counts")
    year = F.col("filing_year")
    world_totals = counts.groupBy(year).agg(F.sum("fractional_patents").alias("world"))
    years = world_totals.agg(F.collect_list(F.struct(year, "world"))).scalar()
    grid = (
        memberships.select("bloc")
        .distinct()
        .withColumn("years", years)
        .select("bloc", F.inline("years"))
    )
    bloc_totals = (
        counts.join(memberships, F.col("inventor_country") == F.col("ctry_code"))
        .filter(
            year.between(F.coalesce("from_year", year), F.coalesce("to_year", year))
        )
        .select("bloc", "inventor_country", year, "fractional_patents")
        .distinct()
        .groupBy("bloc", year)
        .agg(F.sum("fractional_patents").alias("fractional_patents"))
    )
    return (
        grid.join(bloc_totals, ["bloc", "filing_year"], "left")
        .fillna(0.0)
        .withColumn(
            "world_share",
            F.least(F.col("fractional_patents") / F.col("world"), F.lit(1.0)),
        )
        .drop("world")
    )


def forecast_trends(
    counts: DataFrame,
    fit_from: int,
    fit_to: int,
    forecast_years: Sequence[int],
    min_years: int = 3,
) -> DataFrame:
    """Extrapolate each country's exponential trend to years whose counts are still incomplete.

    The trend is a least-squares regression of log count on year. Years without a count are
    skipped, and countries with fewer than ``min_years`` counts in the fitting period get no forecast.
    """
    year_offset = F.col("filing_year") - fit_to
    log_count = F.when(
        F.col("filing_year").between(fit_from, fit_to), F.log("fractional_patents")
    )
    return (
        counts.groupBy(*_SERIES_COLUMNS)
        .agg(
            F.count(log_count).cast("int").alias("n_years"),
            F.regr_slope(log_count, year_offset).alias("slope"),
            F.regr_intercept(log_count, year_offset).alias("level"),
            _collect_counts_by_year().alias("by_year"),
        )
        .filter(F.col("n_years") >= min_years)
        .withColumn("filing_year", F.explode(F.lit(list(forecast_years))))
        .select(
            *_SERIES_COLUMNS,
            "filing_year",
            "n_years",
            F.exp("slope").alias("growth_factor"),
            F.exp(F.col("level") + F.col("slope") * year_offset).alias(
                "forecast_patents"
            ),
            _lookup_year_count().alias("observed_patents"),
        )
    )


def _collect_counts_by_year() -> Column:
    return F.map_from_entries(
        F.collect_list(F.struct("filing_year", "fractional_patents"))
    )


def _lookup_year_count() -> Column:
    return F.coalesce(F.try_element_at("by_year", "filing_year"), F.lit(0.0))
