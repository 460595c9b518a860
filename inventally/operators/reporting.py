"""Report tables built from fractional counts, which have one row per country and year regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.definitions import REPORT_BLOCS, REST_OF_WORLD, Bloc
from inventally.functions.general import rounded_desc, sum_where
from inventally.operators.ranking import sort_with_row_number

DEFAULT_START_YEAR = 1980
DEFAULT_RECENT_START = 2010
SELECTED_COUNTRIES = ("CN", "US", "JP", "UK")


def filter_year_window(
    counts: DataFrame, start: int = DEFAULT_START_YEAR, end: int | None = None
) -> DataFrame:
    """Filter to filing years from ``start`` to ``end``, inclusive. An ``end`` of None or 0 means no upper bound."""
    year = F.col("filing_year")
    return counts.filter(year.between(start, end) if end else year >= start)


def filter_countries(counts: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Filter to the given country codes by exact match."""
    return counts.filter(F.col("inventor_country").isin(*countries))


def bloc_total_aggs(blocs: Sequence[Bloc] = REPORT_BLOCS) -> list[Column]:
    """Return one aggregate expression per bloc that sums its fractional patents, defaulting to 0."""
    country = F.col("inventor_country")
    return [
        sum_where(country.isin(*bloc.countries), "fractional_patents").alias(
            bloc.column
        )
        for bloc in blocs
    ]


def rest_of_world(blocs: Sequence[Bloc] = REPORT_BLOCS) -> Column:
    """Return an aggregate expression that sums the fractional patents of countries outside all blocs."""
    members = [country for bloc in blocs for country in bloc.countries]
    return sum_where(
        ~F.col("inventor_country").isin(*members), "fractional_patents"
    ).alias(REST_OF_WORLD.column)


def bloc_series(
    counts: DataFrame,
    start: int = DEFAULT_START_YEAR,
    end: int | None = None,
    blocs: Sequence[Bloc] = REPORT_BLOCS,
) -> DataFrame:
    """Return yearly totals with one column per bloc plus the rest of the world. Years without counts are omitted."""
    return (
        filter_year_window(counts, start, end)
        .groupBy("filing_year")
        .agg(*bloc_total_aggs(blocs), rest_of_world(blocs))
        .orderBy("filing_year")
    )


def bloc_shares(series: DataFrame, blocs: Sequence[Bloc] = REPORT_BLOCS) -> DataFrame:
    """Unpivot ``bloc_series`` to one row per year and bloc, and add the bloc's share of the yearly total."""
    all_blocs = [*blocs, REST_OF_WORLD]
    world_total = sum(F.col(bloc.column) for bloc in all_blocs)
    bloc_totals = F.array(
        *(
            F.struct(F.lit(bloc.label).alias("bloc"), F.col(bloc.column).alias("total"))
            for bloc in all_blocs
        )
    )
    return (
        series.select(
            "filing_year",
            world_total.alias("world"),
            F.posexplode(bloc_totals).alias("place", "cell"),
        )
        .orderBy("filing_year", "place")
        .select(
            "filing_year",
            "cell.bloc",
            F.col("cell.total").alias("fractional_patents"),
            F.coalesce(F.try_divide("cell.total", "world"), F.lit(0.0)).alias(
                "bloc_share"
            ),
        )
    )


def get_year_bounds(counts: DataFrame) -> DataFrame:
    """Return one row with the ``first_year`` and ``last_year`` of the counts, both null for empty input."""
    return counts.agg(
        F.min("filing_year").alias("first_year"),
        F.max("filing_year").alias("last_year"),
    )


def compute_country_totals(
    counts: DataFrame, recent_start: int = DEFAULT_RECENT_START
) -> DataFrame:
    """Sum each country's counts over all years and from ``recent_start`` onward. UK and GB are not merged."""
    return counts.groupBy(F.col("inventor_country").alias("country")).agg(
        F.sum("fractional_patents").alias("fractional_total"),
        sum_where(F.col("filing_year") >= recent_start, "fractional_patents").alias(
            "fractional_recent"
        ),
    )


def rank_countries(totals: DataFrame) -> DataFrame:
    """Rank and sort all countries by descending total, breaking ties by name."""
    return sort_with_row_number(
        totals, "country_rank", rounded_desc("fractional_total"), "country"
    )


def pivot_year_country(counts: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Pivot to one row per year and one column per given country, filling missing values with 0."""
    # Pivot on positions because Spark column names are case-insensitive, so US and us would be ambiguous.
    position = F.array_position(_string_array(countries), F.col("inventor_country"))
    return (
        counts.withColumn("position", position)
        .groupBy("filing_year")
        .pivot("position", list(range(1, len(countries) + 1)))
        .sum("fractional_patents")
        .fillna(0.0)
        .orderBy("filing_year")
        .toDF("filing_year", *countries)
    )


def densify_counts(counts: DataFrame) -> DataFrame:
    """Return one row for every combination of observed year and country, filling missing counts with 0.

    The years are collected into an array and exploded per country, which is safe because there are few of them.
    """
    years = counts.agg(F.collect_set("filing_year")).scalar()
    countries = counts.select("inventor_country").distinct().withColumn("years", years)
    zeros = countries.selectExpr(
        "explode(years) AS filing_year", "inventor_country", "0D AS fractional_patents"
    )
    grouped = zeros.union(counts.select(*zeros.columns)).groupBy(
        "filing_year", "inventor_country"
    )
    return grouped.agg(F.sum("fractional_patents").alias("fractional_patents"))


def selected_country_series(
    counts: DataFrame, countries: Sequence[str] = SELECTED_COUNTRIES
) -> DataFrame:
    """Pivot the given countries into lowercase columns, for the years in which any of them has a count."""
    pivoted = pivot_year_country(filter_countries(counts, countries), countries)
    return pivoted.toDF(*map(str.lower, pivoted.columns))


def _string_array(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")
