"""Additional patent indicators: alternative weightings, trends, regions and collaboration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators import collaboration, estimates, regions, trends, weighting
from inventally.operators.classification import patent_subclasses
from inventally.operators.counting import compute_fractional_counts
from inventally.operators.sectors import ALL, ICT, BUILT_IN_SECTORS, TECHNOLOGY_SECTORS
from inventally.queries.inputs import Inputs
from inventally.queries.reports import PUBLISHED_REPORT_SETTINGS


def counting_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fractional counts with whole counts, rescaled counts and international co-inventions.

    Whole counts credit each of a patent's countries with a full patent. Rescaled counts normalize each
    patent's shares to sum to 1. International patents have inventors in at least two countries.
    """
    return weighting.compare_counting_methods(
        Inputs(spark, data_dir).stakes(*BUILT_IN_SECTORS)
    )


def ict_split_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ICT counts with each patent split equally across its groups.

    The standard counts favour low-numbered groups. Splitting removes that bias and preserves the total.
    """
    inputs = Inputs(spark, data_dir)
    return weighting.compute_split_group_counts(inputs.publications, inputs.records())


def biotech_intensity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute biotechnology counts weighted by the biotechnology fraction of each patent's codes.

    ``core_patents`` counts patents classified entirely as biotechnology. Partly biotechnology patents make up
    the rest of the standard count.
    """
    inputs = Inputs(spark, data_dir)
    return weighting.compute_intensity_counts(inputs.publications, inputs.records())


def subclass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional counts for every IPC subclass.

    Each patent is split equally across its subclasses, or assigned to ``none``, so the subclass counts sum to
    the total.
    """
    inputs = Inputs(spark, data_dir)
    return weighting.compute_subclass_counts(inputs.publications, inputs.records())


def multi_office_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patents also filed at national offices, and those filed at all three major offices.

    Filing abroad is costly, so it is a proxy for patent value. The major offices are US, EP and JP.
    """
    inputs = Inputs(spark, data_dir)
    return weighting.compute_multi_office_counts(
        inputs.publications, inputs.records(), inputs.keys(*TECHNOLOGY_SECTORS)
    )


def gap_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute biotechnology and ICT counts, falling back to publications for patents missing from the registry.

    ``filled_patents`` is the part of each count that comes from the fallback. It is largest in the years that
    the registry does not cover yet.
    """
    inputs = Inputs(spark, data_dir)
    return weighting.compute_gap_filled_counts(
        inputs.publications, inputs.records(), inputs.keys(*TECHNOLOGY_SECTORS)
    )


def specialization_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's specialization in biotechnology and in each ICT group, by five-year period.

    ``advantage`` is the country's share of the field divided by its share of all patents. Values above 1
    indicate specialization.
    """
    country_shares = Inputs(spark, data_dir).stakes(*BUILT_IN_SECTORS)
    counts = compute_fractional_counts(country_shares, by=["sector", "ict_category"])
    return trends.compute_specialization_index(
        counts.withColumn("field", F.concat_ws("_", "sector", "ict_category")), ALL
    )


def world_share_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a shift-share decomposition of each country's change in world share between five-year periods.

    The change from ``share_before`` to ``share_expected`` is the technology mix effect, driven by growth in the
    subclasses where the country was strong. The remaining change to ``share_after`` is its gain or loss within
    subclasses.
    """
    return trends.decompose_world_share(subclass_counts(spark, data_dir), "subclass")


def growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a balanced country panel for biotechnology and ICT, 1985 to 2023, with growth and running totals.

    Missing years are filled with 0, so that growth and the three-year mean always refer to calendar years.
    """
    counts = Inputs(spark, data_dir).counts_by_sector(*TECHNOLOGY_SECTORS)
    return trends.compute_growth_series(
        counts, PUBLISHED_REPORT_SETTINGS.start_year, PUBLISHED_REPORT_SETTINGS.end_year
    )


def yearly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries per sector and year.

    ``previous_rank`` is the rank in the previous calendar year, even if it was outside the top ten.
    """
    return trends.get_yearly_top_countries(
        Inputs(spark, data_dir).counts_by_sector(*BUILT_IN_SECTORS)
    )


def ict_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of ICT patent counts by group, bloc and filing year.

    Rolled-up dimensions show -1 or ``World``. ``n_patents`` counts whole patents, so it is not additive
    across blocs.
    """
    return trends.build_counts_cube(Inputs(spark, data_dir).stakes(ICT), "ict_category")


def custom_bloc_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly patent counts and world shares for user-defined blocs.

    A country counts towards a bloc only in its membership years. Blocs may overlap, so their shares need
    not sum to 1.
    """
    inputs = Inputs(spark, data_dir)
    return trends.compute_custom_bloc_series(inputs.counts(ALL), inputs.bloc_members)


def country_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's counts for the incomplete years 2022 to 2024 from its 2010 to 2021 trend.

    The trend is exponential. ``observed_patents`` is included for comparison and does not affect the forecast.
    """
    counts = Inputs(spark, data_dir).counts_by_sector(*BUILT_IN_SECTORS)
    return trends.forecast_trends(
        counts, fit_from=2010, fit_to=2021, forecast_years=(2022, 2023, 2024)
    )


def regional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute biotechnology and ICT counts by the inventors' parent region.

    An address on a border is split across its regions, and unmatched addresses are assigned to ``unknown``.
    """
    inputs = Inputs(spark, data_dir)
    return regions.compute_regional_counts(
        inputs.registry, inputs.keys(*TECHNOLOGY_SECTORS), inputs.inventor_regions
    )


def region_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's technological fitness from the number and exclusivity of its specializations.

    A specialization is a subclass in which the region has at least its expected number of patents. Fitness
    has a mean of 1.
    """
    inputs = Inputs(spark, data_dir)
    patents = patent_subclasses(inputs.publications)
    return regions.compute_region_fitness(
        regions.find_region_specializations(
            inputs.registry, patents, inputs.inventor_regions
        )
    )


def coinvention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-invented patents per country pair, sector and year.

    ``n_patents`` counts a patent once per pair, and ``pair_weight`` is higher when the two countries' shares
    are more balanced.
    """
    inputs = Inputs(spark, data_dir)
    return collaboration.count_coinvention_pairs(
        inputs.records(), inputs.keys(*BUILT_IN_SECTORS)
    )


def top_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty applicants per sector.

    Jointly owned patents are split equally. Name matching ignores case and padding.
    """
    inputs = Inputs(spark, data_dir)
    return collaboration.get_top_applicants(
        inputs.publications, inputs.keys(*BUILT_IN_SECTORS)
    )


def applicant_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each applicant's ten nearest neighbours by the similarity of their IPC subclass distributions.

    ``proximity`` ranges from 0 to 1 and is independent of portfolio size. The search is exact, and ties are
    broken by name.
    """
    return collaboration.applicant_rivals(Inputs(spark, data_dir).publications)


def ownership_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count biotechnology and ICT patents by inventor country and owner country.

    Each patent is split equally across its owner countries, or assigned to ``unknown`` if it has none.
    """
    inputs = Inputs(spark, data_dir)
    return collaboration.compute_ownership_flows(
        inputs.publications, inputs.records(), inputs.keys(*TECHNOLOGY_SECTORS)
    )


def approx_distinct_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct inventors per sector and country, by year and overall.

    Inventors are identified by exact name and address, and year -1 represents all years. The standard error
    is under 1%.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_distinct_inventors(
        inputs.registry, inputs.keys(*BUILT_IN_SECTORS)
    )


def approx_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the filing-to-publication lag to show which years are still incomplete.

    Returns the median, 90th and 99th percentile in days per authority and filing year. Despite the query
    name, the quantiles are exact.
    """
    return estimates.compute_publication_lag_quantiles(
        Inputs(spark, data_dir).publications
    )


def sampled_counts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ICT totals per bloc from a 10% sample of patents.

    Patents are sampled by a hash of their number, so the estimate is deterministic.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_bloc_totals(inputs.records(), inputs.keys(ICT))
