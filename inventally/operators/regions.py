"""Patent metrics by inventor region of residence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.general import prevent_filter_pushdown
from inventally.functions.values import parse_share
from inventally.joins import lookup_join
from inventally.operators.counting import (
    roll_up_counts,
    filter_positive_shares,
    filter_valid_year,
)
from inventally.operators.registry import clean_registry
from inventally.session import (
    ITERATION_SETTINGS,
    estimate_partitions,
    create_isolated_session,
)
from inventally.sources.scratch import materialize, observe_metrics

UNKNOWN_REGION = "unknown"


def allocate_records_to_regions(registry: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the cleaned records with a positive share, adding ``up_reg_code`` and its allocated ``regional_share``.

    An address on a border has one row per region, each repeating the inventor's full share. Each row is
    therefore weighted by its ``reg_share``, which defaults to 1 if missing or invalid.
    """
    records = filter_positive_shares(
        clean_registry(registry, ["reg_code", "reg_share"])
    )
    regional_records = lookup_join(
        records, regions.select("reg_code", "up_reg_code"), ["reg_code"], "left"
    )
    region_weight = F.when(F.col("reg_share") > 0, F.col("reg_share")).otherwise(1.0)
    return (
        regional_records.withColumn(
            "reg_share", prevent_filter_pushdown(parse_share("reg_share"))
        )
        .fillna({"up_reg_code": UNKNOWN_REGION})
        .withColumn("regional_share", F.col("inv_share") * region_weight)
    )


def compute_regional_counts(
    registry: DataFrame, keys: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute counts by sector, country, parent region and year, with each region's share of the country total."""
    regional_shares = (
        allocate_records_to_regions(registry, regions)
        .groupBy("pct_nbr", "ctry_code", "up_reg_code")
        .agg(F.sum("regional_share").alias("inv_share"))
    )
    column_mapping = {
        "ctry_code": "inventor_country",
        "inv_share": "fractional_patents",
    }
    linked = regional_shares.join(
        filter_valid_year(keys), "pct_nbr"
    ).withColumnsRenamed(column_mapping)
    counts = roll_up_counts(linked, by=["sector", "up_reg_code"])
    country_total = F.sum("fractional_patents").over(
        Window.partitionBy("sector", "inventor_country", "filing_year")
    )
    return counts.select(
        "sector",
        "inventor_country",
        "up_reg_code",
        "filing_year",
        "fractional_patents",
        F.try_divide("fractional_patents", country_total).alias("country_share"),
    )


def find_region_specializations(
    registry: DataFrame, patents: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the (``reg_code``, ``subclass``) pairs with at least the patent count expected from their marginal totals.

    ``patents`` is the output of ``classification.patent_subclasses``.
    """
    records = filter_positive_shares(clean_registry(registry, ["reg_code"])).select(
        "pct_nbr", "reg_code"
    )
    patent_regions = lookup_join(
        records, regions.select("reg_code"), ["reg_code"], "left_semi"
    ).distinct()
    pair_counts = materialize(
        patent_regions.join(filter_valid_year(patents), "pct_nbr")
        .select("reg_code", F.explode("subclasses").alias("subclass"))
        .groupBy("reg_code", "subclass")
        .count(),
        "region-subclasses",
    )
    # Use decimals to keep the comparison exact when the products would overflow 64 bits.
    decimal_type = "decimal(19,0)"
    region_total = (
        F.sum("count").over(Window.partitionBy("reg_code")).cast(decimal_type)
    )
    subclass_total = F.sum("count").over(Window.partitionBy("subclass"))
    grand_total = pair_counts.agg(F.sum("count").cast(decimal_type)).scalar()
    is_specialized = F.col("count") * grand_total >= region_total * subclass_total
    return (
        pair_counts.withColumn("specialised", is_specialized)
        .filter("specialised")
        .select("reg_code", "subclass")
    )


def compute_region_fitness(
    specializations: DataFrame, double_steps: int = 10
) -> DataFrame:
    """Compute each region's fitness after ``2 * double_steps`` steps of the fitness-complexity algorithm.

    A region has high fitness if it has many complex specializations, and a subclass is complex if only
    high-fitness regions specialize in it (Tacchella et al., 2012). Fitness depends only on its value two steps
    earlier and scales with it, so each pair of steps takes two windows and normalization by the mean is done last.
    The table has at most one row per region and subclass, regardless of the number of patents.
    """
    region_window = Window.partitionBy("reg_code")
    subclass_window = Window.partitionBy("subclass")
    complexity = 1 / F.sum(1 / F.col("score")).over(subclass_window)
    fitness = F.sum("score").over(region_window)
    session = create_isolated_session(specializations.sparkSession, ITERATION_SETTINGS)
    scores, size_metrics = observe_metrics(
        specializations.withColumn("score", F.lit(1.0)), n_rows=F.count("*")
    )
    scores = materialize(scores, "specialities", session)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        estimate_partitions(session, size_metrics.get["n_rows"]),
    )
    for _ in range(double_steps):
        scores = scores.withColumn("score", complexity).withColumn("score", fitness)
    agg_exprs = F.count("*").cast("int").alias("n_specialities"), F.max("score").alias(
        "fitness"
    )
    regions, fitness_metrics = observe_metrics(
        scores.groupBy("reg_code").agg(*agg_exprs), mean=F.avg("fitness")
    )
    regions = materialize(regions, "fitness", specializations.sparkSession)
    return regions.withColumn(
        "fitness", F.col("fitness") / F.lit(fitness_metrics.get["mean"])
    )
