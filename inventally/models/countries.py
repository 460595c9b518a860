"""Impute missing inventor countries from names and addresses.

The model is a decision list (Yarowsky, 1994): each word maps to its most frequent country, and a record's
highest-confidence word determines the prediction. The model is a DataFrame with one row per word, so it
can cover every town and postcode without having to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.functions.countries import is_country_code, unify_britain
from inventally.functions.text import words
from inventally.functions.values import is_missing
from inventally.joins import lookup_join, skew_join
from inventally.operators.registry import INVENTOR_KEY_COLUMNS
from inventally.sources.scratch import materialize


def fit_country_features(training: DataFrame) -> DataFrame:
    """Compute the most frequent ``known_country`` and its ``confidence`` for each feature (``clue``).

    Confidence is the fraction of the feature's rows labelled with that country, smoothed by adding one
    to the denominator so that rare words score lower than frequent ones.
    """
    return (
        training.select(
            F.explode(_extract_hashed_features()).alias("clue"), "known_country"
        )
        .groupBy("clue", "known_country")
        .count()
        .groupBy("clue")
        .agg(
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
            F.max(F.struct("count", "known_country"))["known_country"].alias("country"),
        )
    )


def predict_countries(
    records: DataFrame, model: DataFrame, fallback: Column
) -> DataFrame:
    """Add ``predicted_country`` from the highest-confidence name or address feature, or ``fallback`` if none match."""
    records = records.withColumn(
        "_text",
        F.xxhash64(*(F.coalesce(name, F.lit("")) for name in INVENTOR_KEY_COLUMNS)),
    )
    predictions = (
        lookup_join(
            records.select(
                "_text", F.explode(_extract_hashed_features()).alias("clue")
            ),
            model,
            ["clue"],
        )
        .groupBy("_text")
        .agg(
            F.max(F.struct("confidence", "country"))["country"].alias(
                "predicted_country"
            )
        )
    )
    joined = skew_join(records, predictions, ["_text"], "left").drop("_text")
    return joined.withColumn(
        "predicted_country", F.coalesce("predicted_country", fallback)
    )


def impute_countries(registry: DataFrame, train_before: str) -> DataFrame:
    """Train on labelled rows whose ``pct_nbr`` sorts before ``train_before`` and predict countries for the rest.

    ``known_country`` is a two-letter code, with NA treated as valid and UK normalized to GB. Labelled rows
    from the cutoff onwards serve as a holdout set for evaluation.
    """
    country = F.col("ctry_code")
    records = registry.filter(~is_missing("pct_nbr")).select(
        "pct_nbr",
        *INVENTOR_KEY_COLUMNS,
        F.when(is_country_code(country), unify_britain(country)).alias("known_country"),
    )
    is_training = F.col("known_country").isNotNull() & (F.col("pct_nbr") < train_before)
    training = records.filter(is_training)
    modal_country = training.agg(F.mode("known_country", deterministic=True)).scalar()
    return predict_countries(
        records.filter(~is_training),
        materialize(fit_country_features(training), "clues"),
        modal_country,
    )


def _extract_hashed_features() -> Column:
    """Hash a row's distinct words, treating name words and address words as separate features."""
    name_features = F.transform(
        words("inv_name"), lambda word: F.xxhash64(F.lit("name"), word)
    )
    address_features = F.transform(words("address"), lambda word: F.xxhash64(word))
    return F.array_union(name_features, address_features)
