"""Predict ICT groups from titles for patents that have no classification codes yet."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.functions.text import non_empty, words
from inventally.operators.keys import (
    key_document_agg,
    build_keys_with_attributes,
    select_patent_documents,
)
from inventally.operators.sectors import IPC_CODES, with_category
from inventally.sources.scratch import materialize

NOT_ICT = 0


def titled_patents(publications: DataFrame) -> DataFrame:
    """Return patents that have a title, with their first title in sort order and their ``known_category``.

    ``known_category`` is the ICT group, 0 for a classified non-ICT patent, or null for a patent without codes.
    """
    ict_group = key_document_agg(
        "ict_category", among=F.col("ict_category").isNotNull()
    )["ict_category"]
    has_codes = F.bool_or(F.array_max("codes") != "")
    patents = build_keys_with_attributes(
        select_patent_documents(with_category(publications), codes=IPC_CODES),
        title=F.min(non_empty("title")),
        known_category=F.coalesce(ict_group, F.when(has_codes, NOT_ICT)),
    )
    return patents.filter(F.col("title").isNotNull())


def predict_groups(
    patents: DataFrame,
    train_before: int,
    n_features: int = 2**15,
    smoothing: float = 0.1,
) -> DataFrame:
    """Train on labelled ``titled_patents`` filed before the year ``train_before`` and classify the rest.

    The model is multinomial naive Bayes on hashed words. Its size is fixed by ``n_features``, and
    prediction requires no shuffle.
    """
    tokenized = materialize(patents, "titled-patents").withColumn(
        "words", words("title")
    )
    featurized = HashingTF(
        inputCol="words", outputCol="features", numFeatures=n_features, binary=True
    ).transform(tokenized)
    is_training = F.col("known_category").isNotNull() & (
        F.col("filing_year") < train_before
    ).eqNullSafe(True)
    training = featurized.filter(is_training)
    to_predict = featurized.filter(~is_training)

    labels = training.agg(F.sort_array(F.collect_set("known_category"))).first()[0]
    if not labels:
        return to_predict.select(
            "pct_nbr", "known_category", F.lit(NOT_ICT).alias("predicted_category")
        )
    indexed = training.withColumn(
        "label", F.array_position(F.lit(labels), F.col("known_category")) - 1
    )
    predictions = (
        NaiveBayes(smoothing=smoothing, rawPredictionCol="", probabilityCol="")
        .fit(indexed)
        .transform(to_predict)
    )
    category = F.lit(labels)[F.col("prediction").cast("int")]
    return predictions.select(
        "pct_nbr", "known_category", category.alias("predicted_category")
    )
