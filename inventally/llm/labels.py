"""Preprocessing of binary document labels for the learned filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.llm.corpus import select_aliased


def clean_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids, invalid values and ids with conflicting labels."""
    return (
        select_aliased(labels, doc_id=id_column, label=label_column)
        .withColumn("label", F.col("label").try_cast("double"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .withColumn("label", F.col("label").cast("int"))
    )
