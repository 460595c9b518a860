"""Batch operations on sparse bags of features, for models fitted by iterative aggregation.

The data stays distributed. Each pass broadcasts the model, whose size is bounded by its vocabulary,
computes per-partition sums with NumPy, and aggregates the partial sums in Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors only need NumPy and Arrow, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BagBatch:
    """A record batch whose ``features`` column contains non-empty arrays of vocabulary indices."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.sizes = batch["features"].value_lengths().to_numpy()
        self._features = batch["features"].flatten().to_numpy()

    def gather(self, feature_values: np.ndarray) -> np.ndarray:
        """For each bag, sum the rows of ``feature_values`` indexed by its features."""
        return np.add.reduceat(
            feature_values[self._features], np.cumsum(self.sizes) - self.sizes
        )

    def scatter(self, bag_values: np.ndarray, n_features: int) -> np.ndarray:
        """For each feature, sum the rows of ``bag_values`` for the bags that contain it."""
        columns = [
            np.bincount(self._features, np.repeat(column, self.sizes), n_features)
            for column in bag_values.T
        ]
        return np.column_stack(columns)


def sum_over_bags(
    bags: DataFrame,
    model: Any,
    stats_fn: Callable[[BagBatch, Any], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the results of ``stats_fn`` over all batches. Each call must return ``size`` values."""
    broadcast_model = bags.sparkSession.sparkContext.broadcast(model)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(size)
        for batch in batches:
            partial_sums += stats_fn(BagBatch(batch), broadcast_model.value).ravel()
        nonzero_indices = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"position": nonzero_indices, "amount": partial_sums[nonzero_indices]}
        )

    try:
        sums = (
            bags.mapInArrow(sum_partition, "position bigint, amount double")
            .groupBy("position")
            .sum("amount")
            .toArrow()
        )
    finally:
        broadcast_model.destroy()
    totals = np.zeros(size)
    totals[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return totals


def annotate_bags(
    bags: DataFrame,
    model: Any,
    annotate_fn: Callable[[BagBatch, Any], list[np.ndarray]],
    added_schema: StructType,
) -> DataFrame:
    """Append the columns in ``added_schema``, computed by applying ``annotate_fn`` to each batch."""
    broadcast_model = bags.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*bags.schema, *added_schema])

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns, *annotate_fn(BagBatch(batch), broadcast_model.value)],
                names=schema.names,
            )

    return bags.mapInArrow(annotate_partition, schema)
