"""Global row numbering that avoids the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.sources.scratch import materialize


def sort_with_row_number(
    df: DataFrame, output_column: str, *order_by: Column | str
) -> DataFrame:
    """Sort the rows and add a 1-based int row number as ``output_column``. The ordering must have no ties."""
    return (
        with_global_row_number(df, output_column, *order_by)
        .withColumn(output_column, F.col(output_column).cast("int"))
        .orderBy(output_column)
    )


def with_global_row_number(
    df: DataFrame, output_column: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based bigint row number as ``output_column``. The ordering must have no ties.

    Rows are numbered within each sorted partition, then offset by the row counts of the preceding partitions.
    """
    id_columns = {
        "_part": F.spark_partition_id(),
        output_column: F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(id_columns), "ranking")
    partition_stats = (
        indexed.groupBy("_part").agg(F.min(output_column), F.count("*")).collect()
    )

    offsets, next_row_number = {}, 1
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows
    offset = F.get(
        F.lit(
            [
                offsets.get(partition_id, 0)
                for partition_id in range(max(offsets, default=0) + 1)
            ]
        ),
        "_part",
    )
    return indexed.withColumn(output_column, F.col(output_column) + offset).drop(
        "_part"
    )
