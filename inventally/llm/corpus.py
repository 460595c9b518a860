"""Shared utilities for corpus operators: stable row ids and a workspace for intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.joins import lookup_join
from inventally.schemas import require_columns
from inventally.session import bind_to_session, create_isolated_session
from inventally.sources.scratch import (
    Workspace,
    materialize,
    create_scratch_path,
    with_row_id,
)
from inventally.sources.storage import qualify_path, write_bytes

# Unique row id. Operators use it as the join key because document ids may be duplicated or null.
ROW_ID_COLUMNS = ["row_file", "row_index"]

_STAGE_SETTINGS = {
    # Materialized stages are never recomputed, so their shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ROW_PRESERVING_NODES = ("Project", "Filter", "SubqueryAlias", "View")
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 2**20


class Corpus:
    """An input DataFrame with stable row ids and columns renamed to avoid collisions with operator columns.

    The row id is a row's source file and position. Inputs that are not plain file scans are materialized first.
    """

    def __init__(self, df: DataFrame):
        self._table = df
        renamed_df = _repartition_if_needed(_rename_by_position(df))
        self._rows = with_row_id(
            renamed_df
            if _get_file_relation(renamed_df)
            else materialize(renamed_df, "corpus")
        )

    def select(self, **columns: str | None) -> DataFrame:
        """Select ``ROW_ID_COLUMNS`` and the given input columns, aliased by keyword. None selects a null column."""
        return self._rows.select(
            *ROW_ID_COLUMNS,
            *(self.column(name).alias(alias) for alias, name in columns.items()),
        )

    def texts(
        self, id_column: str, text_column: str, **extra_columns: str | None
    ) -> DataFrame:
        """Select ``ROW_ID_COLUMNS``, ``doc_id``, ``text`` (nulls become empty strings) and any ``extra_columns``."""
        return _fill_null_texts(
            self.select(doc_id=id_column, text=text_column, **extra_columns)
        )

    def column(self, name: str | None) -> Column:
        """Resolve an input column for use in ``rewrite`` expressions."""
        return (
            F.lit(None).cast("string")
            if name is None
            else _get_renamed_column(self._table, name)
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the input rows whose row ids are not in ``excluded_df``."""
        return (
            lookup_join(
                self._rows,
                excluded_df.select(*ROW_ID_COLUMNS),
                ROW_ID_COLUMNS,
                "left_anti",
            )
            .drop(*ROW_ID_COLUMNS)
            .toDF(*self._table.columns)
        )

    def rewrite(self, updates_df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        """Replace input columns with ``exprs``, which may reference ``updates_df`` (at most one update per row id)."""
        columns = [
            exprs.get(name, F.col(alias))
            for name, alias in zip(self._table.columns, self._rows.columns)
        ]
        return (
            lookup_join(self._rows, updates_df, ROW_ID_COLUMNS, "left")
            .select(*columns)
            .toDF(*self._table.columns)
        )


class StagedWorkspace(Workspace):
    """A workspace that retains shuffle files only for the running stage."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, label)
        self._label = label
        self._writer = create_isolated_session(spark, _STAGE_SETTINGS)

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return super().save(bind_to_session(df, self._writer), partition_by)

    def save_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        return super().save_measured(bind_to_session(df, self._writer), **metrics)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that must outlive the workspace because the operator's result reads it."""
        return materialize(bind_to_session(df, self._writer), self._label, self._spark)


def select_aliased(df: DataFrame, **columns: str) -> DataFrame:
    """Select the given columns, aliased by keyword, without colliding with other column names."""
    return _rename_by_position(df).select(
        *(_get_renamed_column(df, name).alias(alias) for alias, name in columns.items())
    )


def select_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Like ``Corpus.texts`` but without row ids, for operators that read their input only once."""
    return _fill_null_texts(
        _repartition_if_needed(select_aliased(df, doc_id=id_column, text=text_column))
    )


def row_order_key(id_column: str = "doc_id") -> Column:
    """Build a sort key that orders by ``id_column``, nulls last, and breaks ties by row id."""
    return F.struct(F.isnull(id_column).alias("anonymous"), id_column, *ROW_ID_COLUMNS)


def build_output_schema(
    df: DataFrame, passthrough_columns: Sequence[str], extra_ddl: str
) -> str:
    """Build a task's output schema as DDL: the ``passthrough_columns`` of ``df``, followed by ``extra_ddl``."""
    return f"{df.select(*passthrough_columns).schema.toDDL()}, {extra_ddl}"


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers, whether or not it is installed there."""
    _ship_library_once(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_library_once(context: SparkContext) -> None:
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files(package), package)
    spark = SparkSession.active()
    path = qualify_path(spark, create_scratch_path(spark, package) + ".zip")
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position and cast void columns to string, since Parquet cannot store them."""
    renamed_df = df.toDF(*(f"input_{index}" for index in range(len(df.columns))))
    return renamed_df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name, dtype in renamed_df.dtypes
            if dtype == "void"
        }
    )


def _get_renamed_column(df: DataFrame, name: str) -> Column:
    return F.col(
        f"input_{require_columns(df, [name], 'The input table').columns.index(name)}"
    )


def _fill_null_texts(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))


def _repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file scan if too few input splits would leave over half of the cores idle."""
    relation = _get_file_relation(df)
    if relation is None:
        return df
    n_splits = max(
        len(relation.inputFiles()), relation.sizeInBytes() // _ROW_GROUP_BYTES + 1
    )
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        relation.sizeInBytes() // _MIN_TASK_BYTES,
    )
    return df.repartition(n_tasks) if n_tasks > 2 * n_splits else df


def _get_file_relation(df: DataFrame) -> Any | None:
    """Return the underlying file relation if each source row appears at most once. Joins, for example, may fan out."""
    plan = node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_PRESERVING_NODES:
        node = node.child()
    if node.nodeName() != "LogicalRelation" or not plan.deterministic():
        return None
    input_files = df.inputFiles()
    return (
        node.relation()
        if input_files and len(input_files) == len(node.relation().inputFiles())
        else None
    )
