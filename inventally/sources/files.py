"""Parquet and CSV outputs. Each is a directory of Spark part files, written in overwrite mode."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inventally.functions.general import accepts_name
from inventally.functions.text import folder_name, slugify
from inventally.schemas import COUNTS_COLUMNS, SchemaError, require_columns
from inventally.sources.storage import resolve_hadoop_path, list_part_files

# Standard CSV that round-trips every string, including surrounding whitespace, quotes and line breaks.
_CSV_OPTIONS = {"header": True, "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them when
# nullValue is non-empty, so use a Unicode noncharacter as a sentinel.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"}

CATEGORY_PARTITION_COLUMN = "category_slug"


def _build_overwrite_writer(
    table: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    return (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def sink_parquet(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table to Parquet."""
    _build_overwrite_writer(table, partition_by).parquet(path)


def stage_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table to Parquet and read it back."""
    sink_parquet(table, path, partition_by)
    return scan_parquet(table.sparkSession, path, table.schema)


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``stage_parquet``."""
    return _restore_column_order(spark.read.schema(schema).parquet(path), schema)


def sink_csv(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table to CSV with a header and read it back.

    Sort order is preserved within and across part files.
    """
    _build_overwrite_writer(table, partition_by).options(**_CSV_WRITE_OPTIONS).csv(path)
    return scan_csv(table.sparkSession, path, table.schema)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``sink_csv``."""
    return _restore_column_order(
        spark.read.schema(schema).options(**_CSV_READ_OPTIONS, lineSep="\n").csv(path),
        schema,
    )


def sink_csv_lines(lines: DataFrame, path: str) -> None:
    """Write the preformatted ``line`` column to a single CSV file, ordered by ``place``."""
    _build_overwrite_writer(
        lines.repartition(1).sortWithinPartitions("place").select("line"), ()
    ).text(path)
    fs, _ = resolve_hadoop_path(lines.sparkSession, path)
    for part_file in list_part_files(lines.sparkSession, path):
        _, target = resolve_hadoop_path(
            lines.sparkSession, part_file.toString().removesuffix(".txt") + ".csv"
        )
        if not fs.rename(part_file, target):
            raise OSError(f"Could not rename {part_file.toString()}")


def escape_csv_field(field: Column) -> Column:
    """Quote and escape a CSV field if it is empty or contains a quote, comma or line break."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(field)


def scan_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read fractional counts from any CSV file or directory, resolving columns by header name.

    Raises ``SchemaError`` if the files' headers differ, or if a row lacks a country, a year or a count.
    """
    raw_df = spark.read.options(**_CSV_READ_OPTIONS, enforceSchema=False).csv(path)
    counts = require_columns(raw_df, COUNTS_COLUMNS, f"The counts file {path}").select(
        "inventor_country",
        F.col("filing_year").try_cast("double").try_cast("int"),
        F.col("fractional_patents").try_cast("double"),
    )
    try:
        n_incomplete = counts.filter(
            " OR ".join(f"{name} IS NULL" for name in COUNTS_COLUMNS)
        ).count()
    except Py4JJavaError as error:
        if "CSV header" not in str(error):
            raise
        raise SchemaError(
            f"The counts files in {path} do not all have the same header"
        ) from error
    if n_incomplete:
        raise SchemaError(
            f"{n_incomplete} rows of the counts file {path} lack a country, a year or a count"
        )
    return counts


def sink_json(table: DataFrame, path: str) -> None:
    """Write a table as JSON Lines."""
    _build_overwrite_writer(table, ()).json(path, ignoreNullFields=False)


@accepts_name
def category_folder(category: Column) -> Column:
    """Return a category's partition value for ``sink_by_category``: its slug, shortened if too long for a directory."""
    return folder_name(slugify(category))


def sink_by_category(
    counts: DataFrame, path: str, within: Sequence[str] = ()
) -> DataFrame:
    """Write counts to CSV partitioned by category in a single pass, and read them back.

    The output is partitioned by the ``within`` columns, then by category slug. Categories with the
    same slug share a partition and are distinguished by the ``category`` column.
    """
    partition_columns = [*within, CATEGORY_PARTITION_COLUMN]
    counts_with_slug = counts.withColumn(
        CATEGORY_PARTITION_COLUMN, category_folder("category")
    )
    sorted_df = counts_with_slug.orderBy(
        *partition_columns,
        "category",
        "filing_year",
        F.desc("fractional_patents"),
        "inventor_country",
    )
    return sink_csv(sorted_df, path, partition_columns)


def add_empty_categories(partitions_df: DataFrame, path: str) -> None:
    """Append a header-only file to the ``sink_by_category`` output for each given ``CATEGORY_PARTITION_COLUMN`` value."""
    header = [F.lit(name).alias(name) for name in ("category", *COUNTS_COLUMNS)]
    partitions_df.select(CATEGORY_PARTITION_COLUMN, *header).write.mode(
        "append"
    ).partitionBy(CATEGORY_PARTITION_COLUMN).csv(path)


def _restore_column_order(table: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``, since Spark puts partition columns last on read."""
    return table if table.columns == schema.names else table.select(*schema.names)
