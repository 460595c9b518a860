"""Readers and writers for the inventor registry as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventally.functions.general import digest
from inventally.schemas import REGISTRY_COLUMNS, require_columns
from inventally.session import estimate_partitions
from inventally.sources.scratch import Workspace, observe_metrics
from inventally.sources.storage import exists, join_path

# Lines end in LF or CRLF. By default Spark would also split a line at a lone carriage return.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_BYTE_ORDER_MARK = "\ufeff"
# The leading underscore makes Spark skip this table when reading text from the parent directory.
_LINE_LINEAGE_PATH = "_origins/lines"


def scan_registry(
    spark: SparkSession, path: str, separator: str = "\t", multi_line: bool = False
) -> DataFrame:
    """Read the three required columns as strings from files with the same header and separator.

    Columns are resolved by name, and a file with a different header fails the read instead of being misparsed.
    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    options = {
        "sep": separator,
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    raw_df = spark.read.options(**options).csv(path)
    require_columns(
        raw_df, REGISTRY_COLUMNS, f"The registry {path}, split at {separator!r},"
    )
    return raw_df.select(*REGISTRY_COLUMNS)


def export_registry(registry: DataFrame, path: str, separator: str = "\t") -> bool:
    """Write a registry table to a new directory as delimited text, preserving whitespace.

    Returns whether any field contains a line break, in which case the output must be read with ``multi_line``.
    """
    has_line_break = F.concat_ws(
        "", *(F.col(name).cast("string") for name in registry.columns)
    ).rlike(r"[\r\n]")
    registry, metrics = observe_metrics(registry, n_broken=F.count_if(has_line_break))
    options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    registry.write.options(sep=separator, header=True, escape='"', **options).csv(path)
    return metrics.get["n_broken"] > 0


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with file path and block offset, stripping a trailing CR."""
    line = F.col("value")
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and their file metadata from a file, or recursively from a directory."""
    return with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(path))


def restore_deliveries(
    lines: DataFrame, path: str, lines_per_part: int | None = None
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) to a new directory as text files.

    Large files are split into parts, each starting with the file's header, so that no single task writes a whole
    one. A missing header is written as an empty line. Readers strip one byte-order mark and one carriage return
    before each line feed, so both are added on write to preserve any that belong to the original lines.
    """
    if lines_per_part is None:
        n_lines = lines.count()
        lines_per_part = n_lines // estimate_partitions(lines.sparkSession, n_lines) + 1
    is_header = F.col("line_no") == 1
    part_id = F.hex(
        digest(F.floor(F.col("line_no") / lines_per_part), "file_name")
    ).alias("part")
    lines_with_part = lines.select(part_id, "file_name", "line_no", "line_text")
    headers = (
        lines_with_part.select("file_name", "part")
        .distinct()
        .join(lines_with_part.filter(is_header).drop("part"), "file_name", "left")
        .withColumn("line_text", F.concat_ws("", F.lit(_BYTE_ORDER_MARK), "line_text"))
    )
    header_first_window = Window.partitionBy("part").orderBy(
        (~is_header).asc_nulls_first(), "line_no"
    )
    with Workspace(lines.sparkSession, "restore") as workspace:
        parts_df = headers.unionByName(lines_with_part.filter(~is_header))
        parts_df = workspace.save(
            parts_df.withColumn("place", F.row_number().over(header_first_window))
        )
        text_df = (
            parts_df.repartition("part")
            .sortWithinPartitions("part", "place")
            .select("part", "line_text")
        )
        text_df.write.partitionBy("part").text(path, lineSep="\r\n")
        parts_df.drop("line_text").write.parquet(join_path(path, _LINE_LINEAGE_PATH))


def restore_line_lineage(lines: DataFrame, path: str) -> DataFrame:
    """Restore each line's original ``file_name`` and ``line_no`` if ``path`` was written by ``restore_deliveries``.

    Headers repeated across parts are deduplicated.
    """
    spark = lines.sparkSession
    lineage_path = join_path(path, _LINE_LINEAGE_PATH)
    if not exists(spark, lineage_path):
        return lines
    part_id = F.regexp_extract("file_name", r"/part=(\w+)/[^/]*\z", 1)
    lines_with_part = lines.withColumns(
        {"part": part_id, "place": F.col("line_no")}
    ).drop("file_name", "line_no")
    return (
        lines_with_part.join(
            spark.read.parquet(lineage_path).dropna(), ["part", "place"]
        )
        .select(*lines.columns)
        .distinct()
    )
