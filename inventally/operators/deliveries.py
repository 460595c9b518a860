"""Parse registry deliveries: text files that differ in delimiter, columns and quoting.

Only the headers are processed per file. The detected layouts are joined to the lines, which are then
parsed in their existing partitions, so one very large file is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.functions.delimited import split_fields, unquote
from inventally.functions.general import prevent_filter_pushdown
from inventally.joins import lookup_join
from inventally.operators.registry import has_key_and_country
from inventally.schemas import REGISTRY_COLUMNS
from inventally.sources.scratch import Workspace

# Possible parse outcomes for a line.
READ = "read"
EMPTY = "empty"
BROKEN_QUOTING = "broken_quoting"
FILE_REJECTED = "file_rejected"


def detect_file_layouts(headers: DataFrame) -> DataFrame:
    """Detect whether each header is tab-delimited, and the 1-based positions of required columns (0 if missing)."""
    is_tab_delimited = F.col("line_text").contains("\t")
    return headers.select(
        "file_name",
        is_tab_delimited.alias("tabbed"),
        F.transform(_fields(is_tab_delimited), unquote).alias("names"),
    ).select(
        "file_name",
        "tabbed",
        *(
            F.array_position("names", name).cast("int").alias(f"{name}_at")
            for name in REGISTRY_COLUMNS
        ),
    )


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Assign each line an ``outcome`` and extract the three fields of parseable lines as untrimmed strings.

    ``headers`` are the files' first lines, by default those with ``line_no`` 1. A file is rejected
    if its header lacks any required columns, which are then listed in ``missing_columns``.
    ``line_text`` is kept only for rejected lines, and all other columns pass through.
    """
    if headers is None:
        headers = lines.filter(F.col("line_no") == 1)
    positions = {name: F.col(f"{name}_at") for name in REGISTRY_COLUMNS}
    missing = F.concat_ws(
        ",",
        *(F.when(pos.isNull() | (pos == 0), name) for name, pos in positions.items()),
    )
    is_accepted = F.col("missing_columns") == ""
    fields = F.col("fields")
    outcome = (
        F.when(~is_accepted, FILE_REJECTED)
        .when(F.col("line_text") == "", EMPTY)
        .when(fields.isNull(), BROKEN_QUOTING)
        .otherwise(READ)
    )
    return (
        lookup_join(lines, detect_file_layouts(headers), ["file_name"], "left")
        .withColumn("missing_columns", missing)
        .withColumn(
            "fields",
            prevent_filter_pushdown(F.when(is_accepted, _fields(F.col("tabbed")))),
        )
        .select(
            *(name for name in lines.columns if name != "line_text"),
            outcome.alias("outcome"),
            "missing_columns",
            *(
                unquote(F.get(fields, pos - 1)).alias(name)
                for name, pos in positions.items()
            ),
            F.when(fields.isNull(), F.col("line_text")).alias("line_text"),
        )
    )


def parse_text_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Apply ``parse_lines`` to the output of ``registry_text.with_file_metadata`` and add line numbers.

    A block is read in order by one task, so its lines get consecutive IDs. Offsetting these by the line
    counts of earlier blocks gives line numbers without shuffling a file into a single partition.
    """
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    first_line = F.min_by("line_text", "line_id").alias("line_text")
    headers = workspace.save(
        lines.filter(F.col("block") == 0).groupBy("file_name").agg(first_line)
    )
    parsed = workspace.save(parse_lines(lines, headers))

    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("n_lines")
    offsets = workspace.save(
        parsed.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
        .select(
            "file_name", "block", (lines_before + 1 - F.col("first_id")).alias("offset")
        )
    )
    with_offsets = lookup_join(parsed, offsets, ["file_name", "block"])
    return with_offsets.withColumn("line_no", F.col("line_id") + F.col("offset")).drop(
        "block", "line_id", "offset"
    )


def delivered_rows(parsed: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Select the raw registry rows from parsed lines. Duplicate lines, including repeated headers, are kept."""
    is_data_row = (F.col("outcome") == READ) & (F.col("line_no") != 1)
    return parsed.filter(is_data_row).select(
        "file_name", "line_no", *REGISTRY_COLUMNS, *extras
    )


def is_rejected() -> Column:
    """Return whether a parsed line has broken quoting or belongs to a rejected file."""
    return F.col("outcome").isin(BROKEN_QUOTING, FILE_REJECTED)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with the rejection reason."""
    return parsed.filter(is_rejected()).select(
        "file_name", "line_no", F.col("outcome").alias("reason"), "line_text"
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files whose header lacks a required column, with their ``missing_columns``."""
    return (
        parsed.filter(F.col("outcome") == FILE_REJECTED)
        .select("file_name", "missing_columns")
        .distinct()
    )


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its acceptance status, missing columns and line counts by outcome."""
    is_body = F.col("line_no") != 1
    outcome = F.col("outcome")
    is_complete = has_key_and_country()
    count_conditions = {
        "n_lines": is_body,
        "n_empty": is_body & (outcome == EMPTY),
        "n_rejected": is_body & outcome.isin(BROKEN_QUOTING, FILE_REJECTED),
        "n_dropped": is_body & (outcome == READ) & ~is_complete,
        "n_loaded": is_body & (outcome == READ) & is_complete,
    }
    return (
        parsed.groupBy("file_name", "missing_columns")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select(
            "file_name",
            (F.col("missing_columns") == "").alias("accepted"),
            "missing_columns",
            *count_conditions,
        )
    )


def _fields(is_tab_delimited: Column) -> Column:
    line = F.col("line_text")
    return F.when(is_tab_delimited, split_fields(line, "\t")).otherwise(
        split_fields(line, "|")
    )
