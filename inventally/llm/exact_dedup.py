"""Sort-based exact deduplication in pure Spark SQL.

Normalized texts are range-partitioned using sampled bounds. Spark's external sort makes duplicates adjacent
within each partition, and each row's full content is compared with the previous row's, so hash collisions
cannot cause false matches. A heavily duplicated text can span several partitions. A small second pass merges
those groups by comparing the text's first row from each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventally.joins import lookup_join
from inventally.llm.corpus import ROW_ID_COLUMNS, Corpus, StagedWorkspace, row_order_key
from inventally.session import get_shuffle_partitions

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 500_000
_PREFIX_BYTES = 16
_SALT_DIGITS = 16


def find_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (normalized text) for each row.

    Texts are duplicates if they match after removing whitespace; null, empty and blank texts all match.
    The row with the most code points is kept, with ties broken by smallest id. Identical rows are counted
    separately, and exactly one row per group is flagged as ``kept``.
    """
    return _flag_exact_duplicates(Corpus(documents).texts(id_column, text_column)).drop(
        *ROW_ID_COLUMNS
    )


def drop_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the input rows that ``find_exact_duplicates`` flags as ``kept``, unchanged."""
    corpus = Corpus(documents)
    return corpus.without(
        _flag_exact_duplicates(corpus.texts(id_column, text_column)).filter("NOT kept")
    )


def sort_into_runs(texts_df: DataFrame) -> DataFrame:
    """Assign each row a ``range`` partition and a ``run`` of duplicates within it, with the run's best row and size.

    ``content`` is retained only for the first row of a run that may cross a partition boundary.
    """
    bounds = _sample_range_bounds(texts_df)
    bounds_col = F.split(F.lit(",".join(bounds)), ",")
    ranged_df = _with_sort_key(texts_df).withColumn(
        "range", _find_range_index(F.col("sort_key"), bounds_col, len(bounds))
    )
    text_key = F.left("sort_key", F.length("sort_key") - _SALT_DIGITS)
    on_boundary = F.get(bounds_col, F.col("range") - 1).startswith(text_key) | F.get(
        bounds_col, "range"
    ).startswith(text_key)

    content_window = Window.partitionBy("range").orderBy("content", "preference")
    flagged_df = (
        ranged_df.withColumn("on_border", on_boundary)
        .repartitionById(len(bounds) + 1, "range")
        .withColumn("place", F.row_number().over(content_window))
        .withColumn(
            "kept", ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "content", F.when(F.col("kept") & F.col("on_border"), F.col("content"))
        )
    )
    run_id = F.max(F.when(F.col("kept"), F.col("place"))).over(
        Window.partitionBy("range").orderBy("place")
    )
    run_window = Window.partitionBy("range", "run")
    return flagged_df.withColumn("run", run_id).select(
        *["preference", "range", "run", "kept", "text_sha256", "content"],
        F.min("preference").over(run_window).alias("best"),
        F.count("*").over(run_window).alias("run_size"),
    )


def _flag_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    with StagedWorkspace(texts_df.sparkSession, "copies") as workspace:
        runs_df = workspace.keep(sort_into_runs(texts_df))
        content_window = Window.partitionBy("content")
        merged_runs_df = workspace.keep(
            runs_df.filter("content IS NOT NULL").select(
                "range",
                "run",
                F.min("best").over(content_window).alias("overall_best"),
                F.sum("run_size").over(content_window).alias("overall_size"),
            )
        )
    canonical = F.coalesce("overall_best", "best")
    return lookup_join(runs_df, merged_runs_df, ["range", "run"], "left").select(
        *(f"preference.row.{name}" for name in [*ROW_ID_COLUMNS, "doc_id"]),
        canonical["row"]["doc_id"].alias("keep_id"),
        F.coalesce("overall_size", "run_size").alias("group_size"),
        F.col("preference").eqNullSafe(canonical).alias("kept"),
        "text_sha256",
    )


def _with_sort_key(texts_df: DataFrame) -> DataFrame:
    """Compute normalized ``content``, a ``preference`` to rank duplicates, and a short key for range partitioning.

    The key concatenates a content prefix, a content hash to separate texts that share the prefix, and a
    per-row salt that lets a heavily duplicated text spread across partitions.
    """
    normalized_df = texts_df.select(
        F.regexp_replace("text", _WHITE_SPACE, "").cast("binary").alias("content"),
        F.struct(
            (-F.length("text")).alias("shortness"), row_order_key().alias("row")
        ).alias("preference"),
    )
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    hashes = [
        F.lpad(F.hex(F.xxhash64(name)), _SALT_DIGITS, "0")
        for name in ("content", "preference")
    ]
    return normalized_df.withColumn("sort_key", F.concat(prefix, *hashes))


def _sample_range_bounds(texts_df: DataFrame) -> list[str]:
    """Sample sort keys that split the rows evenly. Sampling affects only partition balance, never the result."""
    n_rows = texts_df.count()
    n_ranges = min(
        get_shuffle_partitions(texts_df.sparkSession), n_rows // _SAMPLES_PER_RANGE
    )
    if n_ranges < 2:
        return []
    sample_df = texts_df.sample(
        min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / n_rows, seed=0
    )
    keys = sorted(
        row.sort_key for row in _with_sort_key(sample_df).select("sort_key").collect()
    )
    return [keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)] if keys else []


def _find_range_index(key: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    steps = F.lit(
        [2**power for power in reversed(range(n_bounds.bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)
