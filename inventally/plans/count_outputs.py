"""Final stage of a sector run: write the overall and per-category counts as CSV, and the manifest."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.operators.counting import roll_up_counts, sort_counts
from inventally.operators.sectors import filter_classified
from inventally.plans.saved_run import COUNTS, KEYS, LINKED, STAGES, SavedRun
from inventally.plans.settings import RunSettings
from inventally.session import run_concurrently
from inventally.sources.files import (
    CATEGORY_PARTITION_COLUMN,
    add_empty_categories,
    category_folder,
    sink_by_category,
    sink_csv,
)
from inventally.sources.scratch import Workspace, observe_metrics
from inventally.sources.storage import (
    exists,
    join_path,
    write_json,
    write_json_with_map,
)


def aggregate_linked_rows(
    linked: DataFrame, settings: RunSettings, *by: str
) -> DataFrame:
    """Sum linked rows by ``category`` (if any), country and year. The sum is null for groups with no counted rows."""
    categories = [F.col(name).alias("category") for name in settings.categories]
    return linked.groupBy(
        *by, *categories, F.expr("ctry_code AS inventor_country"), "filing_year"
    ).agg(
        F.expr("sum(inv_share) FILTER (WHERE counted) AS fractional_patents"),
        F.count("*").alias("n_rows"),
    )


def write_counts(run: SavedRun, cells: DataFrame, fingerprint: str) -> None:
    """Write a run's counts from the output of ``aggregate_linked_rows``, and mark the stage as complete."""
    if "category" in cells.columns:
        counts, metadata = _write_with_categories(run, cells)
    else:
        counts = sink_csv(
            sort_counts(roll_up_counts(_counted(cells))), run.path(COUNTS)
        )
        metadata = {}
        if exists(run.spark, run.categories_path):
            # Clear stale category output from a previous run so it is not mistaken for this run's.
            sink_by_category(
                counts.filter("false").withColumn("category", F.lit("")),
                run.categories_path,
            )
    run.mark_complete(COUNTS, counts.schema, fingerprint=fingerprint, **metadata)


def write_manifest(run: SavedRun, settings: RunSettings) -> None:
    """Write the manifest with the run's timestamp, inputs, row counts and output paths."""
    refresh_metadata = run.refreshes().current().notes
    manifest = {
        "sector": settings.sector,
        "run_utc": datetime.now(UTC).isoformat(),
        "inputs": {
            "query": settings.query,
            "publications": settings.publications,
            "registry": settings.registry,
        },
        "n_pct_unique": refresh_metadata.get("n_keys", run.record(KEYS)["n_rows"]),
        "n_registry_rows_kept": refresh_metadata.get(
            "n_rows", run.record(LINKED)["n_rows"]
        ),
        "outputs": {stage: run.path(stage) for stage in STAGES},
    }
    if refresh_metadata:
        manifest["outputs"]["refreshes"] = run.refreshes().root
    if settings.category_column:
        write_json_with_map(
            run.spark,
            run.manifest_path,
            manifest,
            "categories",
            _category_paths_dir(run),
        )
    else:
        write_json(run.spark, run.manifest_path, manifest | {"categories": {}})


def _write_with_categories(
    run: SavedRun, cells: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the overall and per-category counts. A category without counts gets a header-only file.

    All writes are distributed, so the number of categories is not limited.
    """
    with Workspace(run.spark, "counts") as workspace:
        cells = workspace.save(cells)
        classified = filter_classified(cells, "category")
        counts, category_counts, metrics = run_concurrently(
            run.spark,
            partial(
                sink_csv, sort_counts(roll_up_counts(_counted(cells))), run.path(COUNTS)
            ),
            partial(
                sink_by_category,
                _counted(classified).drop("n_rows"),
                run.categories_path,
            ),
            partial(_write_category_paths, run, classified),
        )
        if metrics["n_uncounted"]:
            by_partition = classified.groupBy(
                category_folder("category").alias(CATEGORY_PARTITION_COLUMN)
            )
            empty_categories = by_partition.agg(
                F.count("fractional_patents").alias("n_cells")
            ).filter("n_cells = 0")
            add_empty_categories(empty_categories, run.categories_path)
    return counts, {
        "n_categories": metrics["n_categories"],
        "category_schema": category_counts.schema.jsonValue(),
    }


def _write_category_paths(run: SavedRun, cells: DataFrame) -> dict[str, int]:
    """Write each category's manifest entry, and return the number of categories and how many have no counts."""
    categories = cells.groupBy("category").agg(
        F.count("fractional_patents").alias("n_cells")
    )
    categories, observation = observe_metrics(
        categories,
        n_categories=F.count("*"),
        n_uncounted=F.count_if(F.col("n_cells") == 0),
    )
    path = F.concat(
        F.lit(join_path(run.categories_path, f"{CATEGORY_PARTITION_COLUMN}=")),
        category_folder("category"),
    )
    entry = F.regexp_replace(
        F.to_json(F.create_map(F.col("category").cast("string"), path)),
        r"(?s)\A.(.*).\z",
        ",$1",
    )
    categories.sortWithinPartitions("category").select(entry).write.mode(
        "overwrite"
    ).text(_category_paths_dir(run))
    return observation.get


def _category_paths_dir(run: SavedRun) -> str:
    return join_path(run.cache_dir, "category_paths")


def _counted(cells: DataFrame) -> DataFrame:
    return cells.filter("fractional_patents IS NOT NULL")
