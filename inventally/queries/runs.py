"""Queries that run sector pipelines end to end and return their saved outputs."""

from __future__ import annotations

from functools import reduce
from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.operators.counting import compute_fractional_counts
from inventally.operators.merging import diff_linked_patents
from inventally.operators.sectors import ALL, BIOTECH, ICT
from inventally.plans.saved_run import COUNTS, KEYS, SavedRun
from inventally.plans.sector_run import run_configuration, run_sector
from inventally.plans.sector_sql import copy_sector_sql
from inventally.plans.settings import DELIVERIES
from inventally.queries.inputs import Inputs
from inventally.sources.registry_text import restore_deliveries
from inventally.sources.scratch import create_scratch_path
from inventally.sources.storage import join_path

TOTAL_CATEGORY = 0

_SECTOR_CONFIGS = {
    BIOTECH: {"query": BIOTECH},
    ICT: {"query": ICT, "category_column": "ict_category"},
}

# Biotechnology: exclude materials analysis and include all peptides. ICT: add software engineering
# to group 5 and information retrieval to group 7.
_SQL_EDITS = {
    BIOTECH: {
        "| G01N (27/327|33/(53|54|55|57|68|74|76|78|88|92))": "",
        "C07K 0*(4/|14/|16/|17/|19/)": "C07K",
    },
    ICT: {"G06F(5|7|9|": "G06F(5|7|8/|9|", "G06F(17/00|": "G06F(16/|17/00|"},
}


def biotech_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional biotechnology counts by inventor country and filing year, saving every stage.

    This is the main job. It extracts the sector, deduplicates to one key per patent, joins the registry
    records to the keys and sums their positive shares. The result is read back from the counts file.
    """
    return Inputs(spark, data_dir).run(BIOTECH).counts()


def ict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fractional ICT counts for each of the thirteen groups, with the sector total as group 0.

    Each patent is assigned to exactly one group, so the groups sum to group 0 for each country and year.
    """
    run = Inputs(spark, data_dir).run(ICT, category_column="ict_category")
    return _union_total_and_category_counts(run, "ict_category", TOTAL_CATEGORY)


def custom_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example clean energy sector from its SQL file and return total and per-category counts.

    ``scope`` is ``total`` or a category name. Patents without a category appear only in the total.
    """
    with as_file(files("inventally") / "examples" / "clean_energy.sql") as query_path:
        run = Inputs(spark, data_dir).run(
            "clean_energy", query=str(query_path), category_column="energy_class"
        )
    return _union_total_and_category_counts(run, "scope", "total")


def configured_sectors_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run biotechnology and ICT from a single configuration and return their counts.

    The sectors write to separate directories and share one registry scan. Category 0 is the sector total,
    and a patent that belongs to both sectors counts fully in each.
    """
    counts = [
        _union_total_and_category_counts(run, "ict_category", TOTAL_CATEGORY).select(
            F.lit(sector).alias("sector"), "*"
        )
        for sector, run in _run_both_sectors(spark, data_dir).items()
    ]
    return reduce(DataFrame.union, counts)


def edited_sector_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in biotechnology and ICT SQL files and an edited copy of each, then diff the counts.

    The four runs write to separate directories and share one registry scan. ``n_entered`` and ``n_left`` give
    the number of patents added to and removed from each count. Biotechnology has no groups and uses category 0.
    """
    sql_dir = create_scratch_path(spark, "sector-files")
    edits_by_version = {"shipped": {}, "edited": _SQL_EDITS}
    sector_configs = {}
    for version, edits in edits_by_version.items():
        for sector, settings in _SECTOR_CONFIGS.items():
            query_path = copy_sector_sql(
                spark,
                sector,
                join_path(sql_dir, f"{sector}_{version}.sql"),
                edits.get(sector),
            )
            sector_configs[f"{sector}_{version}"] = settings | {"query": query_path}
    runs = run_configuration(
        spark,
        {"defaults": Inputs(spark, data_dir).run_defaults(), "sectors": sector_configs},
    )

    def read_linked_records(version: str) -> DataFrame:
        biotech, ict = (
            runs[f"{name}_{version}"].linked().withColumn("sector", F.lit(name))
            for name in (BIOTECH, ICT)
        )
        return ict.unionByName(
            biotech.withColumn("ict_category", F.lit(TOTAL_CATEGORY))
        )

    renames = {
        "fractional_before": "fractional_shipped",
        "fractional_after": "fractional_edited",
    }
    return diff_linked_patents(
        *map(read_linked_records, edits_by_version), by=["sector", "ict_category"]
    ).withColumnsRenamed(renames)


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbers of keys, registry rows and category outputs recorded in each sector's manifest.

    Unmatched keys and uncounted rows are included, so that the numbers can be reconciled with the saved stages.
    """
    paths = [run.manifest_path for run in _run_both_sectors(spark, data_dir).values()]
    schema = "sector string, n_pct_unique bigint, n_registry_rows_kept bigint, categories map<string, string>"
    manifests = spark.read.json(paths, schema, multiLine=True)
    return manifests.withColumn("n_category_outputs", F.size("categories")).drop(
        "categories"
    )


def text_registry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ICT pipeline on registry text files with varying layouts and return fractional and row counts.

    The archived lines are first restored as files. Rows from all files are unioned; see
    ``registry_delivery_merge`` to have later deliveries replace earlier ones.
    """
    inputs = Inputs(spark, data_dir)
    deliveries_dir = create_scratch_path(spark, "delivered-files")
    restore_deliveries(inputs.registry_lines, deliveries_dir)
    run = inputs.run(ICT, registry=deliveries_dir, registry_format=DELIVERIES)
    return compute_fractional_counts(run.linked(), n_rows=F.count("*"))


def resumed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all international patents in a run that stops after the keys stage and then resumes.

    The resumed run skips the completed extract and keys stages, and writes only the linked rows and the counts.
    """
    settings = Inputs(spark, data_dir).settings(ALL)
    run_sector(spark, settings, until=KEYS)
    return run_sector(spark, settings, resume=True).counts()


def _run_both_sectors(spark: SparkSession, data_dir: str) -> dict[str, SavedRun]:
    return run_configuration(
        spark,
        {
            "defaults": Inputs(spark, data_dir).run_defaults(),
            "sectors": _SECTOR_CONFIGS,
        },
    )


def _union_total_and_category_counts(
    run: SavedRun, category_column: str, total_label: int | str
) -> DataFrame:
    totals = run.counts().select(F.lit(total_label).alias(category_column), "*")
    return (
        totals.union(run.category_counts())
        if run.record(COUNTS).get("n_categories")
        else totals
    )
