"""Run the pipeline for all sectors in a rule table at once, with a single join to the registry."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.functions.text import folder_name, slugify
from inventally.functions.values import is_positive
from inventally.operators.counting import roll_up_counts, sort_counts
from inventally.operators.rules import build_rule_sector_keys
from inventally.operators.sectors import filter_classified
from inventally.schemas import COUNTS_COLUMNS
from inventally.sources.files import (
    CATEGORY_PARTITION_COLUMN,
    category_folder,
    sink_by_category,
    sink_csv,
    sink_json,
)
from inventally.sources.scratch import materialize
from inventally.sources.storage import join_path

SECTOR_FOLDER = "sector_name"


class RuleRun:
    """The keys and counts of every sector in ``rules``, computed once and written on demand."""

    def __init__(self, publications: DataFrame, records: DataFrame, rules: DataFrame):
        self._sectors = rules.select("sector").distinct()
        self._keys = materialize(
            build_rule_sector_keys(publications, rules).select(
                "sector", "category", "pct_nbr", "filing_year"
            ),
            "rule-keys",
        )
        # Null out uncounted shares instead of dropping their records, because the manifest reports all linked rows.
        share = F.col("inv_share")
        country_shares = records.groupBy(
            "pct_nbr", F.col("ctry_code").alias("inventor_country")
        ).agg(
            F.sum(F.when(is_positive(share), share)).alias("stake"),
            F.count("*").alias("n_rows"),
        )
        self._cells = materialize(
            country_shares.join(self._keys, "pct_nbr")
            .groupBy("sector", "category", "inventor_country", "filing_year")
            .agg(
                F.sum("stake").alias("fractional_patents"),
                F.sum("n_rows").alias("n_rows"),
            ),
            "rule-cells",
        )
        self._counted = self._cells.dropna(subset=list(COUNTS_COLUMNS))

    def write_counts(self, out_dir: str) -> DataFrame:
        """Write the counts as CSV partitioned by sector, and return them as read back from storage.

        Also write one JSON line per sector to ``manifest``, with its path, key count and linked row count.
        """
        path = join_path(out_dir, "counts")
        counts = _with_sector_partition(roll_up_counts(self._counted, by=["sector"]))
        written = sink_csv(
            sort_counts(counts, by=[SECTOR_FOLDER]), path, [SECTOR_FOLDER]
        )

        key_counts = self._keys.groupBy("sector").agg(
            F.count("*").alias("n_pct_unique")
        )
        linked_counts = self._cells.groupBy("sector").agg(
            F.sum("n_rows").alias("n_registry_rows_kept")
        )
        paths = (
            self._counted.select("sector")
            .distinct()
            .withColumn("counts", _sector_path(path))
        )
        manifest = self._sectors.withColumn(
            "run_utc", F.lit(datetime.now(UTC).isoformat())
        )
        for sector_metadata in (key_counts, linked_counts, paths):
            manifest = manifest.join(sector_metadata, "sector", "left")
        sink_json(manifest.fillna(0), join_path(out_dir, "manifest"))
        return written.drop(SECTOR_FOLDER)

    def write_categories(self, out_dir: str) -> DataFrame:
        """Write CSV partitioned by sector and category slug, and return the rows as read back from storage.

        Also write one JSON line per sector and category to ``category_paths``, with its partition path.
        """
        path = join_path(out_dir, "categories")
        category = F.col("category")
        classified = filter_classified(self._counted, "category")
        counts = classified.select(
            "sector", category, slugify(category).alias("slug"), *COUNTS_COLUMNS
        )
        written = sink_by_category(
            _with_sector_partition(counts), path, within=[SECTOR_FOLDER]
        )

        partition_dir = F.concat(
            _sector_path(path),
            F.lit(f"/{CATEGORY_PARTITION_COLUMN}="),
            category_folder(category),
        )
        paths = (
            classified.select("sector", category)
            .distinct()
            .withColumn("path", partition_dir)
        )
        sink_json(paths, join_path(out_dir, "category_paths"))
        return written.drop(SECTOR_FOLDER, CATEGORY_PARTITION_COLUMN)


def _with_sector_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(SECTOR_FOLDER, folder_name("sector"))


def _sector_path(root: str) -> Column:
    return F.concat(F.lit(f"{root}/{SECTOR_FOLDER}="), folder_name("sector"))
