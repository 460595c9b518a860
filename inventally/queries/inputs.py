"""Input tables and helpers shared by the queries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from inventally.operators.counting import count_patents, join_country_shares
from inventally.operators.keys import sector_keys
from inventally.operators.registry import clean_registry
from inventally.plans.saved_run import COUNTS, SavedRun
from inventally.plans.sector_run import run_sector
from inventally.plans.settings import RunSettings
from inventally.sources.scratch import create_scratch_path
from inventally.sources.storage import join_path
from inventally.sources.tables import PatentTables


class Inputs(PatentTables):
    """Access to the tables in ``data_dir`` and to the built-in sectors' pipeline stages as lazy DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.spark = spark

    def records(self) -> DataFrame:
        """Return the cleaned registry records."""
        return clean_registry(self.registry)

    def keys(self, *sectors: str) -> DataFrame:
        """Return the patent keys, with one row per sector and patent."""
        return sector_keys(self.publications, sectors)

    def stakes(self, *sectors: str) -> DataFrame:
        """Return the country shares, with one row per sector, patent and credited country."""
        return join_country_shares(self.records(), self.keys(*sectors))

    def counts(self, sector: str) -> DataFrame:
        """Compute fractional counts for one sector."""
        return count_patents(self.records(), self.keys(sector))

    def counts_by_sector(self, *sectors: str) -> DataFrame:
        """Compute fractional counts grouped by sector."""
        return count_patents(self.records(), self.keys(*sectors), by=["sector"])

    def run_defaults(self) -> dict[str, str]:
        """Return default settings for a run that reads these tables and writes to a new scratch directory."""
        run_dir = create_scratch_path(self.spark, "run")
        return {
            "publications": self.path("publications"),
            "registry": self.path("registry"),
            "out_dir": join_path(run_dir, "output"),
            "cache_dir": join_path(run_dir, "cache"),
        }

    def settings(self, sector: str, **overrides: Any) -> RunSettings:
        """Build a sector's run settings from ``run_defaults`` and any overrides."""
        return RunSettings(sector=sector, **{**self.run_defaults(), **overrides})

    def run(self, sector: str, until: str = COUNTS, **overrides: Any) -> SavedRun:
        """Run a sector's pipeline through the ``until`` stage, saving each stage's output."""
        return run_sector(self.spark, self.settings(sector, **overrides), until=until)
