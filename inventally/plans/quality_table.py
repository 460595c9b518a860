"""Research table of patent-level quality scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inventally.operators.keys import sector_keys
from inventally.operators.valuation import compute_patent_measures, quality_index
from inventally.sources.files import stage_parquet
from inventally.sources.storage import join_path

QUALITY_TABLE = "patent_quality"


def write_quality_table(publications: DataFrame, out_dir: str) -> DataFrame:
    """Write the built-in sectors' scored patents under ``out_dir``, overwriting previous output, and read them back."""
    scored = quality_index(
        sector_keys(publications), compute_patent_measures(publications)
    )
    return stage_parquet(
        scored, join_path(out_dir, QUALITY_TABLE), partition_by=["sector"]
    )
