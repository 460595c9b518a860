"""Load the inputs, quarantining invalid rows instead of dropping them.

Publications and the registry are each read once, and valid and invalid rows are written in a single pass to the
``quarantined=false`` and ``quarantined=true`` partitions. Rows are not shuffled, so a skewed authority or status
is still written by all tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventally.functions.countries import is_country_code
from inventally.functions.text import non_empty
from inventally.operators.counting import aggregate_country_shares
from inventally.operators.deliveries import delivered_rows, parse_lines
from inventally.operators.registry import validate_registry
from inventally.operators.sectors import IPC_CODES
from inventally.plans.registry_input import write_rejects
from inventally.schemas import PUBLICATIONS_SCHEMA, REGISTRY_COLUMNS, require_schema
from inventally.session import get_shuffle_partitions
from inventally.sources.files import stage_parquet
from inventally.sources.storage import join_path

NO_NUMBER = "no_number"
BAD_AUTHORITY = "bad_authority"


def load_publications(publications: DataFrame, out_dir: str) -> DataFrame:
    """Write publications to ``out_dir/publications``, partitioned by authority, overwriting any previous load.

    Returns the written data. ``destination`` is the authority, or the quarantine reason.
    """
    destination = (
        F.when(non_empty("publication_number").isNull(), NO_NUMBER)
        .when(~is_country_code("country_code"), BAD_AUTHORITY)
        .otherwise(F.col("country_code"))
    )
    routed = (
        require_schema(publications, PUBLICATIONS_SCHEMA, "The publications table")
        .withColumn("destination", destination)
        .withColumn("quarantined", F.col("destination").isin(NO_NUMBER, BAD_AUTHORITY))
    )
    return stage_parquet(
        routed, join_path(out_dir, "publications"), ["quarantined", "destination"]
    )


def summarize_load(loaded: DataFrame) -> DataFrame:
    """Count rows, distinct publication numbers, codes and undated rows per ``load_publications`` destination."""
    return loaded.groupBy("destination").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(non_empty("publication_number")).alias("n_numbers"),
        F.sum(F.coalesce(F.array_size(F.array_compact(IPC_CODES)), F.lit(0))).alias(
            "n_codes"
        ),
        F.count_if(F.coalesce("filing_date", F.lit(0)) == 0).alias("n_undated"),
    )


def load_registry(registry: DataFrame, out_dir: str) -> DataFrame:
    """Write the raw registry to ``out_dir/registry``, partitioned by validation status, and return the written data."""
    return stage_parquet(
        validate_registry(registry),
        join_path(out_dir, "registry"),
        ["quarantined", "status"],
    )


def summarize_validation(loaded: DataFrame) -> DataFrame:
    """Count rows per validation status in the output of ``load_registry``."""
    return loaded.groupBy("status", "quarantined").agg(F.count("*").alias("n_rows"))


def load_country_shares(records: DataFrame, table: str) -> DataFrame:
    """Save each country's share of each patent as a catalog table, bucketed by patent, and return it.

    The table can replace the clean records wherever only shares are summed, so any number of sectors
    can be counted without shuffling the registry again.
    """
    spark = records.sparkSession
    n_buckets = get_shuffle_partitions(spark)
    shares = (
        aggregate_country_shares(records)
        .select(*REGISTRY_COLUMNS)
        .repartition(n_buckets, "pct_nbr")
    )
    shares.write.mode("overwrite").bucketBy(n_buckets, "pct_nbr").saveAsTable(
        table, "parquet"
    )
    return spark.table(table)


def load_deliveries(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse an archive of delivered lines into ``out_dir``, report the rejects, and return the raw rows."""
    parsed = stage_parquet(
        parse_lines(lines.select("file_name", "line_no", "line_text")),
        join_path(out_dir, "lines"),
    )
    write_rejects(parsed, out_dir)
    return delivered_rows(parsed)
