"""Readers for Parquet and catalog input tables."""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventally.schemas import REGISTRY_COLUMNS, require_columns
from inventally.sources.keyed import KeyedTable
from inventally.sources.storage import get_file_size_and_mtime, join_path
from inventally.sources.versions import VersionedTables

CATALOG_PREFIX, STORE_PREFIX = "table:", "store:"
# Name of the table that holds a store's current rows.
STORE_RECORDS_TABLE = "records"

_MAX_SINGLE_FILE_LOOKUPS = 32


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet file or directory, a catalog table (``table:NAME``) or a merged store (``store:FOLDER``)."""
    if source.startswith(STORE_PREFIX):
        version = VersionedTables(spark, source.removeprefix(STORE_PREFIX)).current()
        return KeyedTable.stored_in(version, STORE_RECORDS_TABLE).read(version)
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(source)


def scan_publications(spark: SparkSession, source: str) -> DataFrame:
    """Read the nested publications table: one row per published document."""
    required_columns = ("publication_number", "country_code", "filing_date")
    return require_columns(
        scan_table(spark, source), required_columns, f"The publications table {source}"
    )


def compute_source_fingerprint(df: DataFrame, source: str) -> str:
    """Return a digest that changes when a table's input files change, or a random value if it has none.

    The digest covers file names, sizes and modification times; no file is opened. For tables with many
    files, the executors list the files under ``source``.
    """
    spark = df.sparkSession
    input_files = sorted(df.inputFiles())
    if not input_files:
        return uuid.uuid4().hex
    if source.startswith(STORE_PREFIX):
        signature = "a store never rewrites a file"
    elif len(input_files) <= _MAX_SINGLE_FILE_LOOKUPS:
        signature = [get_file_size_and_mtime(spark, uri) for uri in input_files]
    else:
        location = (
            _get_catalog_location(spark, source)
            if source.startswith(CATALOG_PREFIX)
            else source
        )
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(location or input_files)
        )
        signature = listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    return hashlib.sha256(
        "\n".join([*input_files, str(signature)]).encode()
    ).hexdigest()


def _get_catalog_location(spark: SparkSession, source: str) -> str | None:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)",
        {"name": source.removeprefix(CATALOG_PREFIX)},
    )
    location_rows = details.filter(F.col("col_name") == "Location").tail(1)
    return location_rows[0].data_type if location_rows else None


class PatentTables:
    """Input tables stored in one directory, each as ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return join_path(self._folder, f"{name}.parquet")

    def _scan(self, name: str, *required_columns: str) -> DataFrame:
        return require_columns(
            scan_table(self._spark, self.path(name)),
            required_columns,
            f"The table {self.path(name)}",
        )

    @cached_property
    def publications(self) -> DataFrame:
        """One row per published document."""
        return scan_publications(self._spark, self.path("publications"))

    @cached_property
    def registry(self) -> DataFrame:
        """The raw inventor registry: one row per patent, inventor and region."""
        return self._scan("registry", *REGISTRY_COLUMNS)

    @cached_property
    def registry_lines(self) -> DataFrame:
        """The archive of registry deliveries: one row per line of each text file."""
        return self._scan("registry_lines", "file_name", "line_no", "line_text")

    @cached_property
    def publication_changes(self) -> DataFrame:
        """The change feed of new, corrected and withdrawn publications."""
        return self._scan(
            "publication_changes",
            "change_id",
            "change_type",
            "changed_at",
            "publication_number",
        )

    @cached_property
    def sector_rules(self) -> DataFrame:
        """User-defined sectors: one row per code rule."""
        columns = (
            "rule_id",
            "sector",
            "category",
            "subclass",
            "group_prefix",
            "skip_zeros",
            "is_exclusion",
        )
        return self._scan("sector_rules", *columns)

    @cached_property
    def bloc_members(self) -> DataFrame:
        """User-defined country blocs: one row per membership period."""
        return self._scan("bloc_members", "bloc", "ctry_code", "from_year", "to_year")

    @cached_property
    def inventor_regions(self) -> DataFrame:
        """The mapping from registry regions to their parent regions."""
        return self._scan("inventor_regions", "reg_code", "up_reg_code")
