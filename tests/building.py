"""Helpers for building input rows and converting them to DataFrames and Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inventally.schemas import PUBLICATIONS_SCHEMA

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

_TEXT = pa.string()
_LONG = pa.int64()
_MOMENT = pa.timestamp("us", "UTC")
_PUBLICATIONS_ARROW_SCHEMA = to_arrow_schema(PUBLICATIONS_SCHEMA)
_CHANGE_FEED_COLUMNS = (
    "publication_number",
    "country_code",
    "filing_date",
    "ipc",
    "inventor_harmonized",
)


def _make_string_fields(names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, _TEXT) for name in names.split()]


SCHEMAS = {
    "publications": _PUBLICATIONS_ARROW_SCHEMA,
    "registry": pa.schema(
        [
            ("appln_id", _LONG),
            *_make_string_fields(
                "pct_nbr intl_appln_nr inv_name address reg_code ctry_code reg_share inv_share"
            ),
        ]
    ),
    "registry_lines": pa.schema(
        [
            *_make_string_fields("file_name line_text"),
            ("line_no", _LONG),
            ("delivered_at", _MOMENT),
        ]
    ),
    "publication_changes": pa.schema(
        [
            ("change_id", _LONG),
            ("change_type", _TEXT),
            ("changed_at", _MOMENT),
            ("received_at", _MOMENT),
        ]
        + [_PUBLICATIONS_ARROW_SCHEMA.field(name) for name in _CHANGE_FEED_COLUMNS]
    ),
    "sector_rules": pa.schema(
        [
            ("rule_id", _LONG),
            *_make_string_fields("sector category subclass group_prefix"),
        ]
        + [("skip_zeros", pa.bool_()), ("is_exclusion", pa.bool_())]
    ),
    "bloc_members": pa.schema(
        [
            *_make_string_fields("bloc ctry_code"),
            ("from_year", pa.int32()),
            ("to_year", pa.int32()),
        ]
    ),
    "inventor_regions": pa.schema(
        _make_string_fields("reg_code reg_name up_reg_code ctry_code")
    ),
}


def make_publication(
    number,
    date=20100415,
    codes=("C12N15/09",),
    countries=("US",),
    authority="WO",
    **extra_fields,
) -> dict:
    """Build a ``publications`` row. Defaults to a biotechnology publication."""
    return {
        "publication_number": number,
        "country_code": authority,
        "filing_date": date,
        "ipc": None if codes is None else [{"code": code} for code in codes],
        "inventor_harmonized": (
            None
            if countries is None
            else [{"country_code": country} for country in countries]
        ),
        **extra_fields,
    }


def record(patent_number, country="US", share="1", **extra_fields) -> dict:
    """Build a ``registry`` row."""
    return {
        "pct_nbr": patent_number,
        "ctry_code": country,
        "inv_share": share,
        **extra_fields,
    }


def change(
    change_id, hour, number, kind="upsert", delay=1, **publication_fields
) -> dict:
    """Build a ``publication_changes`` row, changed ``hour`` hours into 2025 and received ``delay`` hours later."""
    payload = (
        {"publication_number": number}
        if kind == "delete"
        else make_publication(number, **publication_fields)
    )
    timestamps = {
        "changed_at": BASE_TIMESTAMP + timedelta(hours=hour),
        "received_at": BASE_TIMESTAMP + timedelta(hours=hour + delay),
    }
    return {"change_id": change_id, "change_type": kind, **timestamps, **payload}


def make_delivery(file_name, *lines, hour=0) -> list[dict]:
    """Build the ``registry_lines`` rows for one delivered file."""
    delivered_at = BASE_TIMESTAMP + timedelta(hours=hour)
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def rule(
    rule_id, sector, category, subclass, prefix="", skip_zeros=False, is_exclusion=False
) -> dict:
    """Build a ``sector_rules`` row."""
    values = rule_id, sector, category, subclass, prefix, skip_zeros, is_exclusion
    return dict(zip(SCHEMAS["sector_rules"].names, values, strict=True))


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from the rows are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows.get(name, ())), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
