"""Table schemas and name-based schema validation for inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

_PARTIES_TYPE = ArrayType(
    StructType().add("name", StringType()).add("country_code", StringType())
)

PUBLICATIONS_SCHEMA = (
    StructType()
    .add("publication_number", StringType())
    .add("application_number", StringType())
    .add("pct_number", StringType())
    .add("country_code", StringType())
    .add("filing_date", LongType())
    .add("publication_date", LongType())
    .add("title", StringType())
    .add(
        "ipc",
        ArrayType(
            StructType().add("code", StringType()).add("inventive", BooleanType())
        ),
    )
    .add("inventor_harmonized", _PARTIES_TYPE)
    .add("assignee_harmonized", _PARTIES_TYPE)
    .add("priority_numbers", ArrayType(StringType()))
    .add("cited_numbers", ArrayType(StringType()))
)

# Each change carries the full after-image of the columns that determine sectors and keys.
PUBLICATION_CHANGES_SCHEMA = (
    StructType()
    .add("change_id", LongType())
    .add("change_type", StringType())
    .add("changed_at", TimestampType())
    .add("received_at", TimestampType())
    .add(PUBLICATIONS_SCHEMA["publication_number"])
    .add(PUBLICATIONS_SCHEMA["country_code"])
    .add(PUBLICATIONS_SCHEMA["filing_date"])
    .add(PUBLICATIONS_SCHEMA["ipc"])
    .add(PUBLICATIONS_SCHEMA["inventor_harmonized"])
)

EXTRACT_COLUMNS = ("publication_number", "filing_date")
REGISTRY_COLUMNS = ("pct_nbr", "ctry_code", "inv_share")
COUNTS_COLUMNS = ("inventor_country", "filing_year", "fractional_patents")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise ``SchemaError`` listing the missing ones."""
    required = list(columns)
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{input_name} must have the columns {', '.join(required)}; it lacks {', '.join(missing)}"
        )
    return df


def require_schema(df: DataFrame, expected: StructType, input_name: str) -> DataFrame:
    """Validate columns and nested fields by name, then select the expected columns in schema order."""
    mismatches = list(_find_schema_mismatches(df.schema, expected, ""))
    if mismatches:
        raise SchemaError(
            f"{input_name} does not fit its schema: {'; '.join(mismatches)}"
        )
    return df.select(*expected.names)


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual != expected and not (
        isinstance(expected, LongType) and isinstance(actual, IntegralType)
    ):
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
