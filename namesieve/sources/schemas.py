"""Schema validation for the tables that jobs depend on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import CharType, StringType, StructType, VarcharType

# Prefix that identifies a location as a catalog table rather than a path.
CATALOG_SCHEME = "catalog:"

_TEXT_TYPES = (StringType, VarcharType, CharType)


class SchemaError(ValueError):
    """A table is missing a required column or has an extra column that the job would drop."""


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a `StructType` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(
        *[col(field.name).cast(field.dataType.simpleString()) for field in schema]
    )


def require_text_columns(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Return `df`, raising `SchemaError` if any of `columns` is missing or not a text type."""
    text_columns = {
        field.name for field in df.schema if isinstance(field.dataType, _TEXT_TYPES)
    }
    for column in columns:
        if column not in text_columns:
            raise SchemaError(f"{table} has no text column {column!r}")
    return df


def require_columns(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Return `df` in schema column order, raising `SchemaError` if the columns do not match."""
    text_columns = [
        field.name for field in schema if isinstance(field.dataType, _TEXT_TYPES)
    ]
    if set(require_text_columns(df, table, *text_columns).columns) != set(schema.names):
        raise SchemaError(
            f"{table} has the columns {df.columns} instead of {schema.names}"
        )
    return df.select(*schema.names)
