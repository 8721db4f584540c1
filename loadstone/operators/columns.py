"""Selecting columns, dropping columns and filling nulls."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loadstone.functions.names import columns_by_name, named
from loadstone.functions.temporal import time_literal, to_utc_datetime


def resolve_field(df: DataFrame, name: str) -> StructField:
    """Return the schema field that matches ``name`` case-insensitively, with its original casing."""
    for field in df.schema:
        if field.name.lower() == name.lower():
            return field
    raise ValueError(f"there is no column {name} among {df.columns}")


def project(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Select the given columns in order, or all columns by default."""
    return df.select(*columns_by_name(df.columns if columns is None else columns))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the given columns. Missing names are ignored, and all columns sharing a given name are dropped."""
    return df.drop(*names)


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str | int | float | bool]
) -> DataFrame:
    """Fill nulls in each named column with its default. Empty strings and NaN are left unchanged."""
    field_defaults = [
        (resolve_field(df, name), value) for name, value in defaults.items()
    ]
    return df.withColumns(
        {
            field.name: F.coalesce(named(field.name), F.lit(value).cast(field.dataType))
            for field, value in field_defaults
        }
    )


def fill_timestamp(
    df: DataFrame, column: str, as_of: datetime | None = None
) -> DataFrame:
    """Fill nulls in a time column with ``as_of`` (default: now), preserving the column's type."""
    field = resolve_field(df, column)
    return df.withColumn(
        field.name,
        F.coalesce(
            named(field.name), time_literal(to_utc_datetime(as_of), field.dataType)
        ),
    )
