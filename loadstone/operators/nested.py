"""Flattening structs, parallel arrays and JSON strings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.json_values import (
    as_text,
    fit,
    get_json_path,
    parse_strict,
    deduplicate_json_keys,
)
from loadstone.functions.names import columns_by_name, named


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, wrapped in a generator so that downstream filters cannot inline and re-evaluate it."""
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def expand_struct(
    df: DataFrame, column: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace a struct column, at the same position, with the given fields (default: all)."""
    field_columns = [
        named(column)[field].alias(field)
        for field in fields or df.schema[column].dataType.names
    ]
    index = df.columns.index(column)
    return df.select(
        *columns_by_name(df.columns[:index]),
        *field_columns,
        *columns_by_name(df.columns[index + 1 :])
    )


def explode_nested(
    df: DataFrame, path: str, alias: str, position_as: str | None = None
) -> DataFrame:
    """Explode the array at a dotted ``path`` into one row per element. Null and empty arrays produce no rows."""
    return df.select("*", _explode_array(F.col(path), alias, position_as))


def zip_to_rows(
    df: DataFrame,
    columns: Sequence[str],
    keep_incomplete: bool = False,
    position_as: str | None = None,
) -> DataFrame:
    """Zip and explode parallel arrays into one row per position, padding shorter arrays with null.

    A row is dropped if any of its arrays is null, unless ``keep_incomplete`` is set, which treats
    null arrays as empty.
    """
    arrays = [
        (
            F.coalesce(named(name), F.array()).alias(name)
            if keep_incomplete
            else named(name)
        )
        for name in columns
    ]
    other_columns = columns_by_name(name for name in df.columns if name not in columns)
    return expand_struct(
        df.select(
            *other_columns,
            _explode_array(F.arrays_zip(*arrays), "_values", position_as)
        ),
        "_values",
    )


def parse_json(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Parse a JSON string into a variant column, or null if invalid. Duplicate keys keep their last value."""
    parsed_df = compute_once(df, "_parsed", parse_strict(named(column)))
    deduplicated = deduplicate_json_keys(
        F.when(F.col("_parsed").isNull(), named(column))
    )
    variant = F.coalesce("_parsed", F.try_parse_json("_respelled"))
    return compute_once(
        parsed_df.withColumn("_respelled", deduplicated), alias, variant
    ).drop("_parsed", "_respelled")


def filter_json(
    df: DataFrame, column: str, path: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows whose JSON is valid and whose variant at ``path`` satisfies ``predicate``."""
    return (
        parse_json(df, column, "_json")
        .where(predicate(get_json_path(F.col("_json"), path)))
        .drop("_json")
    )


def unwrap_json(
    df: DataFrame, column: str, path: str, schema: str = "variant"
) -> DataFrame:
    """Replace a JSON string with its value at ``path``, typed as ``schema``. Mismatched values become null."""
    extracted_df = compute_once(
        parse_json(df, column, "_json"),
        "_part",
        fit(get_json_path(F.col("_json"), path), schema),
    )
    return extracted_df.withColumn(column, F.col("_part")).drop("_json", "_part")


def key_json(df: DataFrame, column: str, key_path: str) -> DataFrame:
    """Replace a variant column with ``key`` (the string at ``key_path``) and ``json`` (the full serialized value)."""
    document = named(column)
    return df.withColumns(
        {"key": as_text(get_json_path(document, key_path)), "json": F.to_json(document)}
    ).drop(column)


def _explode_array(array: Column, alias: str, position_as: str | None) -> Column:
    return (
        F.posexplode(array).alias(position_as, alias)
        if position_as
        else F.explode(array).alias(alias)
    )
