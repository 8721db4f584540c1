"""Parse untrusted JSON into variants, which distinguish null from missing and strings from numbers."""

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

_END_SENTINEL = "end-of-text-5f0c1d7e9b3a4c62"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_strict(text: Column) -> Column:
    """Parse ``text`` into a variant, returning null unless the entire string is one valid JSON value.

    Spark stops parsing after the first value, so it accepts trailing garbage. To rule that out, the
    text is parsed as the first element of an array whose second element must be a sentinel.
    Whether duplicate keys are valid depends on the session config; see ``deduplicate_json_keys``.
    """
    pair = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
        "$",
        "array<variant>",
    )
    return _evaluate_once(
        pair,
        lambda arr: F.when(
            F.get(arr, 1).try_cast("string") == _END_SENTINEL, F.get(arr, 0)
        ),
    )


def deduplicate_json_keys(text: Column) -> Column:
    """Reserialize JSON, keeping the last value of each duplicate key. Return null for invalid JSON.

    This is a Python UDF, so apply it only to strings that Spark's parser has rejected.
    """

    # The helpers are nested so they are serialized with the UDF and executors need not import this package.
    def reserialize(json_string: str | None) -> str | None:
        try:
            return (
                None
                if json_string is None
                else json.dumps(json.loads(json_string), allow_nan=False)
            )
        except (ValueError, RecursionError):
            return None

    def reserialize_batch(json_strings: pa.Array) -> pa.Array:
        return pa.array(map(reserialize, json_strings.to_pylist()), json_strings.type)

    return F.arrow_udf(reserialize_batch, "string")(text)


def fit(value: Column, data_type: DataType | str) -> Column:
    """Convert a variant to ``data_type``, setting only the mismatched fields or elements to null.

    Unlike a cast, this never coerces ``true`` to 1 or 12.7 to 12. Numeric strings are accepted as numbers.
    """
    data_type = DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda element: fit(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            _as_map(value), lambda _, v: fit(v, data_type.valueType)
        )
    if isinstance(data_type, StructType):

        def build_struct(field_map: Column) -> Column:
            typed_fields = (
                fit(field_map[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return F.when(field_map.isNotNull(), F.struct(*typed_fields))

        return _evaluate_once(_as_map(value), build_struct)
    if isinstance(data_type, BooleanType):
        return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))
    if isinstance(data_type, NumericType):
        return _evaluate_once(
            value.try_cast("string"), lambda text: _parse_number(text, data_type)
        )
    return value.try_cast(data_type)


def parse_typed(text: Column, variant: Column, schema: str) -> Column:
    """Return the equivalent of ``fit(variant, schema)``, given a JSON object's raw ``text`` and parsed ``variant``.

    ``from_json`` is several times faster than converting a variant, but discards an entire array
    if one element has the wrong type. Only records it flags as corrupt fall back to ``fit``.
    """

    def recover_if_corrupt(record: Column) -> Column:
        return F.when(
            record["_misfit"].isNull(), record.dropFields("_misfit")
        ).otherwise(fit(variant, schema))

    options = {
        "columnNameOfCorruptRecord": "_misfit",
        "allowNonNumericNumbers": "false",
    }
    return _evaluate_once(
        F.from_json(text, f"{schema}, _misfit string", options), recover_if_corrupt
    )


def get_json_path(value: Column, path: str) -> Column:
    """Return the variant at a path such as ``$.chart.result[0]``, or SQL null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return _as_map(value).isNotNull()


def is_json_null(value: Column) -> Column:
    """Check whether the value is an explicit JSON ``null``, as opposed to missing."""
    return F.is_variant_null(value)


def has_content(value: Column) -> Column:
    """Check whether the value is a non-empty string, array or object."""
    text = F.to_json(value)
    return F.coalesce(
        F.left(text, F.lit(1)).isin('"', "[", "{") & ~text.isin('""', "[]", "{}"),
        F.lit(False),
    )


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def _parse_number(text: Column, data_type: NumericType) -> Column:
    if isinstance(data_type, IntegralType):
        decimal_value = text.try_cast("decimal(38,18)")
        return F.when(
            text.rlike(_NUMBER_PATTERN) & (decimal_value % 1 == 0),
            decimal_value.try_cast(data_type),
        )
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``value`` bound to a lambda variable, so repeated references evaluate it only once."""
    return F.get(F.transform(F.array(value), func), 0)
