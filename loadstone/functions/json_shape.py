"""Infer the structure of arbitrarily nested JSON. Uses a UDF because Spark expressions cannot recurse."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_SHAPE_SCHEMA = "array<struct<path: string, json_type: string>>"


def json_shape(text: Column) -> Column:
    """Return the distinct paths and types in a JSON object as a canonical string, so equal shapes compare equal.

    Paths look like ``chart.result[].meta``. A number is an 'integer' if it has no fractional part
    or exponent, otherwise a 'fraction'. Input that is not a valid JSON object yields no paths.
    """
    # Parse objects as tuples of key-value pairs to preserve every value of a duplicate key.
    type_names = {
        tuple: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
        int: "integer",
        float: "fraction",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def infer_shape(json_string: str | None) -> str:
        try:
            root = json.loads(
                json_string or "",
                object_pairs_hook=tuple,
                parse_constant=reject_constant,
            )
        except (ValueError, RecursionError):
            root = None
        path_types = set()
        stack = list(root) if isinstance(root, tuple) else []
        while stack:
            path, value = stack.pop()
            path_types.add((path, type_names[type(value)]))
            if isinstance(value, tuple):
                stack.extend((f"{path}.{key}", child) for key, child in value)
            elif isinstance(value, list):
                element_types = set(map(type, value))
                path_types.update(
                    (f"{path}[]", type_names[element_type])
                    for element_type in element_types
                )
                if element_types & {tuple, list}:
                    stack.extend((f"{path}[]", child) for child in value)
        return json.dumps(
            [
                {"path": path, "json_type": json_type}
                for path, json_type in sorted(path_types)
            ]
        )

    # The helpers are nested so they are serialized with the UDF and executors need not import this package.
    @F.arrow_udf("string")
    def infer_shapes(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            (infer_shape(json_string.as_py()) for json_string in json_strings),
            json_strings.type,
        )

    return infer_shapes(text)
