"""Collection literals and binary search over array columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map that Spark constant-folds into one literal; ``lit`` creates an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_up_to(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of ``length`` elements, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    strides = [1 << bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(collection_literal(strides, "array<int>"), F.lit(0), advance)
