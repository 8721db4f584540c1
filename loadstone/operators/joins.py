"""Joins and unions that match columns by name."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from loadstone.operators.columns import drop_columns
from loadstone.operators.skew import salted_join


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    drop: Sequence[str] = (),
    right_prefix: str | None = None,
    *,
    salted: bool = False,
) -> DataFrame:
    """Left outer equi-join that returns the join keys, the other left columns, then the other right columns.

    Null keys never match, and duplicate right keys fan out their left rows. The ``drop`` columns are
    removed from both sides before the shuffle. Other non-key columns on both sides get ``right_prefix``
    on the right; without a prefix this is an error, because duplicate column names cannot be written.

    The join is lazy, filters are pushed down to both scans, and AQE splits skewed left keys. For
    skew on the right side, set ``salted``, which eagerly samples both sides.
    """
    left, right = drop_columns(left, drop), drop_columns(right, drop)
    left_value_columns = {name.lower() for name in left.columns} - {
        key.lower() for key in keys
    }
    collisions = [name for name in right.columns if name.lower() in left_value_columns]
    if collisions and not right_prefix:
        raise ValueError(
            f"both sides have the columns {collisions}: drop them or give a right_prefix"
        )
    right = right.withColumnsRenamed(
        {name: f"{right_prefix}{name}" for name in collisions}
    )
    return (
        salted_join(left, right, keys, "left")
        if salted
        else left.join(right, list(keys), "left")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
