"""Equi-joins that handle data skew caused by hot keys.

Adaptive query execution (AQE) splits skewed partitions on the preserved side of a join, which is
enough for ``lookup_join``. It cannot split the right side of a left join; ``salted_join`` can.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from loadstone.functions.names import columns_by_name, any_null
from loadstone.session import get_shuffle_partitions
from loadstone.workspace import cached

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 50

# A key is hot if it reaches this fraction of an average task's rows, so there are at most four hot keys per task.
# Its salt buckets are small enough that several can hash to the same task without causing skew.
HOT_KEY_TASK_FRACTION = 0.25
SPLITS_PER_TASK = 16


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Lazily join ``df`` to a lookup table with one row per key, letting AQE split hot keys in ``df``.

    AQE splits a skewed join only if both sides come directly from a shuffle. A table that was just
    aggregated by the join keys does not, so their hash is added as a join key to force one.
    """
    key_hash = _join_key_hash(df, lookup, keys)
    if key_hash is None:
        return df.join(lookup, list(keys), how)
    df, lookup = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return df.join(lookup, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left ``left.join(right, keys, how)``, salting hot keys on either side.

    Hot keys are detected by eagerly sampling the key columns. Their rows are salted by a hash of
    the row content, which is deterministic across task retries, and the matching rows on the other
    side are replicated once per salt. Sampling affects only partition balance, never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    join_keys = list(keys)
    key_hash = _join_key_hash(left, right, keys)
    if key_hash is None:
        return left.join(right, join_keys, how)

    salt_counts = _build_salt_counts(
        {"left": left, "right": right.where(~any_null(keys))}, key_hash
    )
    if "left" in salt_counts:
        left = _add_salt(left, salt_counts["left"], "_left_salt")
        right = _explode_salts(right, salt_counts["left"], "_left_salt")
        join_keys.append("_left_salt")
    if "right" not in salt_counts:
        return left.join(right, join_keys, how).drop("_left_salt")

    # A key that is hot on the right always has a match, so unmatched replicas of its left rows are dropped.
    left = _explode_salts(left, salt_counts["right"], "_right_salt")
    right = _add_salt(right, salt_counts["right"], "_right_salt")
    joined = left.join(
        right.withColumn("_met", F.lit(True)), [*join_keys, "_right_salt"], how
    )
    return joined.where(F.col("_met") | (salt_counts["right"] == 1)).drop(
        "_left_salt", "_right_salt", "_met"
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.lit(0), *columns_by_name(hashable_columns))


def _join_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Return a hash that is equal for matching join keys, or ``None`` for unsupported types (e.g. string vs. numeric)."""
    left_keys = left.select(*columns_by_name(keys))
    right_keys = right.select(*columns_by_name(keys))
    for fields in zip(left_keys.schema, right_keys.schema):
        left_type, right_type = (field.dataType for field in fields)
        binary_comparable = (
            left_type == right_type and "collate" not in left_type.simpleString()
        )
        if not binary_comparable and not all(
            isinstance(dtype, (IntegralType, DecimalType))
            for dtype in (left_type, right_type)
        ):
            return None
    widened_schema = left_keys.union(right_keys).schema
    return F.xxhash64(
        *(
            key.cast(field.dataType)
            for key, field in zip(columns_by_name(keys), widened_schema)
        )
    )


def _build_salt_counts(
    sides: Mapping[str, DataFrame], key_hash: Column
) -> dict[str, Column]:
    """For each side with hot keys, build an expression mapping the join key to its salt count (a power of two)."""
    samples = (
        df.select(F.lit(side).alias("side"), key_hash.alias("key")).sample(
            SAMPLE_FRACTION, seed=0
        )
        for side, df in sides.items()
    )
    with cached(
        reduce(DataFrame.union, samples).groupBy("side", "key").count()
    ) as key_counts:
        rows_per_task = (
            key_counts.agg(F.sum("count")).first()[0] or 0
        ) / get_shuffle_partitions(key_counts.sparkSession)
        hot_keys = key_counts.where(
            F.col("count")
            >= max(HOT_KEY_TASK_FRACTION * rows_per_task, MIN_SAMPLED_ROWS)
        ).collect()

    keys_by_salt_count = defaultdict(list)
    for side, key, sample_count in hot_keys:
        keys_by_salt_count[
            side,
            2 ** math.ceil(math.log2(SPLITS_PER_TASK * sample_count / rows_per_task)),
        ].append(key)
    salt_counts: dict[str, Column] = {}
    for (side, salt_count), keys in keys_by_salt_count.items():
        when = salt_counts[side].when if side in salt_counts else F.when
        salt_counts[side] = when(key_hash.isin(keys), salt_count)
    return {side: case_expr.otherwise(1) for side, case_expr in salt_counts.items()}


def _add_salt(df: DataFrame, salt_count: Column, salt_column: str) -> DataFrame:
    return df.withColumn(salt_column, F.pmod(row_hash(df), salt_count).cast("int"))


def _explode_salts(df: DataFrame, salt_count: Column, salt_column: str) -> DataFrame:
    return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1)))
