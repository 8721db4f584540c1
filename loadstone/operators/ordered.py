"""Lag, lead and running sums over skewed groups that may be too large for one task.

A regular window sorts each group in a single task. This module detects hot groups by sampling,
range-partitions them into slices at the sampled rows, and runs the window per group and slice. One
summary row per slice carries values across boundaries. Sampling affects load balance, never the result.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadstone.functions.arrays import count_up_to
from loadstone.session import get_shuffle_partitions

SAMPLED_ROWS_PER_TASK = 32
MAX_SAMPLED_ROWS = 50_000

# A group with this many sampled rows would fill about a quarter of a task on its own.
MIN_HOT_GROUP_ROWS = 8


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order_by``, which must have no ties.

    Each mapping goes from output column name to expression. ``previous`` (lag) and ``following``
    (lead) are null at group boundaries, and ``running_sums`` include the current row. ``df`` is
    scanned several times, so truncate its lineage first if it is expensive to compute.
    """
    sort_key = F.struct(*order_by)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    group_window = Window.partitionBy("_group").orderBy("_slice")

    # Per output column: its slice-local value, the slice summary, the carry from other slices, and the final value.
    local_exprs = {}
    summary_exprs = []
    carry_exprs = []
    final_exprs = {}
    for exprs, offset_fn, boundary_agg in (
        (previous, F.lag, F.max_by),
        (following, F.lead, F.min_by),
    ):
        for name, value in (exprs or {}).items():
            local_exprs[name] = offset_fn(value).over(slice_window)
            summary_exprs.append(boundary_agg(value, sort_key).alias(name))
            carry_exprs.append(offset_fn(name).over(group_window).alias(name))
            final_exprs[name] = F.when(
                offset_fn("_slice").over(slice_window).isNull(), F.col("_carry")[name]
            ).otherwise(local_exprs[name])
    for name, value in (running_sums or {}).items():
        local_exprs[name] = F.coalesce(
            F.sum(value).over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
            F.lit(0),
        )
        summary_exprs.append(F.sum(value).alias(name))
        carry_exprs.append(
            F.sum(name)
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
        )
        final_exprs[name] = local_exprs[name] + F.coalesce(
            F.col("_carry")[name], F.lit(0)
        )

    slice_plan = _plan_hot_group_slices(df, keys, order_by)
    if slice_plan is None:
        return df.withColumn("_slice", F.lit(0)).withColumns(local_exprs).drop("_slice")
    is_hot, slice_index = slice_plan
    sliced_df = df.withColumns(
        {"_group": F.struct(*keys), "_slice": F.when(is_hot, slice_index).otherwise(0)}
    )
    summary_df = sliced_df.where(is_hot).groupBy("_group", "_slice").agg(*summary_exprs)
    carry_df = summary_df.select(
        "_group", "_slice", F.struct(*carry_exprs).alias("_carry")
    )
    result_df = sliced_df.join(
        F.broadcast(carry_df), ["_group", "_slice"], "left"
    ).withColumns(final_exprs)
    return result_df.drop("_group", "_slice", "_carry")


def _plan_hot_group_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return expressions for a row's hot-group flag and slice index, or ``None`` if there are no hot groups."""
    group_hash = F.xxhash64(*keys)
    sort_key = F.struct(*keys, *order_by)
    sample_size = min(
        SAMPLED_ROWS_PER_TASK * get_shuffle_partitions(df.sparkSession),
        MAX_SAMPLED_ROWS,
    )
    sample_df = df.select(*keys, *order_by).sample(
        sample_size / max(df.count(), sample_size), seed=1
    )
    samples = sample_df.select(
        group_hash,
        F.to_json(sort_key, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}),
    ).collect()

    hot_groups = {
        key
        for key, count in Counter(key for key, _ in samples).items()
        if count >= MIN_HOT_GROUP_ROWS
    }
    if not hot_groups:
        return None
    json_boundaries = [boundary for key, boundary in samples if key in hot_groups]
    boundaries = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(json_boundaries)}]"), ArrayType(sample_df.schema)
        )
    )
    return group_hash.isin(sorted(hot_groups)), count_up_to(
        boundaries, len(json_boundaries), sort_key
    )
