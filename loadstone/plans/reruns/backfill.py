"""Date-range backfills and the daily tables built with them."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.temporal import date_range
from loadstone.operators.periods import (
    DAY_COLUMN,
    assign_day,
    assign_interval,
    filter_time_range,
)
from loadstone.plans.changes.feed import deduplicate_changes
from loadstone.sources.partitions import overwrite_partitions, read_partitions

DailyTransform = Callable[[DataFrame], DataFrame]

SESSION_GAP = timedelta(minutes=30)


def build_daily_partitions(
    df: DataFrame, time_column: str, transform: DailyTransform, path: str
) -> None:
    """Write a partition for each day present in ``df``.

    ``transform`` receives the rows with ``ds``, the UTC date of ``time_column``. It must preserve ``ds``
    and compute each day's output from only that day's rows.
    """
    overwrite_partitions(transform(assign_day(df, time_column)), path)


def backfill(
    df: DataFrame,
    time_column: str,
    first_day: date,
    last_day: date,
    transform: DailyTransform,
    path: str,
) -> DataFrame:
    """Rebuild an inclusive date range in one job, as in ``build_daily_partitions``, and return the full table.

    Partitions in the range that no longer have rows are cleared. Files outside the range are untouched.
    """
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    rebuilt_df = transform(
        assign_day(
            filter_time_range(df, time_column, first_day, last_day + timedelta(days=1)),
            time_column,
        )
    )
    overwrite_partitions(rebuilt_df, path, owned=date_range(first_day, last_day))
    return read_partitions(df.sparkSession, path, rebuilt_df.schema)


def branch_totals(changes: DataFrame) -> DataFrame:
    """Compute the change count and total amount per day and branch."""
    aggregations = (
        F.count("*").alias("change_count"),
        F.sum("amount").alias("amount_total"),
    )
    return deduplicate_changes(changes).groupBy(DAY_COLUMN, "brid").agg(*aggregations)


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events per user and day, grouping consecutive events that are at most ``gap`` apart.

    Events in the same ``gap``-sized time bucket always share a session, so buckets are pre-aggregated.
    The window that merges them then processes only a few dozen rows per day, even for the most active user.
    """
    deduplicated_df = events.where(F.col("user_id").isNotNull()).distinct()
    buckets_df = (
        assign_interval(deduplicated_df, "ts", gap)
        .groupBy(DAY_COLUMN, "user_id", "interval_start")
        .agg(
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            F.count("*").alias("events"),
        )
    )
    user_day_window = Window.partitionBy(DAY_COLUMN, "user_id").orderBy(
        "interval_start"
    )
    return (
        buckets_df.withColumn(
            "after_pause",
            F.col("first_at") - F.lag("last_at").over(user_day_window) > F.lit(gap),
        )
        .withColumn("session_no", F.count_if("after_pause").over(user_day_window))
        .groupBy(DAY_COLUMN, "user_id", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("events").alias("event_count"),
        )
        .drop("session_no")
    )
