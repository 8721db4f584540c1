"""Event-time and arrival-time reports for the change feed, and rerun planning for late-arriving data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.numbers import sum_money
from loadstone.functions.temporal import seconds_between
from loadstone.operators.columns import fill_defaults
from loadstone.operators.periods import (
    DAY_COLUMN,
    generate_intervals,
    assign_day,
    assign_interval,
    convert_time_zone,
    filter_time_range,
)
from loadstone.plans.changes.feed import deduplicate_changes

BUSINESS_TIMEZONE = "Asia/Ho_Chi_Minh"

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def convert_to_local_time(
    changes: DataFrame, time_zone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Convert each change's timestamp to ``time_zone``, adding its local date and that day's start time in UTC."""
    localized = convert_time_zone(
        deduplicate_changes(changes.select("change_id", "changed_at")),
        "changed_at",
        time_zone,
        alias="local_time",
    )
    local_day = F.col("local_time").cast("date")
    dated_changes = localized.withColumns(
        {"local_day": local_day, "day_start_utc": local_day.cast("timestamp_ntz")}
    )
    return convert_time_zone(dated_changes, "day_start_utc", "UTC", source=time_zone)


def compute_interval_totals(
    changes: DataFrame,
    start: date | datetime,
    end: date | datetime,
    interval: timedelta,
) -> DataFrame:
    """Count changes and distinct contracts and sum amounts per interval from ``start`` to ``end``.

    Empty intervals are included with zero totals.
    """
    changes_in_range = deduplicate_changes(
        filter_time_range(changes, "changed_at", start, end)
    )
    totals = (
        assign_interval(changes_in_range, "changed_at", interval, origin=start)
        .groupBy("interval_start")
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct("contract_id").alias("contract_count"),
            sum_money("amount").alias("amount_total"),
        )
    )
    all_intervals = generate_intervals(changes.sparkSession, start, end, interval).join(
        totals, "interval_start", "left"
    )
    return fill_defaults(
        all_intervals, {"change_count": 0, "contract_count": 0, "amount_total": 0}
    )


def build_rerun_plan(changes: DataFrame) -> DataFrame:
    """Return the contiguous event date ranges affected by late-arriving changes, per arrival day."""
    dated_changes = assign_day(
        assign_day(changes, "changed_at", "data_day"), "received_at", "arrival_day"
    )
    late_changes = deduplicate_changes(
        dated_changes.where(F.col("arrival_day") > F.col("data_day"))
    )
    daily_counts = late_changes.groupBy("arrival_day", "data_day").count()

    # Gaps and islands: the date minus its row number is constant across consecutive days.
    island_key = F.date_sub(
        "data_day",
        F.row_number().over(Window.partitionBy("arrival_day").orderBy("data_day")),
    )
    return (
        daily_counts.withColumn("streak", island_key)
        .groupBy("arrival_day", "streak")
        .agg(
            F.min("data_day").alias("first_day"),
            F.max("data_day").alias("last_day"),
            F.sum("count").alias("late_changes"),
        )
        .drop("streak")
    )


def estimate_arrival_delays(changes: DataFrame) -> DataFrame:
    """Estimate daily quantiles of arrival delay in seconds, using sketches to avoid a sort."""
    delay = seconds_between(F.col("changed_at"), F.col("received_at"))
    estimates = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (
        estimates[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)
    )
    return (
        assign_day(changes, "changed_at")
        .groupBy(DAY_COLUMN)
        .agg(F.count("*").alias("row_count"), *quantiles)
    )
