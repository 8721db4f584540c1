"""Date and time operators: time zones, calendar days and the half-open intervals that scheduled runs cover."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from loadstone.functions.arrays import collection_literal, count_up_to
from loadstone.functions.names import named
from loadstone.functions.temporal import (
    DAY_MONTH_YEAR,
    epoch_day,
    epoch_to_local_date,
    time_literal,
    to_utc_ntz,
    to_utc_datetime,
)
from loadstone.operators.columns import resolve_field

DAY_COLUMN = "ds"


def get_utc_column(df: DataFrame, column: str) -> Column:
    """Return a column of any date or timestamp type as a UTC ``timestamp_ntz``."""
    is_tz_aware = isinstance(resolve_field(df, column).dataType, TimestampType)
    return (
        to_utc_ntz(named(column))
        if is_tz_aware
        else named(column).cast("timestamp_ntz")
    )


def filter_time_range(
    df: DataFrame,
    column: str,
    start: date | datetime | None,
    end: date | datetime | None,
) -> DataFrame:
    """Filter to ``start <= column < end`` using comparisons that allow predicate pushdown. ``None`` is unbounded."""
    data_type = resolve_field(df, column).dataType
    if start is not None:
        df = df.where(named(column) >= time_literal(start, data_type))
    if end is not None:
        df = df.where(named(column) < time_literal(end, data_type))
    return df


def assign_day(df: DataFrame, column: str, alias: str = DAY_COLUMN) -> DataFrame:
    """Add the UTC date of a time column. Rows with a null time are dropped."""
    return df.where(named(column).isNotNull()).withColumn(
        alias, get_utc_column(df, column).cast("date")
    )


def assign_interval(
    df: DataFrame,
    column: str,
    duration: timedelta,
    origin: date | datetime = date(1970, 1, 1),
) -> DataFrame:
    """Add ``interval_start`` and ``interval_end``, aligned to ``origin``. Rows with a null time are dropped."""
    offset = (to_utc_datetime(origin) - datetime(1970, 1, 1)) % duration
    interval = F.window(
        get_utc_column(df, column),
        _format_duration(duration),
        startTime=_format_duration(offset),
    )
    bounds = {
        "interval_start": F.col("_interval.start"),
        "interval_end": F.col("_interval.end"),
    }
    return df.withColumn("_interval", interval).withColumns(bounds).drop("_interval")


def generate_intervals(
    spark: SparkSession,
    start: date | datetime,
    end: date | datetime,
    duration: timedelta,
) -> DataFrame:
    """Generate every interval that starts in ``[start, end)``, for reports that must include empty intervals."""
    num_intervals = -((to_utc_datetime(start) - to_utc_datetime(end)) // duration)
    starts = time_literal(start) + F.col("id") * F.lit(duration)
    return spark.range(num_intervals).select(
        starts.alias("interval_start"), (starts + F.lit(duration)).alias("interval_end")
    )


def convert_time_zone(
    df: DataFrame,
    column: str,
    target: str,
    source: str = "UTC",
    alias: str | None = None,
) -> DataFrame:
    """Convert a ``timestamp_ntz`` column from the ``source`` time zone to the ``target`` time zone."""
    return df.withColumn(
        alias or column, F.convert_timezone(F.lit(source), F.lit(target), named(column))
    )


def epoch_to_date(
    df: DataFrame,
    column: str,
    pattern: str = DAY_MONTH_YEAR,
    zone: str | Column = "UTC",
    alias: str = "date",
) -> DataFrame:
    """Add a date string formatted from epoch seconds, using a fixed or per-row time zone."""
    if isinstance(zone, str) and zone == "UTC":
        day = epoch_day(named(column))
    else:
        day = epoch_to_local_date(named(column), F.lit(zone))
    # ``date_format`` uses the session time zone, which may have skipped a whole day. The JSON writer does not use it.
    json_date = F.get_json_object(
        F.to_json(F.array(day), {"dateFormat": pattern}), "$[0]"
    )
    in_session_zone = day.cast("timestamp").cast("date") == day
    return df.withColumn(
        alias,
        F.when(in_session_zone, F.date_format(day, pattern)).when(
            day.isNotNull(), json_date
        ),
    )


class Calendar:
    """A zero-based index of a table's distinct dates, such as trading days or extract dates.

    There are at most 366 dates per year regardless of table size, so they are stored as an array
    literal and lookups need no join.
    """

    def __init__(self, df: DataFrame, column: str):
        days_df = df.select(F.unix_date(named(column)).alias("day")).dropna().distinct()
        self.epoch_days: list[int] = sorted(day for (day,) in days_df.collect())
        self._days = collection_literal(self.epoch_days, "array<int>")

    def __len__(self) -> int:
        return len(self.epoch_days)

    def dates(self) -> list[date]:
        """Return the dates in ascending order."""
        return [date(1970, 1, 1) + timedelta(days=day) for day in self.epoch_days]

    def number_of(self, day: Column) -> Column:
        """Return the index of ``day``, or -1 if it is not in the calendar."""
        return (F.array_position(self._days, F.unix_date(day)) - 1).cast("int")

    def number_as_of(self, day: Column) -> Column:
        """Return the index of the latest date on or before ``day``, or -1 if there is none."""
        return count_up_to(self._days, len(self), F.unix_date(day)) - 1

    def day_at(self, index: Column | int) -> Column:
        """Return the date at ``index``, or null if it is out of range."""
        return F.date_from_unix_date(F.get(self._days, index))


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"
