"""Date and time helpers that are independent of the session time zone. Naive timestamps are treated as UTC."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from loadstone.functions.numbers import floor_divide

DAY_MONTH_YEAR = "dd-MM-yyyy"
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# IANA names missing from Java's available zone IDs, mapped to their canonical zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def to_utc_datetime(value: date | datetime | None = None) -> datetime:
    """Convert ``value`` to a naive UTC datetime. A date becomes midnight; the default is the current time."""
    if value is None:
        value = datetime.now(timezone.utc)
    if not isinstance(value, datetime):
        return datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def time_literal(
    value: date | datetime, data_type: DataType | str = "timestamp_ntz"
) -> Column:
    """Build a date or timestamp literal, cast from a string so that the local time zone cannot shift it."""
    return F.lit(f"{to_utc_datetime(value).isoformat()}Z").cast(data_type)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal(date(1970, 1, 1))
    )


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_divide(seconds, SECONDS_PER_DAY).try_cast("int"))


def epoch_to_local_date(seconds: Column, time_zone: Column) -> Column:
    """Convert epoch seconds to a date in ``time_zone``. Return null outside the years 1 to 9999."""
    valid_seconds = F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
    utc_timestamp = F.timestamp_add(
        "SECOND", valid_seconds, time_literal(date(1970, 1, 1))
    )
    return F.convert_timezone(F.lit("UTC"), time_zone, utc_timestamp).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def resolve_time_zone(spark: SparkSession, name: Column) -> Column:
    """Resolve an exact IANA name to a zone ID that Spark supports. Return null for any other string."""
    java = spark._jvm.java
    available_ids = (
        java.time.ZoneId.getAvailableZoneIds().toString().strip("[]").split(", ")
    )
    zone_ids_csv = ",".join(
        zone for zone in available_ids if not zone.startswith("SystemV/")
    )
    zone = F.when(F.array_contains(F.split(F.lit(zone_ids_csv), ","), name), name)
    for alias, canonical_id in _ZONE_ALIASES.items():
        zone = zone.when(name == alias, canonical_id)
    return zone
