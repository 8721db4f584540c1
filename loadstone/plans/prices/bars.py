"""Deduplication and validation of the flat price table, where repeated loads have appended duplicate days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.names import any_null
from loadstone.functions.numbers import is_finite, is_finite_positive
from loadstone.functions.temporal import epoch_day
from loadstone.operators.merge import latest_per_key
from loadstone.operators.quality import Rule, split_by_rules
from loadstone.plans.prices.documents import BAR_FIELDS, PRICE_FIELDS
from loadstone.session import run_concurrently
from loadstone.sources.parquet_files import write_parquet

LOADED_BAR_SCHEMA = """
    bar_id bigint, symbol string, timestamp bigint,
    close double, high double, low double, open double, volume bigint, loaded_at timestamp_ntz
"""

# Among rows with the same symbol and day, the last in ``LOAD_ORDER`` takes precedence.
DAY_KEY = ("symbol", "trade_day")
LOAD_ORDER = ("loaded_at", "bar_id")


def filter_priced_bars(
    bars: DataFrame, value_cols: Sequence[str] = ("close",)
) -> DataFrame:
    """Keep rows with a valid timestamp and a finite, positive close.

    The result has the symbol, UTC ``trade_day``, load order columns and ``value_cols``.
    """
    dated_bars = bars.where(is_finite_positive(F.col("close"))).withColumn(
        "trade_day", epoch_day(F.col("timestamp"))
    )
    return dated_bars.where(F.col("trade_day").isNotNull()).select(
        *DAY_KEY, *LOAD_ORDER, *value_cols
    )


def get_daily_bars(
    bars: DataFrame, value_cols: Sequence[str] = ("close",)
) -> DataFrame:
    """Return the most recently loaded row with a valid close for each symbol and day.

    The result has at most one row per symbol and calendar day regardless of reloads, so
    per-symbol window partitions stay small.
    """
    return latest_per_key(
        filter_priced_bars(bars, value_cols), DAY_KEY, LOAD_ORDER
    ).drop(*LOAD_ORDER)


def dedupe_bars(bars: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write and return the most recently loaded row per symbol and day, with the row count in ``copies``.

    Prices and volumes are not validated. Rows without a valid timestamp go to ``quarantine_path``.
    """
    dated_bars = bars.withColumn("trade_day", epoch_day(F.col("timestamp")))
    has_day = F.col("trade_day").isNotNull()
    deduped = latest_per_key(
        dated_bars.where(has_day), DAY_KEY, LOAD_ORDER, count_as="copies"
    )
    written, _ = run_concurrently(
        bars.sparkSession,
        lambda: write_parquet(
            deduped.select(*DAY_KEY, "bar_id", *BAR_FIELDS, "copies"), output_path
        ),
        lambda: write_parquet(
            dated_bars.where(~has_day).drop("trade_day"), quarantine_path
        ),
    )
    return written


def bar_validation_rules() -> list[Rule]:
    """Return the row-level data quality rules that flag invalid bars."""
    has_bad_price = (F.least(*PRICE_FIELDS) <= 0) | ~is_finite(
        F.greatest(*PRICE_FIELDS)
    )
    is_out_of_range = (F.least("open", "close") < F.col("low")) | (
        F.greatest("open", "close") > F.col("high")
    )
    return [
        Rule("missing_value", any_null(BAR_FIELDS)),
        Rule("bad_price", has_bad_price),
        Rule(
            "out_of_range", ~any_null(PRICE_FIELDS) & ~has_bad_price & is_out_of_range
        ),
        Rule("negative_volume", F.col("volume") < 0),
    ]


def validate_bars(bars: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to the clean table and quarantine the rest; return quarantined rows with ``reasons``."""
    valid_df, invalid_df = split_by_rules(bars, bar_validation_rules())
    _, quarantined = run_concurrently(
        bars.sparkSession,
        lambda: write_parquet(valid_df, clean_path),
        lambda: write_parquet(invalid_df, quarantine_path),
    )
    return quarantined
