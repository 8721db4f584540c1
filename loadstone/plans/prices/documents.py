"""Schemas and flattening for chart documents, which store a symbol's bars as parallel arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.names import any_null
from loadstone.functions.temporal import resolve_time_zone
from loadstone.operators.nested import (
    compute_once,
    expand_struct,
    explode_nested,
    zip_to_rows,
)
from loadstone.operators.periods import epoch_to_date

PRICE_FIELDS = ("close", "high", "low", "open")
QUOTE_FIELDS = (*PRICE_FIELDS, "volume")
BAR_FIELDS = ("timestamp", *QUOTE_FIELDS)

SERIES_SCHEMA = """
    timestamp array<bigint>,
    indicators struct<quote: array<struct<
        close: array<double>, high: array<double>, low: array<double>, open: array<double>, volume: array<bigint>>>>
"""
DOCUMENT_SCHEMA = f"symbol string, meta struct<symbol: string>, {SERIES_SCHEMA}"
BAR_SCHEMA = "timestamp bigint, close double, high double, low double, open double, volume bigint, date string"


def flatten_prices(
    documents: DataFrame, zone: str = "UTC", keep: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Flatten every quote to one row per bar, with the ``keep`` columns and a ``date`` string.

    Shorter arrays are padded with nulls, but a quote with a missing array produces no rows.
    """
    return epoch_to_date(
        zip_to_rows(_explode_quotes(documents, keep), BAR_FIELDS),
        "timestamp",
        zone=zone,
    )


def flatten_incomplete(documents: DataFrame) -> DataFrame:
    """Flatten every quote, including those with missing arrays; ``complete`` flags bars with no null values."""
    quotes = _explode_quotes(documents, ["symbol"], position_as="quote_index")
    bars = zip_to_rows(
        quotes, BAR_FIELDS, keep_incomplete=True, position_as="bar_index"
    )
    return bars.withColumn("complete", ~any_null(BAR_FIELDS))


def audit_quotes(documents: DataFrame) -> DataFrame:
    """Report each quote's array lengths and whether flattening would drop or pad it."""
    lengths = {
        f"{name}_count": F.array_size(
            "timestamp" if name == "timestamp" else f"quote.{name}"
        )
        for name in BAR_FIELDS
    }
    quotes = documents.select(
        "symbol",
        "timestamp",
        F.posexplode_outer("indicators.quote").alias("position", "quote"),
    )
    status = (
        F.when(F.col("position").isNull(), "no_quote")
        .when(any_null(lengths), "missing_array")
        .when(F.least(*lengths) != F.greatest(*lengths), "uneven")
        .otherwise("aligned")
    )
    return quotes.withColumns(lengths).select(
        "symbol",
        F.coalesce("position", F.lit(-1)).alias("quote_index"),
        *lengths,
        status.alias("finding"),
    )


def compute_exchange_dates(documents: DataFrame) -> DataFrame:
    """Convert each timestamp to its exchange-local and UTC dates. Unknown time zones fall back to UTC."""
    exchange_zone = F.col("meta.exchange_zone")
    zoned_documents = compute_once(
        documents, "zone", resolve_time_zone(documents.sparkSession, exchange_zone)
    )
    timestamps = zoned_documents.select(
        "symbol",
        F.posexplode("timestamp").alias("bar_index", "timestamp"),
        F.when(F.col("zone").isNull(), "UTC")
        .otherwise(exchange_zone)
        .alias("zone_name"),
        "zone",
    )
    local_dates = epoch_to_date(
        timestamps,
        "timestamp",
        zone=F.coalesce("zone", F.lit("UTC")),
        alias="local_date",
    )
    return epoch_to_date(local_dates, "timestamp", alias="utc_date").drop("zone")


def _explode_quotes(
    documents: DataFrame, keep: Sequence[str], position_as: str | None = None
) -> DataFrame:
    """Explode ``indicators.quote`` to one row per quote, with an array column for each of ``BAR_FIELDS``."""
    series = documents.select(*keep, "timestamp", "indicators")
    quotes = explode_nested(series, "indicators.quote", "quote", position_as).drop(
        "indicators"
    )
    return expand_struct(quotes, "quote", QUOTE_FIELDS)
