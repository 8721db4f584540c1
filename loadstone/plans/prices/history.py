"""Merge a symbol's overlapping fetches into a price history, and detect revisions and restatements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.numbers import is_finite_positive
from loadstone.operators.merge import latest_per_key
from loadstone.operators.nested import expand_struct, zip_to_rows
from loadstone.operators.ordered import add_window_columns
from loadstone.operators.skew import lookup_join
from loadstone.plans.prices.documents import BAR_FIELDS, QUOTE_FIELDS
from loadstone.plans.prices.responses import (
    FETCH_ORDER,
    extract_series,
    get_unusable_responses,
    unwrap,
)
from loadstone.session import run_concurrently, session_settings
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.versioned import KeyedTable
from loadstone.workspace import truncate_lineage, materialize_as_parquet

BAR_KEY = ("symbol", "timestamp")

# A restatement changes closes by more than 2%, with at least five of them within 1% of the same ratio.
MIN_RESTATEMENT = 0.02
RATIO_TOLERANCE = 0.01
MIN_RESTATED_BARS = 5


def extract_observed_bars(
    parsed_responses: DataFrame,
    fields: Sequence[str] = QUOTE_FIELDS,
    by_response: bool = False,
) -> DataFrame:
    """Extract bars that have a timestamp and close from each usable response's first quote, with their ``position``.

    ``fields`` lists the quote fields to keep and must include 'close'. ``by_response`` deduplicates
    responses and partitions by ``response_id`` before exploding the arrays. This shuffles far less data
    than shuffling individual bars, and grouping the bars by response then needs no further shuffle.
    """
    first_quotes = extract_series(parsed_responses).select(
        *FETCH_ORDER, "symbol", "timestamp", F.get("indicators.quote", 0).alias("quote")
    )
    series = expand_struct(first_quotes, "quote", fields)
    if by_response:
        contents = F.collect_set(F.struct(*series.drop("response_id").columns)).alias(
            "contents"
        )
        series = (
            series.groupBy("response_id")
            .agg(contents)
            .select("response_id", F.inline("contents"))
        )
    bars = zip_to_rows(
        series, ["timestamp", *fields], keep_incomplete=True, position_as="position"
    )
    return bars.where(F.col("timestamp").isNotNull() & F.col("close").isNotNull())


class PriceHistory:
    """A persistent table of bars. Each fetch covers one year, so older bars are retained and refetched ones updated."""

    def __init__(self, spark: SparkSession, path: str):
        self._bars = KeyedTable(spark, path, BAR_KEY, (*FETCH_ORDER, "position"))

    def merge(self, responses: DataFrame, quarantine_path: str) -> None:
        """Upsert a batch of responses, quarantining unusable ones. Batches may arrive out of order or be replayed."""
        parsed_responses = truncate_lineage(unwrap(responses, typed=True))
        run_concurrently(
            responses.sparkSession,
            lambda: self._bars.merge(extract_observed_bars(parsed_responses)),
            lambda: write_parquet(
                get_unusable_responses(parsed_responses), quarantine_path
            ),
        )

    def read(self) -> DataFrame:
        """Return one bar per symbol and timestamp, with its source ``response_id``."""
        return self._bars.read().select("symbol", *BAR_FIELDS, "response_id")


def find_revisions(responses: DataFrame) -> DataFrame:
    """Find closes that changed since the previous fetch of the same bar."""
    return _get_refetched_closes(responses).where(
        F.col("old_close") != F.col("new_close")
    )


def find_restatements(
    responses: DataFrame, min_bars: int = 5, min_fraction: float = 0.8
) -> DataFrame:
    """Find fetches that changed most of a symbol's known closes at once, such as after a stock split.

    ``ratio`` is the median ratio of old to new close. Stored bars that predate the fetch's date
    range are still on the old scale and must be divided by it.
    """
    is_restated = (F.col("old_close") != F.col("new_close")) & (F.col("new_close") > 0)
    closes = _get_refetched_closes(responses)
    fetch_stats = closes.groupBy("symbol", "response_id").agg(
        F.count("*").alias("compared_bars"),
        F.count_if(is_restated).alias("restated_bars"),
        F.median(F.when(is_restated, F.col("old_close") / F.col("new_close"))).alias(
            "ratio"
        ),
    )
    return fetch_stats.where(
        F.col("restated_bars")
        >= F.greatest(F.lit(min_bars), min_fraction * F.col("compared_bars"))
    )


def rescale_history(responses: DataFrame, path: str) -> DataFrame:
    """Write each bar's latest close with the ``factor`` and ``adjusted_close`` that account for later restatements.

    A fetch is a restatement, such as after a split, if most of its previously seen closes changed by
    the same ratio. Bars it no longer covers are still on the old scale and are multiplied by that
    ratio. Ratios are always computed from unadjusted closes, so reruns are idempotent.
    """
    closes = _extract_observed_closes(responses, is_finite_positive(F.col("close")))

    # The window co-locates each bar's closes. Once that is materialized, only the latest close is shuffled again.
    lagged_closes = _materialize_closes(
        add_window_columns(
            closes, BAR_KEY, FETCH_ORDER, previous={"earlier": F.col("close")}
        ),
        "compared",
    )
    latest_closes = latest_per_key(lagged_closes.drop("earlier"), BAR_KEY, FETCH_ORDER)
    ratios = _compute_restatement_ratios(lagged_closes)
    fetches = (
        closes.select("symbol", *FETCH_ORDER)
        .distinct()
        .join(ratios, "response_id", "left")
    )

    # Compute the product of later fetches' ratios in log space: the symbol's total minus the running sum.
    log_ratios = truncate_lineage(
        fetches.withColumn("log", F.zeroifnull(F.ln("ratio")))
    )
    running_totals = add_window_columns(
        log_ratios, ["symbol"], FETCH_ORDER, running_sums={"so_far": F.col("log")}
    )
    symbol_totals = log_ratios.groupBy("symbol").agg(F.sum("log").alias("total"))
    factor = F.exp(F.round(F.col("total") - F.col("so_far"), 14)).alias("factor")
    factors = lookup_join(running_totals, symbol_totals, ["symbol"], "inner").select(
        "response_id", factor
    )

    # Avoid a broadcast join: both sides grow with the history and use far more memory than their file sizes suggest.
    rescaled = latest_closes.join(factors.hint("merge"), "response_id").select(
        *BAR_KEY, "response_id", "close", "factor"
    )
    return write_parquet(
        rescaled.withColumn("adjusted_close", F.col("close") * F.col("factor")), path
    )


def _compute_restatement_ratios(lagged_closes: DataFrame) -> DataFrame:
    """Return the median ``ratio`` of new to previous close for responses where most closes changed by that ratio."""
    close_ratio = F.col("close") / F.col("earlier")
    median_ratio = F.col("ratio")
    fetches = lagged_closes.groupBy("response_id").agg(
        F.median(close_ratio).alias("ratio"),
        F.collect_list(close_ratio).alias("quotients"),
    )
    match_count = F.array_size(
        F.filter(
            "quotients",
            lambda ratio: F.abs(ratio - median_ratio) <= RATIO_TOLERANCE * median_ratio,
        )
    )
    is_consistent = (match_count >= MIN_RESTATED_BARS) & (
        2 * match_count > F.array_size("quotients")
    )
    return fetches.where(
        (F.abs(median_ratio - 1) > MIN_RESTATEMENT) & is_consistent
    ).drop("quotients")


def _extract_observed_closes(responses: DataFrame, condition: Column) -> DataFrame:
    """Return one close per response and timestamp, keeping the last array position that satisfies ``condition``.

    The result is materialized as Parquet so Spark knows its size. A checkpoint would keep the estimate
    from before the response bodies were exploded, which is so low that joins would broadcast the full history.
    """
    bars = extract_observed_bars(
        unwrap(responses, typed=True), ["close"], by_response=True
    )
    closes = latest_per_key(
        bars.where(condition), ["response_id", "timestamp"], ["position"]
    ).drop("position")
    return _materialize_closes(closes, "closes")


def _materialize_closes(closes: DataFrame, label: str) -> DataFrame:
    """Call ``materialize_as_parquet`` with AQE partition coalescing disabled.

    Sorting closes takes far more memory than their shuffle size suggests.
    """
    with session_settings(
        closes.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return materialize_as_parquet(closes, label)


def _get_refetched_closes(responses: DataFrame) -> DataFrame:
    """Pair each refetched close with the close from the previous fetch of the same bar."""
    observations = _extract_observed_closes(responses, F.lit(True))
    lagged_closes = add_window_columns(
        observations,
        BAR_KEY,
        FETCH_ORDER,
        previous={"before": F.struct("response_id", "close")},
    )
    return lagged_closes.where(F.col("before").isNotNull()).select(
        *BAR_KEY,
        "response_id",
        F.col("before.response_id").alias("previous_response_id"),
        F.col("before.close").alias("old_close"),
        F.col("close").alias("new_close"),
    )
