"""Streaming jobs for price responses and loaded bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstone.operators.merge import latest_per_key
from loadstone.operators.periods import assign_day
from loadstone.plans.prices.bars import (
    DAY_KEY,
    LOAD_ORDER,
    LOADED_BAR_SCHEMA,
    filter_priced_bars,
)
from loadstone.plans.prices.documents import flatten_prices
from loadstone.plans.prices.responses import (
    RESPONSE_SCHEMA,
    extract_series,
    get_unusable_responses,
    unwrap,
)
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.versioned import VersionedTable
from loadstone.streaming.arrivals import Arrivals
from loadstone.streaming.landing import first_deliveries
from loadstone.workspace import cached


def flatten_responses(
    source: Arrivals, bars_path: str, quarantine_path: str, ledger_path: str
) -> StreamingQuery:
    """Deduplicate responses, flatten usable ones into bars and quarantine the rest, writing one partition per batch."""

    def process_batch(responses: DataFrame, batch: int) -> None:
        with (
            first_deliveries(
                assign_day(responses, "fetched_at"), "response_id", batch, ledger_path
            ) as new_responses,
            cached(unwrap(new_responses, typed=True)) as unwrapped_df,
        ):
            bars = flatten_prices(
                extract_series(unwrapped_df), keep=("response_id", "symbol")
            )
            write_parquet(bars, f"{bars_path}/batch={batch}")
            write_parquet(
                get_unusable_responses(unwrapped_df), f"{quarantine_path}/batch={batch}"
            )

    return source.start(source.read(RESPONSE_SCHEMA), process_batch)


class LatestPriceTracker:
    """Track each symbol's latest close and its return since the previous trading day.

    Only the bars for each symbol's two most recent days are stored. Older days can never affect the
    result, while a revised bar for either stored day still replaces the existing one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._bars = VersionedTable(spark, path)

    def follow(self, source: Arrivals) -> StreamingQuery:
        """Start a query that updates the latest prices for each micro-batch of bars."""
        return source.start(
            source.read(LOADED_BAR_SCHEMA), lambda bars, batch: self.update(bars)
        )

    def update(self, bars: DataFrame) -> None:
        """Merge loaded bars, which may be late, revised or duplicated."""
        candidates = filter_priced_bars(bars)
        if self._bars.exists():
            candidates = candidates.unionByName(self._bars.read().drop("recency"))
        recency = F.row_number().over(
            Window.partitionBy("symbol").orderBy(F.desc("trade_day"))
        )
        ranked_df = latest_per_key(candidates, DAY_KEY, LOAD_ORDER).withColumn(
            "recency", recency
        )
        self._bars.replace(ranked_df.where(F.col("recency") <= 2))

    def read(self) -> DataFrame:
        """Return one row per symbol. The previous-day columns and daily return are null for symbols with one bar."""
        columns = {"trade_day": (1, "trade_day"), "close": (1, "close")}
        columns |= {"previous_day": (2, "trade_day"), "previous_close": (2, "close")}
        pivot_exprs = (
            F.max(F.when(F.col("recency") == recency, F.col(source_column))).alias(name)
            for name, (recency, source_column) in columns.items()
        )
        latest_prices = self._bars.read().groupBy("symbol").agg(*pivot_exprs)
        return latest_prices.withColumn(
            "daily_return", F.col("close") / F.col("previous_close") - 1
        )
