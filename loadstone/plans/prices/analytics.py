"""Time series and summaries for price charts. Each takes the loaded price table, which may contain duplicates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadstone.functions.numbers import is_finite
from loadstone.operators.periods import Calendar
from loadstone.plans.prices.bars import get_daily_bars, filter_priced_bars
from loadstone.plans.prices.documents import QUOTE_FIELDS

# After this many spans, an EMA weight decays below 1e-43, well under double precision.
_SPANS_PER_BLOCK = 50


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trading day."""
    return Window.partitionBy("symbol").orderBy("trade_day")


def daily_return() -> Column:
    """Compute the simple return since the symbol's previous close; null for its first bar."""
    return F.col("close") / F.lag("close").over(symbol_window()) - 1


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill the close for every market day between each symbol's first and last bar."""
    market_days = Calendar(filter_priced_bars(bars), "trade_day")
    indexed_bars = get_daily_bars(bars).withColumn(
        "day_no", market_days.number_of(F.col("trade_day"))
    )
    fill_ranges = indexed_bars.withColumn(
        "last_no", F.coalesce(F.lead("day_no").over(symbol_window()) - 1, "day_no")
    )
    return fill_ranges.withColumn(
        "covered_no", F.explode(F.sequence("day_no", "last_no"))
    ).select(
        "symbol",
        market_days.day_at(F.col("covered_no")).alias("trade_day"),
        "close",
        F.col("trade_day").alias("source_day"),
        (F.col("covered_no") > F.col("day_no")).alias("filled"),
    )


def resample_weekly(bars: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and week (Monday to Sunday), ignoring non-finite prices."""

    def when_finite(price_col: str, value_col: str | None = None) -> Column:
        return F.when(is_finite(F.col(price_col)), F.col(value_col or price_col))

    return (
        get_daily_bars(bars, QUOTE_FIELDS)
        .groupBy("symbol", F.trunc("trade_day", "week").alias("week_start"))
        .agg(
            F.min_by("open", when_finite("open", "trade_day")).alias("open"),
            F.max(when_finite("high")).alias("high"),
            F.min(when_finite("low")).alias("low"),
            F.max_by("close", "trade_day").alias("close"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
            F.count("*").cast("int").alias("day_count"),
        )
    )


def compute_moving_indicators(bars: DataFrame, span: int = 20) -> DataFrame:
    """Compute daily returns, plus the simple moving average, volatility and EMA over ``span`` bars."""
    rolling_window = symbol_window().rowsBetween(1 - span, 0)
    bar_no = F.col("bar_no")
    indexed_bars = get_daily_bars(bars).withColumns(
        {
            "bar_no": F.row_number().over(symbol_window()) - 1,
            "daily_return": daily_return(),
        }
    )
    rolling_stats = {
        f"average_{span}": F.when(
            bar_no >= span - 1, F.avg("close").over(rolling_window)
        ),
        f"volatility_{span}": F.when(
            bar_no >= span, F.stddev_samp("daily_return").over(rolling_window)
        ),
    }
    return _add_close_ema(
        indexed_bars.withColumns(rolling_stats), span, f"smoothed_{span}"
    ).drop("bar_no")


def _add_close_ema(indexed_bars: DataFrame, span: int, output_col: str) -> DataFrame:
    """Add the EMA ``s = alpha * close + (1 - alpha) * s``, computed as a weighted running sum of closes.

    The weights grow exponentially and would overflow on a long history, so they reset for each
    block of bars, and each block adds the decayed carryover from the previous one.
    """
    alpha = 2 / (span + 1)
    block_size = _SPANS_PER_BLOCK * span
    offset = F.col("bar_no") % block_size
    decay = F.pow(F.lit(1 - alpha), offset)
    weighted_close = F.when(F.col("bar_no") == 0, 1.0).otherwise(alpha) * F.col("close")
    block_window = Window.partitionBy("symbol", F.col("bar_no") - offset).orderBy(
        "bar_no"
    )
    block_ema_df = indexed_bars.withColumn(
        output_col, F.sum(weighted_close / decay).over(block_window) * decay
    )

    preceding_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    carryover = F.last(
        F.when(offset == block_size - 1, F.col(output_col)), ignorenulls=True
    ).over(preceding_window)
    return block_ema_df.withColumn(
        output_col,
        F.col(output_col) + F.coalesce(carryover * decay * (1 - alpha), F.lit(0.0)),
    )


def compute_return_and_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's date range, close range, total return and maximum drawdown."""
    return (
        get_daily_bars(bars)
        .withColumn(
            "drawdown", 1 - F.col("close") / F.max("close").over(symbol_window())
        )
        .groupBy("symbol")
        .agg(
            F.min("trade_day").alias("first_day"),
            F.max("trade_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("close").alias("highest_close"),
            F.min("close").alias("lowest_close"),
            (F.max_by("close", "trade_day") / F.min_by("close", "trade_day") - 1).alias(
                "total_return"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def find_spikes(
    bars: DataFrame, factor: float = 5.0, window_radius: int = 3
) -> DataFrame:
    """Find closes that are at least ``factor`` times above or below the centered rolling median.

    These outliers, often prices quoted in cents, pass row-level validation but distort returns. The
    median is robust to them and follows lasting level shifts such as splits, which are not reported.
    """
    window_closes = F.sort_array(
        F.collect_list("close").over(
            symbol_window().rowsBetween(-window_radius, window_radius)
        )
    )
    window_size = F.array_size("around")
    windowed_df = (
        get_daily_bars(bars).withColumn("around", window_closes).where(window_size >= 3)
    )
    median_df = windowed_df.withColumn(
        "typical_close", F.get("around", F.shiftright(window_size - 1, 1))
    ).drop("around")
    return median_df.where(
        F.greatest("close", "typical_close")
        >= factor * F.least("close", "typical_close")
    )


def find_top_movers(bars: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top ``places`` gainers and losers. Each task shuffles only its local top rows."""
    returns = (
        get_daily_bars(bars)
        .withColumn("daily_return", daily_return())
        .where(F.col("daily_return") != 0)
    )
    rank_window = Window.partitionBy("trade_day", "side").orderBy(
        F.abs("daily_return").desc(), "symbol"
    )
    return (
        returns.withColumn(
            "side", F.when(F.col("daily_return") > 0, "gain").otherwise("loss")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("trade_day", "side", "place", "symbol", "daily_return")
    )
