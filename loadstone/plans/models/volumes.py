"""Next-bar trading volume forecasts per symbol, used as a baseline for each new load."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.plans.models.contracts import L2_REG_PARAM
from loadstone.plans.prices.analytics import symbol_window
from loadstone.plans.prices.bars import get_daily_bars
from loadstone.workspace import truncate_lineage

TRAILING_WINDOW_SIZES = (1, 5, 20)
_MAX_LOG_VOLUME = 63 * math.log(2)


def forecast_volumes(bars: DataFrame, train_cutoff: date) -> DataFrame:
    """Forecast volume for every traded bar on or after ``train_cutoff`` that has a preceding one.

    A single linear model is trained on all symbols before the cutoff. It uses weekday and trailing
    volume features to predict the deviation of log volume from the symbol's expanding mean.
    """
    history = truncate_lineage(
        _add_trailing_means(get_daily_bars(bars, ["volume"]).where(F.col("volume") > 0))
    )
    weekday_features = [
        (F.weekday(day_col) == n).cast("double")
        for day_col in ("trade_day", "previous_day")
        for n in range(7)
    ]
    trailing_features = [
        F.col(f"mean_of_{size}") - F.col("level") for size in TRAILING_WINDOW_SIZES
    ]
    examples = history.withColumns(
        {
            "features": array_to_vector(F.array(*trailing_features, *weekday_features)),
            "label": F.ln("volume") - F.col("level"),
        }
    )

    is_train = F.col("trade_day") < train_cutoff
    train_df = examples.where(is_train)
    test_df = examples.where(~is_train)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=L2_REG_PARAM, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    log_forecast = F.least(
        F.greatest(F.col("level") + F.col("prediction"), F.lit(0)),
        F.lit(_MAX_LOG_VOLUME),
    )
    return predictions.select(
        "symbol",
        "trade_day",
        "volume",
        "previous_volume",
        F.exp(log_forecast).alias("forecast"),
    )


def _add_trailing_means(traded_bars: DataFrame) -> DataFrame:
    """Add lag columns and means of log volume over preceding bars, dropping each symbol's first bar."""

    def trailing_mean(frame_start: int) -> Column:
        return F.avg(F.ln("volume")).over(symbol_window().rowsBetween(frame_start, -1))

    lag_features = {
        "previous_volume": F.lag("volume").over(symbol_window()),
        "previous_day": F.lag("trade_day").over(symbol_window()),
        "level": trailing_mean(Window.unboundedPreceding),
        **{f"mean_of_{size}": trailing_mean(-size) for size in TRAILING_WINDOW_SIZES},
    }
    return traded_bars.withColumns(lag_features).where(
        F.col("previous_volume").isNotNull()
    )
