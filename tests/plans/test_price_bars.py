"""Tests for cleaning and analysing the flattened price bar table."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadstone.plans.prices import analytics, correlation
from loadstone.plans.prices.bars import validate_bars, dedupe_bars
from tests.comparison import assert_rows_equal
from tests.samples import INF, NAN, at, bars, epoch, get_physical_plan


def series(spark, **closes_by_symbol):
    rows = (
        {"symbol": symbol, "timestamp": epoch(day), "close": close}
        for symbol, closes in closes_by_symbol.items()
        for day, close in enumerate(closes, start=1)
    )
    return bars(spark, *rows)


def test_dedupe_keeps_latest_loaded_bar_even_if_invalid(spark, folder):
    bars_df = bars(
        spark,
        {"timestamp": epoch(1, 20), "close": 1.0},
        {"timestamp": epoch(1, 9), "close": NAN},
        {"timestamp": epoch(1), "close": 3.0, "loaded_at": at(2)},
        {"timestamp": None},
    )
    deduped_df = dedupe_bars(bars_df, f"{folder}/repaired", f"{folder}/aside")
    assert_rows_equal(deduped_df.select("bar_id", "close", "copies"), [(2, NAN, 3)])
    assert_rows_equal(spark.read.parquet(f"{folder}/aside").select("bar_id"), [(4,)])


def test_invalid_bars_are_quarantined_with_all_reasons(spark, folder):
    valid_bar = {
        "timestamp": 0,
        "close": 2.0,
        "high": 3.0,
        "low": 2.0,
        "open": 3.0,
        "volume": 0,
    }
    invalid_cases = [
        ({"open": None, "close": 9.0}, "missing_value"),
        ({"high": INF}, "bad_price"),
        ({"low": 0.0}, "bad_price"),
        ({"high": 2.0, "low": 3.0, "timestamp": None}, "missing_value,out_of_range"),
        (
            {"close": NAN, "low": None, "volume": -1},
            "missing_value,bad_price,negative_volume",
        ),
    ]
    quarantined = validate_bars(
        bars(
            spark, *(valid_bar | overrides for overrides, _ in invalid_cases), valid_bar
        ),
        f"{folder}/clean",
        f"{folder}/bad",
    )
    assert_rows_equal(
        quarantined.select("bar_id", "reasons"),
        [(n, reasons) for n, (_, reasons) in enumerate(invalid_cases, start=1)],
    )
    assert_rows_equal(spark.read.parquet(f"{folder}/clean").select("bar_id"), [(6,)])


def test_find_spikes_flags_outliers_but_not_level_shifts(spark):
    bars_df = series(
        spark,
        spiky=[2.0, 200.0, 2.0, 2.0, 0.02, 2.0],
        split=[50.0] * 5 + [5.0] * 5,
        short=[1.0, 100.0],
    )
    spikes = analytics.find_spikes(bars_df).select("symbol", "close", "typical_close")
    assert_rows_equal(spikes, [("spiky", 200.0, 2.0), ("spiky", 0.02, 2.0)])


def test_forward_fills_only_trading_days_within_series_range(spark):
    filled = analytics.fill_gaps(
        series(spark, A=[None, 1.0, -1.0, None, 4.0], B=[7.0, 7.0, 7.0, NAN, 7.0, 7.0])
    )
    assert_rows_equal(
        filled.where("symbol = 'A'").select(
            F.day("trade_day"), "close", F.day("source_day"), "filled"
        ),
        [(2, 1.0, 2, False), (3, 1.0, 2, True), (5, 4.0, 5, False)],
    )


def test_resample_weekly_ignores_non_finite_prices(spark):
    bars_df = bars(
        spark,
        {
            "timestamp": epoch(1),
            "close": 1.0,
            "open": NAN,
            "high": INF,
            "low": 0.5,
            "volume": 4,
        },
        {
            "timestamp": epoch(7),
            "close": 2.0,
            "open": 1.5,
            "high": 3.0,
            "low": -INF,
            "volume": -1,
        },
        {"timestamp": epoch(8), "close": 9.0},
    )
    assert_rows_equal(
        analytics.resample_weekly(bars_df),
        [
            ("A", date(2024, 1, 1), 1.5, 3.0, 0.5, 2.0, 3, 2),
            ("A", date(2024, 1, 8), None, None, None, 9.0, 0, 1),
        ],
    )


def test_moving_indicators_match_pandas_on_long_series(spark):
    closes = pd.Series(
        100 * np.exp(np.random.default_rng(1).normal(0, 0.02, 8_000).cumsum())
    )
    actual = (
        analytics.compute_moving_indicators(series(spark, A=closes.tolist()))
        .orderBy("trade_day")
        .toPandas()
    )
    expected = {
        "daily_return": closes.pct_change(),
        "average_20": closes.rolling(20).mean(),
        "volatility_20": closes.pct_change().rolling(20).std(),
        "smoothed_20": closes.ewm(span=20, adjust=False).mean(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, rtol=1e-9, err_msg=name)


def test_drawdown_is_measured_from_prior_peak(spark):
    summary = analytics.compute_return_and_drawdown(
        series(spark, A=[1.0, 8.0, 2.0, 16.0, 8.0], B=[5.0])
    )
    assert_rows_equal(
        summary.select("symbol", "total_return", "max_drawdown"),
        [("A", 7.0, 0.75), ("B", 0.0, 0.0)],
    )


def test_top_movers_are_ranked_by_direction_and_limited_before_shuffle(spark):
    bars_df = series(
        spark,
        b=[1.0, 2.0],
        a=[2.0, 4.0],
        c=[2.0, 3.0],
        flat=[1.0, 1.0],
        down=[4.0, 1.0],
    )
    movers = analytics.find_top_movers(bars_df, places=2)
    assert_rows_equal(
        movers.drop("trade_day"),
        [("gain", 1, "a", 1.0), ("gain", 2, "b", 1.0), ("loss", 1, "down", -0.75)],
    )
    assert "row_number(), 2, Partial" in get_physical_plan(movers)


def test_correlated_pairs_match_brute_force_with_high_recall(spark):
    rng = np.random.default_rng(2)
    sector_factors = rng.normal(size=(25, 119)).repeat(6, axis=0)
    returns = np.pad(
        0.01 * (sector_factors + 0.5 * rng.normal(size=sector_factors.shape)),
        ((0, 0), (1, 0)),
    )
    closes = {
        f"S{i:03}": np.exp(row.cumsum()).tolist() for i, row in enumerate(returns)
    }
    bars_df = series(spark, **closes, constant=[5.0] * 120, short=closes["S000"][:99])
    actual = {
        (a, b): value
        for a, b, value in correlation.find_correlated_pairs(bars_df).collect()
    }

    symbols = list(closes)
    corr_matrix = np.corrcoef(returns)
    expected = {
        (symbols[a], symbols[b]): corr_matrix[a, b]
        for a, b in np.argwhere(np.triu(corr_matrix, 1) >= 0.8)
    }
    assert len(expected) > 100
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.98 * len(expected)
