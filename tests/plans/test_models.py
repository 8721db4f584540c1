"""Tests for ML models: holdout accuracy, data leakage and edge-case handling."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstone.plans.models import queries
from loadstone.plans.models.contracts import impute_amounts, predict_closure
from loadstone.plans.models.segments import MEASURES, segment_customers
from loadstone.plans.models.volumes import forecast_volumes
from tests.comparison import assert_rows_equal
from tests.samples import INF, NAN, bars, contracts, epoch

CUTOFF = date(2023, 1, 1)
EARLIER = date(2022, 12, 31)


def compute_log_rmse(predictions, targets):
    return np.sqrt(np.mean((np.log(predictions) - np.log(targets)) ** 2))


@pytest.fixture
def odd_contracts(spark):
    training_rows = [
        {
            "signed_on": EARLIER,
            "product": product,
            "status": status,
            "amount": Decimal(amount),
            "fee_rate": 0.01,
            "terminals": 1,
        }
        for product, status, amount in [
            ("small", " closed ", 10),
            ("large", "ACTIVE", 1_000),
        ]
        * 10
    ]
    edge_cases = [
        {"product": "small"},
        {"product": "large"},
        {"product": "unseen", "fee_rate": NAN, "terminals": -4},
        {"fee_rate": -INF, "amount": None},
        {"fee_rate": 1e15, "terminals": 2**31 - 1},
    ]
    return contracts(
        spark,
        *training_rows,
        *(
            {
                "signed_on": CUTOFF,
                "status": "ACTIVE",
                "amount": Decimal(50),
                **overrides,
            }
            for overrides in edge_cases
        ),
    )


def test_closure_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = queries.predict_contract_closure(spark, data_dir).toPandas()
    closed = scored.closed
    closed_count = scored.closed.sum()
    auc = (
        scored.probability.rank()[closed].sum() - closed_count * (closed_count + 1) / 2
    ) / (closed_count * (~closed).sum())
    assert auc >= 0.70
    assert abs(scored.probability.mean() - closed.mean()) <= 0.05


def test_closure_model_scores_edge_cases_without_target_leakage(odd_contracts):
    scored = sorted(predict_closure(odd_contracts, CUTOFF).drop("closed").collect())
    assert len(scored) == 5
    assert all(0 <= row.probability <= 1 for row in scored)
    assert scored[0].probability > scored[1].probability
    status = F.when(F.col("signed_on") == CUTOFF, "CLOSED").otherwise(F.col("status"))
    assert_rows_equal(
        predict_closure(odd_contracts.withColumn("status", status), CUTOFF).drop(
            "closed"
        ),
        scored,
        tolerance=1e-6,
    )


def test_imputation_halves_error_of_constant_baseline(spark, data_dir):
    holdout = (
        queries.impute_contract_amounts(spark, data_dir)
        .where("kind = 'check'")
        .toPandas()
    )
    training_df = spark.read.parquet(f"{data_dir}/bank_contracts.parquet").where(
        F.col("signed_on") < CUTOFF
    )
    (geometric_mean,) = (
        training_df.where("amount > 0").agg(F.exp(F.avg(F.ln("amount")))).first()
    )
    amounts = holdout.amount.astype(float)
    assert compute_log_rmse(holdout.estimate, amounts) <= 0.5 * compute_log_rmse(
        geometric_mean, amounts
    )


def test_imputation_handles_high_cardinality_branch_ids(spark):
    amounts = {f"{branch:03}": 10 * (1 + branch % 97) for branch in range(400)}
    rows = (
        {"brid": branch, "signed_on": day, "amount": Decimal(amount)}
        for branch, amount in amounts.items()
        for day in (EARLIER, CUTOFF)
    )
    holdout = impute_amounts(contracts(spark, *rows), CUTOFF).collect()
    assert len(holdout) == 400
    assert [row.estimate for row in holdout] == pytest.approx(
        [float(row.amount) for row in holdout], rel=0.01
    )


def test_imputation_handles_edge_cases_without_target_leakage(odd_contracts):
    estimated = sorted(impute_amounts(odd_contracts, CUTOFF).drop("amount").collect())
    assert [row.kind for row in estimated] == [
        "check",
        "check",
        "check",
        "imputed",
        "check",
    ]
    assert [row.estimate for row in estimated] == pytest.approx(
        [10, 1_000, 100, 100, 100], rel=0.05
    )
    amount = F.when(F.col("signed_on") == CUTOFF, F.col("amount") * 1_000).otherwise(
        F.col("amount")
    )
    assert_rows_equal(
        impute_amounts(odd_contracts.withColumn("amount", amount), CUTOFF).drop(
            "amount"
        ),
        estimated,
        tolerance=1e-6,
    )


def test_models_return_default_predictions_without_training_data(odd_contracts):
    assert_rows_equal(
        predict_closure(odd_contracts, EARLIER).select("probability"), [(0.5,)] * 25
    )
    assert_rows_equal(
        impute_amounts(odd_contracts, EARLIER).select("estimate"), [(1.0,)] * 25
    )


def test_forecast_outperforms_previous_volume_baseline(spark, data_dir):
    forecasts = queries.forecast_daily_volume(spark, data_dir).toPandas()
    assert compute_log_rmse(
        forecasts.forecast, forecasts.volume
    ) <= 0.85 * compute_log_rmse(forecasts.previous_volume, forecasts.volume)


def test_forecast_has_no_lookahead_bias(spark):
    def run_forecast(holdout_volumes):
        volumes = [100 + 10 * (day % 3) for day in range(20)] + holdout_volumes
        bars_df = bars(
            spark,
            *(
                {"timestamp": epoch(day), "close": 1.0, "volume": v}
                for day, v in enumerate(volumes, start=1)
            ),
        )
        return sorted(forecast_volumes(bars_df, date(2024, 1, 21)).collect())

    baseline = run_forecast([100, 0, None, 100, 100])
    with_outliers = run_forecast([100, 0, None, 2**63 - 1, 1])
    assert [(row.trade_day.day, row.previous_volume) for row in with_outliers] == [
        (21, 110),
        (24, 100),
        (25, 2**63 - 1),
    ]
    assert [row.forecast for row in with_outliers[:2]] == pytest.approx(
        [row.forecast for row in baseline[:2]]
    )
    assert 0 < with_outliers[2].forecast < INF


def test_segments_are_compact(spark, data_dir):
    segments = queries.segment_customers(spark, data_dir).toPandas()
    log_features = np.log1p(segments[list(MEASURES)].astype(float))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances[segments.index, segments.segment].sum()
        <= 0.30 * (points.to_numpy() ** 2).sum()
    )


def test_customers_with_identical_features_share_a_segment(spark):
    contracts_df = contracts(
        spark,
        {"custid": 1, "amount": Decimal(-5)},
        {"custid": 2, "terminals": -1},
        {"custid": None},
    )
    assert_rows_equal(
        segment_customers(contracts_df),
        [(custid, 1, Decimal("0.00"), 0, 0) for custid in (1, 2)],
    )
    assert segment_customers(contracts_df.limit(0)).isEmpty()
