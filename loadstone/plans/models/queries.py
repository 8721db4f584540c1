"""ML jobs that run on a directory of tables. Results are evaluated by accuracy on held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.models import contracts, segments, volumes
from loadstone.sources.parquet_files import load_table


def predict_contract_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict closure probabilities for contracts signed since 2023, training on earlier contracts."""
    return contracts.predict_closure(
        load_table(spark, data_dir, "bank_contracts"), date(2023, 1, 1)
    )


def impute_contract_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts, and also predict the known amounts of contracts signed since 2023."""
    return contracts.impute_amounts(
        load_table(spark, data_dir, "bank_contracts"), date(2023, 1, 1)
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volume one bar ahead from October 2023 onward, training on earlier days."""
    return volumes.forecast_volumes(
        load_table(spark, data_dir, "price_bars"), date(2023, 10, 1)
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by contract count, total amount and total terminals."""
    return segments.segment_customers(load_table(spark, data_dir, "bank_contracts"))
