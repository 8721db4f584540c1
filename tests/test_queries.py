"""Compare each built-in query with its DuckDB reference SQL on the sample tables."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from loadstone.operators import queries as operators
from loadstone.plans.changes import queries as changes
from loadstone.plans.contracts import queries as contracts
from loadstone.plans.customers import queries as customers
from loadstone.plans.prices import queries as prices
from tests.comparison import assert_matches_sql, connect
from tests.samples import get_physical_plan

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

# These queries divide or sum doubles, and Spark and DuckDB may evaluate the operations in a different order.
APPROXIMATE_MATCH_QUERIES = [
    (contracts.top_customers_per_branch, contracts.TOP_CUSTOMERS_SQL),
    (prices.find_restated_histories, prices.RESTATED_HISTORIES_SQL),
    (prices.rescale_price_history, prices.RESCALED_HISTORY_SQL),
    (prices.price_moving_indicators, prices.MOVING_INDICATORS_SQL),
    (prices.correlated_symbol_pairs, prices.CORRELATED_PAIRS_SQL),
]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every write and checkpoint, since these actions trigger a job's main computation."""
    plans, dataframe_cls = [], type(spark.range(1))
    original_writer_init = DataFrameWriter.__init__
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan(df):
        plans.append(get_physical_plan(df.select("*")))
        return df

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_writer_init(writer, capture_plan(df)),
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(capture_plan(df))
    )
    return plans


def test_detects_unscalable_operator_in_write_plan(spark, folder, written_plans):
    spark.range(2).toDF("a").crossJoin(spark.range(2)).write.parquet(f"{folder}/pairs")
    assert re.search(UNSCALABLE_OPERATORS, "".join(written_plans))


@pytest.mark.parametrize(
    ("query", "sql"),
    APPROXIMATE_MATCH_QUERIES,
    ids=[query.__name__ for query, _ in APPROXIMATE_MATCH_QUERIES],
)
def test_query_matches_sql_within_tolerance(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, tolerance=1e-9)


def test_stored_documents_match_latest_response_json(spark, data_dir):
    def index_by_symbol(rows):
        return {
            symbol: (*metadata, json.loads(document))
            for symbol, *metadata, document in rows
        }

    actual = prices.store_documents_by_symbol(spark, data_dir).collect()
    expected = connect(data_dir).execute(prices.LATEST_DOCUMENTS_SQL).fetchall()
    assert len(actual) == len(expected)
    assert index_by_symbol(actual) == index_by_symbol(expected)


def test_chart_results_by_symbol_match_response_json(spark, data_dir):
    def normalize_rows(rows):
        return [
            (response_id, key, json.loads(text or "null"))
            for response_id, key, text in sorted(rows, key=lambda row: row[0])
        ]

    expected = connect(data_dir).execute(operators.CHART_RESULTS_SQL).fetchall()
    assert normalize_rows(
        operators.chart_results_by_symbol(spark, data_dir).collect()
    ) == normalize_rows(expected)
