"""Tests for contract enrichment, reporting and sampling."""

import json
import math
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadstone.plans.contracts import enrichment, queries, reports, sampling
from loadstone.sources.tables import FolderSource
from tests import samples
from tests.comparison import assert_rows_equal, connect
from tests.samples import at, get_physical_plan, table


@pytest.fixture
def contracts(spark):
    return samples.contracts(
        spark,
        {
            "custid": 1,
            "amount": Decimal("-0.50"),
            "auto_renew": True,
            "fee_rate": 0.01235,
            "brid": "007",
        },
        {"custid": 2, "brid": "007"},
        {"custid": 99, "fee_rate": 1e15},
        {"custid": None},
    )


@pytest.fixture
def customers(spark):
    return samples.customers(
        spark,
        {"custid": 1, "usermodify": "", "modifydate": at(1)},
        {"custid": 2},
        {"custid": 2, "address": "ê" * 200},
        {"custid": 3},
    )


@pytest.fixture
def source(spark, folder, contracts, customers):
    contracts.write.parquet(f"{folder}/source/bank_contracts.parquet")
    customers.write.parquet(f"{folder}/source/bank_customers.parquet")
    return FolderSource(spark, f"{folder}/source")


def enriched_at(run_time):
    return [
        (1, "", at(1)),
        *((contract_id, "UNKNOWN", run_time) for contract_id in (2, 2, 3, 4)),
    ]


def select_audit_columns(df):
    return df.select("contract_id", "usermodify", "modifydate")


def test_audit_columns_are_filled_after_join(contracts, customers):
    assert_rows_equal(
        select_audit_columns(enrichment.enrich_contracts(contracts, customers, at(9))),
        enriched_at(at(9)),
    )


def test_enrichment_preserves_uppercase_column_names(contracts, customers):
    uppercase_dfs = [
        df.toDF(*map(str.upper, df.columns)) for df in (contracts, customers)
    ]
    baseline_df = enrichment.enrich_contracts(contracts, customers)
    assert enrichment.enrich_contracts(*uppercase_dfs).columns == [
        name.upper() for name in baseline_df.columns
    ]


def test_enrichment_prunes_dropped_columns_and_avoids_python_udfs(source):
    plan = get_physical_plan(
        enrichment.enrich_contracts(
            source.read("bank_contracts"), source.read("bank_customers")
        )
    )
    assert plan.count("ReadSchema") == 2
    assert not any(term in plan for term in (*enrichment.CONFLICTING_COLUMNS, "Python"))


def test_audit_reports_expected_enrichment_counts(contracts, customers):
    assert_rows_equal(
        enrichment.audit_enrichment(contracts, customers),
        [("007", 2, 0, 0, 1, 3, 2, 2), (None, 2, 1, 1, 0, 2, 2, 2)],
    )


def count_row_scans(plans):
    """Count Parquet scans that read rows, excluding pushed-down counts served from footer metadata."""
    plan_text = "".join(plans)
    return len(
        re.findall(r"\(\d+\) (?:Batch)?Scan parquet", plan_text)
    ) - plan_text.count("PushedAggregation: [COUNT(*)]")


def test_refresh_updates_only_contracts_of_changed_customers(spark, folder):
    schema = "custid bigint, usermodify string, modifydate timestamp_ntz"
    old_customers = table(
        spark, schema, (1, None, None), (2, None, None), (3, None, None)
    )
    new_customers = table(
        spark, schema, (1, None, None), (2, "UNKNOWN", None), (4, "new", at(1))
    )
    enriched = enrichment.EnrichedContracts(spark, folder)
    enriched.build(
        table(
            spark,
            "contract_id bigint, custid bigint",
            *((n, n) for n in range(1, 6)),
            (6, None),
        ),
        old_customers,
        at(8),
    )
    enriched.refresh(old_customers, new_customers, at(9))
    unchanged_rows = [(contract_id, "UNKNOWN", at(8)) for contract_id in (1, 5, 6)]
    assert_rows_equal(
        select_audit_columns(enriched.read()),
        [
            *unchanged_rows,
            (2, "UNKNOWN", at(9)),
            (3, "UNKNOWN", at(9)),
            (4, "new", at(1)),
        ],
    )


def test_ranking_breaks_ties_and_returns_null_share_for_zero_total(spark, customers):
    amounts = [
        ("a", 9, 5),
        ("a", 2, 5),
        ("a", 1, -2),
        ("a", None, 99),
        ("b", 1, 3),
        ("b", 2, -3),
    ]
    contracts_df = samples.contracts(
        spark, *({"brid": b, "custid": c, "amount": Decimal(a)} for b, c, a in amounts)
    )
    ranked = reports.rank_top_customers(contracts_df, customers, places=2).select(
        "brid", "place", "custid", "branch_share"
    )
    assert_rows_equal(
        ranked,
        [("a", 1, 2, 0.625), ("a", 2, 9, 0.625), ("b", 1, 1, None), ("b", 2, 2, None)],
    )


def test_customer_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = connect(data_dir).execute("""
        WITH signed AS (
            SELECT brid, custid, date_trunc('month', signed_on)::DATE AS month FROM bank_contracts
            WHERE brid IS NOT NULL AND custid IS NOT NULL AND signed_on IS NOT NULL)
        SELECT brid, month, count(*),
               (SELECT count(DISTINCT custid) FROM signed s
                WHERE s.brid = m.brid AND datediff('month', s.month, m.month) BETWEEN 0 AND 11)
        FROM signed m GROUP BY brid, month ORDER BY brid, month""")
    for actual, expected in zip(
        sorted(queries.approx_distinct_customers(spark, data_dir).collect()),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_large_customer_counts_are_estimated_within_three_percent(spark):
    signed_on = F.add_months(
        F.lit(date(2020, 1, 1)), (F.col("id") % 13).cast("int")
    ).alias("signed_on")
    contracts_df = spark.range(390_000).select(
        F.lit("a").alias("brid"), F.col("id").alias("custid"), signed_on
    )
    estimates = [
        row.customer_estimate
        for row in sorted(
            reports.estimate_rolling_distinct_customers(contracts_df).collect()
        )
    ]
    assert estimates == pytest.approx(
        [30_000 * min(month, 12) for month in range(1, 14)], rel=0.03
    )


def test_sample_keeps_all_rows_per_customer_and_is_stable_when_customers_are_added(
    spark, folder
):
    ids = range(0, 20_000, 10)
    customers_df = table(spark, "custid bigint", *zip([*ids, *ids[::2]]))
    contracts_df = spark.range(40_000).select(
        F.col("id").alias("contract_id"), (F.col("id") % 20_000).alias("custid")
    )
    sample = sampling.sample_customers(
        contracts_df, customers_df, folder, 0.1, seed=7
    ).collect()

    assert abs(len(sample) - 0.1 * len(ids)) <= 1.5 * math.sqrt(len(ids))
    assert all(row[1:] == (1 if row.custid % 20 else 2, 2) for row in sample)
    assert spark.read.parquet(f"{folder}/contracts").dtypes == contracts_df.dtypes
    extended_customers_df = customers_df.union(spark.range(-500, 0)).repartition(3)
    assert {
        row
        for row in sampling.sample_customers(
            contracts_df, extended_customers_df, folder, 0.1, 7
        ).collect()
        if row.custid >= 0
    } == set(sample)
