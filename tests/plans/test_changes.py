"""Tests for merging the change data capture (CDC) feed and deriving history from it."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstone.plans.changes import history, merging, timing
from loadstone.sources.versioned import VersionedTable
from tests.comparison import assert_rows_equal
from tests.samples import at, changes, contracts


def test_upsert_ignores_deletes_and_quarantines_null_keys(spark, folder):
    table = VersionedTable(spark, f"{folder}/table")
    table.replace(contracts(spark, {"status": "first"}, {"status": "first"}))
    batch = changes(
        spark,
        {"changed_at": at(2), "status": None},
        {"changed_at": None, "status": "undated"},
        {"changed_at": at(3), "op": "D"},
        {"contract_id": 7, "status": "new"},
        {"contract_id": None},
    )
    for _ in range(2):
        merging.upsert_changes(table, batch, f"{folder}/aside")
        assert_rows_equal(
            table.read().select("contract_id", "status"),
            [(1, None), (2, "first"), (7, "new")],
        )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/aside").select("change_id", "reasons"),
        [(5, "contract_id:not_null")],
    )


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1)])
def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, folder, order):
    newer = [
        {"changed_at": at(5), "op": "D"},
        {"contract_id": 2, "changed_at": at(5), "status": "newer"},
    ]
    older = [
        {"change_id": 10 + n, "contract_id": n, "changed_at": at(4), "status": "older"}
        for n in (1, 2, 4)
    ]
    batches = {1: changes(spark, *newer), 2: changes(spark, *older)}
    table = merging.ContractTable(spark, f"{folder}/table")
    for batch_id in order:
        table.create_if_missing(contracts(spark, {}, {}, {"status": "first"}))
        table.merge(batches[batch_id], batch_id, f"{folder}/aside")
    assert_rows_equal(
        table.read().select("contract_id", "status", "last_change_id", "last_batch"),
        [(2, "newer", 2, 1), (3, "first", None, 0), (4, "older", 14, 2)],
    )


@pytest.fixture
def life_of_a_contract(spark):
    """Return a contract and its changes: two updates at one timestamp, a delete and a reinsert with a null product."""
    return contracts(
        spark, {"status": "first", "product": "a", "amount": Decimal(1)}
    ), changes(
        spark,
        {"changed_at": at(5), "op": "I", "status": "back", "product": None},
        {"changed_at": at(2), "status": "outranked", "product": "z"},
        {"changed_at": at(2), "status": "second", "product": "a", "amount": Decimal(5)},
        {"changed_at": at(3, 23, 59), "op": "D"},
        {"changed_at": None, "status": "undated"},
    )


def test_delete_closes_current_version_without_adding_a_new_one(life_of_a_contract):
    assert_rows_equal(
        history.build_version_history(*life_of_a_contract, tracked=["status"]),
        [
            (1, 1, None, at(2), False, "first"),
            (1, 2, at(2), at(3, 23, 59), False, "second"),
            (1, 3, at(5), None, True, "back"),
        ],
    )


@pytest.mark.parametrize("first_day", [1, 2, 4, 6])
def test_daily_balance_reflects_contract_state_for_any_start_date(
    life_of_a_contract, first_day
):
    balances = [
        (1, "a", "1.00"),
        (2, "a", "5.00"),
        (5, None, "0.00"),
        (6, None, "0.00"),
    ]
    assert_rows_equal(
        history.compute_daily_balance(
            *life_of_a_contract, date(2024, 1, first_day), date(2024, 1, 6)
        ),
        [
            (date(2024, 1, day), product, 1, Decimal(amount))
            for day, product, amount in balances
            if day >= first_day
        ],
    )


def test_sequence_violations_include_only_invalid_state_transitions(spark):
    operations = [
        (1, "I"),
        (1, "D"),
        (1, "U"),
        (2, "D"),
        (2, "I"),
        (2, "U"),
        (None, "D"),
    ]
    feed = changes(
        spark,
        *({"contract_id": contract_id, "op": op} for contract_id, op in operations),
    )
    assert_rows_equal(
        history.find_sequence_violations(contracts(spark, {}), feed.union(feed)),
        [
            (1, 1, None, "insert_of_existing"),
            (3, 1, 2, "update_of_absent"),
            (4, 2, None, "delete_of_absent"),
        ],
    )


def test_local_day_start_uses_utc_offset_at_midnight(spark):
    actual = timing.convert_to_local_time(
        changes(spark, {"changed_at": datetime(2024, 3, 31, 12)}, {}), "Europe/Berlin"
    )
    expected_dst_row = (
        1,
        datetime(2024, 3, 31, 12),
        datetime(2024, 3, 31, 14),
        date(2024, 3, 31),
        datetime(2024, 3, 30, 23),
    )
    assert_rows_equal(actual, [expected_dst_row, (2, None, None, None, None)])


def test_interval_totals_include_empty_intervals_and_deduplicate_changes(spark):
    change = {"change_id": 1, "changed_at": at(1, 2), "amount": Decimal(3)}
    feed = changes(
        spark,
        change,
        change,
        {"changed_at": at(1, 3), "contract_id": None},
        {"changed_at": at(1, 4)},
    )
    assert_rows_equal(
        timing.compute_interval_totals(feed, at(1), at(1, 4), timedelta(hours=2)),
        [
            (at(1), at(1, 2), 0, 0, Decimal("0.00")),
            (at(1, 2), at(1, 4), 2, 1, Decimal("3.00")),
        ],
    )


def test_rerun_plan_merges_consecutive_days_with_late_changes(spark):
    feed = changes(
        spark,
        *(
            {"changed_at": at(day, 9), "received_at": at(8)}
            for day in (1, 2, 2, 4, 8, 9)
        ),
    )
    assert_rows_equal(
        timing.build_rerun_plan(feed).select(
            F.day("first_day"), F.day("last_day"), "late_changes"
        ),
        [(1, 2, 3), (4, 4, 1)],
    )


@pytest.mark.parametrize("count", [1, 7, 66, 100_000])
def test_delay_quantiles_are_within_rank_error_tolerance(spark, count):
    feed = spark.range(count, numPartitions=8).selectExpr(
        "timestamp_ntz'2024-01-01' AS changed_at",
        "timestampadd(MICROSECOND, id * id - 9, changed_at) AS received_at",
    )
    (row,) = timing.estimate_arrival_delays(feed).collect()
    delays = (np.arange(count) ** 2 - 9) / 1e6
    assert row.row_count == count
    for name, quantile in timing.DELAY_QUANTILES.items():
        assert (delays < row[name]).mean() <= quantile + 0.002
        assert (delays <= row[name]).mean() >= quantile - 0.002
