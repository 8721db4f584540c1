"""Streaming job tests that inject a failure after each batch is written but before its checkpoint is committed."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loadstone.plans.changes.merging import ContractTable
from loadstone.session import session_settings
from loadstone.streaming import changes as change_jobs
from loadstone.streaming import landing
from loadstone.streaming import prices as price_jobs
from loadstone.streaming.arrivals import Arrivals
from loadstone.streaming.probes import AvailabilityMonitor
from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import (
    NAN,
    at,
    bars,
    changes,
    chart_body,
    contracts,
    customers,
    list_data_files,
    epoch,
    probes,
    responses,
)


class CrashingFileStreamSource(Arrivals):
    def start(self, stream, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("planned crash")

        return super().start(stream, process_and_crash)


@pytest.fixture
def deliver(spark, folder):
    """Feed batches to a job one at a time. Each is processed twice: before a crash and again on restart."""

    def run(start_job, *batches):
        source_args = (spark, f"{folder}/inbox", f"{folder}/checkpoint")
        for batch_df in batches:
            batch_df.coalesce(1).write.parquet(f"{folder}/inbox", mode="append")
            with pytest.raises(StreamingQueryException, match="planned crash"):
                start_job(CrashingFileStreamSource(*source_args)).awaitTermination()
            start_job(Arrivals(*source_args)).awaitTermination()

    return run


@pytest.mark.parametrize("broadcast_limit", [1_000, 0])
def test_land_changes_deduplicates_within_and_across_batches(
    spark, folder, deliver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(landing, "MAX_BROADCAST_IDS", broadcast_limit)
    old_change = {"change_id": 10, "changed_at": at(1)}
    undated_change = {"change_id": 11}
    deliver(
        lambda source: change_jobs.land_changes(
            source, f"{folder}/table", f"{folder}/quarantine"
        ),
        changes(spark, old_change, old_change, undated_change, {"changed_at": at(30)}),
        changes(spark, old_change, {"changed_at": at(1)}, undated_change),
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/table").select("change_id", F.day("ds")),
        [(10, 1), (4, 30), (2, 1)],
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine").select(
        "change_id", "reasons"
    )
    assert_rows_equal(quarantined_df, [(11, "changed_at:not_null")])


def test_land_changes_splits_skewed_partition_across_tasks(spark, folder):
    skewed_df = changes(spark, {"changed_at": at(1)}).withColumn(
        "change_id", F.expr("explode(sequence(1L, 60000L))")
    )
    skewed_df.write.parquet(f"{folder}/inbox")
    source = Arrivals(spark, f"{folder}/inbox", f"{folder}/checkpoint")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        change_jobs.land_changes(
            source, f"{folder}/table", f"{folder}/quarantine"
        ).awaitTermination()
    assert len(list_data_files(f"{folder}/table")) > 2


def test_enrich_changes_keeps_duplicates_and_skips_deletes(spark, folder, deliver):
    customers_df = customers(spark, {"usermodify": "clerk", "modifydate": at(1)})
    deliver(
        lambda source: change_jobs.enrich_changes(
            source, customers_df, f"{folder}/table", at(9)
        ),
        changes(spark, {"custid": 1}, {"op": "D"}),
        changes(spark, {"custid": 1}, {"change_id": 3}),
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/table").select(
            "change_id", "usermodify", "modifydate"
        ),
        [(1, "clerk", at(1)), (1, "clerk", at(1)), (3, "UNKNOWN", at(9))],
    )


def test_small_batch_filters_customers_before_shuffle(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(
        change_jobs,
        "write_parquet",
        lambda df, path: plans.append(samples.get_physical_plan(df)),
    )
    changes(spark, {"custid": 1}).write.parquet(f"{folder}/inbox")
    customers(spark, {}, {}).write.parquet(f"{folder}/customers")
    source = Arrivals(spark, f"{folder}/inbox", f"{folder}/checkpoint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        change_jobs.enrich_changes(
            source, spark.read.parquet(f"{folder}/customers"), folder
        ).awaitTermination()
    _, semi_join, plan_below_join = plans[0].partition("BroadcastHashJoin LeftSemi")
    assert semi_join
    assert "Exchange" not in plan_below_join.partition("Scan parquet")[0]


def test_late_update_does_not_restore_deleted_contract(spark, folder, deliver):
    table = ContractTable(spark, f"{folder}/table")
    table.create_if_missing(contracts(spark, {}, {}))
    deliver(
        lambda source: change_jobs.merge_contracts(source, table, f"{folder}/aside"),
        changes(spark, {"op": "D", "changed_at": at(5)}, {"contract_id": None}),
        changes(
            spark,
            {"change_id": 8, "changed_at": at(4)},
            {"change_id": 9, "contract_id": 3},
        ),
    )
    assert_rows_equal(
        table.read().select("contract_id", "last_change_id"), [(2, None), (3, 9)]
    )
    assert spark.read.parquet(f"{folder}/aside").count() == 1


def test_lateness_depends_on_record_timestamps_not_batch_order(spark, folder, deliver):
    late = {
        "change_id": 1,
        "changed_at": at(1),
        "received_at": at(2, 2, 0, 0, 1),
        "amount": Decimal(100),
    }
    on_time = {
        "change_id": 2,
        "changed_at": at(1, 1),
        "received_at": at(2, 2),
        "amount": Decimal(3),
    }
    totals = change_jobs.IntervalTotals(spark, f"{folder}/totals")
    deliver(totals.follow, changes(spark, late, {"change_id": 3}))
    assert_rows_equal(totals.read(), [(at(1), at(1, 2), 0, Decimal("0.00"), 1)])
    deliver(totals.follow, changes(spark, on_time, on_time, late))
    assert_rows_equal(totals.read(), [(at(1), at(1, 2), 1, Decimal("3.00"), 1)])
    assert_rows_equal(
        spark.read.parquet(totals.late_path).select("change_id", "op"), [(1, "U")]
    )


def test_each_response_is_flattened_or_quarantined_once(spark, folder, deliver):
    valid = {"body": chart_body("A", {1: 1.5, 2: None})}
    malformed = {"body": "<html>"}
    paths = [f"{folder}/{name}" for name in ("bars", "quarantine", "seen")]
    deliver(
        lambda source: price_jobs.flatten_responses(source, *paths),
        responses(spark, valid, malformed),
        responses(spark, valid, malformed, {"body": chart_body("A", {1: 2})}),
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/bars").select("response_id", "close", "date"),
        [(1, 1.5, "01-01-2024"), (1, None, "02-01-2024"), (3, 2.0, "01-01-2024")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/quarantine").select("outcome", "body"),
        [("not_json", "<html>")],
    )


def test_price_tracker_applies_late_revisions_and_ignores_stale_rows(
    spark, folder, deliver
):
    def make_bar(day, close, load_day, symbol="A"):
        return {
            "symbol": symbol,
            "timestamp": epoch(day),
            "close": close,
            "loaded_at": at(load_day),
        }

    tracker = price_jobs.LatestPriceTracker(spark, f"{folder}/board")
    deliver(
        tracker.follow,
        bars(
            spark, make_bar(9, 6.0, 10), make_bar(8, 1.0, 10), make_bar(1, 5.0, 10, "B")
        ),
        bars(
            spark,
            make_bar(8, 4.0, 20),
            make_bar(9, 99.0, 9),
            make_bar(7, 99.0, 20),
            make_bar(10, NAN, 20),
        ),
    )
    assert_rows_equal(
        tracker.read().select(
            "symbol", F.day("trade_day"), "close", F.day("previous_day"), "daily_return"
        ),
        [("A", 9, 6.0, 8, 0.5), ("B", 1, 5.0, None, None)],
    )


def test_availability_counts_late_probes_exactly_once(spark, folder, deliver):
    monitor = AvailabilityMonitor(spark, f"{folder}/counts")
    deliver(
        monitor.follow,
        probes(
            spark,
            {"probed_at": at(1, 5), "http_status": 200},
            {"probed_at": at(30), "http_status": 429},
        ),
        probes(
            spark,
            {"probed_at": at(1, 9)},
            {"probed_at": at(1, 2), "http_status": 404},
            {},
        ),
    )
    assert_rows_equal(
        monitor.read().drop("service").withColumn("ds", F.day("ds")),
        [(1, 3, 1, at(1, 5)), (30, 1, 1, None)],
    )


def test_running_query_processes_one_new_file_per_micro_batch(spark, folder):
    def write_input_file(day):
        bars(spark, {"timestamp": epoch(day), "close": float(day)}).coalesce(
            1
        ).write.parquet(f"{folder}/inbox/{day}")

    write_input_file(1)
    write_input_file(2)
    tracker = price_jobs.LatestPriceTracker(spark, f"{folder}/board")
    query = tracker.follow(
        Arrivals(
            spark, f"{folder}/inbox", f"{folder}/checkpoint", 1, "100 milliseconds"
        )
    )
    try:
        query.processAllAvailable()
        write_input_file(3)
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    finally:
        query.stop()
    assert_rows_equal(tracker.read().select("close", "previous_close"), [(3.0, 2.0)])
