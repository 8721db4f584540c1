"""Tests for backfills, catch-up loads and write-audit-publish."""

from datetime import date

import pytest

from loadstone.operators.periods import assign_day
from loadstone.plans.reruns.backfill import (
    backfill,
    branch_totals,
    build_daily_partitions,
    sessions,
)
from loadstone.plans.reruns.catch_up import DailyLoad
from loadstone.plans.reruns.publish import change_validation_rules, write_audit_publish
from tests.comparison import assert_rows_equal
from tests.samples import NAN, at, changes, list_data_files, table


def january(day):
    return date(2024, 1, day)


def make_changes_for_days(spark, *days):
    return changes(
        spark, *({"changed_at": at(day), "received_at": at(day)} for day in days)
    )


def test_backfill_clears_emptied_partitions_and_preserves_those_out_of_range(
    spark, folder
):
    build_daily_partitions(
        make_changes_for_days(spark, 1, 2, 3, 4), "changed_at", branch_totals, folder
    )
    out_of_range_files = list_data_files(f"{folder}/ds=2024-01-01") + list_data_files(
        f"{folder}/ds=2024-01-04"
    )
    corrected_df = make_changes_for_days(spark, 1, 1, 3, 3, 4, 4)
    for start_day, end_day in ((2, 3), (3, 3), (2, 2)):
        result_df = backfill(
            corrected_df,
            "changed_at",
            january(start_day),
            january(end_day),
            branch_totals,
            folder,
        )
        assert_rows_equal(
            result_df,
            [
                (january(1), None, 1, None),
                (january(3), None, 2, None),
                (january(4), None, 1, None),
            ],
        )
    assert all(file.exists() for file in out_of_range_files)
    with pytest.raises(ValueError, match="before it starts"):
        backfill(
            corrected_df, "changed_at", january(3), january(2), branch_totals, folder
        )


def test_sessions_end_after_inactivity_gap_and_at_midnight(spark):
    after_gap = at(1, 11, 0, 0, 1)
    timestamps = [
        at(1, 10),
        at(1, 10),
        at(1, 10, 30),
        after_gap,
        at(1, 23, 59),
        at(2),
        None,
    ]
    events = [(1, ts, "click") for ts in timestamps] + [
        (1, at(1, 10), "view"),
        (None, at(1), "click"),
    ]
    sessions_df = sessions(
        assign_day(
            table(spark, "user_id int, ts timestamp_ntz, kind string", *events), "ts"
        )
    )
    assert_rows_equal(
        sessions_df.select("session_start", "session_end", "event_count"),
        [
            (at(1, 10), at(1, 10, 30), 3),
            *((ts, ts, 1) for ts in (after_gap, at(1, 23, 59), at(2))),
        ],
    )


def test_catch_up_recovers_from_interruption_between_write_and_checkpoint(
    spark, folder, monkeypatch
):
    feed_df = make_changes_for_days(spark, 1, 2, 4, 4, 5, 6)
    daily_load = DailyLoad(spark, folder)

    def run_catch_up(run_time):
        return daily_load.catch_up(
            feed_df, "received_at", january(2), run_time, days_per_step=1
        )

    def record_or_fail_on_january_4(days, run_time):
        if january(4) in days:
            raise InterruptedError
        DailyLoad.record(daily_load, days, run_time)

    assert run_catch_up(at(2, 23)) == []
    assert daily_load.intervals().isEmpty()
    assert run_catch_up(at(3)) == [january(2)]
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(daily_load, "record", record_or_fail_on_january_4)
        run_catch_up(at(6, 6))
    assert run_catch_up(at(6, 7)) == [january(4), january(5)]
    assert run_catch_up(at(6, 8)) == []
    assert_rows_equal(
        daily_load.intervals(),
        [
            (at(2), at(3), 1, at(3)),
            (at(3), at(4), 0, at(6, 6)),
            (at(4), at(5), 2, at(6, 7)),
            (at(5), at(6), 1, at(6, 7)),
        ],
    )


def test_partition_failing_audit_stays_in_staging_and_is_not_published(spark, folder):
    production_path = f"{folder}/production"
    build_daily_partitions(
        make_changes_for_days(spark, 1, 2), "changed_at", lambda df: df, production_path
    )
    original_files = list_data_files(f"{production_path}/ds=2024-01-02")
    overrides = [
        {},
        {},
        {},
        {"fee_rate": NAN, "status": "x" * 256},
        {"contract_id": None},
    ]
    staged_df = changes(
        spark,
        *(
            {"changed_at": at(day), **fields}
            for day, fields in zip((1, 1, 2, 2, 3), overrides)
        ),
    )
    for _ in range(2):
        report_df = write_audit_publish(
            assign_day(staged_df, "changed_at"),
            f"{folder}/staging",
            production_path,
            change_validation_rules(),
        )
        assert_rows_equal(
            report_df,
            [
                (january(1), 2, 0, True, 2),
                (january(2), 2, 1, False, 1),
                (january(3), 1, 1, False, 0),
            ],
        )
    assert list_data_files(f"{production_path}/ds=2024-01-02") == original_files
    assert {file.parent.name for file in list_data_files(f"{folder}/staging")} == {
        "ds=2024-01-02",
        "ds=2024-01-03",
    }
