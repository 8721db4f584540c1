"""Tests for projection, null filling, join, union and merge operators."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loadstone.operators.columns import (
    drop_columns,
    fill_defaults,
    fill_timestamp,
    project,
)
from loadstone.operators.joins import left_join, union_by_name
from loadstone.operators.merge import latest_per_key, upsert
from loadstone.operators.reconcile import reconcile
from tests.comparison import assert_rows_equal
from tests.samples import NAN, at, table


def test_selects_and_drops_columns_by_literal_name(spark):
    df = table(spark, "`a.b` int, c int, D int", (1, 2, 3))
    assert project(df, ["D", "a.b"]).collect() == [(3, 1)]
    assert project(df).columns == df.columns
    assert drop_columns(df, ["d", "absent"]).columns == ["a.b", "c"]


def test_fill_defaults_fills_only_nulls_and_preserves_column_case(spark):
    df = table(spark, "EDITOR string, rate double", (None, None), ("", NAN))
    filled_df = fill_defaults(df, {"editor": "UNKNOWN", "rate": 0})
    assert filled_df.dtypes == df.dtypes
    assert_rows_equal(filled_df, [("UNKNOWN", 0.0), ("", NAN)])


def test_fill_timestamp_preserves_column_type_and_uses_utc(spark):
    df = table(
        spark, "plain timestamp_ntz, instant timestamp", (None, None), (at(5), None)
    )
    filled_df = fill_timestamp(fill_timestamp(df, "plain", at(1)), "instant", at(1))
    assert filled_df.dtypes == df.dtypes
    midnight_epoch = int(at(1).replace(tzinfo=timezone.utc).timestamp())
    assert_rows_equal(
        filled_df.select("plain", F.unix_seconds("instant")),
        [(at(1), midnight_epoch), (at(5), midnight_epoch)],
    )


def test_fill_timestamp_defaults_to_current_time_fixed_across_actions(spark):
    filled_df = fill_timestamp(table(spark, "t timestamp_ntz", (None,), (None,)), "t")
    (timestamp,) = {
        row.t for row in filled_df.collect() + filled_df.select("t").collect()
    }
    assert (
        abs(
            (
                datetime.now(timezone.utc).replace(tzinfo=None) - timestamp
            ).total_seconds()
        )
        < 60
    )


def test_left_join_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    left_df = table(
        spark, "a string, k int", ("twice", 1), ("unmatched", 2), ("keyless", None)
    )
    right_df = table(
        spark, "k int, b string", (1, "x"), (1, "x"), (None, "never"), (9, "unused")
    )
    joined_df = left_join(left_df, right_df, ["k"])
    assert joined_df.columns == ["k", "a", "b"]
    assert_rows_equal(
        joined_df,
        [
            (1, "twice", "x"),
            (1, "twice", "x"),
            (2, "unmatched", None),
            (None, "keyless", None),
        ],
    )
    assert left_join(left_df, right_df.limit(0), ["k"]).count() == 3


def test_conflicting_columns_must_be_dropped_or_prefixed(spark):
    left_df = table(spark, "k int, status string", (1, "l"))
    right_df = table(spark, "k int, STATUS string", (1, "r"))
    with pytest.raises(ValueError, match="STATUS"):
        left_join(left_df, right_df, ["k"])
    assert left_join(left_df, right_df, ["k"], drop=["status"]).columns == ["k"]
    assert left_join(left_df, right_df, ["k"], right_prefix="r_").first().asDict() == {
        "k": 1,
        "status": "l",
        "r_STATUS": "r",
    }


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    dfs = [
        table(spark, "a int, b int", (1, 2), (1, 2)),
        table(spark, "b int, a int", (4, 3)),
        table(spark, "b int", (5,)),
    ]
    assert_rows_equal(union_by_name(dfs), [(1, 2), (1, 2), (3, 4), (None, 5)])


def test_latest_per_key_returns_entire_row_and_treats_null_as_earliest(spark):
    df = table(
        spark,
        "v string, k int, t int, n int",
        ("old", 1, 1, 9),
        (None, 1, 2, 1),
        ("undated", 1, None, 99),
        ("a", None, None, 1),
    )
    assert_rows_equal(
        latest_per_key(df, ["k"], ["t", "n"], count_as="rows"),
        [(None, 1, 2, 1, 3), ("a", None, None, 1, 1)],
    )


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target_df = table(spark, "v string, k int", ("kept", 1), ("replaced", 2))
    changes_df = table(spark, "k int, v string", (2, None), (3, "new"))
    merged_df = upsert(target_df, changes_df, ["k"])
    assert_rows_equal(merged_df, [("kept", 1), (None, 2), ("new", 3)])
    assert_rows_equal(upsert(merged_df, changes_df, ["k"]), merged_df.collect())


@pytest.mark.parametrize("keys", [[1, 1], [None]])
def test_upsert_rejects_null_or_duplicate_keys(spark, keys):
    with pytest.raises(ValueError, match="null or repeated key"):
        upsert(table(spark, "k int", (1,)), table(spark, "k int", *zip(keys)), ["k"])


def test_reconcile_reports_each_mismatch_type(spark):
    source_df = table(
        spark,
        "k int, v double",
        (1, NAN),
        (1, None),
        (2, 1.0),
        (4, 1.0),
        (5, 1.0),
        (5, 2.0),
    )
    target_df = table(
        spark,
        "k int, v double",
        (1, None),
        (1, NAN),
        (3, 1.0),
        (4, 1.0),
        (4, 1.0),
        (5, 1.0),
        (5, 3.0),
    )
    assert_rows_equal(
        reconcile(source_df, target_df, ["k"], ["v"]),
        [
            (2, 1, 0, 0, "missing"),
            (3, 0, 1, 0, "extra"),
            (4, 1, 2, 1, "repeated"),
            (5, 2, 2, 1, "different"),
        ],
    )
