"""Reconstruct the contract table's history from its initial snapshot and the change feed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from loadstone.operators.joins import union_by_name
from loadstone.operators.merge import latest_per_key
from loadstone.operators.ordered import add_window_columns
from loadstone.operators.periods import DAY_COLUMN, filter_time_range
from loadstone.plans.changes.feed import CHANGE_ORDER, is_delete, deduplicate_changes
from loadstone.workspace import truncate_lineage


def build_version_history(
    contracts: DataFrame,
    changes: DataFrame,
    tracked: Sequence[str] = ("custid", "status", "amount"),
) -> DataFrame:
    """Build an SCD Type 2 history with one row per contract version, valid from its change until the next.

    Initial snapshot rows have a null ``valid_from`` because their start time is unknown. A delete
    closes the current version without creating a new one.
    """
    valid_changes = changes.dropna(subset=["contract_id", "changed_at"]).select(
        "contract_id", *CHANGE_ORDER, "op", *tracked
    )
    latest_per_timestamp = truncate_lineage(
        latest_per_key(valid_changes, ["contract_id", "changed_at"], ["change_id"])
    )
    timeline = add_window_columns(
        union_by_name(
            [contracts.select("contract_id", *tracked), latest_per_timestamp]
        ),
        ["contract_id"],
        ["changed_at"],
        following={"valid_to": F.col("changed_at")},
        running_sums={"version_no": (~is_delete()).cast("int")},
    )
    return timeline.where(~is_delete()).select(
        "contract_id",
        F.col("version_no").cast("int"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *tracked,
    )


def find_sequence_violations(contracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the contract's prior state, which suggests lost feed messages.

    ``finding`` is 'insert_of_existing', 'update_of_absent' or 'delete_of_absent'. Merging accepts
    all of these, so they surface only in this report.
    """
    unique_changes = deduplicate_changes(changes.dropna(subset=["contract_id"])).select(
        "contract_id", *CHANGE_ORDER, "op"
    )
    timeline = add_window_columns(
        union_by_name(
            [contracts.select("contract_id"), truncate_lineage(unique_changes)]
        ),
        ["contract_id"],
        CHANGE_ORDER,
        previous={"existed": ~is_delete(), "previous_change_id": F.col("change_id")},
    )
    existed = F.coalesce("existed", F.lit(False))
    is_insert = F.col("op") == "I"
    finding = (
        F.when(existed & is_insert, "insert_of_existing")
        .when(~existed & is_delete(), "delete_of_absent")
        .when(~existed & ~is_insert, "update_of_absent")
    )
    findings = timeline.select(
        "change_id", "contract_id", "previous_change_id", finding.alias("finding")
    )
    return findings.dropna(subset=["finding"])


def compute_daily_balance(
    contracts: DataFrame, changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the end-of-day contract count and total amount per product.

    Rebuilding the table once per day would multiply the work by the number of days. Instead, each change
    becomes a negative delta for the old state and a positive one for the new, and balances are running sums.
    """
    daily_deltas = (
        _compute_balance_deltas(
            _get_end_of_day_states(contracts, changes, first_day, last_day)
        )
        .groupBy("product", F.greatest(DAY_COLUMN, F.lit(first_day)).alias(DAY_COLUMN))
        .agg(F.sum("contracts").alias("contracts"), sum_money("amount").alias("amount"))
    )
    window = Window.partitionBy("product").orderBy(DAY_COLUMN)
    balances = daily_deltas.select(
        F.sequence(
            DAY_COLUMN,
            F.coalesce(F.date_sub(F.lead(DAY_COLUMN).over(window), 1), F.lit(last_day)),
        ).alias("days"),
        "product",
        F.sum("contracts").over(window).alias("contract_count"),
        F.sum("amount").over(window).cast(MONEY_TOTAL_TYPE).alias("amount_total"),
    )
    return balances.where(F.col("contract_count") > 0).select(
        F.explode("days").alias(DAY_COLUMN), "product", "contract_count", "amount_total"
    )


def _get_end_of_day_states(
    contracts: DataFrame, changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the latest change per contract and day in the range, plus snapshot rows dated the day before it."""
    relevant_changes = filter_time_range(
        changes.dropna(subset=["contract_id"]),
        "changed_at",
        None,
        last_day + timedelta(days=1),
    )
    day = F.greatest(F.col("changed_at").cast("date"), F.lit(first_day))
    dated_changes = relevant_changes.select(
        "contract_id", day.alias(DAY_COLUMN), *CHANGE_ORDER, "op", "product", "amount"
    )
    snapshot = contracts.select(
        "contract_id",
        F.lit(first_day - timedelta(days=1)).alias(DAY_COLUMN),
        "product",
        "amount",
    )
    return union_by_name(
        [
            snapshot,
            latest_per_key(dated_changes, ["contract_id", DAY_COLUMN], CHANGE_ORDER),
        ]
    )


def _compute_balance_deltas(states: DataFrame) -> DataFrame:
    """Emit a positive delta on the day each state takes effect and a negative delta on the day it is superseded."""
    next_state_day = F.lead(DAY_COLUMN).over(
        Window.partitionBy("contract_id").orderBy(DAY_COLUMN)
    )
    increment = F.struct(
        F.col(DAY_COLUMN), F.lit(1).alias("contracts"), F.col("amount")
    )
    decrement = F.struct(
        F.col("until").alias(DAY_COLUMN),
        F.lit(-1).alias("contracts"),
        (-F.col("amount")).alias("amount"),
    )
    live_states = states.withColumn("until", next_state_day).where(~is_delete())
    return live_states.select(
        "product", F.inline(F.array(increment, decrement))
    ).dropna(subset=[DAY_COLUMN])
