"""Streaming jobs for the contract change data capture (CDC) feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstone.functions.numbers import sum_money
from loadstone.functions.temporal import to_utc_datetime
from loadstone.operators.periods import assign_day, assign_interval
from loadstone.operators.quality import not_null, split_by_rules
from loadstone.plans.changes.feed import CHANGE_SCHEMA, is_delete
from loadstone.plans.changes.merging import ContractTable
from loadstone.plans.contracts.enrichment import CUSTOMER_KEY, enrich_contracts
from loadstone.session import run_concurrently
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.versioned import KeyedTable
from loadstone.streaming.arrivals import Arrivals
from loadstone.streaming.landing import first_deliveries, append_new_messages

MAX_BROADCAST_CUSTOMERS = 500_000


def land_changes(
    source: Arrivals, table_path: str, quarantine_root: str
) -> StreamingQuery:
    """Append changes to daily partitions, quarantining those with a null contract ID or timestamp. Deduplicate both."""

    def process_batch(changes: DataFrame, batch: int) -> None:
        valid_df, invalid_df = split_by_rules(
            changes, [not_null("contract_id"), not_null("changed_at")]
        )
        run_concurrently(
            changes.sparkSession,
            lambda: append_new_messages(
                assign_day(valid_df, "changed_at"), "change_id", table_path
            ),
            lambda: append_new_messages(
                assign_day(invalid_df, "received_at"), "change_id", quarantine_root
            ),
        )

    return source.start(source.read(CHANGE_SCHEMA), process_batch)


def enrich_changes(
    source: Arrivals,
    customers: DataFrame,
    table_path: str,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Apply the daily job's enrichment to every delivered insert and update, writing one partition per batch.

    If a batch has few enough customers, a broadcast semi join filters ``customers`` to avoid shuffling the rest.
    """
    run_time = to_utc_datetime(run_time)

    def process_batch(changes: DataFrame, batch: int) -> None:
        keys_df = changes.select(CUSTOMER_KEY).distinct()
        can_broadcast = keys_df.count() <= MAX_BROADCAST_CUSTOMERS
        lookup_df = (
            customers.join(F.broadcast(keys_df), CUSTOMER_KEY, "left_semi")
            if can_broadcast
            else customers
        )
        write_parquet(
            enrich_contracts(changes, lookup_df, run_time),
            f"{table_path}/batch={batch}",
        )

    return source.start(source.read(CHANGE_SCHEMA).where(~is_delete()), process_batch)


def merge_contracts(
    source: Arrivals, table: ContractTable, quarantine_root: str
) -> StreamingQuery:
    """Merge each batch of inserts, updates and deletes into the contract table."""
    return source.start(
        source.read(CHANGE_SCHEMA),
        lambda changes, batch: table.merge(changes, batch + 1, quarantine_root),
    )


class IntervalTotals:
    """Running totals of changes per interval, stored under ``root``.

    ``grace`` is the allowed lateness after an interval ends. Changes received after that count only as
    late and are written to ``late_path`` for backfill. Lateness depends on ``received_at`` rather than
    processing order, so a replay produces the same totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        every: timedelta = timedelta(hours=2),
        grace: timedelta = timedelta(hours=24),
    ):
        self.late_path = f"{root}/late"
        self._seen_path = f"{root}/seen"
        self._totals = KeyedTable(
            spark, f"{root}/totals", ["interval_start"], ["batch"]
        )
        self._every = every
        self._grace = grace

    def follow(self, source: Arrivals) -> StreamingQuery:
        """Start a query that updates the totals for each micro-batch of changes."""
        return source.start(source.read(CHANGE_SCHEMA), self.update)

    def update(self, changes: DataFrame, batch: int) -> None:
        """Add changes not seen in earlier batches to the totals. Batch IDs must increase, but a batch may be retried."""
        windowed_df = assign_day(
            assign_interval(changes, "changed_at", self._every), "interval_start"
        )
        with first_deliveries(
            windowed_df, "change_id", batch, self._seen_path
        ) as new_changes:
            write_parquet(
                new_changes.where(self._is_late()), f"{self.late_path}/batch={batch}"
            )
            self._add(new_changes, batch)

    def read(self) -> DataFrame:
        """Return the totals for each interval with at least one change."""
        return self._totals.read().drop("batch")

    def _is_late(self) -> Column:
        return F.col("received_at") > F.col("interval_end") + F.lit(self._grace)

    def _add(self, changes: DataFrame, batch: int) -> None:
        """Add ``changes`` to the totals. Retries are idempotent because only a later batch replaces a stored total."""
        partial_totals = changes.select(
            "interval_start",
            "interval_end",
            (~self._is_late()).cast("bigint").alias("change_count"),
            F.when(~self._is_late(), F.col("amount")).alias("amount_total"),
            self._is_late().cast("bigint").alias("late_count"),
            F.lit(batch).cast("bigint").alias("batch"),
        )
        if self._totals.exists():
            partial_totals = partial_totals.unionByName(self._totals.read())
        totals = partial_totals.groupBy("interval_start", "interval_end").agg(
            F.sum("change_count").alias("change_count"),
            sum_money("amount_total").alias("amount_total"),
            F.sum("late_count").alias("late_count"),
            F.max("batch").alias("batch"),
        )
        self._totals.merge(totals)
