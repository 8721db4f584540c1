"""Deduplicate messages across batches, no matter how late a duplicate arrives.

A watermark would evict old messages from state, and without one the state would grow unbounded.
Duplicates are exact copies, so they share the same day, ``ds``. A batch can therefore deduplicate
against a table partitioned by day, reading only the ID column of the partitions it touches.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.operators.periods import DAY_COLUMN
from loadstone.sources.partitions import partition_writer, read_days
from loadstone.workspace import cached

MAX_BROADCAST_IDS = 2_000_000


def append_new_messages(messages: DataFrame, id_column: str, table_path: str) -> None:
    """Append only messages that are not already in the table, which makes batch retries idempotent."""

    def read_existing(days: Sequence[date]) -> DataFrame:
        return read_days(messages.sparkSession, table_path, messages.schema, days)

    partition_writer(
        _filter_new_messages(messages, id_column, read_existing), DAY_COLUMN, "append"
    ).parquet(table_path)


@contextmanager
def first_deliveries(
    messages: DataFrame, id_column: str, batch: int, ledger_path: str
) -> Iterator[DataFrame]:
    """Yield messages not seen in earlier batches, then record their IDs in the ledger if the block succeeds.

    A retried batch yields the same messages, so the ``with`` block can safely overwrite its earlier output.
    """
    ledger_columns = (id_column, DAY_COLUMN, F.lit(batch).cast("bigint").alias("batch"))

    def read_prior_entries(days: Sequence[date]) -> DataFrame:
        ledger_df = read_days(
            messages.sparkSession,
            ledger_path,
            messages.select(*ledger_columns).schema,
            days,
        )
        return ledger_df.where(F.col("batch") < batch)

    with cached(
        _filter_new_messages(messages, id_column, read_prior_entries)
    ) as new_messages:
        yield new_messages
        partition_writer(
            new_messages.select(*ledger_columns), DAY_COLUMN, "append"
        ).parquet(ledger_path)


def _filter_new_messages(
    messages: DataFrame, key: str, read_existing: Callable[[Sequence[date]], DataFrame]
) -> DataFrame:
    """Deduplicate messages by ``key`` and drop those already present in the batch's daily partitions.

    Filtering on the batch's ID range lets the scan skip row groups. Small batches broadcast their IDs to reduce shuffle.
    """
    daily_stats = (
        messages.groupBy(DAY_COLUMN).agg(F.count("*"), F.min(key), F.max(key)).collect()
    )
    if not daily_stats:
        return messages
    days, row_counts, min_ids, max_ids = zip(*daily_stats)
    existing_df = read_existing(days).where(
        F.col(key).between(min(min_ids), max(max_ids))
    )
    if sum(row_counts) <= MAX_BROADCAST_IDS:
        existing_df = existing_df.join(
            F.broadcast(messages.select(key)), key, "left_semi"
        )
    return messages.dropDuplicates([key]).join(existing_df, key, "left_anti")
