"""Merge change events into the stored contract table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.merge import latest_per_key, upsert
from loadstone.operators.quality import not_null, split_by_rules
from loadstone.plans.changes.feed import CHANGE_ORDER, is_delete, deduplicate_changes
from loadstone.session import run_concurrently
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.versioned import KeyedTable, VersionedTable


def upsert_changes(
    table: VersionedTable, changes: DataFrame, quarantine_path: str
) -> None:
    """Upsert each contract's latest insert or update, replacing the entire row. Deletes are ignored.

    Changes with a null ``contract_id`` are written to ``quarantine_path``. The table does not track
    applied changes, so use a ``ContractTable`` if an older change can arrive in a later batch.
    """
    valid_changes, rejected_changes = split_by_rules(changes, [not_null("contract_id")])
    contracts = table.read()
    latest = latest_per_key(
        valid_changes.where(~is_delete()), ["contract_id"], CHANGE_ORDER
    ).select(*contracts.columns)
    run_concurrently(
        table.spark,
        lambda: write_parquet(deduplicate_changes(rejected_changes), quarantine_path),
        lambda: table.replace(
            upsert(contracts, latest, ["contract_id"], check_keys=False)
        ),
    )


class ContractTable:
    """Contract table maintained from change batches that may arrive out of order or be replayed.

    Each row records the change that last updated it, and deleted contracts are kept as tombstones,
    so a late-arriving older change can neither overwrite a newer one nor restore a deleted contract.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = KeyedTable(spark, path, ["contract_id"], CHANGE_ORDER)

    def create_if_missing(self, contracts: DataFrame) -> None:
        """Initialize the table from a full snapshot if it does not exist. Any change supersedes a snapshot row."""
        if self._rows.exists():
            return
        initial_metadata = {
            "op": F.lit("I"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
            "last_batch": F.lit(0),
        }
        self._rows.replace(contracts.withColumns(initial_metadata))

    def merge(self, changes: DataFrame, batch_id: int, quarantine_root: str) -> None:
        """Merge one batch, writing changes with a null ``contract_id`` to ``quarantine_root/batch=N``."""
        valid_changes, rejected_changes = split_by_rules(
            changes, [not_null("contract_id")]
        )
        run_concurrently(
            changes.sparkSession,
            lambda: write_parquet(
                deduplicate_changes(rejected_changes),
                f"{quarantine_root}/batch={batch_id}",
            ),
            lambda: self._rows.merge(
                valid_changes.drop("received_at").withColumn(
                    "last_batch", F.lit(batch_id)
                )
            ),
        )

    def read(self) -> DataFrame:
        """Return the non-deleted contracts, each with the ``last_change_id`` and ``last_batch`` that produced it."""
        existing = self._rows.read().where(~is_delete())
        return existing.drop("op", "changed_at").withColumnRenamed(
            "change_id", "last_change_id"
        )
