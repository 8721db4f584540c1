"""Enrich contracts with customer attributes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.temporal import time_literal
from loadstone.operators.columns import fill_defaults, fill_timestamp
from loadstone.operators.joins import left_join
from loadstone.operators.skew import lookup_join
from loadstone.sources.parquet_files import read_parquet, write_parquet_legacy
from loadstone.sources.versioned import KeyedTable

CUSTOMER_KEY = "custid"

# Columns present in both tables with different meanings, and the default for a null ``usermodify``.
CONFLICTING_COLUMNS = ("brid", "custtype", "status")
UNKNOWN_EDITOR = "UNKNOWN"


def fill_audit_columns(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Fill null ``usermodify`` values with 'UNKNOWN' and null ``modifydate`` values with the run time."""
    return fill_timestamp(
        fill_defaults(df, {"usermodify": UNKNOWN_EDITOR}), "modifydate", run_time
    )


def enrich_contracts(
    contracts: DataFrame,
    customers: DataFrame,
    run_time: datetime | None = None,
    keep_clashing: bool = False,
) -> DataFrame:
    """Left join contracts to customers, returning one row per match, or one with null attributes if unmatched.

    Audit columns are filled after the join so that unmatched contracts also get defaults. Conflicting
    columns are dropped unless ``keep_clashing`` is set, which keeps the customer's as ``customer_NAME``.
    """
    if keep_clashing:
        joined = left_join(
            contracts, customers, [CUSTOMER_KEY], right_prefix="customer_"
        )
    else:
        joined = left_join(
            contracts, customers, [CUSTOMER_KEY], drop=CONFLICTING_COLUMNS
        )
    return fill_audit_columns(joined, run_time)


def enrich_staged(
    spark: SparkSession,
    contracts_path: str,
    customers_path: str,
    output_path: str,
    run_time: datetime | None = None,
    show_rows: int = 20,
) -> DataFrame:
    """Enrich staged contracts with staged customers, overwrite ``output_path`` and return the written data."""
    enriched = enrich_contracts(
        read_parquet(spark, contracts_path),
        read_parquet(spark, customers_path),
        run_time,
    )
    staged = write_parquet_legacy(enriched, output_path)
    if show_rows:
        staged.show(show_rows, truncate=False)
    return staged


class EnrichedContracts:
    """Stored table of enriched contracts, refreshed incrementally as customers change.

    Customer snapshots must have one row per ``custid`` and contain only the key and the attributes to add.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["contract_id"], ["enriched_at"])

    def read(self) -> DataFrame:
        """Return one row per contract; ``enriched_at`` is the time of the run that last wrote it."""
        return self._table.read()

    def build(
        self, contracts: DataFrame, customers: DataFrame, run_time: datetime
    ) -> None:
        """Enrich all contracts and overwrite the table."""
        self._table.replace(self._enrich(contracts, customers, "left", run_time))

    def refresh(
        self, old_customers: DataFrame, new_customers: DataFrame, run_time: datetime
    ) -> None:
        """Re-enrich only the contracts whose customer was inserted, updated or deleted between two snapshots."""
        attribute_columns = [
            name for name in new_customers.columns if name != CUSTOMER_KEY
        ]
        previous = old_customers.select(
            CUSTOMER_KEY, F.struct(*attribute_columns).alias("was")
        )
        current = new_customers.select(
            CUSTOMER_KEY, F.struct(*attribute_columns).alias("now")
        )
        changed = previous.join(current, CUSTOMER_KEY, "full").where(
            ~F.col("was").eqNullSafe(F.col("now"))
        )
        contracts = self.read().drop(*attribute_columns, "enriched_at")
        self._table.merge(
            self._enrich(
                contracts, changed.select(CUSTOMER_KEY, "now.*"), "inner", run_time
            )
        )

    @staticmethod
    def _enrich(
        contracts: DataFrame, customers: DataFrame, how: str, run_time: datetime
    ) -> DataFrame:
        enriched = fill_audit_columns(
            lookup_join(contracts, customers, [CUSTOMER_KEY], how), run_time
        )
        return enriched.withColumn("enriched_at", time_literal(run_time))


def audit_enrichment(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Report the enrichment's unmatched contracts, join fan-out and filled nulls per branch.

    Both sides are pre-aggregated by customer, so the audit avoids running the row-level join.
    """
    contract_counts = contracts.groupBy("brid", CUSTOMER_KEY).agg(
        F.count("*").alias("contracts")
    )
    customer_counts = customers.groupBy(CUSTOMER_KEY).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("usermodify").isNull()).alias("without_editor"),
        F.count_if(F.col("modifydate").isNull()).alias("without_time"),
    )

    def count_contracts_where(condition):
        return F.sum(F.when(condition, F.col("contracts")).otherwise(0))

    def count_output_rows(rows_per_contract):
        return F.sum(F.col("contracts") * F.coalesce(rows_per_contract, F.lit(1)))

    has_key = F.col(CUSTOMER_KEY).isNotNull()
    return (
        contract_counts.join(customer_counts, CUSTOMER_KEY, "left")
        .groupBy("brid")
        .agg(
            F.sum("contracts").alias("contract_count"),
            count_contracts_where(~has_key).alias("null_keys"),
            count_contracts_where(has_key & F.col("copies").isNull()).alias(
                "unmatched"
            ),
            count_contracts_where(F.col("copies") > 1).alias("multiplied"),
            count_output_rows("copies").alias("output_rows"),
            count_output_rows("without_editor").alias("usermodify_filled"),
            count_output_rows("without_time").alias("modifydate_filled"),
        )
    )


def find_hot_customer_keys(
    contracts: DataFrame, customers: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Find customer keys with at least ``1 / share_denominator`` of the contracts, with row counts for both sides."""
    keyed_contracts = contracts.where(F.col(CUSTOMER_KEY).isNotNull())
    total_rows = keyed_contracts.count()
    key_counts = keyed_contracts.groupBy(CUSTOMER_KEY).agg(
        F.count("*").alias("estimated_rows")
    )
    hot_keys = key_counts.where(
        F.col("estimated_rows") * share_denominator >= total_rows
    )

    # At most ``share_denominator`` keys can meet the threshold, which bounds the broadcast size.
    customer_counts = (
        customers.join(F.broadcast(hot_keys), CUSTOMER_KEY, "left_semi")
        .groupBy(CUSTOMER_KEY)
        .count()
    )
    return hot_keys.join(customer_counts, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY,
        "estimated_rows",
        F.lit(total_rows).cast("bigint").alias("total_rows"),
        F.coalesce("count", F.lit(0)).alias("customer_rows"),
    )
