"""Sample production data for a test environment, preserving referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.operators.columns import project
from loadstone.operators.skew import lookup_join
from loadstone.session import run_concurrently
from loadstone.sources.parquet_files import write_parquet

_HASH_BUCKETS = 2**32


def sample_customers(
    contracts: DataFrame,
    customers: DataFrame,
    target_root: str,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Write all customer and contract rows for a ``fraction`` of customers and return row counts per customer.

    Sampling uses a hash of the seed and customer ID, so reruns and new customers do not affect
    whether a customer is selected. Both tables are filtered before any shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be between 0 and 1, not {fraction}")
    in_sample = (
        F.pmod(
            F.xxhash64(F.lit(seed), F.col("custid").cast("string")),
            F.lit(_HASH_BUCKETS),
        )
        < fraction * _HASH_BUCKETS
    )
    customer_subset = customers.where(in_sample)
    contract_subset = lookup_join(
        contracts.where(in_sample),
        customer_subset.select("custid").distinct(),
        ["custid"],
        "inner",
    )
    sampled_customers, sampled_contracts = run_concurrently(
        contracts.sparkSession,
        lambda: write_parquet(customer_subset, f"{target_root}/customers"),
        lambda: write_parquet(
            project(contract_subset, contracts.columns), f"{target_root}/contracts"
        ),
    )

    is_customer = F.col("is_customer")
    tagged_rows = sampled_customers.select(
        "custid", F.lit(True).alias("is_customer")
    ).union(sampled_contracts.select("custid", F.lit(False)))
    return tagged_rows.groupBy("custid").agg(
        F.count_if(is_customer).alias("customer_rows"),
        F.count_if(~is_customer).alias("contract_rows"),
    )
