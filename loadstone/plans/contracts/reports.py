"""Dashboard tables for the contract portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from loadstone.functions.text import matches_code
from loadstone.operators.graph import find_roots
from loadstone.operators.joins import union_by_name

# 2**14 registers keep the standard error of a distinct count under 1%.
HLL_LG_CONFIG_K = 14


def summarize_customers(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize contracts per customer, including those with none. Duplicate customer rows cause no fan-out."""
    totals = contracts.groupBy("custid").agg(
        F.count("*").alias("contract_count"),
        F.count_if(matches_code(F.col("status"), "ACTIVE")).alias("active_count"),
        F.sum("amount").alias("amount_total"),
        F.min("signed_on").alias("first_signed_on"),
        F.max(F.struct("signed_on", "contract_id")).alias("newest"),
    )
    return (
        _get_customer_names(customers)
        .join(totals, "custid", "left")
        .select(
            "custid",
            "custname",
            F.coalesce("contract_count", F.lit(0)).alias("contract_count"),
            F.coalesce("active_count", F.lit(0)).alias("active_count"),
            F.coalesce("amount_total", F.lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("amount_total"),
            "first_signed_on",
            F.col("newest.contract_id").alias("newest_contract_id"),
        )
    )


def build_portfolio_rollup(contracts: DataFrame) -> DataFrame:
    """Roll up totals by branch, product and signing year; ``depth`` is the number of grouping columns."""
    levels = ["brid", "product", "signed_year"]
    per_customer = contracts.groupBy(
        "brid", "product", F.year("signed_on").alias("signed_year"), "custid"
    )
    # Pre-aggregate so the subtotals and the grand total share one scan and shuffle.
    per_customer = per_customer.agg(
        F.count("*").alias("contracts"), F.sum("amount").alias("amount")
    )
    agg_exprs = (
        F.zeroifnull(F.sum("contracts")).alias("contract_count"),
        F.count_distinct("custid").alias("customer_count"),
        sum_money("amount").alias("amount_total"),
    )
    grouped = per_customer.groupingSets([levels[:3], levels[:2], levels[:1]], *levels)
    subtotals = grouped.agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"), *agg_exprs
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = per_customer.agg(F.lit(0).alias("depth"), *agg_exprs)
    rollup = union_by_name([subtotals, grand_total])
    return rollup.select(
        "depth", *levels, "contract_count", "customer_count", "amount_total"
    )


def rank_top_customers(
    contracts: DataFrame, customers: DataFrame, places: int = 10
) -> DataFrame:
    """Return each branch's top ``places`` customers by total amount, with their share of the branch total."""
    valid_contracts = contracts.select("brid", "custid", "amount").dropna()
    per_customer = valid_contracts.groupBy("brid", "custid").agg(
        F.count("*").alias("contract_count"), sum_money("amount").alias("amount_total")
    )
    per_branch = valid_contracts.groupBy("brid").agg(
        F.sum("amount").cast("double").alias("branch_total")
    )

    # Spark applies the row_number limit in each task before the shuffle, so large branches stay cheap.
    rank_window = Window.partitionBy("brid").orderBy(F.desc("amount_total"), "custid")
    top_customers = per_customer.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= places)
    share = F.try_divide(F.col("amount_total").cast("double"), "branch_total")
    return (
        top_customers.join(per_branch, "brid")
        .join(_get_customer_names(customers), "custid", "left")
        .select(
            "brid",
            "place",
            "custid",
            "custname",
            "contract_count",
            "amount_total",
            share.alias("branch_share"),
        )
    )


def estimate_rolling_distinct_customers(
    contracts: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate the distinct customers who signed in the trailing ``months`` months, per branch and month.

    Builds one HyperLogLog sketch per month and merges them over a window that includes the current month.
    """
    monthly_sketches = (
        contracts.select("brid", "custid", "signed_on")
        .dropna()
        .groupBy("brid", F.trunc("signed_on", "month").alias("month_start"))
        .agg(
            F.count("*").alias("contract_count"),
            F.hll_sketch_agg("custid", HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    rolling_window = (
        Window.partitionBy("brid").orderBy(month_index).rangeBetween(1 - months, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers").over(rolling_window))
    return monthly_sketches.select(
        "brid", "month_start", "contract_count", estimate.alias("customer_estimate")
    )


def find_renewal_roots(contracts: DataFrame) -> DataFrame:
    """Find the root of each contract's renewal chain by following ``renewed_from``.

    ``ending`` is 'origin' if the root has no parent, 'missing' if it references an unknown
    contract, and 'loop' if the chain runs into a cycle.
    """
    ending = (
        F.when(F.col("renewed_from").isNull(), "origin")
        .otherwise("missing")
        .alias("ending")
    )
    nodes = contracts.select(
        "contract_id", "renewed_from", F.struct("signed_on", ending)
    )
    return find_roots(nodes.toDF("node", "parent", "label")).select(
        F.col("node").alias("contract_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.col("label.signed_on").alias("first_signed_on"),
        F.coalesce("label.ending", F.lit("loop")).alias("ending"),
    )


def _get_customer_names(customers: DataFrame) -> DataFrame:
    return customers.groupBy("custid").agg(F.min("custname").alias("custname"))
