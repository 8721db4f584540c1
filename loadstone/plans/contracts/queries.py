"""Entry points that run the contract jobs on a data directory, with DuckDB reference SQL for their results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from loadstone.operators.quality import check_quality, not_null
from loadstone.plans.contracts import enrichment, reports, sampling
from loadstone.sources.parquet_files import load_table
from loadstone.sources.tables import FolderSource, FolderTable
from loadstone.workspace import generate_scratch_path

SOURCE_TABLES = ("bank_contracts", "bank_customers")
KEY_COLUMNS = ("contract_id", "custid")
FIRST_RUN_TIME = datetime(2024, 8, 22)
SECOND_RUN_TIME = datetime(2024, 8, 23)


def _load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the contract and customer tables, keyed by table name."""
    return {name: load_table(spark, data_dir, name) for name in SOURCE_TABLES}


SOURCE_SIZES_SQL = """
SELECT 'bank_contracts' AS table_name, count(*) AS row_count, 13 AS column_count FROM bank_contracts
UNION ALL
SELECT 'bank_customers', count(*), 12 FROM bank_customers
"""


def enrich_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich contracts with customer details, fill null audit columns and stage the result."""
    input_paths = (f"{data_dir}/{name}.parquet" for name in SOURCE_TABLES)
    return enrichment.enrich_staged(
        spark, *input_paths, generate_scratch_path(spark, "enriched"), FIRST_RUN_TIME
    )


ENRICHED_CONTRACTS_SQL = f"""
SELECT k.custid, contract_id, product, amount, fee_rate, terminals, auto_renew, signed_on, ends_on, renewed_from,
       custname, email, phone, address, birth_date, balance,
       coalesce(usermodify, 'UNKNOWN') AS usermodify, coalesce(modifydate, TIMESTAMP '{FIRST_RUN_TIME}') AS modifydate
FROM bank_contracts k LEFT JOIN bank_customers c ON k.custid = c.custid
"""


def enrich_contracts_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich contracts, keeping the branch, type and status columns from both tables for inspection."""
    return enrichment.enrich_contracts(
        *_load_source_tables(spark, data_dir).values(),
        FIRST_RUN_TIME,
        keep_clashing=True,
    )


ENRICHED_WITH_ALL_COLUMNS_SQL = f"""
SELECT k.custid, k.* EXCLUDE (custid), custname, email, phone, address, birth_date, balance,
       c.brid AS customer_brid, c.custtype AS customer_custtype, c.status AS customer_status,
       coalesce(usermodify, 'UNKNOWN') AS usermodify, coalesce(modifydate, TIMESTAMP '{FIRST_RUN_TIME}') AS modifydate
FROM bank_contracts k LEFT JOIN bank_customers c ON k.custid = c.custid
"""


REPLACED_CONTRACTS_SQL = ENRICHED_CONTRACTS_SQL.replace(
    str(FIRST_RUN_TIME), str(SECOND_RUN_TIME)
)


APPENDED_CONTRACTS_SQL = f"""
SELECT * REPLACE (amount::VARCHAR AS amount, auto_renew::INT::DECIMAL(1, 0) AS auto_renew,
                  try_cast(fee_rate::VARCHAR AS DECIMAL(19, 4)) AS fee_rate,
                  try_cast(balance::VARCHAR AS DECIMAL(19, 4)) AS balance)
FROM ({ENRICHED_CONTRACTS_SQL} UNION ALL {REPLACED_CONTRACTS_SQL}) staged
WHERE greatest(0, abs(staged.fee_rate), abs(staged.balance)) < 1e15
  AND greatest(strlen(product), strlen(custname), strlen(email), strlen(phone), strlen(address),
               strlen(usermodify)) <= 255
"""


DAILY_LOAD_COUNTS_SQL = f"""
SELECT load_mode, run_time, contract_rows, customer_rows, enriched_rows,
       if(load_mode = 'append', enriched_rows - fitting_rows, 0) AS rejected_rows,
       enriched_rows - rejected_rows AS loaded_rows, loaded_rows * if(load_mode = 'append', run_no, 1) AS table_rows
FROM (VALUES ('append'), ('replace')) modes(load_mode),
     (VALUES (1, TIMESTAMP '{FIRST_RUN_TIME}'), (2, TIMESTAMP '{SECOND_RUN_TIME}')) runs(run_no, run_time),
     (SELECT count(*) AS contract_rows FROM bank_contracts), (SELECT count(*) AS customer_rows FROM bank_customers),
     (SELECT count(*) AS enriched_rows FROM ({ENRICHED_CONTRACTS_SQL})),
     (SELECT count(*) // 2 AS fitting_rows FROM ({APPENDED_CONTRACTS_SQL}))
"""


NEWEST_CONTRACTS_SQL = """
SELECT (row_number() OVER (ORDER BY signed_on DESC NULLS LAST, contract_id))::INT AS row_no, *
FROM bank_contracts QUALIFY row_no <= 20
"""


CONFORMED_CONTRACTS_SQL = """
SELECT * REPLACE (amount::VARCHAR AS amount, auto_renew::INT::DECIMAL(1, 0) AS auto_renew,
                  try_cast(fee_rate::VARCHAR AS DECIMAL(19, 4)) AS fee_rate),
       greatest(0, abs(k.fee_rate)) < 1e15
       AND greatest(0, strlen(brid), strlen(custtype), strlen(status), strlen(product)) <= 255 AS fits
FROM bank_contracts k
"""


_VIOLATION_PREDICATES = {
    "not_null": "{} IS NULL",
    "max_255_bytes": "strlen({}) > 255",
    "fits_19_4": "NOT abs({}) < 1e15",
}
_CHECKED_COLUMNS = {
    ("bank_contracts", "not_null"): "contract_id custid",
    ("bank_contracts", "max_255_bytes"): "brid custtype status product",
    ("bank_contracts", "fits_19_4"): "fee_rate",
    ("bank_customers", "not_null"): "custid",
    (
        "bank_customers",
        "max_255_bytes",
    ): "custname email phone address brid custtype status usermodify",
    ("bank_customers", "fits_19_4"): "balance",
}
LIMIT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, count(*) AS checked_rows,
       count(*) FILTER ({_VIOLATION_PREDICATES[rule].format(column)}) AS violations, violations = 0 AS passed FROM {table}"""
    for (table, rule), columns in _CHECKED_COLUMNS.items()
    for column in columns.split()
)


COLUMN_PROFILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, column_name, unnest(profile)
FROM (UNPIVOT (
    SELECT {{'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
            'distinct_count': count(DISTINCT COLUMNS(*)),
            'empty_count': if(typeof(min(COLUMNS(*))) = 'VARCHAR', count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)), NULL),
            'max_bytes': if(typeof(min(COLUMNS(*))) = 'VARCHAR', max(strlen(COLUMNS(*)::VARCHAR))::INT, NULL)}}
    FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE profile)"""
    for table in SOURCE_TABLES
)


def audit_contract_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched contracts, contracts with multiple matches and defaulted audit values per branch."""
    return enrichment.audit_enrichment(*_load_source_tables(spark, data_dir).values())


ENRICHMENT_AUDIT_SQL = """
WITH paired AS (
    SELECT k.brid, contract_id, k.custid, usermodify, modifydate,
           count(c.custid) OVER (PARTITION BY contract_id) AS partners
    FROM bank_contracts k LEFT JOIN bank_customers c ON k.custid = c.custid)
SELECT brid, count(DISTINCT contract_id) AS contract_count, count(*) FILTER (custid IS NULL) AS null_keys,
       count(*) FILTER (custid IS NOT NULL AND partners = 0) AS unmatched,
       count(DISTINCT contract_id) FILTER (partners > 1) AS multiplied, count(*) AS output_rows,
       count(*) - count(usermodify) AS usermodify_filled, count(*) - count(modifydate) AS modifydate_filled
FROM paired GROUP BY brid
"""


def find_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer keys that account for at least 1% of contracts and would skew a regular join."""
    return enrichment.find_hot_customer_keys(
        *_load_source_tables(spark, data_dir).values()
    )


HOT_KEYS_SQL = """
SELECT custid, count(*) AS estimated_rows, (SELECT count(custid) FROM bank_contracts) AS total_rows,
       (SELECT count(*) FROM bank_customers c WHERE c.custid = k.custid) AS customer_rows
FROM bank_contracts k WHERE custid IS NOT NULL
GROUP BY custid HAVING count(*) * 100 >= (SELECT count(custid) FROM bank_contracts)
"""


def customer_contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract counts, total amount and latest contract for each customer."""
    return reports.summarize_customers(*_load_source_tables(spark, data_dir).values())


CUSTOMER_SUMMARY_SQL = """
SELECT custid, custname, count(contract_id) AS contract_count,
       count(*) FILTER (upper(trim(status, ' ')) = 'ACTIVE') AS active_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total, min(signed_on) AS first_signed_on,
       first(contract_id ORDER BY signed_on DESC NULLS LAST, contract_id DESC) AS newest_contract_id
FROM (SELECT custid, min(custname) AS custname FROM bank_customers GROUP BY custid)
LEFT JOIN bank_contracts USING (custid)
GROUP BY custid, custname
"""


def contract_portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up contract counts, customer counts and amounts by branch, product and signing year."""
    return reports.build_portfolio_rollup(load_table(spark, data_dir, "bank_contracts"))


PORTFOLIO_ROLLUP_SQL = """
SELECT (3 - grouping(brid) - grouping(product) - grouping(signed_year))::INT AS depth, brid, product, signed_year,
       count(*) AS contract_count, count(DISTINCT custid) AS customer_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM (SELECT *, year(signed_on)::INT AS signed_year FROM bank_contracts)
GROUP BY ROLLUP (brid, product, signed_year)
"""


def top_customers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total amount in each branch."""
    return reports.rank_top_customers(*_load_source_tables(spark, data_dir).values())


TOP_CUSTOMERS_SQL = """
WITH totals AS (
    SELECT brid, custid, count(*) AS contract_count, sum(amount)::DECIMAL(28, 2) AS amount_total
    FROM bank_contracts WHERE brid IS NOT NULL AND custid IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT brid, (row_number() OVER (PARTITION BY brid ORDER BY amount_total DESC, custid))::INT AS place, custid,
       (SELECT min(custname) FROM bank_customers c WHERE c.custid = totals.custid) AS custname,
       contract_count, amount_total,
       amount_total::DOUBLE / nullif(sum(amount_total) OVER (PARTITION BY brid), 0)::DOUBLE AS branch_share
FROM totals QUALIFY place <= 10
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers who signed in the trailing twelve months, per branch and month."""
    return reports.estimate_rolling_distinct_customers(
        load_table(spark, data_dir, "bank_contracts")
    )


def contract_renewal_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract to the root of its renewal chain."""
    return reports.find_renewal_roots(load_table(spark, data_dir, "bank_contracts"))


RENEWAL_ROOTS_SQL = """
WITH RECURSIVE descent AS (
    SELECT contract_id, contract_id AS root_id, 0 AS depth, signed_on AS first_signed_on,
           if(renewed_from IS NULL, 'origin', 'missing') AS ending
    FROM bank_contracts WHERE renewed_from IS NULL OR renewed_from NOT IN (SELECT contract_id FROM bank_contracts)
    UNION ALL
    SELECT k.contract_id, root_id, depth + 1, first_signed_on, ending
    FROM descent JOIN bank_contracts k ON k.renewed_from = descent.contract_id)
SELECT contract_id, root_id, depth, first_signed_on, coalesce(ending, 'loop') AS ending
FROM bank_contracts LEFT JOIN descent USING (contract_id)
"""


def sample_test_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of customers with their contracts and return row counts per customer."""
    tables = _load_source_tables(spark, data_dir).values()
    return sampling.sample_customers(
        *tables, generate_scratch_path(spark, "sample"), fraction=0.1, seed=42
    )
