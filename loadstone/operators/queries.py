"""Per-operator queries over a directory of tables, each followed by DuckDB SQL for the expected result."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.json_values import has_content
from loadstone.operators import (
    columns,
    distribution,
    joins,
    merge,
    nested,
    periods,
    quality,
)
from loadstone.sources.parquet_files import load_table


def contract_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three contract columns, pruning the rest from the scan."""
    return columns.project(
        load_table(spark, data_dir, "bank_contracts"),
        ["contract_id", "product", "amount"],
    )


CONTRACT_AMOUNTS_SQL = "SELECT contract_id, product, amount FROM bank_contracts"


def customers_without_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the branch, type and status columns from the customer table."""
    return columns.drop_columns(
        load_table(spark, data_dir, "bank_customers"), ["BRID", "CUSTTYPE", "STATUS"]
    )


CUSTOMERS_WITHOUT_CODES_SQL = (
    "SELECT * EXCLUDE (brid, custtype, status) FROM bank_customers"
)


def customers_with_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ``usermodify`` values in the customer table with 'UNKNOWN'."""
    return columns.fill_defaults(
        load_table(spark, data_dir, "bank_customers"), {"usermodify": "UNKNOWN"}
    )


CUSTOMERS_WITH_EDITOR_SQL = "SELECT * REPLACE (coalesce(usermodify, 'UNKNOWN') AS usermodify) FROM bank_customers"


def customers_with_edit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ``modifydate`` values in the customer table with a fixed run time."""
    return columns.fill_timestamp(
        load_table(spark, data_dir, "bank_customers"),
        "modifydate",
        datetime(2024, 8, 22),
    )


CUSTOMERS_WITH_EDIT_TIME_SQL = """
SELECT * REPLACE (coalesce(modifydate, TIMESTAMP '2024-08-22') AS modifydate) FROM bank_customers
"""


def document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each chart document's currency, name and time zone into top-level columns."""
    metadata = load_table(spark, data_dir, "chart_documents").select("symbol", "meta")
    return nested.expand_struct(
        metadata, "meta", ["currency", "long_name", "exchange_zone"]
    )


DOCUMENT_METADATA_SQL = "SELECT symbol, meta.currency, meta.long_name, meta.exchange_zone FROM chart_documents"


CONFORMED_CHANGES_SQL = """
SELECT * REPLACE (try_cast(fee_rate::VARCHAR AS DECIMAL(19, 4)) AS fee_rate,
                  auto_renew::INT::DECIMAL(1, 0) AS auto_renew)
FROM contract_updates
"""


def probes_naming_a_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probes whose body is JSON with a non-empty country."""
    return nested.filter_json(
        load_table(spark, data_dir, "probe_responses"), "body", "$.country", has_content
    )


PROBES_NAMING_A_COUNTRY_SQL = """
SELECT * FROM probe_responses
WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.country') IN ('VARCHAR', 'ARRAY', 'OBJECT')
                                      AND (body -> '$.country')::VARCHAR NOT IN ('""', '[]', '{}') END
"""


def february_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes from 2024-02-01 (inclusive) to 2024-03-01 (exclusive)."""
    changes = load_table(spark, data_dir, "contract_updates")
    return periods.filter_time_range(
        changes, "changed_at", date(2024, 2, 1), date(2024, 3, 1)
    )


FEBRUARY_CHANGES_SQL = "SELECT * FROM contract_updates WHERE changed_at >= '2024-02-01' AND changed_at < '2024-03-01'"


def contracts_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join contracts to customers without filling nulls."""
    contracts, customers = (
        load_table(spark, data_dir, name)
        for name in ("bank_contracts", "bank_customers")
    )
    return joins.left_join(
        contracts, customers, ["custid"], drop=["brid", "custtype", "status"]
    )


CONTRACTS_WITH_CUSTOMERS_SQL = """
SELECT k.custid, k.* EXCLUDE (custid, brid, custtype, status), c.* EXCLUDE (custid, brid, custtype, status)
FROM bank_contracts k LEFT JOIN bank_customers c ON k.custid = c.custid
"""


def all_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the source customers with all their snapshots by column name, allowing different schemas."""
    return joins.union_by_name(
        load_table(spark, data_dir, name)
        for name in ("bank_customers", "customer_snapshots")
    )


ALL_CUSTOMER_ROWS_SQL = "FROM bank_customers UNION ALL BY NAME FROM customer_snapshots"


def customers_as_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest snapshot row into the source customers."""
    snapshots = load_table(spark, data_dir, "customer_snapshots")
    latest = merge.latest_per_key(snapshots, ["custid"], ["snapshot_date", "copy_id"])
    updates = latest.drop("snapshot_date", "copy_id")
    customers = columns.project(
        load_table(spark, data_dir, "bank_customers"), updates.columns
    )
    return merge.upsert(customers, updates, ["custid"])


CUSTOMERS_AS_LAST_SEEN_SQL = """
SELECT custid, brid, custtype, status, balance, usermodify, modifydate
FROM bank_customers ANTI JOIN customer_snapshots USING (custid)
UNION ALL
(SELECT DISTINCT ON (custid) * EXCLUDE (copy_id, snapshot_date) FROM customer_snapshots
 ORDER BY snapshot_date DESC, copy_id DESC)
"""

_COUNTED_TABLES = (
    "bank_contracts",
    "bank_customers",
    "contract_updates",
    "customer_snapshots",
    "price_bars",
)


TABLE_SIZES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE {name}))::INT AS column_count FROM {name}"""
    for name in _COUNTED_TABLES
)


def change_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered changes with a null contract ID, an oversized status or an out-of-range fee rate."""
    rules = [
        quality.not_null("contract_id"),
        quality.max_bytes("status", 255),
        quality.fits_decimal("fee_rate", 19, 4),
    ]
    return quality.check_quality(load_table(spark, data_dir, "contract_updates"), rules)


CHANGE_VIOLATIONS_SQL = """
SELECT *, violations = 0 AS passed FROM (
    SELECT unnest(['contract_id', 'status', 'fee_rate']) AS column_name,
           unnest(['not_null', 'max_255_bytes', 'fits_19_4']) AS rule_name, count(*) AS checked_rows,
           unnest([count(*) FILTER (contract_id IS NULL), count(*) FILTER (strlen(status) > 255),
                   count(*) FILTER (NOT abs(fee_rate) < 1e15)]) AS violations
    FROM contract_updates)
"""


LAST_LOADED_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY loaded_at DESC, bar_id DESC))::INT AS row_no, * FROM price_bars QUALIFY row_no <= 10
"""


def contracts_in_three_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the contracts evenly into three partitions."""
    return distribution.repartition(load_table(spark, data_dir, "bank_contracts"), 3)


ALL_CONTRACTS_SQL = "SELECT * FROM bank_contracts"


def quote_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quote in each chart document, with its maximum high and minimum low."""
    quotes = nested.explode_nested(
        load_table(spark, data_dir, "chart_documents"), "indicators.quote", "quote"
    )
    return quotes.select(
        "symbol",
        F.array_max("quote.high").alias("high"),
        F.array_min("quote.low").alias("low"),
    )


QUOTE_EXTREMES_SQL = """
SELECT symbol, list_max(q.high) AS high, list_min(q.low) AS low
FROM (SELECT symbol, unnest(indicators.quote) AS q FROM chart_documents)
"""


def quote_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each document's timestamps with the five OHLCV arrays of each quote and explode them into rows."""
    quotes = load_table(spark, data_dir, "chart_documents").select(
        "symbol", "timestamp", F.inline("indicators.quote")
    )
    return nested.zip_to_rows(quotes, quotes.columns[1:])


QUOTE_POSITIONS_SQL = """
SELECT symbol, unnest(times) AS timestamp, unnest(q.close) AS close, unnest(q.high) AS high, unnest(q.low) AS low,
       unnest(q.open) AS open, unnest(q.volume) AS volume
FROM (SELECT symbol, timestamp AS times, unnest(indicators.quote) AS q FROM chart_documents)
WHERE len(times) + len(q.close) + len(q.high) + len(q.low) + len(q.open) + len(q.volume) IS NOT NULL
"""

_FIRST_RESULT = "$.chart.result[0]"
_RESULT_SCHEMA = """
    meta map<string, string>,
    timestamp array<bigint>,
    indicators struct<quote: array<struct<
        close: array<double>, high: array<double>, low: array<double>, open: array<double>, volume: array<bigint>>>>,
    payouts array<struct<at: bigint, cash: double>>
"""


def typed_chart_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response's first chart result into typed metadata, series and payouts, or nulls if it has none."""
    bodies = load_table(spark, data_dir, "chart_responses").select(
        "response_id", "body"
    )
    return nested.expand_struct(
        nested.unwrap_json(bodies, "body", _FIRST_RESULT, _RESULT_SCHEMA), "body"
    )


def chart_results_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each response's first chart result as a JSON string, keyed by its symbol."""
    bodies = load_table(spark, data_dir, "chart_responses").select(
        "response_id", "body"
    )
    return nested.key_json(
        nested.unwrap_json(bodies, "body", _FIRST_RESULT), "body", "$.meta.symbol"
    )


# The JSON is equivalent to Spark's output but differs in whitespace and key order.
CHART_RESULTS_SQL = f"""
SELECT response_id, if(json_type(result, '$.meta.symbol') = 'VARCHAR', result ->> '$.meta.symbol', NULL) AS key, result
FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '{_FIRST_RESULT}' END AS result FROM chart_responses)
"""

TYPED_CHART_RESULTS_SQL = f"""
SELECT response_id, unnest(json_transform(result, '{{
    "meta": "MAP(VARCHAR, VARCHAR)", "timestamp": ["BIGINT"],
    "indicators": {{"quote": [{{"close": ["DOUBLE"], "high": ["DOUBLE"], "low": ["DOUBLE"], "open": ["DOUBLE"],
        "volume": ["BIGINT"]}}]}},
    "payouts": [{{"at": "BIGINT", "cash": "DOUBLE"}}]}}'))
FROM ({CHART_RESULTS_SQL})
"""


def bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each price bar's UTC date as a dd-MM-yyyy string."""
    return periods.epoch_to_date(
        load_table(spark, data_dir, "price_bars").select("bar_id", "timestamp"),
        "timestamp",
    )


BAR_DATES_SQL = "SELECT bar_id, timestamp, strftime(epoch_ms(timestamp * 1000), '%d-%m-%Y') AS date FROM price_bars"


def local_probe_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each probe's timestamp to the Asia/Ho_Chi_Minh time zone."""
    times = load_table(spark, data_dir, "probe_responses").select(
        "probe_id", "probed_at"
    )
    return periods.convert_time_zone(
        times, "probed_at", "Asia/Ho_Chi_Minh", alias="local_time"
    )


LOCAL_PROBE_TIMES_SQL = """
SELECT probe_id, probed_at, timezone('Asia/Ho_Chi_Minh', timezone('UTC', probed_at)) AS local_time FROM probe_responses
"""


def probe_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each probe with a non-null timestamp to a two-hour interval."""
    times = load_table(spark, data_dir, "probe_responses").select(
        "probe_id", "probed_at"
    )
    return periods.assign_interval(times, "probed_at", timedelta(hours=2))


PROBE_INTERVALS_SQL = """
SELECT probe_id, probed_at, time_bucket(INTERVAL 2 HOUR, probed_at) AS interval_start,
       interval_start + INTERVAL 2 HOUR AS interval_end
FROM probe_responses WHERE probed_at IS NOT NULL
"""
