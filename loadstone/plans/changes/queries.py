"""Change feed queries over a directory of tables, each followed by DuckDB SQL for the expected result."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators.periods import filter_time_range
from loadstone.plans.changes import history, merging, timing
from loadstone.sources.parquet_files import load_table, write_parquet
from loadstone.sources.versioned import VersionedTable
from loadstone.workspace import generate_scratch_path

BATCH_BOUNDS = (None, date(2024, 1, 21), date(2024, 2, 11), None)


def _load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bank_contracts")


def _load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "contract_updates")


def upsert_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's inserts and updates and return the stored contract table."""
    root = generate_scratch_path(spark, "upsert")
    table = VersionedTable(spark, f"{root}/contracts")
    table.replace(_load_contracts(spark, data_dir))
    merging.upsert_changes(table, _load_changes(spark, data_dir), f"{root}/set_aside")
    return table.read()


UPSERTED_CONTRACTS_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (contract_id) * EXCLUDE (change_id, op, changed_at, received_at)
    FROM contract_updates WHERE contract_id IS NOT NULL AND op <> 'D'
    ORDER BY changed_at DESC NULLS LAST, change_id DESC)
SELECT * FROM bank_contracts ANTI JOIN latest USING (contract_id)
UNION ALL
SELECT * FROM latest
"""


def merge_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, including deletes, in three batches by arrival time and return the stored contract table."""
    root = generate_scratch_path(spark, "merge")
    changes = _load_changes(spark, data_dir)
    table = merging.ContractTable(spark, f"{root}/contracts")
    table.create_if_missing(_load_contracts(spark, data_dir))
    for batch_id, (start, end) in enumerate(pairwise(BATCH_BOUNDS), start=1):
        table.merge(
            filter_time_range(changes, "received_at", start, end),
            batch_id,
            f"{root}/set_aside",
        )
    return table.read().drop("last_change_id")


CURRENT_CONTRACTS_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (contract_id) * FROM contract_updates WHERE contract_id IS NOT NULL
    ORDER BY changed_at DESC NULLS LAST, change_id DESC)
SELECT *, NULL::BIGINT AS last_change_id, 0 AS last_batch FROM bank_contracts ANTI JOIN latest USING (contract_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, received_at), change_id,
       CASE WHEN received_at < '2024-01-21' THEN 1 WHEN received_at < '2024-02-11' THEN 2 ELSE 3 END
FROM latest WHERE op <> 'D'
"""
MERGED_CONTRACTS_SQL = (
    f"SELECT * EXCLUDE (last_change_id) FROM ({CURRENT_CONTRACTS_SQL})"
)


def contract_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history, with one validity period per contract version."""
    versions = history.build_version_history(
        _load_contracts(spark, data_dir), _load_changes(spark, data_dir)
    )
    return write_parquet(versions, generate_scratch_path(spark, "history"))


VERSION_HISTORY_SQL = """
WITH timeline AS (
    SELECT contract_id, NULL::TIMESTAMP AS valid_from, 'I' AS op, custid, status, amount FROM bank_contracts
    UNION ALL
    SELECT contract_id, changed_at, op, custid, status, amount
    FROM contract_updates WHERE contract_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_id, changed_at ORDER BY change_id DESC) = 1),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY contract_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM timeline)
SELECT contract_id, (row_number() OVER (PARTITION BY contract_id ORDER BY valid_from NULLS FIRST))::INT AS version_no,
       valid_from, valid_to, valid_to IS NULL AS is_current, custid, status, amount
FROM periods WHERE op <> 'D'
"""


def audit_change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts of existing contracts and updates or deletes of nonexistent ones."""
    return history.find_sequence_violations(
        _load_contracts(spark, data_dir), _load_changes(spark, data_dir)
    )


SEQUENCE_VIOLATIONS_SQL = """
SELECT change_id, contract_id, previous_change_id,
       CASE op WHEN 'I' THEN 'insert_of_existing' WHEN 'D' THEN 'delete_of_absent'
               ELSE 'update_of_absent' END AS finding
FROM (SELECT *, lag(change_id) OVER along AS previous_change_id,
             coalesce(lag(op) OVER along <> 'D', contract_id IN (SELECT contract_id FROM bank_contracts)) AS existed
      FROM (SELECT DISTINCT * FROM contract_updates WHERE contract_id IS NOT NULL)
      WINDOW along AS (PARTITION BY contract_id ORDER BY changed_at NULLS FIRST, change_id))
WHERE existed = (op = 'I')
"""


def daily_portfolio_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day contract counts and amounts per product for January and February 2024."""
    return history.compute_daily_balance(
        _load_contracts(spark, data_dir),
        _load_changes(spark, data_dir),
        date(2024, 1, 1),
        date(2024, 2, 29),
    )


DAILY_BALANCE_SQL = """
WITH days AS (SELECT DATE '2024-01-01' + range::INT AS ds FROM range(60)),
entries AS (
    SELECT contract_id, '-infinity'::TIMESTAMP AS changed_at, 0 AS change_id, 'I' AS op, product, amount
    FROM bank_contracts
    UNION ALL
    SELECT contract_id, changed_at, change_id, op, product, amount FROM contract_updates WHERE contract_id IS NOT NULL),
states AS (
    SELECT ds, op, product, amount FROM days JOIN entries ON changed_at < ds + 1
    QUALIFY row_number() OVER (PARTITION BY ds, contract_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT ds, product, count(*) AS contract_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM states WHERE op <> 'D' GROUP BY ALL
"""


def localize_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each change's timestamp to the business time zone and add its local date."""
    return timing.convert_to_local_time(_load_changes(spark, data_dir))


LOCAL_TIMES_SQL = """
SELECT DISTINCT change_id, changed_at, timezone('Asia/Ho_Chi_Minh', timezone('UTC', changed_at)) AS local_time,
       local_time::DATE AS local_day,
       timezone('UTC', timezone('Asia/Ho_Chi_Minh', local_day::TIMESTAMP)) AS day_start_utc
FROM contract_updates
"""


def two_hour_interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes into two-hour intervals for January and February 2024."""
    return timing.compute_interval_totals(
        _load_changes(spark, data_dir),
        date(2024, 1, 1),
        date(2024, 3, 1),
        timedelta(hours=2),
    )


INTERVAL_TOTALS_SQL = """
SELECT interval_start, interval_start + INTERVAL 2 HOUR AS interval_end, count(change_id) AS change_count,
       count(DISTINCT contract_id) AS contract_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-01', INTERVAL 2 HOUR) intervals(interval_start)
LEFT JOIN (SELECT DISTINCT * FROM contract_updates) ON time_bucket(INTERVAL 2 HOUR, changed_at) = interval_start
GROUP BY interval_start
"""


def late_change_rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to reprocess for each day's late-arriving changes."""
    return timing.build_rerun_plan(_load_changes(spark, data_dir))


RERUN_PLAN_SQL = """
WITH late AS (
    SELECT DISTINCT change_id, received_at::DATE AS arrival_day, changed_at::DATE AS data_day
    FROM contract_updates WHERE received_at::DATE > changed_at::DATE),
streaks AS (
    SELECT *, data_day - (dense_rank() OVER (PARTITION BY arrival_day ORDER BY data_day))::INT AS streak FROM late)
SELECT arrival_day, min(data_day) AS first_day, max(data_day) AS last_day, count(*) AS late_changes
FROM streaks GROUP BY arrival_day, streak
"""


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail arrival delays, for choosing an interval's allowed lateness."""
    return timing.estimate_arrival_delays(_load_changes(spark, data_dir))
