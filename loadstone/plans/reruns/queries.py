"""Idempotent backfill queries over a directory of tables, each followed by its DuckDB reference SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.periods import DAY_COLUMN, filter_time_range
from loadstone.plans.changes.feed import deduplicate_changes
from loadstone.plans.reruns.backfill import (
    backfill,
    branch_totals,
    build_daily_partitions,
    sessions,
)
from loadstone.sources.parquet_files import load_table
from loadstone.workspace import generate_scratch_path


def backfill_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily branch totals as of the end of January, then backfill 29 January to 22 February."""
    changes = load_table(spark, data_dir, "contract_updates")
    target = generate_scratch_path(spark, "branch-totals")
    build_daily_partitions(
        filter_time_range(changes, "received_at", None, date(2024, 2, 1)),
        "changed_at",
        branch_totals,
        target,
    )
    return backfill(
        changes,
        "changed_at",
        date(2024, 1, 29),
        date(2024, 2, 22),
        branch_totals,
        target,
    )


BACKFILLED_TOTALS_SQL = """
SELECT changed_at::DATE AS ds, brid, count(*) AS change_count, sum(amount)::DECIMAL(28, 2) AS amount_total
FROM (SELECT DISTINCT * FROM contract_updates)
WHERE ds IS NOT NULL AND (received_at < '2024-02-01' OR ds BETWEEN '2024-01-29' AND '2024-02-22') GROUP BY ALL
"""


def backfill_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily branch totals for January and February 2024 into a new table."""
    changes = load_table(spark, data_dir, "contract_updates")
    target = generate_scratch_path(spark, "branch-totals")
    return backfill(
        changes,
        "changed_at",
        date(2024, 1, 1),
        date(2024, 2, 29),
        branch_totals,
        target,
    )


BRANCH_TOTALS_SQL = """
SELECT changed_at::DATE AS ds, brid, count(*) AS change_count, sum(amount)::DECIMAL(28, 2) AS amount_total
FROM (SELECT DISTINCT * FROM contract_updates) WHERE ds BETWEEN '2024-01-01' AND '2024-02-29' GROUP BY ALL
"""


def overwrite_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all changes by arrival date, then reprocess ten days, dropping duplicates and weekends."""

    def select_output_columns(changes: DataFrame) -> DataFrame:
        return changes.select(
            DAY_COLUMN, "change_id", "contract_id", "op", "changed_at"
        )

    def clean_changes(changes: DataFrame) -> DataFrame:
        return select_output_columns(
            deduplicate_changes(changes.where(F.weekday(DAY_COLUMN) < 5))
        )

    raw_changes = load_table(spark, data_dir, "contract_updates")
    target = generate_scratch_path(spark, "deliveries")
    build_daily_partitions(raw_changes, "received_at", select_output_columns, target)
    return backfill(
        raw_changes,
        "received_at",
        date(2024, 1, 1),
        date(2024, 1, 10),
        clean_changes,
        target,
    )


CORRECTED_DELIVERIES_SQL = """
WITH dated AS (SELECT received_at::DATE AS ds, change_id, contract_id, op, changed_at FROM contract_updates)
SELECT * FROM dated WHERE ds NOT BETWEEN '2024-01-01' AND '2024-01-10'
UNION ALL
SELECT DISTINCT * FROM dated WHERE ds BETWEEN '2024-01-01' AND '2024-01-10' AND isodow(ds) <= 5
"""


def daily_session_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every daily partition of the sessions table, then reprocess the first five days."""
    events = load_table(spark, data_dir, "events")
    target = generate_scratch_path(spark, "sessions")
    build_daily_partitions(events, "ts", sessions, target)
    return backfill(events, "ts", date(2024, 1, 1), date(2024, 1, 5), sessions, target)


SESSIONS_SQL = """
WITH paced AS (
    SELECT ts::DATE AS ds, user_id, ts, ts - lag(ts) OVER (PARTITION BY ds, user_id ORDER BY ts) AS pause
    FROM (SELECT DISTINCT * FROM events) WHERE ts IS NOT NULL AND user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY ds, user_id ORDER BY ts) AS session_no
    FROM paced)
SELECT ds, user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM numbered GROUP BY ds, user_id, session_no
"""
