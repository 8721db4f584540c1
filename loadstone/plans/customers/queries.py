"""Entry points that run the customer jobs on a data directory, with DuckDB reference SQL for their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadstone.operators.reconcile import reconcile
from loadstone.plans.contracts.enrichment import EnrichedContracts
from loadstone.plans.contracts.queries import FIRST_RUN_TIME, SECOND_RUN_TIME
from loadstone.plans.customers import incremental, linking, matching, snapshots
from loadstone.sources.parquet_files import load_table, write_parquet
from loadstone.sources.partitions import read_partitions
from loadstone.workspace import generate_scratch_path

_INCREMENT_SCHEMA = """
    snapshot_date date, custid bigint, status string, balance double,
    modifydate timestamp_ntz, mark_before timestamp_ntz
"""

_SNAPSHOTS_CTE = """
counted AS (
    SELECT DISTINCT ON (snapshot_date, custid) * FROM customer_snapshots ORDER BY copy_id DESC),
dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots))"""


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_snapshots")


def collapse_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write SCD Type 2 history, with one row per period in which a customer was unchanged."""
    return write_parquet(
        snapshots.collapse_snapshots(_load_snapshots(spark, data_dir)),
        generate_scratch_path(spark, "periods"),
    )


CUSTOMER_PERIODS_SQL = f"""
WITH {_SNAPSHOTS_CTE},
marked AS (
    SELECT *, lag((snapshot_date, brid, custtype, status, balance)) OVER (PARTITION BY custid ORDER BY snapshot_date)
              IS DISTINCT FROM (previous_date, brid, custtype, status, balance) AS starts
    FROM counted JOIN dates USING (snapshot_date)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY custid ORDER BY snapshot_date) AS period FROM marked)
SELECT custid, min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to,
       count(*)::INT AS extract_count, brid, custtype, status, balance
FROM numbered GROUP BY custid, period, brid, custtype, status, balance
"""


def diff_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    return snapshots.diff_snapshots(_load_snapshots(spark, data_dir))


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in snapshots.COPIED_COLUMNS
)
SNAPSHOT_DIFF_SQL = f"""
WITH {_SNAPSHOTS_CTE},
earlier AS (SELECT counted.* REPLACE (next_date AS snapshot_date) FROM counted JOIN dates USING (snapshot_date)),
compared AS (
    SELECT snapshot_date, custid,
           CASE WHEN a.copy_id IS NULL THEN 'I' WHEN b.copy_id IS NULL THEN 'D' ELSE 'U' END AS op,
           if(op = 'U', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns
    FROM earlier a FULL JOIN counted b USING (snapshot_date, custid))
SELECT snapshot_date, custid, previous_date, op, changed_columns FROM compared JOIN dates USING (snapshot_date)
WHERE previous_date IS NOT NULL AND changed_columns IS DISTINCT FROM ''
"""


def enrich_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each contract change with the customer record as of the change date."""
    return snapshots.enrich_as_of(
        load_table(spark, data_dir, "contract_updates"),
        _load_snapshots(spark, data_dir),
    )


CHANGES_AS_OF_SQL = f"""
WITH {_SNAPSHOTS_CTE}
SELECT DISTINCT ON (change_id) change_id, u.custid, changed_at, snapshot_date, c.status AS customer_status, balance,
       coalesce(usermodify, 'UNKNOWN') AS usermodify
FROM contract_updates u LEFT JOIN counted c ON u.custid = c.custid AND snapshot_date <= changed_at::DATE
ORDER BY snapshot_date DESC
"""


def reconcile_customer_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose rows differ between the source table and the latest warehouse snapshot."""
    source = load_table(spark, data_dir, "bank_customers")
    target = snapshots.get_latest_snapshot(_load_snapshots(spark, data_dir))
    return reconcile(source, target, ["custid"], snapshots.COPIED_COLUMNS)


RECONCILIATION_SQL = """
WITH source AS (SELECT custid, brid, custtype, status, balance, usermodify, modifydate FROM bank_customers),
copied AS (
    SELECT custid, brid, custtype, status, balance, usermodify, modifydate FROM customer_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)),
tagged AS (
    SELECT custid, 'source' AS tag FROM source
    UNION ALL SELECT custid, 'copy' FROM copied
    UNION ALL SELECT custid, 'matched' FROM (FROM source INTERSECT ALL FROM copied)
    UNION ALL SELECT custid, 'lone' FROM ((FROM source EXCEPT FROM copied) UNION ALL (FROM copied EXCEPT FROM source)))
SELECT custid, count(*) FILTER (tag = 'source') AS source_rows, count(*) FILTER (tag = 'copy') AS copy_rows,
       count(*) FILTER (tag = 'matched') AS matched_rows,
       CASE WHEN copy_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
            WHEN bool_or(tag = 'lone') THEN 'different' ELSE 'repeated' END AS finding
FROM tagged GROUP BY custid HAVING matched_rows < greatest(source_rows, copy_rows)
"""


def incremental_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental extract for each snapshot date and return all extracted rows."""
    target = generate_scratch_path(spark, "increments")
    history = snapshots.SnapshotSequence(
        _load_snapshots(spark, data_dir), ["status", "balance", "modifydate"]
    )
    for index, run_date in enumerate(history.calendar.dates()):
        incremental.extract_increment(history.one(index), run_date, target)
    return read_partitions(
        spark, f"{target}/rows", StructType.fromDDL(_INCREMENT_SCHEMA)
    )


INCREMENTS_SQL = f"""
WITH {_SNAPSHOTS_CTE},
runs AS (
    SELECT *, (SELECT max(modifydate) FROM counted WHERE counted.snapshot_date < dates.snapshot_date) AS mark_before
    FROM dates)
SELECT snapshot_date, custid, status, balance, modifydate, mark_before FROM counted JOIN runs USING (snapshot_date)
WHERE previous_date IS NULL OR modifydate > coalesce(mark_before, '-infinity')
"""


def refresh_enriched_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich contracts from the earliest snapshot, then refresh those whose customer differs in the latest."""
    contracts = load_table(spark, data_dir, "bank_contracts").select(
        "contract_id", "custid", "amount"
    )
    customer_cols = ["balance", "usermodify", "modifydate"]
    history = snapshots.SnapshotSequence(
        _load_snapshots(spark, data_dir), customer_cols
    )
    table = EnrichedContracts(spark, generate_scratch_path(spark, "enriched"))
    table.build(contracts, history.one(0), FIRST_RUN_TIME)
    table.refresh(history.one(0), history.one(-1), SECOND_RUN_TIME)
    return table.read().select(*contracts.columns, *customer_cols, "enriched_at")


REFRESHED_CONTRACTS_SQL = f"""
WITH {_SNAPSHOTS_CTE},
earliest AS (SELECT counted.* FROM counted JOIN dates USING (snapshot_date) WHERE previous_date IS NULL),
latest AS (SELECT counted.* FROM counted JOIN dates USING (snapshot_date) WHERE next_date IS NULL),
timed AS (
    SELECT contract_id, k.custid, amount, b.balance, b.usermodify, b.modifydate,
           if((a.custid, a.balance, a.usermodify, a.modifydate)
              IS DISTINCT FROM (b.custid, b.balance, b.usermodify, b.modifydate),
              TIMESTAMP '{SECOND_RUN_TIME}', TIMESTAMP '{FIRST_RUN_TIME}') AS enriched_at
    FROM bank_contracts k LEFT JOIN earliest a ON k.custid = a.custid LEFT JOIN latest b ON k.custid = b.custid)
SELECT * REPLACE (coalesce(usermodify, 'UNKNOWN') AS usermodify, coalesce(modifydate, enriched_at) AS modifydate)
FROM timed
"""


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs by shared email addresses and phone numbers."""
    return linking.link_by_contacts(load_table(spark, data_dir, "bank_customers"))


CONTACT_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT custid, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM bank_customers
    UNION
    SELECT custid, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM bank_customers),
genuine AS (FROM contacts WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10),
links AS (SELECT a.custid AS one, b.custid AS other FROM genuine a JOIN genuine b USING (kind, contact)),
reach AS (
    SELECT custid, custid AS reached FROM bank_customers
    UNION
    SELECT custid, other FROM reach JOIN links ON one = reached)
SELECT custid, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY custid
"""


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs by person, tolerating misspelled names, missing accents and address variations."""
    return matching.match_similar(load_table(spark, data_dir, "bank_customers"))
