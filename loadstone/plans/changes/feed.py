"""Schema, ordering and helpers for change events.

Each change contains the full after-image of the contract row. Delivery is at least once, and duplicates
are always exact copies with the same ``change_id``. A change may arrive long after newer ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_SCHEMA = """
    change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz,
    contract_id bigint, custid bigint, brid string, custtype string, status string, product string,
    amount decimal(18,2), fee_rate double, terminals int, auto_renew boolean,
    signed_on date, ends_on date, renewed_from bigint
"""

# Sort columns that order a contract's changes from oldest to newest; null timestamps sort first.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that is true for delete events and never null."""
    return F.col("op").eqNullSafe("D")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate deliveries by ``change_id``."""
    return changes.dropDuplicates(["change_id"])
