"""Derive customer history from an append-only table of full snapshots.

Deduplication leaves at most one row per customer per snapshot, and there is at most one snapshot a day,
so per-customer window partitions stay small no matter how often the rows were loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone.operators.columns import fill_defaults
from loadstone.operators.merge import latest_per_key
from loadstone.operators.periods import Calendar
from loadstone.operators.skew import lookup_join
from loadstone.plans.changes.feed import deduplicate_changes
from loadstone.plans.contracts.enrichment import UNKNOWN_EDITOR

BUSINESS_COLUMNS = ("brid", "custtype", "status", "balance")
COPIED_COLUMNS = (*BUSINESS_COLUMNS, "usermodify", "modifydate")


class SnapshotSequence:
    """The snapshots in a table, indexed from 0 in ``snapshot_date`` order.

    A retried load duplicates customers within a snapshot; the row with the highest ``copy_id`` is kept.
    """

    def __init__(self, snapshots: DataFrame, columns: Sequence[str]):
        self.calendar = Calendar(snapshots, "snapshot_date")
        self._loaded = snapshots.select("snapshot_date", "custid", "copy_id", *columns)

    def one(self, index: int) -> DataFrame:
        """Return ``custid`` and the selected columns of one snapshot; a negative index counts from the end."""
        snapshot_date = self.calendar.day_at(
            index if index >= 0 else len(self.calendar) + index
        )
        snapshot = self._loaded.where(F.col("snapshot_date") == snapshot_date).drop(
            "snapshot_date"
        )
        return latest_per_key(snapshot, ["custid"], ["copy_id"]).drop("copy_id")

    def all(self) -> DataFrame:
        """Return the deduplicated rows of all snapshots, with ``snapshot_date`` and ``extract_no``."""
        deduplicated = latest_per_key(
            self._loaded, ["snapshot_date", "custid"], ["copy_id"]
        ).drop("copy_id")
        return deduplicated.withColumn(
            "extract_no", self.calendar.number_of(F.col("snapshot_date"))
        )


def collapse_snapshots(
    snapshots: DataFrame, tracked_cols: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Collapse consecutive snapshots in which a customer is present and unchanged into one SCD Type 2 row."""
    history = SnapshotSequence(snapshots, tracked_cols)
    version_window = Window.partitionBy("custid", *tracked_cols).orderBy("extract_no")
    periods = (
        history.all()
        .withColumn("period", F.col("extract_no") - F.row_number().over(version_window))
        .groupBy("custid", *tracked_cols, "period")
        .agg(
            F.min("extract_no").alias("first"),
            F.count("*").cast("int").alias("extract_count"),
        )
    )
    return periods.select(
        "custid",
        history.calendar.day_at(F.col("first")).alias("valid_from"),
        history.calendar.day_at(F.col("first") + F.col("extract_count")).alias(
            "valid_to"
        ),
        "extract_count",
        *tracked_cols,
    )


def diff_snapshots(
    snapshots: DataFrame, compare_cols: Sequence[str] = COPIED_COLUMNS
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    history = SnapshotSequence(snapshots, compare_cols)
    extract_no = F.col("extract_no")
    values = F.struct(*compare_cols)
    window = Window.partitionBy("custid").orderBy(extract_no)
    windowed = history.all().withColumns(
        {
            "before": F.when(
                F.lag(extract_no).over(window) == extract_no - 1,
                F.lag(values).over(window),
            ),
            "stays": F.lead(extract_no).over(window).eqNullSafe(extract_no + 1),
        }
    )

    # Each row can emit an insert or update, plus a delete if the customer is missing from the next snapshot.
    is_new = F.col("before").isNull()
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
            for name in compare_cols
        ),
    )
    upsert = F.struct(
        extract_no, F.when(is_new, "I").otherwise("U"), F.when(~is_new, changed_cols)
    )
    delete = F.struct(extract_no + 1, F.lit("D"), F.lit(None))
    event_schema = "struct<seen_in:int,op:string,changed_columns:string>"
    events = F.array(
        F.when(~values.eqNullSafe(F.col("before")), upsert.cast(event_schema)),
        F.when(~F.col("stays"), delete.cast(event_schema)),
    )
    event_extract_no = F.col("seen_in")
    return (
        windowed.select("custid", F.inline(events))
        .where(event_extract_no.between(1, len(history.calendar) - 1))
        .select(
            history.calendar.day_at(event_extract_no).alias("snapshot_date"),
            "custid",
            history.calendar.day_at(event_extract_no - 1).alias("previous_date"),
            "op",
            "changed_columns",
        )
    )


def enrich_as_of(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each change to the customer's latest snapshot on or before the change date, with no lookahead.

    Customer rows are forward-filled across snapshots in which they are missing. This turns the as-of
    join into an equi-join on customer and snapshot index, with at most one match per change.
    """
    history = SnapshotSequence(snapshots, ["status", "balance", "usermodify"])
    next_extract_no = F.lead("extract_no", 1, len(history.calendar)).over(
        Window.partitionBy("custid").orderBy("extract_no")
    )
    forward_filled = (
        history.all()
        .withColumn("last_valid", next_extract_no - 1)
        .withColumn("extract_no", F.explode(F.sequence("extract_no", "last_valid")))
    )
    indexed_changes = deduplicate_changes(
        changes.select("change_id", "custid", "changed_at")
    ).withColumn(
        "extract_no", history.calendar.number_as_of(F.col("changed_at").cast("date"))
    )
    enriched = fill_defaults(
        lookup_join(indexed_changes, forward_filled, ["custid", "extract_no"]),
        {"usermodify": UNKNOWN_EDITOR},
    )
    customer_cols = (
        "snapshot_date",
        F.col("status").alias("customer_status"),
        "balance",
        "usermodify",
    )
    return enriched.select("change_id", "custid", "changed_at", *customer_cols)


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return all rows of the latest snapshot, including duplicates."""
    return snapshots.where(
        F.col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    )
