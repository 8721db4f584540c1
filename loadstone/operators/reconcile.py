"""Source-to-target table reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.names import columns_by_name


def reconcile(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the keys whose values or row counts differ between source and target; empty if the tables match.

    ``finding`` is 'missing' for a source-only key, 'extra' for a target-only key, 'repeated' if only
    the duplicate counts differ, and 'different' otherwise. Rows are aggregated rather than joined,
    so duplicate keys cause no fan-out.
    """
    columns = columns_by_name([*keys, *compare_columns])
    combined = source.select(*columns, F.lit(True).alias("_is_source")).union(
        target.select(*columns, F.lit(False))
    )
    row_counts = combined.groupBy(*columns).agg(
        F.count_if("_is_source").alias("_in_source"),
        F.count_if(~F.col("_is_source")).alias("_in_copy"),
    )
    source_count = F.sum("_in_source")
    target_count = F.sum("_in_copy")
    matched_count = F.least("_in_source", "_in_copy")
    finding = (
        F.when(target_count == 0, "missing")
        .when(source_count == 0, "extra")
        .when(F.min(matched_count) == 0, "different")
        .when(F.bool_or(F.col("_in_source") != F.col("_in_copy")), "repeated")
    )
    key_summary = row_counts.groupBy(*columns_by_name(keys)).agg(
        source_count.alias("source_rows"),
        target_count.alias("copy_rows"),
        F.sum(matched_count).alias("matched_rows"),
        finding.alias("finding"),
    )
    return key_summary.where(F.col("finding").isNotNull())
