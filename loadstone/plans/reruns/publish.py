"""Write-audit-publish: promote a daily partition to production only after its staged rows pass validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.operators.conform import FRACTION_PRECISION, FRACTION_SCALE, TEXT_BYTES
from loadstone.operators.periods import DAY_COLUMN
from loadstone.operators.quality import (
    Rule,
    violates_any,
    fits_decimal,
    max_bytes,
    not_null,
)
from loadstone.sources.partitions import (
    overwrite_partitions,
    partition_writer,
    read_partitions,
)
from loadstone.sources.storage import RunFolder
from loadstone.workspace import truncate_lineage


def change_validation_rules() -> list[Rule]:
    """Return the validation rules for contract changes: a non-null key, and a status and rate that fit their columns."""
    return [
        not_null("contract_id"),
        max_bytes("status", TEXT_BYTES),
        fits_decimal("fee_rate", FRACTION_PRECISION, FRACTION_SCALE),
    ]


def write_audit_publish(
    df: DataFrame,
    staging_root: str,
    production_path: str,
    rules: Sequence[Rule],
    partition_column: str = DAY_COLUMN,
) -> DataFrame:
    """Stage rows by day, publish partitions with no invalid rows and return an audit report for every staged day.

    A partition that passes validation overwrites its production counterpart. One that fails leaves production
    unchanged and is kept for inspection in a run-specific directory under ``staging_root``.
    """
    spark = df.sparkSession
    staging = RunFolder(spark, staging_root)
    overwrite_partitions(df, staging.path, partition_column)
    staged_df = read_partitions(spark, staging.path, df.schema)

    staged_counts_df = staged_df.groupBy(partition_column).agg(
        F.count("*").alias("staged_rows"),
        F.count_if(violates_any(rules)).alias("bad_rows"),
    )
    audit_df = truncate_lineage(
        staged_counts_df.withColumn(
            "published", (F.col("bad_rows") == 0) & F.col(partition_column).isNotNull()
        )
    )
    valid_days = [
        day for (day,) in audit_df.where("published").select(partition_column).collect()
    ]
    partition_writer(
        staged_df.where(F.col(partition_column).isin(valid_days)),
        partition_column,
        "overwrite",
        rebalance=False,
    ).parquet(production_path)
    staging.discard({f"{partition_column}={day}" for day in valid_days})

    production_counts_df = (
        read_partitions(spark, production_path, df.schema)
        .groupBy(partition_column)
        .count()
    )
    report_df = audit_df.join(production_counts_df, partition_column, "left")
    return report_df.select(
        *audit_df.columns, F.coalesce("count", F.lit(0)).alias("production_rows")
    )
