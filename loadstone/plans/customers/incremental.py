"""Incremental extraction of rows modified since the last run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.operators.columns import resolve_field
from loadstone.operators.periods import get_utc_column
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.storage import JobJournal


def extract_increment(
    source: DataFrame, run_date: date, target: str, modified_col: str = "modifydate"
) -> bool:
    """Copy rows modified after the stored watermark to ``target/rows/snapshot_date=RUN_DATE``.

    The first run is a full load. The watermark, the maximum ``modified_col`` value extracted so far,
    is committed only after the write, so a failed run can be retried. Returns False if the run had
    already completed, True otherwise. Updates that do not change ``modified_col`` are not captured.
    """
    journal = JobJournal(source.sparkSession, f"{target}/marks")
    completed_runs = journal.names()
    run_id = run_date.isoformat()
    if run_id in completed_runs:
        return False
    if completed_runs and run_id < completed_runs[-1]:
        raise ValueError(
            f"the run of {run_id} would come after that of {completed_runs[-1]}"
        )

    last_watermark = (
        journal.read(completed_runs[-1])["mark"] if completed_runs else None
    )
    watermark = F.lit(last_watermark and f"{last_watermark}Z").cast(
        resolve_field(source, modified_col).dataType
    )
    if completed_runs:
        source = source.where(
            F.col(modified_col) > watermark
            if last_watermark
            else F.col(modified_col).isNotNull()
        )
    increment = write_parquet(
        source.withColumn("mark_before", watermark),
        f"{target}/rows/snapshot_date={run_id}",
    )

    (new_watermark,) = increment.agg(
        F.max(get_utc_column(increment, modified_col)).cast("string")
    ).first()
    journal.add(run_id, {"mark": new_watermark or last_watermark})
    return True
