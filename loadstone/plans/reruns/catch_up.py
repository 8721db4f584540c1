"""Catch-up loads for daily intervals that have ended but have not been loaded yet."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.functions.arrays import collection_literal
from loadstone.functions.temporal import date_range, to_utc_datetime
from loadstone.operators.periods import DAY_COLUMN, assign_day, filter_time_range
from loadstone.sources.partitions import overwrite_partitions, read_partitions
from loadstone.sources.storage import JobJournal

DAYS_PER_STEP = 31


class DailyLoad:
    """A table at ``target/rows`` partitioned by day, with a journal that tracks which days are loaded."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.rows_path = f"{target}/rows"
        self._journal = JobJournal(spark, f"{target}/loaded")

    def catch_up(
        self,
        df: DataFrame,
        time_column: str,
        start_date: date,
        run_time: datetime | None = None,
        days_per_step: int = DAYS_PER_STEP,
    ) -> list[date]:
        """Load each pending day of ``time_column`` that has ended by ``run_time``, and return those days.

        Each job loads a batch of days, then records them in the journal, including empty days. An interruption
        loses only the current batch: its days remain unrecorded, and a retry overwrites any partial output.
        """
        run_time = to_utc_datetime(run_time)
        loaded_days = self._run_times()
        pending_days = [
            day
            for day in date_range(start_date, run_time.date() - timedelta(days=1))
            if day not in loaded_days
        ]
        for offset in range(0, len(pending_days), days_per_step):
            batch_days = pending_days[offset : offset + days_per_step]
            batch_df = filter_time_range(
                df, time_column, batch_days[0], batch_days[-1] + timedelta(days=1)
            )
            overwrite_partitions(
                assign_day(batch_df, time_column), self.rows_path, owned=batch_days
            )
            self.record(batch_days, run_time)
        return pending_days

    def record(self, days: list[date], run_time: datetime) -> None:
        """Atomically and durably mark ``days`` as loaded by the run at ``run_time``."""
        self._journal.add(
            f"{days[0]}_{days[-1]}",
            {"run_time": run_time.isoformat(), "days": list(map(str, days))},
        )

    def intervals(self) -> DataFrame:
        """Return each loaded interval with its run time and its partition's current row count."""
        run_times = collection_literal(
            {str(day): run_time for day, run_time in self._run_times().items()},
            "map<string,string>",
        )
        loaded_days_df = self.spark.range(1).select(
            F.explode(run_times).alias("day", "run_time")
        )
        counts_df = (
            read_partitions(
                self.spark, self.rows_path, StructType().add(DAY_COLUMN, "date")
            )
            .groupBy(DAY_COLUMN)
            .count()
        )
        return (
            loaded_days_df.withColumn(DAY_COLUMN, F.col("day").cast("date"))
            .join(counts_df, DAY_COLUMN, "left")
            .select(
                F.col(DAY_COLUMN).cast("timestamp_ntz").alias("interval_start"),
                F.date_add(DAY_COLUMN, 1).cast("timestamp_ntz").alias("interval_end"),
                F.coalesce("count", F.lit(0)).alias("row_count"),
                F.col("run_time").cast("timestamp_ntz"),
            )
        )

    def _run_times(self) -> dict[date, str]:
        entries = map(self._journal.read, self._journal.names())
        return {
            date.fromisoformat(day): entry["run_time"]
            for entry in entries
            for day in entry["days"]
        }
