"""Monitor upstream service availability from a stream of probe results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadstone.operators.periods import DAY_COLUMN
from loadstone.plans.probes.availability import PROBE_SCHEMA, compute_daily_availability
from loadstone.session import session_settings
from loadstone.sources.versioned import KeyedTable
from loadstone.streaming.arrivals import Arrivals

# Kept low: every state partition is checkpointed after each batch, and tasks emit only one row per service and day.
STATE_PARTITIONS = 4


class AvailabilityMonitor:
    """Persist probe and failure counts per service and day.

    The streaming aggregation keeps one state row per service and day, which is small enough to need
    no watermark. A day's probe count increases monotonically, so it is the ordering column for upserts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._counts = KeyedTable(spark, path, ["service", DAY_COLUMN], ["probe_count"])

    def follow(self, source: Arrivals) -> StreamingQuery:
        """Start a query that upserts the counts updated by each micro-batch of probes."""
        counts = compute_daily_availability(source.read(PROBE_SCHEMA))
        with session_settings(
            source.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        ):
            return source.start(
                counts, lambda updated_counts, batch: self._counts.merge(updated_counts)
            )

    def read(self) -> DataFrame:
        """Return the current counts and last success for each service and day."""
        return self._counts.read()
