"""Read a folder of incoming Parquet files as a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Arrivals:
    """The input folder, checkpoint location and trigger settings for one streaming job.

    With an ``interval`` such as '1 minute', the job runs until stopped. Without one, it processes the
    available files and exits, and the next run resumes from the checkpoint. Batch IDs are stored
    in the checkpoint, so a job's outputs and its checkpoint must be kept or reset together.
    """

    spark: SparkSession
    inbox: str
    checkpoint: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in ``inbox`` and its subfolders."""
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch's new or updated rows and batch ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()
