"""Checkpoint, materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadstone.session import session_settings
from loadstone.sources.storage import RunFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="loadstone-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` like ``truncate_lineage``, but as Parquet to allow column pruning downstream."""
    return _write_and_release_shuffles(
        rows, generate_scratch_path(rows.sparkSession, prefix)
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_parquet`` whose tables are deleted when the ``with`` block exits."""
    folder = RunFolder(spark, get_shared_folder(spark))
    table_names = []

    def materialize(rows: DataFrame) -> DataFrame:
        table_names.append(f"table-{len(table_names)}")
        return _write_and_release_shuffles(rows, f"{folder.path}/{table_names[-1]}")

    try:
        yield materialize
    finally:
        folder.discard(table_names)


def _write_and_release_shuffles(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, immediately cleaning up shuffle files that are no longer needed."""
    spark = rows.sparkSession
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce the cached shuffle partitions; otherwise a few rows would be written as hundreds of small files.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
