"""Parquet tables partitioned by day or another column, with idempotent partition overwrites."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.operators.periods import DAY_COLUMN
from loadstone.operators.skew import lookup_join
from loadstone.session import run_concurrently, session_settings
from loadstone.sources import storage
from loadstone.sources.parquet_files import create_empty_df, read_parquet
from loadstone.workspace import truncate_lineage

MAX_BROADCAST_FILES = 200_000


def partition_writer(
    df: DataFrame, by: str, mode: str, rebalance: bool = True
) -> DataFrameWriter:
    """Return a writer that modifies only the partitions present in ``df``.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks. Data
    read from a table with the same partitioning already has this layout and needs no shuffle.
    """
    output_df = df.hint("rebalance", by) if rebalance else df
    return (
        output_df.write.partitionBy(by)
        .mode(mode)
        .option("partitionOverwriteMode", "dynamic")
    )


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with columns in schema order; return an empty DataFrame if it does not exist."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return read_parquet(spark, path, schema).select(*schema.names)


def read_days(
    spark: SparkSession, path: str, schema: StructType, days: Iterable[date]
) -> DataFrame:
    """Read the given daily partitions without listing the files of other partitions."""
    partition_names = sorted(
        {f"{DAY_COLUMN}={day}" for day in days}.intersection(
            storage.list_child_names(spark, path)
        )
    )
    if not partition_names:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in partition_names)).select(
        *schema.names
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    by: str = DAY_COLUMN,
    owned: Iterable[date | int] | None = None,
) -> None:
    """Overwrite selected partitions, leaving the files of all others untouched.

    By default, the partitions present in ``df`` are overwritten. If given, ``owned`` lists exactly which
    partitions to overwrite: rows outside them are dropped, and a listed partition with no new rows is
    truncated. The overwrite is atomic per partition, but not across partitions.
    """
    spark = df.sparkSession
    if owned is None:
        partition_writer(df, by, "overwrite").parquet(path)
        return

    owned = list(owned)
    existing_names = set(storage.list_child_names(spark, path))
    folders = [
        f"{path}/{name}"
        for name in (f"{by}={value}" for value in owned)
        if name in existing_names
    ]
    sentinel_files = {
        folder: storage.find_first_file(spark, folder, ".parquet") for folder in folders
    }
    partition_writer(df.where(F.col(by).isin(owned)), by, "overwrite").parquet(path)

    # An overwrite replaces the whole partition, so a remaining old file means it received no new rows.
    stale_folders = [
        folder
        for folder, file in sentinel_files.items()
        if file and storage.exists(spark, file)
    ]
    empty_df = create_empty_df(spark, df.drop(by).schema)
    run_concurrently(
        spark,
        *(
            partial(empty_df.write.parquet, folder, mode="overwrite")
            for folder in stale_folders
        ),
    )


def compact_partitions(
    spark: SparkSession, path: str, rows_per_file: int, by: str = DAY_COLUMN
) -> list[str | None]:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows; return those rewritten.

    Partitions that are already compact are skipped. The others keep their old files until all the
    new ones are written. Concurrent writes to the table are not safe.
    """
    if not storage.contains_file(spark, path, ".parquet"):
        return []
    # Merge schemas to keep every column, and disable type inference so ``code=007`` is not rewritten as ``code=7``.
    with session_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        table = spark.read.parquet(path, mergeSchema=True)
        file_listing = (
            spark.read.format("binaryFile")
            .load(path)
            .select(by, "_metadata.file_path", F.lit(0))
        )
    with_metadata = table.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # Empty files appear only in the file listing.
    row_indicators = with_metadata.select(by, "_file", F.lit(1).alias("rows")).union(
        file_listing
    )
    counts_by_file = truncate_lineage(
        row_indicators.groupBy(by, "_file").agg(F.sum("rows").alias("rows"))
    )
    partitions_to_compact = (
        counts_by_file.groupBy(by)
        .agg(
            F.count("*").alias("files"),
            F.sum("rows").alias("total"),
            F.max("rows").alias("largest"),
        )
        .where(F.col("total") > 0)
        .where(
            (F.col("files") != F.ceil(F.col("total") / rows_per_file))
            | (F.col("largest") > rows_per_file)
        )
        .collect()
    )
    if not partitions_to_compact:
        return []

    # Number each partition's rows using per-file offsets to assign output files without sorting the data.
    partition_values = [partition[by] for partition in partitions_to_compact]
    partition_filter = F.col(by).isin(partition_values) | (
        F.col(by).isNull() & F.lit(None in partition_values)
    )
    row_offset = F.sum("rows").over(Window.partitionBy(by).orderBy("_file")) - F.col(
        "rows"
    )
    offsets = counts_by_file.where(partition_filter).select(
        "_file", row_offset.alias("_offset")
    )
    if (
        sum(partition.files for partition in partitions_to_compact)
        <= MAX_BROADCAST_FILES
    ):
        with_offsets = with_metadata.where(partition_filter).join(
            F.broadcast(offsets), "_file"
        )
    else:
        with_offsets = lookup_join(
            with_metadata.where(partition_filter), offsets, ["_file"], "inner"
        )
    output_file_index = F.floor((F.col("_offset") + F.col("_row")) / rows_per_file)
    writer = (
        with_offsets.repartition(by, output_file_index)
        .select(*table.columns)
        .write.partitionBy(by)
    )
    writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
    ).parquet(path, mode="overwrite")
    return partition_values
