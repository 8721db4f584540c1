"""Summaries of an object listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.numbers import floor_divide
from loadstone.operators.ordered import add_window_columns
from loadstone.sources.listing import is_under_folder

SUCCESS_MARKER = "_SUCCESS"


def build_folder_inventory(
    listing: DataFrame, root: str = "staging", suffix: str = ".parquet"
) -> DataFrame:
    """Return the data file count, total bytes, empty file count and commit status per folder under ``root``."""
    path = F.col("object_path")
    size = F.col("size_bytes")
    file_name = F.substring_index(path, "/", -1)
    is_data_file = path.endswith(suffix)
    return (
        listing.where(is_under_folder(path, root) & ~path.endswith("/"))
        .groupBy(F.left(path, F.length(path) - F.length(file_name) - 1).alias("folder"))
        .agg(
            F.count_if(is_data_file).alias("file_count"),
            F.sum(F.when(is_data_file, size).otherwise(0)).alias("total_bytes"),
            F.count_if(is_data_file & (size == 0)).alias("empty_files"),
            F.bool_or(file_name == SUCCESS_MARKER).alias("committed"),
        )
    )


def build_load_batches(
    listing: DataFrame,
    batch_bytes: int,
    root: str = "staging",
    suffix: str = ".parquet",
) -> DataFrame:
    """Group each dataset's loadable files, in path order, into batches of about ``batch_bytes`` each.

    This lets a warehouse that loads files directly run one task per batch instead of one per file.
    Each batch is a path range that exceeds the target by less than the size of its last file. Empty
    files and hidden paths, such as a failed job's ``_temporary`` folder, are excluded.
    """
    path = F.col("object_path")
    size = F.col("size_bytes")
    loadable = listing.where(
        is_under_folder(path, root)
        & path.endswith(suffix)
        & (size > 0)
        & ~path.rlike("/[_.]")
    )
    dataset = F.substring_index(F.substr(path, F.lit(len(root.strip("/")) + 2)), "/", 1)
    files = loadable.select(dataset.alias("dataset"), path, size)
    return (
        add_window_columns(
            files, ["dataset"], ["object_path"], running_sums={"bytes_so_far": size}
        )
        .groupBy(
            "dataset",
            floor_divide(F.col("bytes_so_far") - size, batch_bytes).alias("batch_no"),
        )
        .agg(
            F.min(path).alias("first_path"),
            F.max(path).alias("last_path"),
            F.count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
        )
    )
