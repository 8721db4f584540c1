"""Staging reports that run on a directory of tables, each followed by its equivalent DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.objects.inventory import build_folder_inventory, build_load_batches
from loadstone.sources.listing import count_files, list_files
from loadstone.sources.parquet_files import load_table


def list_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Parquet files in ``staging/joined`` with their sizes."""
    return list_files(
        spark,
        load_table(spark, data_dir, "stored_objects"),
        "staging/joined",
        ".parquet",
    )


JOINED_FILES_SQL = """
SELECT object_path, 'staging' AS bucket, object_path[9:] AS object_key, size_bytes
FROM stored_objects WHERE object_path LIKE 'staging/joined/%.parquet'
"""


def count_joined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Parquet files in ``staging/joined``."""
    return count_files(
        spark,
        load_table(spark, data_dir, "stored_objects"),
        "staging/joined",
        ".parquet",
    )


JOINED_FILE_COUNT_SQL = f"SELECT count(*) AS file_count FROM ({JOINED_FILES_SQL})"


def list_exported_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files in the market bucket with their sizes."""
    return list_files(
        spark, load_table(spark, data_dir, "stored_objects"), "market", ".csv"
    )


EXPORTED_FILES_SQL = """
SELECT object_path, 'market' AS bucket, object_path[8:] AS object_key, size_bytes
FROM stored_objects WHERE object_path LIKE 'market/%.csv'
"""


def count_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per staging folder, reporting empty files and missing success markers."""
    return build_folder_inventory(load_table(spark, data_dir, "stored_objects"))


FOLDER_INVENTORY_SQL = """
SELECT regexp_replace(object_path, '/[^/]*$', '') AS folder, count(data_bytes) AS file_count,
       coalesce(sum(data_bytes), 0)::BIGINT AS total_bytes, count(*) FILTER (data_bytes = 0) AS empty_files,
       bool_or(ends_with(object_path, '/_SUCCESS')) AS committed
FROM (SELECT *, if(ends_with(object_path, '.parquet'), size_bytes, NULL) AS data_bytes FROM stored_objects)
WHERE starts_with(object_path, 'staging/') AND NOT ends_with(object_path, '/') GROUP BY folder
"""


def plan_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each staged dataset's files into batches of about 1 GiB for a warehouse that loads files directly."""
    return build_load_batches(
        load_table(spark, data_dir, "stored_objects"), batch_bytes=2**30
    )


LOAD_BATCHES_SQL = """
SELECT dataset, batch_no, min(object_path) AS first_path, max(object_path) AS last_path, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, split_part(object_path, '/', 2) AS dataset,
             (sum(size_bytes) OVER (PARTITION BY dataset ORDER BY object_path) - size_bytes)::BIGINT >> 30 AS batch_no
      FROM stored_objects
      WHERE object_path LIKE 'staging/%.parquet' AND size_bytes > 0 AND NOT regexp_matches(object_path, '/[_.]'))
GROUP BY ALL
"""
