"""Round-trip queries for each file format over a directory of tables, with their DuckDB reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators.periods import assign_day
from loadstone.sources.csv_files import read_csv, write_csv
from loadstone.sources.json_files import read_json, write_json, write_json_by_key
from loadstone.sources.parquet_files import (
    load_table,
    rebalance_files,
    write_parquet,
    write_parquet_legacy,
)
from loadstone.sources.partitions import overwrite_partitions, read_partitions
from loadstone.workspace import generate_scratch_path

CONTRACTS_SQL = "SELECT * FROM bank_contracts"
CUSTOMERS_SQL = "SELECT * FROM bank_customers"
CHANGES_SQL = "SELECT * FROM contract_updates"
BARS_SQL = "SELECT * FROM price_bars"
PROBES_SQL = "SELECT * FROM probe_responses"


def contracts_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contracts table from Parquet."""
    return load_table(spark, data_dir, "bank_contracts")


def changes_through_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the change feed through Parquet."""
    return write_parquet(
        load_table(spark, data_dir, "contract_updates"),
        generate_scratch_path(spark, "changes"),
    )


def customers_through_legacy_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip customers, including birth dates before 1582, through legacy-calendar Parquet."""
    customers = load_table(spark, data_dir, "bank_customers")
    return write_parquet_legacy(
        customers, generate_scratch_path(spark, "customers"), dates_too=True
    )


LEGACY_CUSTOMERS_SQL = """
SELECT * REPLACE (if(birth_date BETWEEN '1582-10-05' AND '1582-10-14', DATE '1582-10-15', birth_date) AS birth_date)
FROM bank_customers
"""


def export_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip customers through CSV, preserving edge-case strings."""
    return _round_trip_csv(load_table(spark, data_dir, "bank_customers"))


def probes_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip probe responses, whose bodies contain quotes, through semicolon-delimited CSV."""
    return _round_trip_csv(load_table(spark, data_dir, "probe_responses"), sep=";")


def bars_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export price bars to CSV and read all the files back with an explicit schema."""
    return _round_trip_csv(load_table(spark, data_dir, "price_bars"))


def _round_trip_csv(df: DataFrame, sep: str = ",") -> DataFrame:
    path = generate_scratch_path(df.sparkSession, "export")
    write_csv(df, path, sep)
    return read_csv(df.sparkSession, path, df.schema, sep)


def documents_through_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip complete chart documents through JSON with an explicit schema."""
    return _round_trip_json(load_table(spark, data_dir, "chart_documents"), write_json)


def documents_through_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip chart documents through JSON with one directory per symbol."""
    documents = load_table(spark, data_dir, "chart_documents")
    return _round_trip_json(
        documents, lambda df, path: write_json_by_key(df, path, "symbol")
    )


def _round_trip_json(documents: DataFrame, write_fn) -> DataFrame:
    path = generate_scratch_path(documents.sparkSession, "documents")
    write_fn(documents, path)
    return read_json(documents.sparkSession, path, documents.schema)


DOCUMENTS_SQL = "SELECT * FROM chart_documents"


def probes_written_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load probes into a day-partitioned table twice; the overwrite is idempotent, so each appears once."""
    probes = assign_day(load_table(spark, data_dir, "probe_responses"), "probed_at")
    target = generate_scratch_path(spark, "probes")
    overwrite_partitions(probes, target)
    overwrite_partitions(probes, target)
    return read_partitions(spark, target, probes.schema)


DATED_PROBES_SQL = (
    "SELECT *, probed_at::DATE AS ds FROM probe_responses WHERE probed_at IS NOT NULL"
)


def rebalance_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the contracts as three evenly sized files and return the row count of each."""
    return rebalance_files(
        load_table(spark, data_dir, "bank_contracts"),
        generate_scratch_path(spark, "rebalanced"),
        3,
    )
