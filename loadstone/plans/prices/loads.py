"""Daily price pipeline: store chart documents, export their bars and load the warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.nested import compute_once
from loadstone.plans.prices.documents import BAR_SCHEMA, DOCUMENT_SCHEMA, flatten_prices
from loadstone.plans.prices.exports import (
    BUCKET,
    DOCUMENT_FILE,
    export_by_symbol,
    load_store,
)
from loadstone.plans.prices.responses import (
    document_summary_columns,
    is_usable,
    get_latest_per_symbol,
    get_unusable_responses,
    unwrap,
)
from loadstone.session import run_concurrently
from loadstone.sources.csv_files import read_csv, write_csv
from loadstone.sources.json_files import read_json, read_json_text
from loadstone.sources.objects import encode_folder_name, write_objects
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.tables import WarehouseTable
from loadstone.workspace import truncate_lineage


def store_documents(
    responses: DataFrame, store_path: str, quarantine_path: str
) -> DataFrame:
    """Replace ``SYMBOL/prices.json`` of each symbol in a batch by its newest document, and return those symbols.

    The files of other symbols stay as they are. Symbols are URL-encoded to make one path segment.
    """
    latest_df = truncate_lineage(get_latest_per_symbol(unwrap(responses)))
    documents_df = latest_df.where(is_usable()).select(
        "symbol",
        F.concat(encode_folder_name(F.col("symbol")), F.lit(f"/{DOCUMENT_FILE}")).alias(
            "object_path"
        ),
        F.to_json("document").alias("content"),
    )
    run_concurrently(
        responses.sparkSession,
        lambda: write_objects(documents_df, store_path),
        lambda: write_parquet(get_unusable_responses(latest_df), quarantine_path),
    )
    return documents_df.select("symbol")


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each stored ``document`` as text, with its symbol, long name, timestamp count and last timestamp."""
    stored_df = compute_once(
        read_json_text(spark, store_path), "parsed", F.parse_json("json")
    )
    summary_columns = document_summary_columns(F.col("parsed"))
    symbol = F.variant_get("parsed", "$.meta.symbol", "string")
    return stored_df.withColumns(summary_columns).select(
        symbol.alias("symbol"), *summary_columns, F.col("json").alias("document")
    )


def export_prices(
    spark: SparkSession,
    documents_path: str,
    export_path: str,
    symbol_member: str = "meta.symbol",
) -> DataFrame:
    """Overwrite the CSV export with the bars from all JSON documents in a directory, and read it back."""
    documents_df = read_json(spark, documents_path, DOCUMENT_SCHEMA).withColumn(
        "symbol", F.col(symbol_member)
    )
    write_csv(flatten_prices(documents_df), export_path)
    return read_csv(spark, export_path, f"symbol string, {BAR_SCHEMA}")


def prices_load(
    responses: DataFrame, storage_root: str, warehouse: WarehouseTable
) -> None:
    """Store the latest documents, export the bars for every stored symbol and overwrite the price table."""
    store_path = f"{storage_root}/{BUCKET}"
    store_documents(responses, store_path, f"{storage_root}/unusable_responses")
    warehouse.replace(
        export_prices(
            responses.sparkSession, store_path, f"{storage_root}/formatted_prices"
        )
    )


def prices_load_by_symbol(
    responses: DataFrame, storage_root: str, warehouse: WarehouseTable
) -> None:
    """Load the same table as ``prices_load`` from per-symbol exports, re-exporting only the symbols in the batch."""
    symbols_df = store_documents(
        responses, f"{storage_root}/{BUCKET}", f"{storage_root}/unusable_responses"
    )
    export_by_symbol(symbols_df, storage_root)
    load_store(
        responses.sparkSession,
        storage_root,
        warehouse,
        f"{storage_root}/malformed_lines",
    )
