"""Job entry points for schedulers, taking plain values as arguments.

A source or warehouse is a directory, or a database if it starts with ``jdbc:``. A login is the path to
a JSON file with the database's connection properties, which keeps passwords off the command line.
"""

import inspect
import pkgutil
from datetime import date, datetime
from importlib import import_module
from typing import Literal

from pyspark.sql import SparkSession

from loadstone import plans
from loadstone.operators.periods import assign_day
from loadstone.plans.changes.feed import deduplicate_changes
from loadstone.plans.changes.merging import ContractTable
from loadstone.plans.contracts import enrichment, extract, sampling
from loadstone.plans.contracts import loads as contract_loads
from loadstone.plans.contracts.rejects import reload_rejects
from loadstone.plans.customers.incremental import extract_increment
from loadstone.plans.prices import exports
from loadstone.plans.prices import loads as price_loads
from loadstone.plans.prices.history import PriceHistory, rescale_history
from loadstone.plans.reruns import backfill as daily
from loadstone.plans.reruns.catch_up import DailyLoad
from loadstone.plans.reruns.publish import change_validation_rules, write_audit_publish
from loadstone.sources import listing, storage
from loadstone.sources.csv_files import read_lines
from loadstone.sources.jdbc import Database, Split
from loadstone.sources.parquet_files import read_parquet, rebalance_files, write_parquet
from loadstone.sources.partitions import compact_partitions
from loadstone.sources.tables import (
    DatabaseSource,
    DatabaseTable,
    FolderSource,
    FolderTable,
    Source,
    WarehouseTable,
)
from loadstone.sources.versioned import VersionedTable
from loadstone.streaming import changes as change_streams
from loadstone.streaming import prices as price_streams
from loadstone.streaming.arrivals import Arrivals
from loadstone.streaming.probes import AvailabilityMonitor


def snapshot(
    spark: SparkSession,
    source: str,
    tables: list[str],
    staging_root: str,
    source_login: str | None = None,
    splits: list[str] | None = None,
) -> None:
    """Snapshot source tables to staging as Parquet. Split format: TABLE,COLUMN[+SPREAD_BY],RANGES[,LOWER,UPPER]."""
    extract.snapshot_tables(
        spark, _build_source(spark, source, source_login, splits), tables, staging_root
    ).show()


def snapshot_live(
    spark: SparkSession,
    source: str,
    tables: list[str],
    clock_query: str,
    staging_root: str,
    source_login: str | None = None,
) -> None:
    """Take a point-in-time snapshot of live tables and print its timestamp. Table format: NAME,KEY,LOG_TABLE."""
    logged_tables = [extract.LoggedTable(*table.split(",")) for table in tables]
    database = _build_database(spark, source, source_login)
    print(
        extract.snapshot_live_tables(
            spark, database, logged_tables, clock_query, staging_root
        )
    )


def increment(
    spark: SparkSession,
    source: str,
    table: str,
    target: str,
    run_date: date,
    modified_column: str = "modifydate",
    source_login: str | None = None,
    splits: list[str] | None = None,
) -> None:
    """Extract the rows of a table that were modified since the last run."""
    extract_increment(
        _build_source(spark, source, source_login, splits).read(table),
        run_date,
        target,
        modified_column,
    )


def enrich(
    spark: SparkSession,
    contracts: str,
    customers: str,
    output: str,
    run_time: datetime | None = None,
) -> None:
    """Enrich staged contracts with customer details."""
    enrichment.enrich_staged(spark, contracts, customers, output, run_time)


def load_contracts(
    spark: SparkSession,
    mode: Literal["append", "replace", "resumable"],
    source: str,
    staging_root: str,
    warehouse: str,
    table: str = contract_loads.TableNames.enriched,
    contracts_table: str = contract_loads.TableNames.contracts,
    customers_table: str = contract_loads.TableNames.customers,
    run_time: datetime | None = None,
    run_id: str | None = None,
    source_login: str | None = None,
    warehouse_login: str | None = None,
    splits: list[str] | None = None,
) -> None:
    """Extract, enrich and load contracts. Append and resumable loads resume when restarted with the same run id."""
    table_names = contract_loads.TableNames(contracts_table, customers_table, table)
    data_source = _build_source(spark, source, source_login, splits)
    target = _build_warehouse_table(
        spark, warehouse, table, warehouse_login, versioned=mode == "resumable"
    )
    if mode == "append":
        print(
            contract_loads.append_load(
                spark,
                data_source,
                staging_root,
                target,
                run_time,
                table_names,
                load_id=run_id,
            )
        )
    elif mode == "replace":
        print(
            contract_loads.replace_load(
                spark, data_source, staging_root, target, run_time, table_names
            )
        )
    elif run_id:
        contract_loads.resumable_replace_load(
            spark, data_source, staging_root, target, run_id, run_time, table_names
        )
    else:
        raise ValueError("a resumable load needs a run id")


def append_staged(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    table: str,
    warehouse_login: str | None = None,
) -> None:
    """Append a staged dataset to an existing table and print its column types."""
    print(
        contract_loads.append_staged(
            spark,
            staged,
            _build_warehouse_table(spark, warehouse, table, warehouse_login),
        )
    )


def replace_staged(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    table: str,
    warehouse_login: str | None = None,
) -> None:
    """Overwrite a table with all Parquet files under a directory, matching columns by name."""
    contract_loads.replace_from_tree(
        spark, staged, _build_warehouse_table(spark, warehouse, table, warehouse_login)
    )


def define_table(
    spark: SparkSession, staged: str, table: str, output: str, dialect: str = "oracle"
) -> None:
    """Save the CREATE TABLE statement for a staged dataset as JSON."""
    contract_loads.save_definition(
        read_parquet(spark, staged), table, output, dialect=dialect
    )


def create_table(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    table: str,
    definition: str,
    rejects: str,
    warehouse_login: str | None = None,
) -> None:
    """Save and execute the DDL for a staged dataset, load the rows that fit the schema, and reject the rest."""
    target = _build_warehouse_table(spark, warehouse, table, warehouse_login)
    rejected_df = contract_loads.define_and_append(
        read_parquet(spark, staged), target, table, definition, rejects
    )
    print(f"rejected {rejected_df.count()} rows")


def reload(
    spark: SparkSession,
    rejects: str,
    warehouse: str,
    table: str,
    text_bytes: int,
    warehouse_login: str | None = None,
) -> None:
    """Widen a table's text columns and reload the rejected rows that now fit."""
    reload_rejects(
        spark,
        rejects,
        _build_warehouse_table(spark, warehouse, table, warehouse_login),
        text_bytes,
    )


def merge_changes(
    spark: SparkSession,
    contracts: str,
    changes: str,
    batch: int,
    table: str,
    set_aside: str,
) -> None:
    """Merge a numbered batch of changes into the contract table, creating it from staged contracts if missing."""
    _build_contract_table(spark, table, contracts).merge(
        read_parquet(spark, changes), batch, set_aside
    )


def sample(
    spark: SparkSession,
    contracts: str,
    customers: str,
    target: str,
    fraction: float,
    seed: int = 0,
) -> None:
    """Write a deterministic sample of customers, with all their contracts, for a test environment."""
    sampling.sample_customers(
        read_parquet(spark, contracts),
        read_parquet(spark, customers),
        target,
        fraction,
        seed,
    )


def export_prices(
    spark: SparkSession, documents: str, export: str, symbol_member: str = "meta.symbol"
) -> None:
    """Flatten a directory of JSON chart documents into a CSV export."""
    price_loads.export_prices(spark, documents, export, symbol_member)


def load_prices(
    spark: SparkSession,
    responses: str,
    storage_root: str,
    warehouse: str,
    table: str = "prices",
    warehouse_login: str | None = None,
    export: Literal["together", "by-symbol"] = "together",
) -> None:
    """Store the latest response for each symbol, export the bars, and overwrite the price table."""
    target = _build_warehouse_table(spark, warehouse, table, warehouse_login)
    job = (
        price_loads.prices_load
        if export == "together"
        else price_loads.prices_load_by_symbol
    )
    job(read_parquet(spark, responses), storage_root, target)


def load_price_exports(
    spark: SparkSession,
    store_root: str,
    quarantine: str,
    warehouse: str,
    table: str = "prices",
    warehouse_login: str | None = None,
) -> None:
    """Overwrite the price table with the files in market/SYMBOL/formatted_prices under the store root."""
    target = _build_warehouse_table(spark, warehouse, table, warehouse_login)
    exports.load_exports(read_lines(spark, store_root), target, quarantine)


def merge_prices(
    spark: SparkSession, responses: str, history: str, set_aside: str
) -> None:
    """Merge a batch of responses into the persistent price history."""
    PriceHistory(spark, history).merge(read_parquet(spark, responses), set_aside)


def rescale_prices(spark: SparkSession, responses: str, output: str) -> None:
    """Write split-adjusted closing prices for each symbol, inferring stock splits from later responses."""
    rescale_history(read_parquet(spark, responses), output)


def backfill(
    spark: SparkSession,
    table: Literal["branch-totals", "sessions"],
    rows: str,
    first_day: date,
    last_day: date,
    target: str,
) -> None:
    """Backfill a date range of branch totals (from changes) or sessions (from events)."""
    time_column, transform = (
        ("ts", daily.sessions)
        if table == "sessions"
        else ("changed_at", daily.branch_totals)
    )
    daily.backfill(
        read_parquet(spark, rows), time_column, first_day, last_day, transform, target
    )


def catch_up(
    spark: SparkSession,
    rows: str,
    start_date: date,
    target: str,
    time_column: str = "received_at",
    run_time: datetime | None = None,
) -> None:
    """Load every complete day since the start date that has not been loaded yet."""
    loaded_days = DailyLoad(spark, target).catch_up(
        read_parquet(spark, rows), time_column, start_date, run_time
    )
    print(f"loaded {len(loaded_days)} days")


def publish(
    spark: SparkSession, changes: str, staging_root: str, production: str
) -> None:
    """Stage and validate changes by day, publish the days that pass, and show those that fail."""
    changes_df = deduplicate_changes(
        assign_day(read_parquet(spark, changes), "changed_at")
    )
    failed_df = write_audit_publish(
        changes_df, staging_root, production, change_validation_rules()
    ).where("NOT published")
    failed_df.orderBy("ds").show(failed_df.count())


def compact(spark: SparkSession, table: str, rows_per_file: int) -> None:
    """Compact the small files in each daily partition of a table."""
    print(f"rewrote {len(compact_partitions(spark, table, rows_per_file))} partitions")


def rebalance(spark: SparkSession, staged: str, output: str, files: int) -> None:
    """Repartition a staged dataset evenly across the given number of files."""
    rebalance_files(read_parquet(spark, staged), output, files).orderBy("file_no").show(
        files
    )


def list_files(
    spark: SparkSession,
    store_root: str,
    folder: str,
    output: str,
    suffix: str = ".parquet",
) -> None:
    """Write a listing of the files under a folder in the store and print the file count."""
    print(
        write_parquet(
            listing.list_files(spark, store_root, folder, suffix), output
        ).count()
    )


def stream(
    spark: SparkSession,
    job: Literal[
        "land", "enrich", "merge", "totals", "flatten", "board", "availability"
    ],
    inbox: str,
    root: str,
    staged: str | None = None,
    interval: str | None = None,
    files_per_batch: int = Arrivals.files_per_batch,
) -> None:
    """Stream incoming files into ROOT/table. The enrich job needs staged customers; merge needs staged contracts."""
    if job in ("enrich", "merge") and not staged:
        raise ValueError(f"the {job} job needs a staged table")
    source = Arrivals(spark, inbox, f"{root}/checkpoint", files_per_batch, interval)
    table = f"{root}/table"
    quarantine = f"{root}/set_aside"
    launchers = {
        "land": lambda: change_streams.land_changes(source, table, quarantine),
        "enrich": lambda: change_streams.enrich_changes(
            source, read_parquet(spark, staged), table
        ),
        "merge": lambda: change_streams.merge_contracts(
            source, _build_contract_table(spark, table, staged), quarantine
        ),
        "totals": lambda: change_streams.IntervalTotals(spark, table).follow(source),
        "flatten": lambda: price_streams.flatten_responses(
            source, table, quarantine, f"{root}/seen"
        ),
        "board": lambda: price_streams.LatestPriceTracker(spark, table).follow(source),
        "availability": lambda: AvailabilityMonitor(spark, table).follow(source),
    }
    launchers[job]().awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a directory of tables and write or show the result."""
    subpackages = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        import_module(f"{subpackage.name}.queries") for subpackage in subpackages
    ]
    queries = {
        query_name: function
        for module in modules
        for query_name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not query_name.startswith("_")
    }
    if name not in queries:
        raise ValueError(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        write_parquet(result_df, output)
    else:
        result_df.show(truncate=False)


COMMANDS = (
    snapshot,
    snapshot_live,
    increment,
    enrich,
    load_contracts,
    append_staged,
    replace_staged,
    define_table,
    create_table,
    reload,
    merge_changes,
    sample,
    export_prices,
    load_prices,
    load_price_exports,
    merge_prices,
    rescale_prices,
    backfill,
    catch_up,
    publish,
    compact,
    rebalance,
    list_files,
    stream,
    query,
)


def _build_database(spark: SparkSession, url: str, login_path: str | None) -> Database:
    return Database(url, storage.read_record(spark, login_path) if login_path else {})


def _parse_split(column_spec: str, num_ranges: str, *bounds: str) -> Split:
    column, _, spread_by = column_spec.partition("+")
    return Split(column, int(num_ranges), *bounds, spread_by=spread_by or None)


def _build_source(
    spark: SparkSession, location: str, login_path: str | None, splits: list[str] | None
) -> Source:
    if not location.startswith("jdbc:"):
        return FolderSource(spark, location)
    split_specs = (split.split(",") for split in splits or ())
    splits_by_table = {
        table: _parse_split(*split_args) for table, *split_args in split_specs
    }
    return DatabaseSource(
        spark, _build_database(spark, location, login_path), splits_by_table
    )


def _build_warehouse_table(
    spark: SparkSession,
    location: str,
    table: str,
    login_path: str | None,
    versioned: bool = False,
) -> WarehouseTable:
    if location.startswith("jdbc:"):
        return DatabaseTable(spark, _build_database(spark, location, login_path), table)
    return (VersionedTable if versioned else FolderTable)(spark, f"{location}/{table}")


def _build_contract_table(
    spark: SparkSession, path: str, staged_contracts: str
) -> ContractTable:
    table = ContractTable(spark, path)
    table.create_if_missing(read_parquet(spark, staged_contracts))
    return table
