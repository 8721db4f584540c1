"""Write, locate and load the per-symbol CSV exports in the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.json_values import parse_typed
from loadstone.operators.csv_lines import parse_csv_lines
from loadstone.operators.nested import compute_once
from loadstone.plans.prices.documents import (
    BAR_FIELDS,
    BAR_SCHEMA,
    SERIES_SCHEMA,
    flatten_prices,
)
from loadstone.sources import storage
from loadstone.sources.listing import list_tree
from loadstone.sources.objects import (
    encode_folder_name,
    read_object_lines,
    write_objects,
)
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.tables import WarehouseTable
from loadstone.workspace import cached, truncate_lineage

# Store layout: one folder per symbol, containing its document and exports.
BUCKET = "market"
DOCUMENT_FILE = "prices.json"
EXPORT_FILE = "formatted_prices/prices.csv"
_SYMBOL_FOLDER_PATTERN = rf"(?s)\A{BUCKET}/([^/]+)/"
_DOCUMENT_PATH_PATTERN = rf"{_SYMBOL_FOLDER_PATTERN}prices\.json\z"
_EXPORT_PATH_PATTERN = rf"{_SYMBOL_FOLDER_PATTERN}formatted_prices/.*\.csv\z"


def export_by_symbol(symbols: DataFrame, store_root: str) -> None:
    """Overwrite each symbol's export with the bars from its stored document, or just a header if it has none."""
    columns = [*BAR_FIELDS, "date"]
    paths = symbols.select(
        F.concat_ws(
            "/",
            F.lit(BUCKET),
            encode_folder_name(F.col("symbol")),
            F.lit(DOCUMENT_FILE),
        )
    )
    text = F.col("line_text")
    raw_documents = read_object_lines(paths.toDF("object_path"), store_root)
    documents = compute_once(
        raw_documents, "series", parse_typed(text, F.parse_json(text), SERIES_SCHEMA)
    )
    bars = flatten_prices(documents.select("file_path", "series.*"), keep=["file_path"])

    # Each group holds the bars of a single document, sorted by timestamp.
    line = F.struct("timestamp", F.to_csv(F.struct(*columns)).alias("text")).alias(
        "line"
    )
    lines = bars.select("file_path", line).unionByName(
        paths.toDF("file_path"), allowMissingColumns=True
    )
    content = F.concat_ws(
        "\n",
        F.lit(",".join(columns)),
        F.sort_array(F.collect_list("line"))["text"],
        F.lit(""),
    )
    export_path = F.concat_ws(
        "/", F.substring_index("file_path", "/", 2), F.lit(EXPORT_FILE)
    )
    write_objects(
        lines.groupBy(export_path.alias("object_path")).agg(content.alias("content")),
        store_root,
    )


def load_store(
    spark: SparkSession,
    store_root: str,
    warehouse: WarehouseTable,
    quarantine_path: str,
) -> None:
    """Overwrite the price table with the rows of every export in a store with URL-encoded symbol folders.

    CSV files written by another program next to an ``EXPORT_FILE`` would duplicate its bars. This job
    doesn't own them, so it fails rather than deleting them. It also fails if the store has no exports.
    """
    if not storage.contains_file(spark, f"{store_root}/{BUCKET}", ".csv"):
        raise FileNotFoundError("no symbol has a CSV export")
    listing = list_tree(spark, store_root, BUCKET)
    path = F.col("object_path")
    exported_symbols = listing.where(path.endswith(f"/{EXPORT_FILE}")).select(
        F.regexp_extract(path, _SYMBOL_FOLDER_PATTERN, 1)
    )
    if (
        conflict := locate_exports(listing)
        .where("csv_count > 1")
        .join(exported_symbols.toDF("symbol"), "symbol")
        .first()
    ):
        raise ValueError(
            f"the export folder of {conflict.symbol} also holds files that this job did not write"
        )
    lines = truncate_lineage(
        read_object_lines(listing.where(path.rlike(_EXPORT_PATH_PATTERN)), store_root)
    )
    load_exports(lines, warehouse, quarantine_path, encoded=True)


def locate_exports(listing: DataFrame) -> DataFrame:
    """Report each symbol's export files and status: 'missing', 'stale' (older than the document) or 'ready'."""
    path = F.col("object_path")
    objects = listing.select(
        F.regexp_extract(path, _SYMBOL_FOLDER_PATTERN, 1).alias("symbol"),
        F.when(path.rlike(_EXPORT_PATH_PATTERN), path).alias("export"),
        F.when(path.rlike(_DOCUMENT_PATH_PATTERN), F.col("modified_at")).alias(
            "stored_at"
        ),
        "modified_at",
    )
    exported_at = F.max(F.when(F.col("export").isNotNull(), F.col("modified_at")))
    status = (
        F.when(exported_at.isNull(), "missing")
        .when(F.max("stored_at") > exported_at, "stale")
        .otherwise("ready")
    )
    return (
        objects.where(path.startswith(f"{BUCKET}/") & (F.col("symbol") != ""))
        .groupBy("symbol")
        .agg(
            F.count("export").alias("csv_count"),
            F.min("export").alias("first_csv"),
            status.alias("finding"),
        )
    )


def load_exports(
    lines: DataFrame,
    warehouse: WarehouseTable,
    quarantine_path: str,
    encoded: bool = False,
) -> None:
    """Overwrite the price table with the valid lines of every export, and quarantine the malformed ones.

    ``lines`` has ``file_path``, ``line_no`` and ``line_text``, as returned by ``read_lines``. Headers and
    empty lines are skipped. If there are no exports, this raises and leaves the table unchanged.
    The symbol comes from the export's folder name, which is URL-decoded if ``encoded`` is set.
    """
    export_lines = lines.where(F.col("file_path").rlike(_EXPORT_PATH_PATTERN))
    if export_lines.isEmpty():
        raise FileNotFoundError("no symbol has a CSV export")

    data_lines = export_lines.where(
        (F.col("line_no") != 1) & (F.col("line_text") != "")
    )
    is_malformed = F.col("fields").isNull()
    parsed = parse_csv_lines(data_lines, "line_text", BAR_SCHEMA).select(
        "file_path",
        "line_no",
        "fields",
        F.when(is_malformed, F.col("line_text")).alias("line_text"),
    )
    with cached(parsed):
        write_parquet(parsed.where(is_malformed).drop("fields"), quarantine_path)
        symbol = F.split_part("file_path", F.lit("/"), F.lit(2))
        symbol = F.url_decode(symbol) if encoded else symbol
        warehouse.replace(
            parsed.where(~is_malformed).select(symbol.alias("symbol"), "fields.*")
        )
