"""Parse and validate raw price service responses. Duplicate responses share a ``response_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.json_shape import JSON_SHAPE_SCHEMA, json_shape
from loadstone.functions.json_values import (
    as_text,
    fit,
    is_object,
    get_json_path,
    parse_typed,
)
from loadstone.operators.merge import latest_per_key
from loadstone.operators.nested import compute_once, expand_struct, parse_json
from loadstone.plans.prices.documents import SERIES_SCHEMA
from loadstone.session import session_settings
from loadstone.sources.parquet_files import write_parquet
from loadstone.workspace import cached, materialize_as_parquet

RESPONSE_SCHEMA = "response_id bigint, requested_symbol string, fetched_at timestamp_ntz, http_status int, body string"
_CHART_SCHEMA = f"chart struct<result: array<struct<{SERIES_SCHEMA}>>>"

# Sort key for responses: higher values are more recent.
FETCH_ORDER = ("fetched_at", "response_id")

# Python workers need several times the Arrow batch size in memory. This is a soft limit: bodies are never split.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def is_usable() -> Column:
    """Return whether an unwrapped response contains a document with a symbol."""
    return F.col("outcome") == "ok"


def unwrap(responses: DataFrame, typed: bool = False) -> DataFrame:
    """Classify each response using only its body, and extract the first chart result.

    ``outcome`` is 'empty', 'not_json', 'no_result', 'no_symbol' or 'ok'. Usable rows have ``symbol``
    and ``document``; the others keep their ``body`` instead. The document is a variant with all its
    fields or, if ``typed``, a struct of only the arrays that make up its bars.
    """
    parsed_df = parse_json(responses, "body", "json")
    extracted_df = compute_once(
        parsed_df, "result", get_json_path(F.col("json"), "$.chart.result[0]")
    )
    symbol = as_text(get_json_path(F.col("result"), "$.meta.symbol"))
    outcome = (
        F.when(symbol != "", "ok")
        .when(is_object(F.col("result")), "no_symbol")
        .when(F.col("json").isNotNull(), "no_result")
        .when(F.col("body").rlike(r"\S"), "not_json")
        .otherwise("empty")
    )
    series = F.get(
        parse_typed(F.col("body"), F.col("json"), _CHART_SCHEMA)["chart"]["result"], 0
    )
    return extracted_df.withColumn("outcome", outcome).select(
        "response_id",
        "fetched_at",
        "outcome",
        as_text(get_json_path(F.col("json"), "$.chart.error.code")).alias("error_code"),
        F.when(is_usable(), symbol).alias("symbol"),
        F.when(is_usable(), series if typed else F.col("result")).alias("document"),
        F.when(~is_usable(), F.col("body")).alias("body"),
    )


def get_unusable_responses(unwrapped_df: DataFrame) -> DataFrame:
    """Return the deduplicated responses to quarantine, with their outcome and body."""
    return (
        unwrapped_df.where(~is_usable())
        .drop("symbol", "document")
        .dropDuplicates(["response_id"])
    )


def extract_series(unwrapped_df: DataFrame) -> DataFrame:
    """Return the usable typed responses, with ``timestamp`` and ``indicators`` as top-level columns."""
    return expand_struct(unwrapped_df.where(is_usable()), "document")


def get_latest_per_symbol(unwrapped_df: DataFrame) -> DataFrame:
    """Return the latest usable response per symbol, keeping all unusable responses to avoid a second parse."""
    keyed_df = unwrapped_df.withColumn(
        "unusable_id", F.when(~is_usable(), F.col("response_id"))
    )
    return latest_per_key(keyed_df, ["symbol", "unusable_id"], FETCH_ORDER).drop(
        "unusable_id"
    )


def document_summary_columns(document: Column) -> dict[str, Column]:
    """Build the ``long_name``, ``timestamp_count`` and ``last_timestamp`` columns; all null for a null document."""
    timestamps = fit(get_json_path(document, "$.timestamp"), "array<bigint>")
    return {
        "long_name": F.try_variant_get(document, "$.meta.longName", "string"),
        "timestamp_count": F.when(
            document.isNotNull(), F.coalesce(F.array_size(timestamps), F.lit(0))
        ),
        "last_timestamp": F.array_max(timestamps),
    }


def split_responses(
    responses: DataFrame, documents_path: str, quarantine_path: str
) -> DataFrame:
    """Write documents from usable responses, quarantine the rest and return one summary row per ``response_id``."""
    with cached(unwrap(responses.dropDuplicates(["response_id"]))) as unwrapped_df:
        enriched_df = unwrapped_df.where(is_usable()).withColumns(
            document_summary_columns(F.col("document"))
        )
        documents_df = write_parquet(
            enriched_df.withColumn("document", F.to_json("document")).drop("body"),
            documents_path,
        )
        quarantined_df = write_parquet(
            get_unusable_responses(unwrapped_df), quarantine_path
        )
    return documents_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "response_id", "outcome", "symbol", "long_name", "timestamp_count", "error_code"
    )


def infer_json_paths(responses: DataFrame) -> DataFrame:
    """Return each JSON path and type in the response bodies, with the number of responses containing it.

    Each body is first reduced to its shape (paths and types), so only shapes are shuffled and each is exploded once.
    Bodies are sent to Python in small Arrow batches. Batch size is a session setting, so evaluation is eager.
    """
    shapes_df = responses.select(
        "response_id", json_shape(F.col("body")).alias("shape")
    )
    paths_df = (
        shapes_df.distinct()
        .groupBy("shape")
        .count()
        .select(F.inline(F.from_json("shape", JSON_SHAPE_SCHEMA)), "count")
        .groupBy("path", "json_type")
        .agg(F.sum("count").alias("response_count"))
    )
    with session_settings(responses.sparkSession, _SMALL_ARROW_BATCH_SETTINGS):
        return materialize_as_parquet(paths_df, "paths")
