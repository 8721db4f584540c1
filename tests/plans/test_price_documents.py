"""Tests for turning raw responses into stored documents, exports and the price history."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadstone.plans.prices import documents, exports, history, loads, responses
from loadstone.session import session_settings, get_shuffle_partitions
from loadstone.sources.parquet_files import write_parquet
from loadstone.sources.tables import FolderTable
from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import (
    at,
    chart_body,
    chart_document,
    epoch,
    get_physical_plan,
    table,
)


def test_responses_are_classified_by_first_matching_outcome(spark, folder):
    valid_body = chart_body("0700", {1: 1.5, 2: None}, longName="Việt")
    # The malformed bodies are synthetic.
    invalid_cases = {
        None: "empty",
        " \n": "empty",
        valid_body[:-1]: "not_json",
        valid_body + "<hr>": "not_json",
        "null": "no_result",
        '{"chart":{"result":[7]}}': "no_result",
        valid_body.replace("chart", "Chart"): "no_result",
        chart_body("", {}): "no_symbol",
        chart_body(700, {}): "no_symbol",
    }
    bodies = [
        valid_body,
        '{"chart":{"result":null,"error":{"code":"gone"}}}',
        *invalid_cases,
    ]
    raw_df = samples.responses(spark, *({"body": body} for body in bodies))
    assert_rows_equal(
        responses.split_responses(
            raw_df.union(raw_df), f"{folder}/documents", f"{folder}/quarantine"
        ),
        [
            (1, "ok", "0700", "Việt", 2, None),
            (2, "no_result", None, None, None, "gone"),
            *(
                (i, outcome, None, None, None, None)
                for i, outcome in enumerate(invalid_cases.values(), start=3)
            ),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/quarantine").select("body"), list(zip(bodies[1:]))
    )


def test_filtering_on_outcome_parses_json_once(spark, data_dir):
    unwrapped_df = responses.unwrap(
        spark.read.parquet(f"{data_dir}/chart_responses.parquet")
    )
    assert (
        get_physical_plan(unwrapped_df.where(responses.is_usable())).count(
            "parseJson(concat"
        )
        == 1
    )


def test_json_path_inference_limits_arrow_batch_size(spark, monkeypatch):
    def encode_batch_size_as_path(bodies: pa.Array) -> pa.Array:
        return pa.array([json.dumps([{"path": str(bodies.nbytes)}])] * len(bodies))

    monkeypatch.setattr(
        responses, "json_shape", F.arrow_udf(encode_batch_size_as_path, "string")
    )
    raw_df = (
        spark.range(500, numPartitions=1)
        .toDF("response_id")
        .withColumn("body", F.lit("{}".ljust(40_000)))
    )
    batches = responses.infer_json_paths(raw_df).collect()
    assert max(int(batch.path) for batch in batches) < 4_000_000
    assert sum(batch.response_count for batch in batches) == 500


def test_json_path_inference_handles_body_larger_than_batch_size(spark):
    raw_df = samples.responses(
        spark,
        {"body": json.dumps({"note": "x" * 5_000_000, "é": [1.0]})},
        {"body": '{"é":[]}'},
    )
    assert_rows_equal(
        responses.infer_json_paths(raw_df.union(raw_df).coalesce(1)),
        [("note", "string", 1), ("é", "array", 2), ("é[]", "fraction", 1)],
    )


def test_store_preserves_full_documents_and_symbols_absent_from_batch(spark, folder):
    store_path = f"{folder}/store"
    first_batch_df = samples.responses(
        spark,
        {"body": chart_body("A/B", {1: 1}, note=None, longName="é")},
        {"body": chart_body("C", {1: 1})},
    )
    loads.store_documents(first_batch_df, store_path, f"{folder}/aside")
    unchanged_file = Path(store_path, "A%2FB/prices.json")
    second_batch_df = samples.responses(
        spark,
        {"body": chart_body("C", {})},
        {"body": chart_body("C", {2: 2}), "fetched_at": at(1)},
    )
    loads.store_documents(second_batch_df, store_path, f"{folder}/aside")

    rows_by_symbol = {
        row.symbol: row for row in loads.read_store(spark, store_path).collect()
    }
    assert rows_by_symbol["C"][1:4] == (None, 0, None)
    assert rows_by_symbol["A/B"][1:4] == ("é", 1, epoch(1))
    assert json.loads(rows_by_symbol["A/B"].document) == chart_document(
        "A/B", {1: 1}, note=None, longName="é"
    )
    assert "é" in unchanged_file.read_text(encoding="utf-8")


def test_load_by_symbol_writes_separate_exports_and_loads_all_symbols(spark, folder):
    def run_load(*bodies):
        loads.prices_load_by_symbol(
            samples.responses(spark, *({"body": body} for body in bodies)),
            folder,
            warehouse,
        )

    warehouse = FolderTable(spark, f"{folder}/prices")
    with pytest.raises(FileNotFoundError):
        run_load("<html>")
    run_load(
        chart_body("0700", {2: 0.1 + 0.2, 3: None}),
        chart_body("A/B é+", {1: 1}),
        chart_body(".X", {1: 1}),
    )
    export_file = Path(folder, "market/0700/formatted_prices/prices.csv")
    original_mtime = export_file.stat().st_mtime_ns
    run_load(chart_body("A/B é+", {4: 1e-9}), chart_body(".X", {}))

    expected = [
        ("0700", 0.1 + 0.2, "02-01-2024"),
        ("0700", None, "03-01-2024"),
        ("A/B é+", 1e-9, "04-01-2024"),
    ]
    assert_rows_equal(warehouse.read().select("symbol", "close", "date"), expected)
    assert export_file.stat().st_mtime_ns == original_mtime
    assert (
        export_file.read_text().splitlines()[0]
        == "timestamp,close,high,low,open,volume,date"
    )
    export_file.with_name("part-0.csv").write_text(export_file.read_text())
    with pytest.raises(ValueError, match="did not write"):
        exports.load_store(spark, folder, warehouse, f"{folder}/quarantine")


def test_quote_audit_findings_match_flattening_behavior(spark):
    def make_document(symbol, **quote_overrides):
        document = chart_document(symbol, {1: 1.0, 2: 2.0})
        document["indicators"]["quote"][0].update(quote_overrides)
        return {"symbol": symbol, **document}

    records = [
        make_document("aligned"),
        make_document("uneven", low=[1.0]),
        make_document("missing_array", volume=None),
        {"symbol": "no_quote"},
    ]
    df = table(spark, documents.DOCUMENT_SCHEMA, *records)
    assert_rows_equal(
        documents.audit_quotes(df).select("symbol", "finding"),
        [(row["symbol"],) * 2 for row in records],
    )
    assert_rows_equal(
        documents.flatten_prices(df).select("symbol", "low"),
        [("aligned", 1.0), ("aligned", 2.0), ("uneven", 1.0), ("uneven", None)],
    )
    assert_rows_equal(
        documents.flatten_incomplete(df)
        .where("NOT complete")
        .select("symbol", "bar_index"),
        [("uneven", 1), ("missing_array", 0), ("missing_array", 1)],
    )


def test_export_lines_are_loaded_quarantined_or_skipped(spark, folder):
    header = "timestamp,close,high,low,open,volume,date"
    valid_line = "1,2,3,4,5,6,01-01-1970"
    lines = [header, valid_line, "", valid_line, header, "1,2"]
    paths = [
        "market/0700/formatted_prices/deep/a.csv",
        "market/0700/formatted_prices_old/a.csv",
    ]
    lines_df = table(
        spark,
        "file_path string, line_no int, line_text string",
        *(
            (path, line_no, text)
            for path in paths
            for line_no, text in enumerate(lines, start=1)
        ),
    )
    warehouse = FolderTable(spark, f"{folder}/prices")
    exports.load_exports(lines_df, warehouse, f"{folder}/quarantine")
    with pytest.raises(FileNotFoundError):
        exports.load_exports(
            lines_df.where(lines_df.file_path == paths[1]),
            warehouse,
            f"{folder}/quarantine",
        )
    assert_rows_equal(
        warehouse.read(), [("0700", 1, 2.0, 3.0, 4.0, 5.0, 6, "01-01-1970")] * 2
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/quarantine"),
        [(paths[0], 5, header), (paths[0], 6, "1,2")],
    )


@pytest.fixture
def fetches(spark):
    closes_per_fetch = [{1: 10, 2: 12, 3: 5}, {2: 12.0, 3: None}, {3: 6.5, 4: 7}]
    return [
        samples.responses(
            spark,
            {
                "response_id": 9 - day,
                "fetched_at": at(day),
                "body": chart_body("A", closes),
            },
        )
        for day, closes in enumerate(closes_per_fetch, start=1)
    ]


def test_history_merge_retains_old_bars_with_out_of_order_batches(
    spark, folder, fetches
):
    price_history = history.PriceHistory(spark, f"{folder}/history")
    for batch_index in (2, 1, 0, 1):
        price_history.merge(fetches[batch_index], f"{folder}/aside")
    assert_rows_equal(
        price_history.read().select("timestamp", "close", "response_id"),
        [
            (epoch(1), 10.0, 8),
            (epoch(2), 12.0, 7),
            (epoch(3), 6.5, 6),
            (epoch(4), 7.0, 6),
        ],
    )


def test_find_revisions_skips_null_closes(fetches):
    with_duplicates_df = (
        fetches[0].union(fetches[1]).union(fetches[2]).union(fetches[2])
    )
    assert_rows_equal(
        history.find_revisions(with_duplicates_df), [("A", epoch(3), 6, 8, 5.0, 6.5)]
    )


def test_find_restatements_detects_stock_split_but_not_single_revision(spark):
    baseline = {day: 8.0 * day for day in range(1, 11)}
    closes_per_fetch = [
        baseline,
        baseline | {10: 81.0},
        {day: close / 4 for day, close in baseline.items()} | {11: 1.0},
    ]
    raw_df = samples.responses(
        spark, *({"body": chart_body("A", closes)} for closes in closes_per_fetch)
    )
    assert_rows_equal(history.find_restatements(raw_df), [("A", 3, 10, 10, 4.0)])


def test_rescaling_compounds_ratios_across_stock_splits(spark, folder):
    closes_per_fetch = [
        dict.fromkeys(range(day, day + 7), close)
        for day, close in enumerate([80, 40, 40.4, 10.1], start=1)
    ]
    raw_df = samples.responses(
        spark, *({"body": chart_body("A", closes)} for closes in closes_per_fetch)
    )
    rescaled_df = history.rescale_history(raw_df.union(raw_df), folder).select(
        "timestamp", "factor", "adjusted_close"
    )
    expected = [
        (1, 0.125, 10.0),
        (2, 0.25, 10.0),
        (3, 0.25, 10.1),
        *((day, 1.0, 10.1) for day in range(4, 11)),
    ]
    assert_rows_equal(
        rescaled_df,
        [(epoch(day), *values) for day, *values in expected],
        tolerance=1e-12,
    )


def test_rescaling_uses_latest_valid_close_from_malformed_and_duplicate_responses(
    spark, folder
):
    def make_body(symbol, timestamps, closes):
        document = {
            "meta": {"symbol": symbol},
            "timestamp": timestamps,
            "indicators": {"quote": [{"close": closes}]},
        }
        return json.dumps({"chart": {"result": [document]}})

    # The misaligned arrays and malformed bodies are synthetic.
    misaligned_response = {
        "response_id": 1,
        "body": make_body("A", [1, 1, 1, None, 2, 3], [5, 6, -1, 7, 8]),
    }
    raw_df = samples.responses(
        spark,
        misaligned_response,
        misaligned_response,
        {"response_id": 3, "fetched_at": None, "body": make_body("A", [2, 3], [1, 9])},
        {"response_id": 4, "body": make_body("B", [1, 2], [1, 2])},
        {"response_id": 4, "body": make_body("B", [3, 1], [3, 4])},
        *(
            {"body": body}
            for body in (
                None,
                "{",
                make_body(None, [1], [1]),
                make_body("C", None, [1]),
                make_body("C", [1], None),
            )
        ),
    )
    expected = [
        ("A", 1, 1, 6.0),
        ("A", 2, 1, 8.0),
        ("A", 3, 3, 9.0),
        ("B", 1, 4, 4.0),
        ("B", 2, 4, 2.0),
        ("B", 3, 4, 3.0),
    ]
    assert_rows_equal(
        history.rescale_history(raw_df, folder),
        [(*bar, 1.0, bar[-1]) for bar in expected],
    )
    assert_rows_equal(history.rescale_history(raw_df.limit(0), folder), [])


@pytest.fixture
def long_fetches(spark, folder):
    """Return Parquet-backed responses, so Spark bases downstream size estimates on the file size."""
    closes = [{day: n + day / 997 for day in range(1, 251)} for n in range(40)]
    raw_df = samples.responses(
        spark,
        *({"body": chart_body(f"S{n // 2}", bars)} for n, bars in enumerate(closes)),
    )
    return write_parquet(raw_df.coalesce(1), f"{folder}/responses")


def get_broadcast_columns(df):
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))


def test_rescaling_does_not_broadcast_bars(folder, long_fetches, monkeypatch):
    monkeypatch.setattr(history, "write_parquet", lambda df, path: df)
    rescaled_df = history.rescale_history(long_fetches, f"{folder}/rescaled")
    assert not get_broadcast_columns(rescaled_df) & {"timestamp", "close", "factor"}
    assert rescaled_df.count() == 20 * 250


def test_rescaling_deduplicates_with_single_shuffle_on_response_id(
    folder, long_fetches, run_plans
):
    history.rescale_history(long_fetches, f"{folder}/rescaled")
    parse_plan = run_plans[0]
    assert re.findall(
        r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", parse_plan)
    ) == ["response_id"]


def test_latest_closes_are_read_from_files_clustered_by_bar_key(
    spark, folder, long_fetches, monkeypatch
):
    monkeypatch.setattr(history, "write_parquet", lambda df, path: df)
    closes_df = spark.read.parquet(
        *history.rescale_history(long_fetches, f"{folder}/rescaled").inputFiles()
    )
    assert len(closes_df.inputFiles()) == get_shuffle_partitions(spark)
    assert (
        closes_df.select(*history.BAR_KEY, "_metadata.file_name").distinct().count()
        == 20 * 250
    )


def test_large_revision_set_is_not_broadcast(spark, long_fetches):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        joined_df = history.find_revisions(long_fetches).join(
            spark.range(10**6).toDF("response_id"), "response_id"
        )
        assert "new_close" not in get_broadcast_columns(joined_df)
