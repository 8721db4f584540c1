"""Tests for reading, writing and listing Parquet, CSV and JSON files."""

import csv
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadstone.functions.temporal import to_utc_ntz
from loadstone.session import session_settings
from loadstone.sources import storage
from loadstone.sources.csv_files import read_csv, read_lines, write_csv
from loadstone.sources.json_files import read_json, write_json, write_json_by_key
from loadstone.sources.listing import count_files, list_files
from loadstone.sources.parquet_files import (
    count_non_empty_files,
    read_parquet_tree,
    rebalance_files,
    count_stored_rows,
    write_parquet,
    write_parquet_legacy,
)
from loadstone.workspace import generate_scratch_path
from tests.comparison import assert_rows_equal
from tests.samples import INF, NAN, list_data_files, table

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "\\N",
    '"',
    '""',
    "a\\",
    '\\"',
    ",",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "#",
    "\0",
    "\ufeff😀",
]


def write_files(folder: str, files: dict[str, str]) -> None:
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def test_write_parquet_overwrites_existing_dataset(spark, folder):
    write_parquet(spark.range(5), folder)
    assert_rows_equal(
        write_parquet(table(spark, "t string", ("new",)), folder), [("new",)]
    )


def test_count_stored_rows_handles_split_and_empty_files_and_preserves_config(
    spark, folder
):
    spark.range(5000).write.option("parquet.block.size", 1024).parquet(f"{folder}/a b")
    write_parquet(table(spark, "t string", (None,), (None,)), f"{folder}/nulls")
    write_parquet(spark.range(0), f"{folder}/none")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        original_conf = spark.conf.getAll
        assert count_stored_rows(
            spark, f"{folder}/none", f"{folder}/a b", f"{folder}/nulls"
        ) == [0, 5000, 2]
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("kept", "files"), [("true", 4), ("id < 20", 2), ("id >= 10", 3), ("id > 99", 0)]
)
def test_only_non_empty_files_are_counted(spark, folder, kept, files):
    assert (
        count_non_empty_files(
            write_parquet(spark.range(40, numPartitions=4).where(kept), f"{folder}/a b")
        )
        == files
    )


@pytest.mark.parametrize("write", [write_parquet, write_csv, write_json])
def test_writers_reject_overwriting_input_path(spark, folder, write):
    staged_df = write_parquet(spark.range(5), f"{folder}/a b/data")
    for target_path in (f"{folder}/a b/data/", f"file:{folder}/a b"):
        with pytest.raises(ValueError, match="is an input"):
            write(staged_df.where("id > 1"), target_path)
    write_parquet(staged_df, f"{folder}/a b/dat")
    write(staged_df, f"{folder}/a b/dat")
    assert staged_df.count() == 5


def test_legacy_parquet_has_rebase_metadata_and_is_readable(spark, folder):
    days = ["1000-01-01", "1582-10-04", "1582-10-10", "1582-10-15", "1899-12-31"]
    df = table(spark, "given string", *zip(days)).select(
        "given",
        F.col("given").cast("date").alias("day"),
        F.concat("given", F.lit(" 12:00:00Z")).cast("timestamp").alias("t"),
    )
    written_df = write_parquet_legacy(df.coalesce(1), folder, dates_too=True)
    rebased_days = [day.replace("10-10", "10-15") for day in days]
    assert_rows_equal(
        written_df.select(
            "given", F.col("day").cast("string"), to_utc_ntz(F.col("t")).cast("string")
        ),
        [
            (day, rebased_day, f"{rebased_day} 12:00:00")
            for day, rebased_day in zip(days, rebased_days)
        ],
    )
    footer = pq.read_metadata(list_data_files(folder)[0])
    assert {b"org.apache.spark.legacyDateTime", b"org.apache.spark.legacyINT96"} <= set(
        footer.metadata
    )
    assert footer.schema.column(2).physical_type == "INT96"


def test_read_parquet_tree_merges_schemas_and_ignores_sibling_folders(spark, folder):
    write_parquet(table(spark, "a int, b int", (1, 2)), f"{folder}/joined/x")
    write_parquet(table(spark, "c int, a int", (4, 3)), f"{folder}/joined/ds=1/deep")
    write_parquet(table(spark, "a int", (9,)), f"{folder}/joined_old")
    write_files(folder, {"joined/notes.txt": "not data"})
    assert_rows_equal(
        read_parquet_tree(spark, f"{folder}/joined").select("a", "b", "c"),
        [(1, 2, None), (3, None, 4)],
    )


def test_rebalance_report_includes_empty_files(spark, folder):
    report = rebalance_files(spark.range(2, numPartitions=1), folder, 4).collect()
    assert sorted(row.file_no for row in report) == [1, 2, 3, 4]
    assert sorted((row.row_count, row.total_rows) for row in report) == [
        (0, 2),
        (0, 2),
        (1, 2),
        (1, 2),
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text(' ",;\\\r\n\t#Né', max_size=6), min_size=40, max_size=60
    )
)
@example(EDGE_CASE_STRINGS)
def test_csv_round_trips_arbitrary_strings(spark, strings):
    rows = list(zip(strings, strings[::-1]))
    export_path = generate_scratch_path(spark, "texts")
    write_csv(table(spark, "a string, b string", *rows).coalesce(1), export_path)
    assert_rows_equal(read_csv(spark, export_path, "a string, b string"), rows)
    with list_data_files(export_path)[0].open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["a", "b"],
            *([a or "", b or ""] for a, b in rows),
        ]


def test_csv_round_trips_typed_values(spark, folder):
    schema = "x double, n decimal(18,2), d date, t timestamp_ntz, b boolean"
    rows = [
        (
            0.1 + 0.2,
            Decimal("-0.50"),
            date(1000, 1, 1),
            datetime(2024, 3, 10, 2, 30, 0, 1),
            True,
        ),
        (NAN, None, date(1582, 10, 10), datetime(1500, 1, 1), False),
        (-INF, None, None, None, None),
        (None,) * 5,
    ]
    write_csv(table(spark, schema, *rows), folder, sep=";")
    assert_rows_equal(read_csv(spark, folder, schema, sep=";", multi_line=False), rows)


def test_write_csv_rejects_rows_serialized_as_blank_lines(spark, folder):
    write_csv(table(spark, "t string", ("",), ("a",)), folder)
    with pytest.raises(ValueError, match="blank line"):
        write_csv(table(spark, "t string", (None,), ("b",)), folder)
    assert_rows_equal(read_csv(spark, folder, "t string"), [("",), ("a",)])


def test_read_csv_raises_on_missing_files_or_header_mismatch(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, folder, "a int")
    write_files(folder, {"other.csv": "b,a\n1,2\n"})
    with pytest.raises(Exception, match="header"):
        read_csv(spark, folder, "a int, b int").collect()


def test_line_numbers_are_continuous_across_file_splits(spark, folder):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 2_000)]
    write_files(
        f"{folder}/r é",
        {
            "A+B c/long.csv": "\n".join(lines),
            "short.csv": "x\r\ny\r\n",
            "skipped.tmp": "z",
        },
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, f"{folder}/r é")
    long_file_rows = [
        ("A+B c/long.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(
        lines_df, [*long_file_rows, ("short.csv", 1, "x"), ("short.csv", 2, "y")]
    )


def test_write_json_by_key_overwrites_only_given_keys(spark, folder):
    schema = "symbol string, closes array<double>"
    keys = [
        "0700",
        "700",
        "^A/B=é",
        "..",
        "*",
        "",
        None,
        "__HIVE_DEFAULT_PARTITION__",
        "ê" * 300,
    ]
    write_json_by_key(
        table(spark, schema, *((key, [None]) for key in keys)), folder, "symbol"
    )
    write_json_by_key(table(spark, schema, ("0700", [12.0])), folder, "symbol")
    assert_rows_equal(
        read_json(spark, folder, schema),
        [("0700", [12.0]), *((key, [None]) for key in keys[1:])],
    )
    assert len(list_data_files(folder, "*.json")) == len(keys)
    assert json.loads(Path(folder, "0700/document.json").read_text()) == {
        "symbol": "0700",
        "closes": [12.0],
    }
    with pytest.raises(ValueError, match="several documents"):
        write_json_by_key(
            table(spark, schema, ("A", []), ("A", [1.0])), folder, "symbol"
        )


def test_read_json_returns_null_on_type_mismatch_but_raises_on_malformed_file(
    spark, folder
):
    write_files(
        folder,
        {"a.json": '{"k":"x","v":[1,"N/A",3,true,12.7]}', "export/a.csv": "not,JSON"},
    )
    assert_rows_equal(
        read_json(spark, folder, "k string, v array<int>"),
        [("x", [1, None, 3, None, None])],
    )
    assert read_json(spark, folder).columns == ["k", "v"]
    write_files(folder, {"a.json": '{"k":"x","k":"y","v":[false]}'})
    assert_rows_equal(
        read_json(spark, folder, "k string, v array<int>"), [("y", [None])]
    )
    # This synthetic document is deliberately truncated.
    write_files(folder, {"b.json": '{"k":"x","v":[1'})
    with pytest.raises(Exception, match="MALFORMED"):
        read_json(spark, folder, "k string, v array<int>").collect()


def test_filesystem_listing_includes_empty_and_temporary_files(spark, folder):
    included = {
        "joined/a.parquet": "abc",
        "joined/d=1 é/_temporary/0/b.parquet": "",
        "joined/x.parquet/c.parquet": "z",
    }
    excluded = {
        "joined/_SUCCESS": "",
        "joined/A.PARQUET": "z",
        "joined_old/a.parquet": "z",
    }
    root = f"{folder}/the store"
    write_files(f"{root}/staging", included | excluded)
    assert_rows_equal(
        list_files(spark, root, "staging/joined", ".parquet"),
        [
            (f"staging/{key}", "staging", key, len(content))
            for key, content in included.items()
        ],
    )
    assert_rows_equal(count_files(spark, root, "staging/joined_old/", ".csv"), [(0,)])
    with pytest.raises(FileNotFoundError):
        list_files(spark, root, "absent", ".parquet")


def test_journal_records_cannot_be_overwritten(spark, folder):
    journal = storage.JobJournal(spark, folder)
    journal.add("b", {"text": "é"})
    journal.add("a", 1)
    with pytest.raises(FileExistsError):
        journal.add("a", 2)
    assert (journal.names(), journal.read("a"), journal.read("b")) == (
        ["a", "b"],
        1,
        {"text": "é"},
    )


def test_discard_deletes_only_paths_inside_run_folder(spark, folder):
    write_files(folder, {"foreign": "keep"})
    run_folder = storage.RunFolder(spark, folder)
    write_files(run_folder.path, {"a/x": "", "b/x": ""})
    run_folder.discard({"a", "../foreign", f"{folder}/foreign"})
    assert storage.list_child_names(spark, run_folder.path) == ["b"]
    assert Path(folder, "foreign").exists()
