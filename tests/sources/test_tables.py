"""Tests for folder, versioned and keyed tables."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from loadstone.sources.tables import FolderTable
from loadstone.sources.versioned import KeyedTable, VersionedTable
from tests.comparison import assert_rows_equal
from tests.samples import list_data_files, table


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    id_or_error = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error(F.lit("lost connection"))
    )
    return spark.range(100, numPartitions=4).select(
        id_or_error.cast("bigint").alias("id")
    )


def test_previous_version_stays_readable_when_next_is_derived_from_it(spark, folder):
    target = VersionedTable(spark, folder)
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(spark.range(2))
    previous_df = target.read()
    target.replace(previous_df.select((F.col("id") + 10).alias("id")))
    assert_rows_equal(previous_df, [(0,), (1,)])
    assert_rows_equal(target.read(), [(10,), (11,)])
    assert_rows_equal(spark.read.parquet(*target.unused_folders()), [(0,), (1,)])


def test_append_does_not_overwrite_concurrent_commit(spark, folder, monkeypatch):
    slow_writer = VersionedTable(spark, folder)
    concurrent_writer = VersionedTable(spark, folder)
    slow_writer.create_if_missing(spark.range(1))

    def write_after_concurrent_append(df, marker):
        concurrent_writer.append(spark.range(7, 8))
        return concurrent_writer.write_folder(df, marker)

    monkeypatch.setattr(slow_writer, "write_folder", write_after_concurrent_append)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(1))
    assert_rows_equal(concurrent_writer.read(), [(7,)])


@pytest.mark.parametrize(
    "limits", [{}, {"REWRITE_SHARE": 1e9, "MAX_OVERRIDES": 2, "MAX_BROADCAST_KEYS": 0}]
)
def test_keyed_table_keeps_latest_row_per_key_after_each_merge(
    spark, folder, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(KeyedTable, name, value)
    rng = random.Random(3)
    target = KeyedTable(spark, folder, ["k"], ["n"])
    latest_by_key = {}
    changes = [
        (rng.randrange(12), n, rng.choice([None, "x", "y"]))
        for n in rng.sample(range(40), 40)
    ]
    batches = [changes[start : start + 10] for start in (0, 10, 20, 0, 30)]
    for batch in batches:
        target.merge(table(spark, "k int, n int, v string", *batch))
        for row in batch:
            latest_by_key[row[0]] = max(
                row, latest_by_key.get(row[0], row), key=lambda candidate: candidate[1]
            )
        assert_rows_equal(target.read(), list(latest_by_key.values()))
    assert target.unused_folders()


def test_small_merge_writes_only_changed_rows(spark, folder):
    target = KeyedTable(spark, folder, ["id"], ["n"])
    target.replace(spark.range(50_000).withColumn("n", F.lit(5)))
    original_files = set(list_data_files(folder))
    target.merge(table(spark, "id bigint, n int", (1, 6), (2, 4), (-1, 0)))
    assert_rows_equal(
        spark.read.parquet(*map(str, set(list_data_files(folder)) - original_files)),
        [(1, 6), (-1, 0)],
    )
    assert target.read().count() == 50_001


def test_small_merge_skips_files_without_matching_keys(spark, folder):
    target = KeyedTable(spark, folder, ["id"], ["n"])
    target.replace(spark.range(50_000).withColumn("n", F.lit(5)))
    first_file, *middle_files, last_file = list_data_files(folder)
    assert middle_files
    # Deliberately corrupt these files so the merge fails if it reads any of them.
    for file in middle_files:
        file.write_bytes(b"unreadable")
    target.merge(
        table(spark, "id bigint, n int", (0, 6), (1, 4), (49_999, 5), (60_000, 0))
    )
    new_files = set(list_data_files(folder)) - {first_file, *middle_files, last_file}
    assert_rows_equal(spark.read.parquet(*map(str, new_files)), [(0, 6), (60_000, 0)])


@pytest.mark.parametrize("load_id", [None, "monday"])
def test_folder_table_rejects_text_over_byte_limit_until_widened(
    spark, folder, load_id
):
    short_text_df = table(spark, "k int, t string", (123_456, "éé"), (2, None))
    long_text_df = table(spark, "k int, t string", (3, ""), (4, "ééé"))
    FolderTable(spark, folder).create_if_missing(short_text_df, text_bytes=4)
    target = FolderTable(spark, folder)
    target.create_if_missing(short_text_df, text_bytes=99)
    target.append(short_text_df)
    with pytest.raises(ValueError, match="t:max_4_bytes"):
        target.append(long_text_df, load_id)
    assert_rows_equal(target.read(), short_text_df.collect())

    for max_bytes in (10, 10, 5):
        target.widen_text(max_bytes)
    target.append(long_text_df, load_id)
    with pytest.raises(ValueError, match="t:max_10_bytes"):
        target.append(long_text_df.withColumn("t", F.repeat("t", 2)))
    assert_rows_equal(
        spark.read.parquet(folder), short_text_df.collect() + long_text_df.collect()
    )


def test_widen_text_adds_no_limit_to_table_created_or_replaced_without_one(
    spark, folder
):
    df = table(spark, "t string", ("x" * 20,))
    created_table = FolderTable(spark, f"{folder}/made")
    replaced_table = FolderTable(spark, f"{folder}/replaced")
    created_table.create_if_missing(df)
    replaced_table.create_if_missing(df, text_bytes=4)
    replaced_table.replace(df.limit(0))
    for target in (created_table, replaced_table):
        target.widen_text(10)
        target.append(df)
        assert_rows_equal(target.read(), df.collect())
