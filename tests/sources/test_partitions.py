"""Tests for overwriting and compacting table partitions."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadstone.session import session_settings
from loadstone.sources import partitions
from loadstone.sources.partitions import (
    compact_partitions,
    overwrite_partitions,
    read_days,
    read_partitions,
)
from tests.comparison import assert_rows_equal
from tests.samples import list_data_files, table

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def test_rerun_overwrites_and_clears_only_target_partitions(spark, folder):
    initial_df = table(
        spark, "ds date, v string", (FIRST, "old"), (SECOND, "old"), (THIRD, "old")
    )
    overwrite_partitions(initial_df, folder)
    unchanged_files = list_data_files(f"{folder}/ds={THIRD}")
    rerun_df = table(spark, "ds date, v string", (FIRST, "new"), (THIRD, "not owned"))
    for _ in range(2):
        overwrite_partitions(rerun_df, folder, owned=[FIRST, SECOND])
        assert_rows_equal(
            read_partitions(spark, folder, initial_df.schema),
            [(FIRST, "new"), (THIRD, "old")],
        )
    assert list_data_files(f"{folder}/ds={THIRD}") == unchanged_files
    assert_rows_equal(
        read_days(spark, folder, initial_df.schema, [THIRD, date(2030, 1, 1)]),
        [(THIRD, "old")],
    )


def test_missing_table_is_treated_as_empty(spark, folder):
    schema = table(spark, "ds date, v string").schema
    assert read_partitions(spark, f"{folder}/absent", schema).isEmpty()
    assert compact_partitions(spark, f"{folder}/absent", 10) == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, folder):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "ds", F.when(F.col("id") % 100 == 0, FIRST).otherwise(SECOND)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        overwrite_partitions(skewed_df, folder)
    assert len(list_data_files(f"{folder}/ds={SECOND}")) > 3


@pytest.mark.parametrize("broadcast_limit", [1_000, 0])
def test_compaction_minimizes_file_count_and_preserves_rows(
    spark, folder, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(partitions, "MAX_BROADCAST_FILES", broadcast_limit)
    for day, row_count, file_count in (
        (FIRST, 25, 7),
        (SECOND, 15, 2),
        (THIRD, 11, 1),
        (None, 4, 2),
    ):
        partition_df = spark.range(row_count, numPartitions=file_count).withColumn(
            "ds", F.lit(day).cast("date")
        )
        partition_df.write.partitionBy("ds").parquet(folder, mode="append")
    original_rows = spark.read.parquet(folder).collect()
    unchanged_files = list_data_files(f"{folder}/ds={SECOND}")

    assert set(compact_partitions(spark, folder, 10)) == {str(FIRST), str(THIRD), None}
    assert_rows_equal(spark.read.parquet(folder), original_rows)
    assert sorted(
        pq.read_metadata(file).num_rows
        for file in list_data_files(f"{folder}/ds={FIRST}")
    ) == [5, 10, 10]
    assert list_data_files(f"{folder}/ds={SECOND}") == unchanged_files

    compacted_files = list_data_files(folder)
    assert len(compacted_files) == 3 + 2 + 2 + 1
    assert compact_partitions(spark, folder, 10) == []
    assert list_data_files(folder) == compacted_files


def test_compaction_merges_schemas_and_preserves_partition_folder_names(spark, folder):
    for df in (
        table(spark, "a int", (1,)),
        table(spark, "a int, b int", (2, 3)),
        table(spark, "c int", (4,)),
    ):
        df.write.parquet(f"{folder}/branch=007", mode="append")
    assert compact_partitions(spark, folder, 10, by="branch") == ["007"]
    (file,) = list_data_files(folder)
    assert file.parent.name == "branch=007"
    assert_rows_equal(
        spark.read.parquet(str(file)).select("a", "b", "c"),
        [(1, None, None), (2, 3, None), (None, None, 4)],
    )


def test_cleared_and_reloaded_partition_compacts_to_one_file(spark, folder):
    df = table(spark, "ds date, v string", (FIRST, "old"), (SECOND, "old"))
    overwrite_partitions(df, folder)
    overwrite_partitions(df.limit(0), folder, owned=[FIRST, SECOND])
    table(spark, "ds date, v string", (FIRST, "new")).write.partitionBy("ds").parquet(
        folder, mode="append"
    )
    assert compact_partitions(spark, folder, 10) == [str(FIRST)]
    assert len(list_data_files(f"{folder}/ds={FIRST}")) == 1
    assert_rows_equal(read_partitions(spark, folder, df.schema), [(FIRST, "new")])
