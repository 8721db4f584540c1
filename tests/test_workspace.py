"""Tests for session helpers and the shared scratch directory."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from loadstone.session import run_concurrently, session_settings
from loadstone.workspace import (
    cached,
    truncate_lineage,
    generate_scratch_path,
    scratch_tables,
    get_shared_folder,
    materialize_as_parquet,
)
from tests.samples import list_data_files


def test_settings_are_restored_after_a_failure(spark):
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        raise KeyError
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert generate_scratch_path(spark, "x").startswith(f"{checkpoint_dir}/x-")
    assert generate_scratch_path(spark, "x") != generate_scratch_path(spark, "x")
    files_before = set(list_data_files(checkpoint_dir))
    checkpointed_df = truncate_lineage(spark.range(10))
    assert set(list_data_files(checkpoint_dir)) - files_before
    assert checkpointed_df.count() == 10


def test_scratch_table_cleanup_preserves_materialized_results(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = set(list_data_files(checkpoint_dir))
    with scratch_tables(spark) as write_scratch_table:
        result_df = materialize_as_parquet(
            write_scratch_table(spark.range(10)).where("id < 4"), "result"
        )
    assert all(
        "result-" in str(path)
        for path in set(list_data_files(checkpoint_dir)) - files_before
    )
    assert result_df.count() == 4


def test_materialize_as_parquet_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    df = spark.range(1_000).repartition(3, "id")
    materialize_as_parquet(df, "shuffled")
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_cached_dataframe_is_unpersisted_on_exit(spark):
    with cached(spark.range(7)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk
