"""Reload rejected rows after widening the warehouse's text columns."""

import uuid

from pyspark.sql import SparkSession

from loadstone.operators.conform import conform_types, limit_rules
from loadstone.operators.quality import split_by_rules
from loadstone.sources.parquet_files import read_parquet, write_parquet
from loadstone.sources.storage import JobJournal
from loadstone.sources.tables import WarehouseTable


def reload_rejects(
    spark: SparkSession,
    rejects_path: str,
    warehouse: WarehouseTable,
    text_bytes: int,
    conform: bool = True,
) -> None:
    """Widen text columns to ``text_bytes``, load the rejects that now fit and keep the rest with their reasons.

    The table needs no primary key. Rejects are split once, staged next to ``rejects_path``, then
    journaled and loaded under a unique load ID. This makes the reload idempotent, and an interrupted
    run resumes without losing or duplicating rows. ``conform`` casts the rows to the warehouse
    types, as the daily append does.
    """
    warehouse.widen_text(text_bytes)
    root = f"{rejects_path.rstrip('/')}.reloads"
    started_loads = JobJournal(spark, f"{root}/begun")
    completed_loads = JobJournal(spark, f"{root}/finished")

    def commit_load(load_id: str) -> None:
        valid_df = read_parquet(spark, f"{root}/{load_id}/fitting")
        warehouse.append(
            conform_types(valid_df, keep_numeric=False) if conform else valid_df,
            load_id,
        )
        write_parquet(read_parquet(spark, f"{root}/{load_id}/remaining"), rejects_path)
        completed_loads.add(load_id, {})

    for load_id in set(started_loads.names()) - set(completed_loads.names()):
        commit_load(load_id)

    rejects_df = read_parquet(spark, rejects_path).drop("reasons")
    valid_df, invalid_df = split_by_rules(
        rejects_df, limit_rules(rejects_df.schema, False, text_bytes)
    )
    if not valid_df.isEmpty():
        load_id = f"reload-{uuid.uuid4().hex}"
        write_parquet(valid_df, f"{root}/{load_id}/fitting")
        write_parquet(invalid_df, f"{root}/{load_id}/remaining")
        started_loads.add(load_id, {"text_bytes": text_bytes})
        commit_load(load_id)
