"""Builders for small test DataFrames. All people, contracts and prices in the tests are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.plans.changes.feed import CHANGE_SCHEMA
from loadstone.plans.prices.bars import LOADED_BAR_SCHEMA
from loadstone.plans.prices.responses import RESPONSE_SCHEMA
from loadstone.plans.probes.availability import PROBE_SCHEMA

NAN, INF = float("nan"), float("inf")

CONTRACT_SCHEMA = CHANGE_SCHEMA[CHANGE_SCHEMA.index("contract_id") :]
_CUSTOMER_STATE = "brid string, custtype string, status string, usermodify string, modifydate timestamp_ntz"
CUSTOMER_SCHEMA = f"""custid bigint, custname string, email string, phone string, address string, birth_date date,
    balance double, {_CUSTOMER_STATE}"""
SNAPSHOT_SCHEMA = f"copy_id bigint, snapshot_date date, custid bigint, balance double, {_CUSTOMER_STATE}"


def at(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    """Return a naive datetime in January 2024."""
    return datetime(2024, 1, day, hour, minute, second, microsecond)


def epoch(day: int, hour: int = 14) -> int:
    """Return epoch seconds for the given day and UTC hour, where day 1 is 1 January 2024."""
    return 1_704_067_200 + (day - 1) * 86_400 + hour * 3_600


def table(spark: SparkSession, schema: str, *rows: tuple | dict) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def contracts(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, CONTRACT_SCHEMA, *_add_sequential_ids(rows, "contract_id"))


def customers(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, CUSTOMER_SCHEMA, *_add_sequential_ids(rows, "custid"))


def snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, SNAPSHOT_SCHEMA, *_add_sequential_ids(rows, "copy_id"))


def changes(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        CHANGE_SCHEMA,
        *_add_sequential_ids(
            rows, "change_id", op="U", received_at=at(31), contract_id=1
        ),
    )


def bars(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        LOADED_BAR_SCHEMA,
        *_add_sequential_ids(rows, "bar_id", symbol="A", loaded_at=at(31)),
    )


def probes(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        PROBE_SCHEMA,
        *_add_sequential_ids(rows, "probe_id", round_id=1, service="quotes"),
    )


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        RESPONSE_SCHEMA,
        *_add_sequential_ids(
            rows, "response_id", requested_symbol="?", fetched_at=at(31)
        ),
    )


def chart_document(symbol: object, closes: dict[int, object], **meta: object) -> dict:
    """Build a chart document with one bar per day in ``closes``. Open, high and low equal the close."""
    quote = {
        field: list(closes.values()) for field in ("close", "high", "low", "open")
    } | {"volume": [10] * len(closes)}
    return {
        "meta": {"symbol": symbol, **meta},
        "timestamp": list(map(epoch, closes)),
        "indicators": {"quote": [quote]},
    }


def chart_body(symbol: object, closes: dict[int, object], **meta: object) -> str:
    """Build a price service JSON response body containing one chart document."""
    return json.dumps(
        {"chart": {"result": [chart_document(symbol, closes, **meta)], "error": None}}
    )


def list_data_files(folder: str, pattern: str = "part-*") -> list[Path]:
    """Recursively list the Spark output files under a folder, sorted by path."""
    return sorted(Path(folder).rglob(pattern))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _add_sequential_ids(
    rows: tuple[dict, ...], id_column: str, **defaults: object
) -> list[dict]:
    return [
        {id_column: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
