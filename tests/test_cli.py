"""CLI tests that run each command with the arguments a scheduler would pass."""

import json
import shlex
from pathlib import Path

import pytest

from loadstone.cli import main
from loadstone.plans.changes.merging import ContractTable
from loadstone.plans.prices.history import PriceHistory
from loadstone.sources.versioned import VersionedTable
from tests import samples
from tests.samples import at, chart_body, list_data_files


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    tables = {
        "bank_contracts": samples.contracts(spark, {"custid": 1}, {"custid": 2}),
        "bank_customers": samples.customers(spark, {}),
        "changes": samples.changes(
            spark, {"op": "D", "changed_at": at(2), "received_at": at(2)}
        ),
        "responses": samples.responses(
            spark, {"body": chart_body("A", {1: 1, 2: 2, 3: 3})}
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return {"tables": root} | {name: f"{root}/{name}.parquet" for name in tables}


@pytest.fixture
def run(spark, folder, inputs):
    return lambda line, **kwargs: main(
        shlex.split(line.format(out=folder, **inputs, **kwargs)), spark
    )


LOAD_COMMAND = "load-contracts --source {tables} --staging-root {out}/staging --warehouse {out} --table result"
DATE_RANGE_ARGS = "--first-day 2024-01-01 --last-day 2024-01-02"
STAGED_INPUT_ARGS = "--contracts {bank_contracts} --customers {bank_customers}"


def test_load_and_merge_commands_write_versioned_tables(spark, folder, run):
    run(LOAD_COMMAND + " --mode resumable --run-id monday")
    assert VersionedTable(spark, f"{folder}/result").read().count() == 2
    run(
        "merge-changes --contracts {bank_contracts} --changes {changes} --batch 1 --table {out}/t --set-aside {out}/a"
    )
    assert ContractTable(spark, f"{folder}/t").read().count() == 1
    run(
        "merge-prices --responses {responses} --history {out}/history --set-aside {out}/b"
    )
    assert PriceHistory(spark, f"{folder}/history").read().count() == 3


def test_price_commands_export_and_load_csv(spark, folder, run):
    Path(folder, "documents").mkdir()
    Path(folder, "documents/prices.json").write_text(
        json.dumps(samples.chart_document("A", {1: 1}))
    )
    run("export-prices --documents {out}/documents --export {out}/export")
    assert spark.read.csv(f"{folder}/export", header=True).first().date == "01-01-2024"

    Path(folder, "market/0700/formatted_prices").mkdir(parents=True)
    Path(folder, "market/0700/formatted_prices/a.csv").write_text(
        "header\n1,2,3,4,5,6,day\nshort\n"
    )
    run(
        "load-price-exports --store-root {out} --quarantine {out}/quarantine --warehouse {out}"
    )
    assert spark.read.parquet(f"{folder}/prices").collect() == [
        ("0700", 1, 2, 3, 4, 5, 6, "day")
    ]
    assert spark.read.parquet(f"{folder}/quarantine").first().line_no == 3


def test_define_table_generates_ddl(folder, run):
    run(
        "define-table --staged {bank_customers} --table dw.customers --output {out}/table.json"
    )
    assert (
        '"custid" NUMBER(19)'
        in json.loads(Path(folder, "table.json").read_text())["create_table_script"]
    )


def test_create_table_and_reload_rejected_rows(spark, folder, run):
    samples.customers(spark, {"balance": 1.5}, {"address": "x" * 300}).write.parquet(
        f"{folder}/staged"
    )
    target_args = " --warehouse {out} --table result --rejects {out}/rejects"
    run(
        "create-table --staged {out}/staged --definition {out}/table.json" + target_args
    )
    assert spark.read.parquet(f"{folder}/result").count() == 1
    run("reload --text-bytes 4000" + target_args)
    assert spark.read.parquet(f"{folder}/result").count() == 2


def test_compact_merges_small_files(spark, folder, run):
    spark.range(4, numPartitions=4).selectExpr(
        "id", "date'2024-01-01' AS ds"
    ).write.partitionBy("ds").parquet(f"{folder}/t")
    run("compact --table {out}/t --rows-per-file 10")
    assert len(list_data_files(folder)) == 1


@pytest.mark.parametrize(
    "line",
    [
        LOAD_COMMAND + " --mode resumable",
        "stream --job merge --inbox x --root {out}",
        "query --name absent --data-dir x",
    ],
)
def test_incomplete_commands_fail_before_writing(folder, run, line):
    with pytest.raises(ValueError):
        run(line)
    assert not list_data_files(folder)
