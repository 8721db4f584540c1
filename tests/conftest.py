"""Fixtures shared by all tests."""

import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from loadstone.session import build_local_session
from tests.samples import get_physical_plan

pytest.register_assert_rewrite("tests.comparison")

# Tests run thousands of tiny jobs, for which the C2 JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession in a non-UTC zone with DST, to catch results that depend on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the mid-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(tmp_path):
    """Return the path to an empty temporary folder as a string."""
    return str(tmp_path)


@pytest.fixture
def run_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame subsequently written, checkpointed, collected or counted."""
    plans, df_class = [], type(spark.range(1))

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(*args):
            plans.extend(
                get_physical_plan(arg.select("*"))
                for arg in args
                if isinstance(arg, df_class)
            )
            return original_method(*args)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "__init__")
    for method_name in ("checkpoint", "collect", "count"):
        spy_on(df_class, method_name)
    return plans
