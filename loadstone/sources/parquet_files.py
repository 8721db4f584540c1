"""Readers and writers for staged Parquet datasets."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.operators.distribution import repartition
from loadstone.operators.profile import row_counts
from loadstone.session import session_settings
from loadstone.sources import storage

_LEGACY_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "INT96",
    "spark.sql.parquet.int96RebaseModeInWrite": "LEGACY",
    "spark.sql.session.timeZone": "UTC",
}

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` avoids a schema inference job."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table stored as ``NAME.parquet`` in ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_parquet_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all committed ``.parquet`` files under ``folder``, merging schemas by column name.

    Schemas may differ between files: a column missing from a file is null in that file's rows.
    """
    return spark.read.parquet(
        folder, recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
    )


def count_stored_rows(spark: SparkSession, *paths: str) -> list[int]:
    """Count the rows under each path in a single query that reads only the Parquet footers.

    This temporarily overrides session settings, so do not run other queries concurrently.
    """
    with session_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        counts = row_counts(
            {path: read_parquet(spark, path, StructType()) for path in paths}
        ).collect()
    # A pushed-down count returns null for empty files.
    counts_by_path = {row.table_name: row.row_count or 0 for row in counts}
    return [counts_by_path[path] for path in paths]


def count_non_empty_files(written_df: DataFrame) -> int:
    """Count the non-empty files from a single write. Only the first can be empty, as Spark always writes it."""
    jvm = written_df.sparkSession._jvm
    hadoop_conf = written_df.sparkSession._jsc.hadoopConfiguration()
    files = jvm.scala.Predef.genericWrapArray(written_df._jdf.inputFiles())
    if files.isEmpty():
        return 0
    first_file = jvm.java.util.Collections.min(
        jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(files)
    )
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(first_file))
    row_groups = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, hadoop_path
    ).getBlocks()
    return files.size() - 1 if row_groups.isEmpty() else files.size()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def check_not_overwriting_input(rows: DataFrame, path: str) -> None:
    """Raise if ``rows`` reads from files under ``path``, which an overwrite would delete before reading.

    A cached DataFrame does not report its input files, so this check cannot protect it.
    """
    if storage.exists(rows.sparkSession, path) and storage.is_input_path(rows, path):
        raise ValueError(
            f"{path} is an input of the rows to be written; write them to another folder"
        )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a staged dataset and read it back."""
    check_not_overwriting_input(rows, path)
    rows.write.parquet(path, mode="overwrite")
    return read_parquet(rows.sparkSession, path, rows.schema)


def legacy_calendar(
    spark: SparkSession, dates_too: bool = False
) -> AbstractContextManager:
    """Temporarily configure Parquet writes for legacy readers: INT96 timestamps, Julian before 1582-10-15.

    TIMESTAMP_NTZ values have no legacy format and are written as usual. With ``dates_too``, dates are
    also rebased, and the ten days missing from the hybrid calendar in October 1582 map to the 15th.
    """
    date_settings = {
        "spark.sql.parquet.datetimeRebaseModeInWrite": (
            "LEGACY" if dates_too else "CORRECTED"
        )
    }
    return session_settings(spark, _LEGACY_TIMESTAMP_SETTINGS | date_settings)


def write_parquet_legacy(
    rows: DataFrame, path: str, dates_too: bool = False
) -> DataFrame:
    """Run ``write_parquet`` with the ``legacy_calendar`` settings."""
    with legacy_calendar(rows.sparkSession, dates_too):
        return write_parquet(rows, path)


def rebalance_files(rows: DataFrame, path: str, file_count: int) -> DataFrame:
    """Write ``file_count`` evenly sized files for a parallel loader and return the row count of each."""
    written_df = write_parquet(repartition(rows, file_count), path)
    part_number = F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("int")
    counts_by_file = (
        written_df.groupBy("_metadata.file_name")
        .count()
        .select((part_number + 1).alias("file_no"), "count")
    )
    file_numbers = rows.sparkSession.range(1, file_count + 1).select(
        F.col("id").cast("int").alias("file_no")
    )
    return file_numbers.join(counts_by_file, "file_no", "left").select(
        "file_no",
        F.coalesce("count", F.lit(0)).alias("row_count"),
        written_df.agg(F.count("*")).scalar().alias("total_rows"),
    )
