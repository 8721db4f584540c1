"""CSV readers and writers for lossless round trips.

The files follow RFC 4180: a header row, and doubled quotes inside quoted fields. Null is written as
an empty field and the empty string as ``""``, so no string has to be reserved as a null marker.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.functions.names import any_null
from loadstone.operators.ordered import add_window_columns
from loadstone.sources import storage
from loadstone.sources.parquet_files import check_not_overwriting_input
from loadstone.workspace import truncate_lineage

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def write_csv(rows: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` with CSV files, each with a header row."""
    check_not_overwriting_input(rows, path)
    if len(rows.columns) == 1 and not rows.where(any_null(rows.columns)).isEmpty():
        raise ValueError(
            "a null in the only column would be a blank line, which CSV readers skip; add a column"
        )
    rows.write.options(**_CSV_OPTIONS, sep=sep, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read ``.csv`` files recursively. Fail if there are none, or on a header mismatch or malformed row.

    Disable ``multi_line`` for large files without line breaks in fields, so that they can be split.
    """
    _require_files(spark, path, ".csv")
    # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=sep, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        path,
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=False,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )


def read_lines(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Read text files under ``root`` as ``file_path`` (relative), ``line_no`` (1-based) and ``line_text``."""
    _require_files(spark, root, suffix)
    lines = spark.read.text(
        root, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = add_window_columns(
        truncate_lineage(lines),
        ["uri"],
        ["split_start", "read_order"],
        running_sums={"line_no": F.lit(1)},
    )
    full_path = F.url_decode(
        F.replace(F.parse_url("uri", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    file_path = F.substr(
        full_path, F.lit(len(storage.resolve_address(spark, root).path) + 2)
    )
    return numbered_lines.select(
        file_path.alias("file_path"), F.col("line_no").cast("int"), "line_text"
    )


def _require_files(spark: SparkSession, folder: str, suffix: str) -> None:
    if not storage.contains_file(spark, folder, suffix):
        raise FileNotFoundError(f"there is no {suffix} file under {folder}")
