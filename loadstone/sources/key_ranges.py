"""Range-partitioned Parquet datasets. Files hold disjoint key ranges, which enables file pruning on lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadstone.functions.arrays import count_up_to
from loadstone.sources import storage

_INDEX_FILE = "_ranges.json"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_range_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a new dataset sorted by key, with an index of each file's minimum key."""
    spark = df.sparkSession
    df.orderBy(*keys).write.parquet(path)
    by_file = spark.read.schema(df.schema).parquet(path).groupBy("_metadata.file_name")
    min_keys = (
        by_file.agg(F.min(F.struct(*keys)).alias("least"))
        .coalesce(1)
        .sortWithinPartitions("least")
    )
    index = min_keys.select(
        "file_name", F.to_json("least", _TIMESTAMP_FORMAT_OPTIONS)
    ).collect()
    storage.write_record(spark, f"{path}/{_INDEX_FILE}", index)


def find_files_for_keys(lookup_keys: DataFrame, path: str) -> list[str] | None:
    """Return the names of files whose ranges cover any of ``lookup_keys``, or ``None`` if there is no index."""
    spark = lookup_keys.sparkSession
    if not storage.exists(spark, f"{path}/{_INDEX_FILE}"):
        return None
    index = storage.read_record(spark, f"{path}/{_INDEX_FILE}")
    lower_bounds = F.from_json(
        F.lit(f"[{','.join(min_key for _, min_key in index)}]"),
        ArrayType(lookup_keys.schema),
        _TIMESTAMP_FORMAT_OPTIONS,
    )
    file_positions = (
        lookup_keys.select(count_up_to(lower_bounds, len(index), F.struct("*")))
        .distinct()
        .collect()
    )
    return [index[position - 1][0] for (position,) in file_positions if position]
