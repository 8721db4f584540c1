"""Object store listings as DataFrames of ``object_path``, ``size_bytes`` and ``modified_at``.

A listing comes from the store's inventory report or from ``list_tree``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.joins import union_by_name
from loadstone.sources import storage
from loadstone.sources.objects import resolve_arrow_uri
from loadstone.workspace import truncate_lineage

_ENTRY_SCHEMA = "object_path string, size_bytes bigint, modified_at timestamp_ntz, is_folder boolean"


def list_tree(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Recursively list the files under ``root/folder``, with paths relative to ``root``.

    Spark's file sources skip empty and hidden files, which an audit must include. The tree is instead
    traversed breadth-first, with each level's directories distributed across the cluster. Executors
    access the store through Arrow, using the credentials in their own environment.
    """
    start_dir = folder.strip("/")
    if not storage.exists(spark, f"{root}/{start_dir}"):
        raise FileNotFoundError(f"there is no folder {root}/{start_dir}")
    uri = resolve_arrow_uri(spark, root)

    def list_children(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSelector, FileSystem, FileType

        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for parent in batch.column(0).to_pylist():
                children = fs.get_file_info(
                    FileSelector(f"{base_path}/{parent}".rstrip("/"))
                )
                yield pa.record_batch(
                    {
                        "object_path": pa.array(
                            [f"{parent}/{c.base_name}".lstrip("/") for c in children],
                            pa.string(),
                        ),
                        "size_bytes": pa.array([c.size for c in children], pa.int64()),
                        "modified_at": pa.array(
                            [c.mtime for c in children], pa.timestamp("us")
                        ),
                        "is_folder": pa.array(
                            [c.type == FileType.Directory for c in children], pa.bool_()
                        ),
                    }
                )

    levels = []
    folders = spark.range(1, numPartitions=1).select(
        F.lit(start_dir).alias("object_path")
    )
    while True:
        levels.append(
            truncate_lineage(folders.mapInArrow(list_children, _ENTRY_SCHEMA))
        )
        folders = levels[-1].where("is_folder").select("object_path")
        folder_count = folders.count()
        if not folder_count:
            return union_by_name(levels).where(~F.col("is_folder")).drop("is_folder")
        folders = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )


def is_under_folder(path: Column, folder: str) -> Column:
    """Check whether a path is under ``folder`` at any depth; siblings that share a name prefix do not match."""
    return path.startswith(f"{folder.strip('/')}/".lstrip("/"))


def list_files(
    spark: SparkSession, source: DataFrame | str, folder: str, suffix: str
) -> DataFrame:
    """List the path, bucket, key and size of each object under ``folder`` that ends in ``suffix``.

    ``source`` is a listing DataFrame, or a root path whose top-level directories are the buckets.
    """
    listing = list_tree(spark, source, folder) if isinstance(source, str) else source
    path = F.col("object_path")
    return listing.where(is_under_folder(path, folder) & path.endswith(suffix)).select(
        path,
        F.substring_index(path, "/", 1).alias("bucket"),
        F.substr(path, F.instr(path, "/") + 1).alias("object_key"),
        "size_bytes",
    )


def count_files(
    spark: SparkSession, source: DataFrame | str, folder: str, suffix: str
) -> DataFrame:
    """Return a single row with the number of files matched by ``list_files``."""
    return list_files(spark, source, folder, suffix).agg(
        F.count("*").alias("file_count")
    )
