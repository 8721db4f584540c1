"""Direct file I/O on executors, for stores with one small file per key.

Spark's built-in writers commit directories sequentially on a single thread, so commit time grows
linearly with the number of keys regardless of cluster size. Executors access the store through
Arrow, using the credentials in their own environment.
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.sources import storage

MAX_NAME_LENGTH = 255

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow-compatible URI that executors use to access ``folder``."""
    scheme, host, path = storage.resolve_address(spark, folder)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"


def encode_folder_name(key: Column) -> Column:
    """URL-encode a key as one non-hidden path segment, falling back to a hash if it is empty or too long."""
    encoded = F.url_encode(key.cast("string"))
    for pattern, replacement in ((r"\*", "%2A"), (r"^\.", "%2E"), ("^_", "%5F")):
        encoded = F.regexp_replace(encoded, pattern, replacement)
    hashed = F.concat(F.lit("%-"), F.sha2(F.to_json(F.array(key)), 256))
    return F.when(F.length(encoded).between(1, MAX_NAME_LENGTH), encoded).otherwise(
        hashed
    )


def write_objects(objects: DataFrame, root: str) -> None:
    """Write each row's ``content`` as UTF-8 to its ``object_path`` under ``root``.

    Each file is created or replaced atomically, so task retries are safe. Other files are untouched.
    """
    uri = resolve_arrow_uri(objects.sparkSession, root)

    def write_batches(batches):
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        fs, base_path = FileSystem.from_uri(uri)
        # Object store writes are atomic; a file system needs a hidden temporary file and a rename.
        is_hierarchical = fs.type_name in ("local", "hdfs")
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                target_path = f"{base_path}/{path}"
                parent_dir = target_path.rpartition("/")[0]
                write_path = (
                    f"{parent_dir}/.draft-{uuid4().hex}"
                    if is_hierarchical
                    else target_path
                )
                if is_hierarchical:
                    fs.create_dir(parent_dir)
                with fs.open_output_stream(write_path, compression=None) as stream:
                    stream.write(content.encode())
                if is_hierarchical:
                    fs.move(write_path, target_path)
            yield batch.select([0])[:0]

    write_df = objects.select("object_path", "content").mapInArrow(
        write_batches, "object_path string"
    )
    write_df.write.format("noop").mode("append").save()


def read_object_lines(objects: DataFrame, root: str) -> DataFrame:
    """Read each ``object_path`` under ``root`` as ``file_path``, ``line_no`` (1-based) and ``line_text``."""
    uri = resolve_arrow_uri(objects.sparkSession, root)
    chunk_size = 16 << 20

    def read_batches(batches):
        from io import TextIOWrapper

        import pyarrow as pa
        from pyarrow.fs import FileSystem

        fs, base_path = FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with TextIOWrapper(
                fs.open_input_file(f"{base_path}/{path}"), "utf-8", "replace"
            ) as stream:
                start_line = 1
                while lines := [
                    line.removesuffix("\n") for line in stream.readlines(chunk_size)
                ]:
                    line_numbers = pa.array(
                        range(start_line, start_line + len(lines)), pa.int32()
                    )
                    yield pa.record_batch(
                        {
                            "file_path": [path] * len(lines),
                            "line_no": line_numbers,
                            "line_text": lines,
                        }
                    )
                    start_line += len(lines)

    # Repartition explicitly: paths are tiny compared with their files, so sizing by input would give too few tasks.
    paths = objects.select("object_path").repartition(
        objects.sparkSession.sparkContext.defaultParallelism
    )
    return paths.mapInArrow(
        read_batches, "file_path string, line_no int, line_text string"
    )
