"""Utilities for directories and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Collection
from datetime import datetime, timezone
from typing import Any, NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


class Address(NamedTuple):
    """A parsed storage URI whose ``path`` is decoded and has no trailing slash."""

    scheme: str
    host: str
    path: str

    @classmethod
    def of(cls, uri: str) -> "Address":
        """Parse a percent-encoded URI."""
        parts = urlsplit(uri)
        return cls(parts.scheme, parts.netloc, unquote(parts.path).rstrip("/"))

    def contains(self, other: "Address") -> bool:
        """Check whether ``other`` is this address or one of its descendants."""
        return self[:2] == other[:2] and f"{other.path}/".startswith(f"{self.path}/")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_address(spark: SparkSession, path: str) -> Address:
    """Resolve a relative path, absolute path or URI to a fully qualified address."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return Address.of(fs.makeQualified(hadoop_path).toUri().toString())


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def find_first_file(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the path of the first file found under ``folder`` that ends in ``suffix``, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        if (path := files.next().getPath().toString()).endswith(suffix):
            return path
    return None


def contains_file(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Check whether any file under ``folder`` ends in ``suffix``."""
    return find_first_file(spark, folder, suffix) is not None


def is_input_path(df: DataFrame, path: str) -> bool:
    """Check whether any input file of ``df`` is at or under ``path``. The file list stays in the JVM."""
    jvm, (fs, hadoop_path) = df.sparkSession._jvm, _get_fs_and_path(
        df.sparkSession, path
    )
    uri = fs.makeQualified(hadoop_path).toUri().toString()
    files = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    sorted_files = jvm.java.util.TreeSet(
        jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(files)
    )
    # A URI without a host can have one slash or three (file:/ or file:///).
    scheme, host, encoded_path = urlsplit(uri)[:3]
    prefixes = [
        f"{base_uri}{suffix}"
        for base_uri in {uri.rstrip("/"), f"{scheme}://{host}{encoded_path}"}
        for suffix in ("", "/")
    ]
    return any(
        file_uri and Address.of(uri).contains(Address.of(file_uri))
        for file_uri in map(sorted_files.ceiling, prefixes)
    )


def move_files(spark: SparkSession, source: str, target: str, suffix: str) -> None:
    """Move files ending in ``suffix`` from the ``source`` directory to ``target``."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if name.endswith(suffix) and not fs.rename(
            entry.getPath(), _get_fs_and_path(spark, f"{target}/{name}")[1]
        ):
            raise OSError(f"could not move {name} from {source} to {target}")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_record(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Save a small value as a JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, ensure_ascii=False).encode())
    finally:
        stream.close()


class JobJournal:
    """A directory of named, write-once JSON records that tracks completed work across job restarts.

    Records are written atomically. A journal supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def names(self) -> list[str]:
        """Return the sorted names of all records."""
        files = list_child_names(self.spark, self.folder)
        return [name.removesuffix(".json") for name in files if name.endswith(".json")]

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self._path(name))

    def read(self, name: str) -> Any:
        """Read the record with the given name."""
        return read_record(self.spark, self._path(name))

    def add(self, name: str, record: Any) -> None:
        """Commit a new record. Raise if the name already exists, which indicates a concurrent writer."""
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        write_record(self.spark, temp_path, record)
        fs, temp_hadoop_path = _get_fs_and_path(self.spark, temp_path)
        if name in self or not fs.rename(
            temp_hadoop_path, _get_fs_and_path(self.spark, self._path(name))[1]
        ):
            raise FileExistsError(f"{self._path(name)} was written by another job")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.json"


class RunFolder:
    """A uniquely named directory created by the current run, which can therefore safely delete its contents."""

    def __init__(self, spark: SparkSession, parent: str):
        self._path = f"{parent}/run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self._path)
        self._system.mkdirs(self._location)

    @property
    def path(self) -> str:
        """The path of the run directory."""
        return self._path

    def discard(self, names: Collection[str]) -> None:
        """Recursively delete the direct children with the given names."""
        for entry in self._system.listStatus(self._location):
            if entry.getPath().getName() in names:
                self._system.delete(entry.getPath(), True)
