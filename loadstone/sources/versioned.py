"""Versioned Parquet tables with atomic commits, for jobs that read and write the same table.

Each write goes to a new folder and is committed by a journal entry listing the table's folders.
Until the commit, readers see the previous version, so partial writes are never visible.
Nothing is deleted: ``unused_folders`` lists the folders that a retention job may expire.
"""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.operators.merge import latest_per_key, upsert
from loadstone.sources import storage
from loadstone.sources.key_ranges import find_files_for_keys, write_range_partitioned
from loadstone.sources.parquet_files import create_empty_df
from loadstone.sources.tables import WarehouseTable, align_to_table_schema
from loadstone.workspace import cached


class TableVersion(NamedTuple):
    """A table snapshot: its version number (starting at 1), data folders and schema."""

    number: int
    folders: list[str]
    schema: StructType


class VersionedTable(WarehouseTable):
    """A folder-backed ``WarehouseTable`` with atomic loads. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = storage.JobJournal(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether the first version has been committed."""
        return "1" in self._versions

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the result."""
        _, folders, schema = self._latest()
        return self._scan(folders, schema)

    def create_if_missing(self, template_df: DataFrame, ddl: str | None = None) -> None:
        """Commit an empty first version with the schema of ``template_df`` if the table does not exist."""
        if not self.exists():
            self._publish(TableVersion(1, [], template_df.schema))

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Commit a version with ``df`` appended, unless the table already has a folder for ``load_id``."""
        version_number, folders, schema = self._latest()
        suffix = f"-{uuid.uuid5(uuid.NAMESPACE_OID, load_id).hex}" if load_id else ""
        if not (suffix and any(name.endswith(suffix) for name in folders)):
            new_folder = self.write_folder(
                align_to_table_schema(df, self._scan([], schema)), suffix
            )
            self._publish(
                TableVersion(version_number + 1, [*folders, new_folder], schema)
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._publish(
            TableVersion(self._latest_number() + 1, [self._write_base(df)], df.schema)
        )

    def write_folder(self, df: DataFrame, suffix: str = "") -> str:
        """Write ``df`` to a new, uncommitted folder and return its name, which ends in ``suffix``."""
        name = _generate_data_folder_name() + suffix
        df.write.parquet(f"{self.path}/{name}")
        return name

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and uncommitted writes, including any write in progress."""
        active_folders = set(self._latest().folders) if self.exists() else set()
        names = storage.list_child_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("data-") and name not in active_folders
        ]

    def _write_base(self, df: DataFrame) -> str:
        return self.write_folder(df)

    def _latest(self) -> TableVersion:
        version_number = self._latest_number()
        if not version_number:
            raise FileNotFoundError(f"no version of {self.path} has been published")
        manifest = self._versions.read(str(version_number))
        return TableVersion(
            version_number, manifest["folders"], StructType.fromJson(manifest["schema"])
        )

    def _latest_number(self) -> int:
        """Find the latest version number by binary search. Numbers are contiguous, so no listing is needed."""
        upper_bound = 1
        while str(upper_bound) in self._versions:
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: str(number) not in self._versions,
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _publish(self, version: TableVersion) -> None:
        """Commit ``version``, failing if a concurrent writer has already committed the same version number."""
        self._versions.add(
            str(version.number),
            {"folders": version.folders, "schema": version.schema.jsonValue()},
        )


class KeyedTable(VersionedTable):
    """A merge-on-read versioned table that keeps the row with the greatest ``order`` values per key.

    Rewriting a large table for every small batch would cause heavy write amplification. A merge
    therefore writes only the changed rows to a delta folder that overrides the base (first) folder.
    The table is compacted once the deltas reach ``REWRITE_SHARE`` of the base size. The base is
    ordered by key, so a merge reads only the base files that may contain the batch's keys.
    """

    REWRITE_SHARE = 0.2
    MAX_OVERRIDES = 16
    MAX_BROADCAST_KEYS = 500_000

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order = list(order)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        _, folders, schema = self._latest()
        base_df = self._scan(folders[:1], schema)
        return (
            self._overridden(base_df, self._scan(folders[1:], schema))
            if folders[1:]
            else base_df
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Merge ``df`` into the table. ``load_id`` is ignored because merges are already idempotent."""
        self.merge(df)

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``, replacing existing rows only with newer ones. Keys must not be null.

        Stale and duplicate changes have no effect, so batches may arrive out of order or be replayed.
        """
        if not self.exists():
            self.replace(self._newest(changes))
            return
        current = self._latest()
        with cached(
            self._newest(align_to_table_schema(changes, self._scan([], current.schema)))
        ) as latest_df:
            if change_count := latest_df.count():
                existing_df = self._scan(
                    self._places_of(latest_df, current.folders), current.schema
                )
                folders = self._folders_with(
                    current, self._newer_than(existing_df, latest_df, change_count)
                )
                self._publish(TableVersion(current.number + 1, folders, current.schema))

    def _write_base(self, df: DataFrame) -> str:
        name = _generate_data_folder_name()
        write_range_partitioned(df, f"{self.path}/{name}", self.keys)
        return name

    def _places_of(self, changes: DataFrame, folders: Sequence[str]) -> Sequence[str]:
        """Return the files and folders that may contain the keys in ``changes``."""
        files = (
            find_files_for_keys(changes.select(self.keys), f"{self.path}/{folders[0]}")
            if folders
            else None
        )
        return (
            folders
            if files is None
            else [*(f"{folders[0]}/{file}" for file in files), *folders[1:]]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)

    def _overridden(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return upsert(base_df, self._newest(delta_df), self.keys, check_keys=False)

    def _newer_than(
        self, existing_df: DataFrame, changes: DataFrame, change_count: int
    ) -> DataFrame:
        """Drop stale changes. Read only stored key and order columns, and shuffle only rows that may supersede a change."""
        sort_key = F.struct(*self.order)
        if change_count <= self.MAX_BROADCAST_KEYS:
            candidates = existing_df.join(
                F.broadcast(changes.select(self.keys)), self.keys, "left_semi"
            )
        else:
            candidates = existing_df.where(
                sort_key >= changes.agg(F.min(sort_key)).scalar()
            )
        candidates = candidates.select(
            *(F.col(key).alias(f"_{key}") for key in self.keys), sort_key.alias("_rank")
        )
        key_conditions = [F.col(key) == F.col(f"_{key}") for key in self.keys]
        return changes.join(
            candidates, [*key_conditions, sort_key <= F.col("_rank")], "left_anti"
        )

    def _folders_with(self, current: TableVersion, upserts_df: DataFrame) -> list[str]:
        """Write the upserts as a new delta, a compacted delta or a rewritten base, and return the new folder list."""
        base_folders = current.folders[:1]
        delta_folders = current.folders[1:]
        rewrite_base = delta_folders and self._bytes(
            delta_folders
        ) >= self.REWRITE_SHARE * self._bytes(base_folders)
        if not rewrite_base and len(delta_folders) < self.MAX_OVERRIDES:
            return [*current.folders, self.write_folder(upserts_df)]
        combined_df = upserts_df.unionByName(self._scan(delta_folders, current.schema))
        if rewrite_base:
            return [
                self._write_base(
                    self._overridden(
                        self._scan(base_folders, current.schema), combined_df
                    )
                )
            ]
        return [*base_folders, self.write_folder(self._newest(combined_df))]

    def _bytes(self, folders: Sequence[str]) -> int:
        return sum(
            storage.get_folder_size(self.spark, f"{self.path}/{name}")
            for name in folders
        )


def _generate_data_folder_name() -> str:
    return f"data-{uuid.uuid4().hex}"
