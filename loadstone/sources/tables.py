"""Source and target table abstractions that let jobs run against databases or Parquet folders."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators.columns import project
from loadstone.operators.quality import max_bytes, split_by_rules
from loadstone.sources import jdbc, jdbc_loads, storage
from loadstone.sources.parquet_files import (
    load_table,
    read_parquet,
    count_stored_rows,
    write_parquet,
)


class Source(Protocol):
    """A set of named tables to extract."""

    def read(self, table: str) -> DataFrame:
        """Read the full table with its source schema."""


@dataclass(frozen=True)
class FolderSource:
    """Tables stored as ``NAME.parquet`` in one folder."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return load_table(self.spark, self.folder, table)


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC source. Tables listed in ``splits`` are read in parallel over multiple connections."""

    spark: SparkSession
    database: jdbc.Database
    splits: Mapping[str, jdbc.Split] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        return jdbc.read_jdbc(self.spark, self.database, table, self.splits.get(table))


class WarehouseTable(ABC):
    """A target table for loads. ``dialect`` is the SQL dialect of its DDL."""

    dialect = "oracle"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the data currently visible to readers."""

    @abstractmethod
    def create_if_missing(self, template_df: DataFrame, ddl: str | None = None) -> None:
        """Create the table with the schema of ``template_df`` if it is missing. Database tables run ``ddl`` if given."""

    @abstractmethod
    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows, matching columns by name and keeping duplicates. Idempotent when ``load_id`` is given."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed."""

    def row_count(self) -> int:
        """Return the number of rows in the table."""
        return self.read().count()

    def widen_text(self, min_bytes: int) -> None:
        """Widen every text column to at least ``min_bytes`` bytes. Unbounded columns are unaffected."""


@dataclass(frozen=True)
class FolderTable(WarehouseTable):
    """A plain Parquet folder that any engine can read. Overwrites are not atomic.

    A table created with ``text_bytes`` stores that limit in its folder, and an append with longer text
    fails without writing any rows. Widening raises the limit; overwriting the table removes it.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path)

    def create_if_missing(
        self,
        template_df: DataFrame,
        ddl: str | None = None,
        text_bytes: int | None = None,
    ) -> None:
        if not storage.contains_file(self.spark, self.path, ".parquet"):
            if text_bytes is not None and text_bytes != self._text_limit():
                self._limits().add(str(text_bytes), {})
            template_df.limit(0).write.parquet(self.path, mode="append")

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        df = align_to_table_schema(df, self.read())
        self._refuse_long_text(df)
        if load_id is None:
            df.write.parquet(self.path, mode="append")
            return
        # Stage all files and journal the load before moving any, so a retry only has to move the remaining files.
        load_journal = storage.JobJournal(self.spark, f"{self.path}/_loads")
        entry_name = quote(load_id, safe="")
        if entry_name not in load_journal:
            staging_folder = f"_loads/{uuid.uuid4().hex}"
            df.write.parquet(f"{self.path}/{staging_folder}")
            load_journal.add(entry_name, staging_folder)
        storage.move_files(
            self.spark,
            f"{self.path}/{load_journal.read(entry_name)}",
            self.path,
            ".parquet",
        )

    def replace(self, df: DataFrame) -> None:
        write_parquet(df, self.path)

    def row_count(self) -> int:
        return count_stored_rows(self.spark, self.path)[0]

    def widen_text(self, min_bytes: int) -> None:
        if (limit := self._text_limit()) is not None and limit < min_bytes:
            self._limits().add(str(min_bytes), {})

    def _limits(self) -> storage.JobJournal:
        """Return the journal of text limits. Each entry is named after its size in bytes; the largest applies."""
        return storage.JobJournal(self.spark, f"{self.path}/_text_bytes")

    def _text_limit(self) -> int | None:
        return max(map(int, self._limits().names()), default=None)

    def _refuse_long_text(self, df: DataFrame) -> None:
        if (limit := self._text_limit()) is None:
            return
        _, invalid_df = split_by_rules(
            df,
            [max_bytes(name, limit) for name, dtype in df.dtypes if dtype == "string"],
        )
        if invalid_row := invalid_df.select("reasons").first():
            raise ValueError(
                f"some rows do not fit {self.path} ({invalid_row.reasons}); widen the table first"
            )


@dataclass(frozen=True)
class DatabaseTable(WarehouseTable):
    """A database table. Overwrites are atomic; appends commit in chunks unless ``atomic`` is set."""

    spark: SparkSession
    database: jdbc.Database
    name: str
    atomic: bool = False

    @property
    def dialect(self) -> str:
        return self.database.dialect

    def read(self) -> DataFrame:
        return jdbc.read_jdbc(self.spark, self.database, self.name)

    def create_if_missing(self, template_df: DataFrame, ddl: str | None = None) -> None:
        if ddl:
            jdbc_loads.run_if_missing(self.spark, self.database, self.name, ddl)
        else:
            jdbc_loads.create_if_missing(template_df, self.database, self.name)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        jdbc_loads.append_jdbc(df, self.database, self.name, load_id, self.atomic)

    def replace(self, df: DataFrame) -> None:
        jdbc_loads.replace_jdbc(df, self.database, self.name)

    def row_count(self) -> int:
        return int(
            jdbc.select_row(
                self.spark, self.database, f"SELECT COUNT(*) AS n FROM {self.name}"
            )[0]
        )

    def widen_text(self, min_bytes: int) -> None:
        jdbc_loads.widen_text(self.spark, self.database, self.name, min_bytes)


def align_to_table_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Reorder columns to match ``target_df``. Reject name or type mismatches, which would produce incompatible files."""
    mismatched_columns = sorted(set(df.dtypes) ^ set(target_df.dtypes))
    if mismatched_columns:
        raise ValueError(
            f"the rows and the table differ in the columns {mismatched_columns}"
        )
    return project(df, target_df.columns)
