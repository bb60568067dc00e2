"""Versioned Parquet tables with atomic commits, safe to rerun and to interrupt.

Spark's overwrite mode deletes a table before writing its replacement. Here each write goes to
a new versioned directory and becomes visible only once its commit marker exists::

    staging/00000001-full/           latest full snapshot
    staging/00000002-part-batch-7/   rows appended since that snapshot

An interrupted job therefore leaves the previous version readable, and a job can overwrite a
table it reads from. Nothing is ever deleted. Each path supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwright.runtime import run_concurrently
from reelwright.sources import files

_COMMIT_MARKER = "_COMMIT.json"
_FULL, _PART = "full", "part"


class _Commit(NamedTuple):
    folder: str
    number: int
    kind: str
    label: str

    @classmethod
    def at(cls, folder: str) -> _Commit:
        version, kind, *label = posixpath.basename(folder).split("-", 2)
        return cls(folder, int(version), kind, "".join(label))


@dataclass(frozen=True)
class _VersionedStore:
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any write has been committed at this path."""
        return any(self._commits())

    def has(self, label: str) -> bool:
        """Return whether any commit has the given `label`."""
        return any(self._commits(label))

    def is_from(self, label: str) -> bool:
        """Return whether the latest commit has the given `label`."""
        return [commit.label for commit in islice(self._commits(), 1)] == [label]

    def superseded(self) -> list[str]:
        """Return the directories superseded by a later overwrite, which are eligible for cleanup."""
        min_live_version = self._current()[0].number
        return [
            attempt.folder
            for attempt in self._attempts()
            if attempt.number < min_live_version
        ]

    def _attempts(self) -> list[_Commit]:
        return [
            _Commit.at(folder)
            for folder in files.glob_paths(self.spark, f"{self.path}/[0-9]*-*")
        ]

    def _commits(self, label: str | None = None) -> Iterator[_Commit]:
        """Iterate over committed writes, newest first, checking commit markers lazily."""
        candidates = (
            attempt
            for attempt in reversed(self._attempts())
            if label in (None, attempt.label)
        )
        return (
            attempt
            for attempt in candidates
            if files.exists(self.spark, f"{attempt.folder}/{_COMMIT_MARKER}")
        )

    def _current(self, after_version: int = 0) -> list[_Commit]:
        """Return the commits newer than `after_version`, from the latest overwrite onwards, oldest first."""
        commits = []
        for commit in takewhile(
            lambda commit: commit.number > after_version, self._commits()
        ):
            commits.append(commit)
            if commit.kind == _FULL:
                break
        if not commits and not after_version:
            raise FileNotFoundError(f"Nothing is stored at {self.path}")
        return commits[::-1]

    def _new_folder(self, kind: str, label: str) -> str:
        version = 1 + max((attempt.number for attempt in self._attempts()), default=0)
        return f"{self.path}/{version:08d}-{kind}" + (f"-{label}" if label else "")

    def _commit(self, folder: str, metadata: dict) -> None:
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", json.dumps(metadata))

    def _note(self, commit: _Commit) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{commit.folder}/{_COMMIT_MARKER}")
        )


class TableChanges(NamedTuple):
    """Incremental changes to a table. If `replaced` is true, `rows` is a full snapshot."""

    rows: DataFrame
    folders: int
    last_number: int
    replaced: bool


class StoredTable(_VersionedStore):
    """A versioned table that supports overwrites and appends."""

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes."""
        commits = self._current()
        return self._scan(
            self._schema(commits[-1]), *(commit.folder for commit in commits)
        )

    def writes_after(self, version: int) -> TableChanges:
        """Return the changes committed after `version`, or the full table if it has been overwritten since."""
        commits = self._current(version)
        latest_commit = commits[-1] if commits else next(self._commits())
        df = self._scan(
            self._schema(latest_commit), *(commit.folder for commit in commits)
        )
        return TableChanges(
            df,
            len(commits),
            latest_commit.number,
            any(commit.kind == _FULL for commit in commits),
        )

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        return self._write(df, df.schema, _FULL, label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` atomically and return the stored rows.

        Schemas are merged, and missing columns read as null. `label` is an idempotency key:
        appending with the same label again returns the rows stored by the first call.
        """
        schema = next(map(self._schema, self._commits()), StructType())
        if label and (existing_commit := next(self._commits(label), None)):
            return self._scan(schema, existing_commit.folder)
        for column in df.schema:
            if column.name not in schema.names:
                schema.add(column)
            elif column.simpleString() != schema[column.name].simpleString():
                raise TypeError(
                    f"{self.path} has {schema[column.name].simpleString()}, not {column.simpleString()}"
                )
        return self._write(df, schema, _PART, label)

    def _write(
        self, df: DataFrame, schema: StructType, kind: str, label: str
    ) -> DataFrame:
        folder = self._new_folder(kind, label)
        df.write.parquet(folder, compression="zstd")
        self._commit(folder, schema.jsonValue())
        return self._scan(schema, folder)

    def _schema(self, commit: _Commit) -> StructType:
        return StructType.fromJson(self._note(commit))

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class Edition:
    """One version of a `StoredSet`, holding its tables and JSON properties."""

    spark: SparkSession
    folder: str
    properties: dict = field(default_factory=dict)

    def table(self, name: str) -> StoredTable:
        """Return the named table in this version."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.table(name).read()

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables concurrently and return the stored DataFrames by name."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
        return dict(zip(tables, stored_dfs, strict=True))


class StoredSet(_VersionedStore):
    """A group of related tables, such as an index, that are replaced together atomically."""

    def current(self) -> Edition:
        """Return the latest committed version."""
        commit = self._current()[-1]
        return Edition(self.spark, commit.folder, self._note(commit))

    @contextmanager
    def replacing(self, label: str = "") -> Iterator[Edition]:
        """Yield a new, empty version and commit it if the block exits without an error."""
        version = Edition(self.spark, self._new_folder(_FULL, label))
        yield version
        self._commit(version.folder, version.properties)
