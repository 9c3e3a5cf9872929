"""Output folders with atomic multi-table commits.

Spark can't commit several Parquet tables atomically, so a job writes each table to a new subdirectory and then
commits a *release*: a small JSON manifest that lists the subdirectories of every table:

    <output>/<table>/<write id>/part-*.parquet
    <output>/_releases/0000000007.json

Readers use the latest release. Nothing is overwritten or deleted, so an interrupted job leaves only unreferenced
files, and an append never rewrites existing rows. Each folder supports a single writer at a time.

An output folder can be the next job's input. Tables that it doesn't contain are then resolved from its `base`, the
input of the job that wrote it.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.errors import (
    ConcurrentWriteError,
    LostChangeError,
    MissingTableError,
    SchemaMismatchError,
)
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. `origin` identifies the change that last overwrote it, if that change was named.

    `parts` are subdirectories of this output folder, and `adopted` are those of an upstream one. `linked` are
    individual files under `linked_root`.
    """

    schema: dict
    parts: Sequence[str] = ()
    adopted: Sequence[str] = ()
    linked: Sequence[str] = ()
    linked_root: str | None = None
    partition_by: Sequence[str] = ()
    origin: str | None = None


class Release:
    """A point-in-time snapshot of an output folder's tables. Reads from the same release are always consistent.

    `notes` holds small job metadata stored alongside the tables, such as the last generated key.
    """

    def __init__(
        self,
        folder: OutputFolder,
        number: int,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any],
    ) -> None:
        self.folder = folder
        self.number = number
        self.tables = dict(tables)
        self.notes = dict(notes)

    @property
    def base(self) -> str | None:
        return self.notes.get("base")

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        table = self.tables.get(name)
        if table is None or not (table.parts or table.adopted or table.linked):
            raise MissingTableError(f"{name} has not been filled in {self.folder.path}")
        return self._scan(table)

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read a table, or return `None` if it isn't in this release."""
        return self.read(name) if name in self else None

    def writes_of(self, name: str) -> int:
        """Return the number of writes that make up a table, including those adopted from upstream folders."""
        return len(self.tables[name].adopted) + len(self.tables[name].parts)

    def read_after(self, name: str, write_count: int) -> DataFrame:
        """Read only the rows appended after the table's first `write_count` writes."""
        table = self.tables[name]
        parts = table.parts[max(write_count - len(table.adopted), 0) :]
        increment = dataclasses.replace(
            table, parts=parts, adopted=table.adopted[write_count:], linked=()
        )
        return (
            self._scan(increment)
            if write_count < self.writes_of(name)
            else self.read(name).limit(0)
        )

    def path_of(self, name: str) -> str:
        """Return the path of the subdirectory most recently written under `name`."""
        return f"{self.folder.path}/{self.tables[name].parts[-1]}"

    def _scan(self, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        part_paths = [f"{self.folder.path}/{part}" for part in table.parts]
        patterns = list(map(files.as_pattern, [*table.adopted, *part_paths]))
        # Partition discovery supports one root path at a time, so only unpartitioned parts can share a scan.
        scans = [
            ({}, paths)
            for paths in (
                [[pattern] for pattern in patterns]
                if table.partition_by
                else [patterns]
            )
        ]
        scans.append(
            ({"basePath": table.linked_root} if table.linked_root else {}, table.linked)
        )
        columns = [f"`{name}`" for name in schema.names]
        dfs = (
            self.folder.spark.read.schema(schema).options(**options).parquet(*paths)
            for options, paths in scans
            if paths
        )
        return reduce(DataFrame.union, (df.selectExpr(*columns) for df in dfs))


class Draft(Release):
    """An uncommitted release. It can read its own writes, which other readers don't see until it is published."""

    # Parquet compression codec for written tables; defaults to the session's codec.
    compression: str | None = None
    _origin: str | None = None

    def derive_from(self, input_dir: str, change: str | None = None) -> None:
        """Record the input folder. A named `change` may only overwrite tables written by that same change.

        A job that rewrites an input table always starts from the input. That makes reruns idempotent, but would
        silently discard another job's updates to the table in this folder; chain such jobs through separate folders.
        """
        spark = self.folder.spark
        upstream_dir = self.notes["base"] = files.qualify_path(spark, input_dir)
        while upstream_dir:
            if upstream_dir == files.qualify_path(spark, self.folder.path):
                raise LostChangeError(
                    f"{self.folder.path} is part of this job's input; write to another folder"
                )
            upstream_dir = OutputFolder(spark, upstream_dir).current().base
        self._origin = change and f"{change} on {self.base}"

    def adopt(self, source_release: Release, names: Iterable[str]) -> None:
        """Shallow-clone tables from another folder's release. Existing files stay there; appends are written here."""
        source_root = files.qualify_path(self.folder.spark, source_release.folder.path)
        for name in names:
            if name not in source_release:
                raise MissingTableError(
                    f"{name} has not been filled in {source_release.folder.path}"
                )
            table = source_release.tables[name]
            adopted = [
                *table.adopted,
                *(f"{source_root}/{part}" for part in table.parts),
            ]
            self.tables[name] = dataclasses.replace(table, parts=[], adopted=adopted)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return it as read back from storage."""
        self._refuse_lost_change(name)
        self.tables[name] = self._write(name, df, partition_by)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` by column name, creating the table if needed, and read back only the appended rows."""
        if name not in self:
            return self.replace(name, df, partition_by)
        table = self.tables[name]
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(table.schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise SchemaMismatchError(
                f"can't append {dict(df.dtypes)} to {name}, which has {expected_dtypes}"
            )
        appended = self._write(name, df.select(*expected_dtypes), table.partition_by)
        self.tables[name] = dataclasses.replace(
            table, parts=[*table.parts, *appended.parts]
        )
        return self._scan(appended)

    def write_all(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write several tables as concurrent Spark jobs."""
        run_concurrently(
            self.folder.spark,
            *(partial(self.replace, name, df) for name, df in (replace or {}).items()),
            *(partial(self.append, name, df) for name, df in (append or {}).items()),
        )

    def merge_recent(self, name: str, release_count: int) -> None:
        """Compact the parts appended by the last `release_count` releases, including this one, into a single part."""
        table = self.tables[name]
        older_parts = [
            part
            for part in table.parts
            if part < f"{name}/{self.number - release_count + 1:010d}"
        ]
        recent = dataclasses.replace(
            table, parts=table.parts[len(older_parts) :], adopted=(), linked=()
        )
        if len(recent.parts) > 1:
            compacted = self._write(
                name, self._scan(recent).hint("rebalance"), table.partition_by
            )
            self.tables[name] = dataclasses.replace(
                table, parts=[*older_parts, *compacted.parts]
            )

    def declare(self, name: str, schema: StructType) -> None:
        """Register a table's schema without data. Reads fail until the table is written."""
        self.tables[name] = StoredTable(schema.jsonValue())

    def link(
        self,
        name: str,
        root: str,
        paths: Sequence[str],
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        """Register a table over the given Parquet files at or under `root`. They aren't copied and must not change."""
        spark = self.folder.spark
        root = files.qualify_path(spark, root) if files.is_folder(spark, root) else None
        self.tables[name] = StoredTable(
            schema.jsonValue(),
            linked=paths,
            linked_root=root,
            partition_by=partition_by,
        )

    def reserve(self, name: str) -> str:
        """Reserve and return a path in this release for an artifact with its own writer, such as a fitted model."""
        self.tables[name] = StoredTable(
            StructType().jsonValue(), [self._new_part(name)]
        )
        return self.path_of(name)

    def drop(self, name: str) -> None:
        """Drop a table, if it exists, from this and later releases."""
        self._refuse_lost_change(name)
        self.tables.pop(name, None)

    def _refuse_lost_change(self, name: str) -> None:
        if name in self and (origin := self.tables[name].origin) != self._origin:
            raise LostChangeError(
                f"{name} in {self.folder.path} comes from {origin or 'another job'}; "
                "to keep that change, read this folder as the input and write to a new one"
            )

    def _new_part(self, name: str) -> str:
        return f"{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> StoredTable:
        part = self._new_part(name)
        path = f"{self.folder.path}/{part}"
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=self.compression
        )
        return StoredTable(
            df.schema.jsonValue(),
            [part],
            partition_by=partition_by,
            origin=self._origin,
        )


class OutputFolder:
    """A directory of published tables. `path` defaults to a new directory in the session's scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path or new_scratch_path(spark))

    def current(self) -> Release:
        """Return the latest release, or an empty release numbered 0 if nothing has been published."""
        manifest_path = files.find_last_match(
            self.spark, f"{files.as_pattern(self.path)}/_releases/*.json"
        )
        if manifest_path is None:
            return Release(self, 0, {}, {})
        manifest = json.loads(files.read_text(self.spark, manifest_path))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self, manifest["number"], tables, manifest.get("notes", {}))

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next release and commit it on exit, unless the block raises or no table changed."""
        previous = self.current()
        draft = Draft(self, previous.number + 1, previous.tables, previous.notes)
        yield draft
        if draft.tables == previous.tables:
            return
        tables = {
            name: dataclasses.asdict(table) for name, table in draft.tables.items()
        }
        manifest = json.dumps(
            {"number": draft.number, "tables": tables, "notes": draft.notes}
        )
        try:
            files.create(
                self.spark,
                f"{self.path}/_releases/{draft.number:010d}.json",
                manifest.encode(),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"release {draft.number} of {self.path} exists already"
            ) from error

    @contextmanager
    def publish_change(self, change: str, input_dir: str) -> Iterator[Draft]:
        """Like `publish`, for a job that writes modified copies of its input tables. See `Draft.derive_from`."""
        with self.publish() as draft:
            draft.derive_from(input_dir, change)
            yield draft
