"""Versioned tables backed by plain files.

Each write goes to a new directory, and a small version manifest lists the directories that make
up the table. Publishing the manifest is the only step visible to readers, so a job that fails
midway leaves the previous version intact. Nothing is overwritten or deleted. A table supports
only one writer at a time.

Upserts and deletes are merge-on-read: each change set contains only the new rows and the deleted
keys. Reads apply them with an anti join, and they are periodically compacted into the base data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.dedup import latest_per_key
from tillwatch.operators.joins import union_by_name
from tillwatch.session import apply_defaults
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.formats import (
    get_file_stats,
    create_file_writer,
    read_files,
    read_partitioned,
)
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import get_scratch_dir

# Every read scans all change sets, so compact the table once it has this many.
MAX_CHANGE_SETS = 32


class MissingInputError(LookupError):
    """A job's input has not been built or delivered yet."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: base data directories (`parts`) plus `changes` to merge on `key`."""

    file_format: str
    schema: dict
    partition_by: Sequence[str] = ()
    parts: Sequence[str] = ()
    key: Sequence[str] = ()
    changes: Sequence[str] = ()
    number: int = 0
    operation: str = ""
    committed_at: str = ""
    notes: dict = field(default_factory=dict)


class Table:
    """A named lake table and its version history."""

    def __init__(self, name: str, table_dir: HadoopPath):
        self.name = name
        self.spark = table_dir.spark
        self._data = table_dir / "data"
        self._versions = table_dir / "versions"

    def version_numbers(self) -> list[int]:
        """Return the committed version numbers, ascending from 0."""
        stems = (name.removesuffix(".json") for name in self._versions.names())
        return [int(stem) for stem in stems if stem.isdigit()]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._note(0).exists()

    def version(self, number: int | None = None) -> TableVersion:
        """Load the manifest of the given version, by default the latest."""
        if number is None:
            numbers = self.version_numbers()
            if not numbers:
                raise MissingInputError(f"Missing tables: {self.name}")
            number = numbers[-1]
        return TableVersion(**json.loads(self._note(number).read_text()))

    def versions(self) -> list[TableVersion]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in self.version_numbers()]

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later commits do not affect the result."""
        return self._resolved(self.version(number))

    def written_since(self, number: int) -> DataFrame:
        """Return rows appended since the given version, or all rows if the table was rewritten."""
        latest = self.version()
        old_parts = set(self.version(number).parts)
        return self._scan(
            latest, [part for part in latest.parts if part not in old_parts]
        )

    def last_note(self, name: str):
        """Return a metadata value from the latest commit, or None if it or the table is missing."""
        return self.version().notes.get(name) if self.exists() else None

    def history(self) -> DataFrame:
        """Return one row per version with its number, operation and commit time."""
        rows = [
            (
                version.number,
                version.operation,
                datetime.fromisoformat(version.committed_at),
            )
            for version in self.versions()
        ]
        schema = "version bigint, operation string, committed_at timestamp"
        return create_literal_df(self.spark, rows, schema)

    def detail(self) -> DataFrame:
        """Return one row with the table's name, format, version, file count and size in bytes."""
        version = self.version()
        return get_file_stats(
            self.spark, self._paths([*version.parts, *version.changes])
        ).select(
            F.lit(self.name).alias("table"),
            F.lit(version.file_format).alias("format"),
            F.lit(version.number).alias("version"),
            "file_count",
            "size_bytes",
        )

    def replace(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        notes: dict | None = None,
        partition_by: Sequence[str] = (),
        operation: str = "replace",
    ) -> DataFrame:
        """Replace the table's data and schema, and return the new snapshot.

        `partition_by` columns enable partition pruning. Their values must be valid directory names.
        """
        empty_version = TableVersion(file_format, rows.schema.jsonValue(), partition_by)
        return self._commit(self._with_part(empty_version, rows), operation, notes)

    def append(
        self, rows: DataFrame, operation: str = "append", notes: dict | None = None
    ) -> DataFrame:
        """Append rows, creating the table if needed, and return the new snapshot."""
        if not self.exists():
            return self.replace(rows, notes=notes, operation=operation)
        latest = self.version()
        if latest.changes:
            return self.change(latest.key, rows, operation=operation, notes=notes)
        return self._commit(self._with_part(latest, rows), operation, notes)

    def change(
        self,
        key: Sequence[str],
        rows: DataFrame,
        deleted_keys: DataFrame | None = None,
        operation: str = "merge",
        notes: dict | None = None,
    ) -> DataFrame:
        """Upsert `rows` by `key` and delete the rows matching `deleted_keys`.

        Only the change set is written. Key matching is null-safe, and an upsert takes precedence
        over a delete of the same key.
        """
        latest = self.version()
        if latest.changes and list(latest.key) != list(key):
            raise ValueError(
                f"{self.name} is changed by {latest.key}, not by {list(key)}"
            )
        change_dfs = [self._conformed(rows, latest).withColumn("_kept", F.lit(True))]
        if deleted_keys is not None:
            change_dfs.append(deleted_keys.select(*key))
        change_dir = self._data.unique_child()
        change_set = union_by_name(change_dfs).withColumn(
            "_version", F.lit(latest.number + 1)
        )
        create_file_writer(change_set, "parquet").save(change_dir.path)
        pending = replace(
            latest, key=list(key), changes=[*latest.changes, change_dir.name]
        )
        if len(pending.changes) >= MAX_CHANGE_SETS:
            empty_version = TableVersion(
                latest.file_format, latest.schema, latest.partition_by
            )
            pending = self._with_part(empty_version, self._resolved(pending))
        return self._commit(pending, operation, notes)

    def _with_part(self, version: TableVersion, rows: DataFrame) -> TableVersion:
        part_dir = self._data.unique_child()
        writer = create_file_writer(self._conformed(rows, version), version.file_format)
        writer.save(part_dir.path, partitionBy=list(version.partition_by) or None)
        return replace(version, parts=[*version.parts, part_dir.name])

    def _commit(
        self, pending: TableVersion, operation: str, notes: dict | None
    ) -> DataFrame:
        version = replace(
            pending,
            number=len(self.version_numbers()),
            operation=operation,
            committed_at=datetime.now(timezone.utc).isoformat(),
            notes=notes or {},
        )
        self._note(version.number).write_text(json.dumps(asdict(version)))
        return self._resolved(version)

    def _resolved(self, version: TableVersion) -> DataFrame:
        base_df = self._scan(version, version.parts)
        if not version.changes:
            return base_df
        schema = f"{base_df.schema.toDDL()}, _kept boolean, _version int"
        join_key = F.struct(*version.key).alias("_key")
        changes = read_files(
            self.spark, self._paths(version.changes), "parquet", schema
        )
        unchanged = base_df.select("*", join_key).join(
            changes.select(join_key), "_key", "left_anti"
        )
        upserts = latest_per_key(changes, version.key, ["_version", "_kept"]).where(
            "_kept"
        )
        return unchanged.select(base_df.columns).union(upserts.select(base_df.columns))

    def _conformed(self, rows: DataFrame, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.name} has columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows if rows.columns == schema.names else rows.select(*schema.names)

    def _scan(self, version: TableVersion, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = self._paths(parts)
        if not (version.partition_by and paths):
            return read_files(self.spark, paths, version.file_format, schema)
        dfs = [
            read_partitioned(self.spark, path, version.file_format, schema)
            for path in paths
        ]
        return union_by_name(dfs).select(schema.names)

    def _paths(self, parts: Sequence[str]) -> list[str]:
        return [(self._data / part).path for part in parts]

    def _note(self, number: int) -> HadoopPath:
        return self._versions / f"{number:010d}.json"


class Lake:
    """A root directory for tables, landing zones, streaming checkpoints and saved models."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_defaults(spark)
        self.root = HadoopPath(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch storage for temporary results."""
        return cls(spark, get_scratch_dir(spark).unique_child("lake-").path)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"Not a table name: {name!r}")
        return Table(name, self.root / "tables" / name)

    def landing(self, name: str) -> HadoopPath:
        """Return the landing directory for the named source."""
        return self.root / "landing" / name

    def progress(self, name: str) -> HadoopPath:
        """Return the checkpoint directory for the named stream."""
        return self.root / "progress" / name

    def holds(self, *names: str) -> bool:
        """Return whether all of the named tables exist."""
        return all(self.table(name).exists() for name in names)

    def require(self, *names: str) -> list[DataFrame]:
        """Read the named tables, or raise `MissingInputError` listing all missing ones."""
        tables = [self.table(name) for name in names]
        missing = [table.name for table in tables if not table.exists()]
        if missing:
            raise MissingInputError(f"Missing tables: {', '.join(missing)}")
        return [table.read() for table in tables]

    def register_views(self) -> list[str]:
        """Register each table's latest version as a temp view and return the view names."""
        tables = [self.table(name) for name in (self.root / "tables").names()]
        existing_tables = [table for table in tables if table.exists()]
        for table in existing_tables:
            table.read().createOrReplaceTempView(table.name)
        return [table.name for table in existing_tables]
