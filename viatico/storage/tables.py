"""Versioned tables with atomic commits and snapshot isolation for readers.

``mode("overwrite")`` deletes before it writes, so a rejected or interrupted load would lose the
table. Instead, Spark writes to a new directory, and the write is then committed by creating a numbered
manifest that lists the table's current data directories::

    datos_integrados/
        _versions/0000000001.json
        _versions/0000000002.json     <- current
        rows-5f0c.../part-*.parquet
        rows-a91e.../part-*.parquet

Appends and patches are compacted into larger directories as they accumulate, so both the number of directories
in a manifest and the number of times a row is rewritten grow logarithmically.

Committed data is never moved or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from viatico.operators.columns import conform_to_schema
from viatico.operators.ranking import latest_per_key
from viatico.schemas import FLAG, INTEGER, struct_of
from viatico.session import create_local_df
from viatico.storage.filesystem import HadoopPath, ManagedFolder

DELETED_COLUMN = "_deleted"
_FOLDER_PREFIX = "rows"
_PATCH_FIELDS = struct_of(_deleted=FLAG, _version=INTEGER).fields

# Minimum number of directories that must be eligible by size before compaction runs.
COMPACTION_THRESHOLD = 8

CommitMetadata = Mapping[str, object]
WriteValidator = Callable[[DataFrame], CommitMetadata | None]


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a committed table version. Version 0 is the empty state before the first write."""

    number: int = 0
    schema: dict | None = None
    file_format: str = "parquet"
    key: Sequence[str] = ()
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)


class Table:
    """A versioned table stored at a path.

    If ``schema`` is set, writes are conformed to it by column name and the table reads as empty before its
    first write. If ``group_by`` is set, the table is partitioned by that column and each partition can be
    overwritten independently. ``notes`` is metadata committed atomically with a write; jobs use it to track
    which input they have already applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        group_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.group_by = group_by
        self._root = HadoopPath(spark, path)
        self._versions = self._root / "_versions"
        self._last_seen = 0
        self.path = str(self._root)

    def report(self, name: str) -> Table:
        """Return a report table, stored under this table's path, where jobs record skipped or quarantined input."""
        return Table(self.spark, f"{self.path}/reports/{name}")

    def version(self, version_number: int | None = None) -> TableVersion:
        """Return the manifest of the given version, defaulting to the current one."""
        version_number = version_number or self._current_number()
        return (
            TableVersion(
                **json.loads(
                    (self._versions / _version_file_name(version_number)).read_text()
                )
            )
            if version_number
            else TableVersion()
        )

    def exists(self) -> bool:
        return self._versions.has_child(_version_file_name(1))

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one. Later writes do not affect the result."""
        return self._read_version(self.version(version_number))

    def read_groups(self, partition_values: Collection[int]) -> DataFrame:
        """Read the given integer partitions of the current version. Other partitions are pruned before file listing."""
        current = self.version()
        selected_values = set(map(str, partition_values))
        folders = [
            name
            for name in current.folders
            if _parse_partition_value(name) in selected_values
        ]
        return self._scan(
            folders, StructType.fromJson(current.schema), current.file_format
        )

    def folders(self) -> list[str]:
        """Return the full paths of the directories referenced by the current version."""
        current = self.version()
        return self._paths([*current.folders, *current.patches])

    def unused_folders(self) -> list[str]:
        """Return directories left by older versions or interrupted writes, for the owner's retention policy."""
        referenced_paths = self.folders()
        all_paths = self._paths(
            [name for name in self._root.children() if name.startswith(_FOLDER_PREFIX)]
        )
        return [
            path
            for path in all_paths
            if not any(folder.startswith(path) for folder in referenced_paths)
        ]

    def start_from(self, path: str) -> None:
        """Initialize this table as a shallow clone of another table or a Parquet dataset, without copying files."""
        source = Table(self.spark, path)
        source_version = source.version()
        df = self._conform(read_table(self.spark, path))
        folders = (
            source._paths(source_version.folders)
            if source_version.number
            else [source.path]
        )
        patches = source._paths(source_version.patches)
        self._publish(
            TableVersion(
                1,
                df.schema.jsonValue(),
                source_version.file_format,
                source_version.key,
                folders,
                patches,
            )
        )

    def replace(
        self,
        df: DataFrame,
        check: WriteValidator | None = None,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows, read back from storage.

        ``check`` validates the written rows before the commit. It can raise to abort the write, and any
        metadata it returns is merged into ``notes``.
        """
        current, df = self.version(), self._conform(df)
        folder = self._write(df)
        written_df = self._scan(self._parts(folder), df.schema, self.file_format)
        with folder.removed_on_error():
            validation_metadata = check(written_df) if check else None
        self._commit(
            current,
            df.schema,
            {**(notes or {}), **(validation_metadata or {})},
            folders=self._parts(folder),
        )
        return written_df

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows, matching columns by name. Missing columns become null; an unknown column fails the write."""
        current = self.version()
        df = (
            conform_to_schema(df, StructType.fromJson(current.schema))
            if current.schema
            else self._conform(df)
        )
        if current.patches:
            raise ValueError(f"{self.path} is maintained by key; use upsert")
        new_folders = self._parts(self._write(df))
        folders = [*current.folders, *new_folders]
        by_partition = [
            [
                name
                for name in folders
                if _parse_partition_value(name) == _parse_partition_value(new)
            ]
            for new in new_folders
        ]
        if to_compact := [
            name for names in by_partition for name in self._worth_merging(names)
        ]:
            compacted_folder = self._write(
                self._scan(to_compact, df.schema, self.file_format).hint("rebalance")
            )
            folders = [
                *(name for name in folders if name not in to_compact),
                *self._parts(compacted_folder),
            ]
        self._commit(current, df.schema, notes, folders=folders)

    def note(self, notes: CommitMetadata) -> None:
        """Commit a metadata-only version that replaces ``notes`` and leaves the data unchanged."""
        current = self.version()
        self._publish(
            TableVersion(
                **{**asdict(current), "number": current.number + 1, "notes": notes}
            )
        )

    def replace_groups(self, df: DataFrame) -> None:
        """Atomically overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        current, df = self.version(), self._conform(df)
        if not (self.group_by and all(map(_parse_partition_value, current.folders))):
            raise ValueError(f"{self.path} is not written group by group")
        new_folders = self._parts(self._write(df))
        retained_folders = [
            name
            for name in current.folders
            if _parse_partition_value(name)
            not in map(_parse_partition_value, new_folders)
        ]
        self._commit(
            current, df.schema, current.notes, folders=[*retained_folders, *new_folders]
        )

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Insert or update one row per non-null key, or delete the key where ``DELETED_COLUMN`` is true.

        Changes are written as a merge-on-read patch, so the cost is proportional to the size of the change. The table
        is fully rewritten only once its patches are as large as its base data. Returns the upserted rows, without deletes.
        """
        current = self.version()
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        if not current.number:
            return self.replace(
                df.filter(~is_deleted).drop(DELETED_COLUMN), notes=notes
            )
        schema = StructType.fromJson(current.schema)
        notes = notes or current.notes
        patch_df = df.withColumns(
            {DELETED_COLUMN: is_deleted, "_version": lit(current.number + 1)}
        )
        patch = self._write(conform_to_schema(patch_df, _patch_schema(schema))).name
        folders = current.folders
        patches = [*current.patches, patch]
        if to_compact := self._worth_merging(patches):
            if sum(self._sizes(patches)) >= sum(self._sizes(folders)):
                patched_version = TableVersion(
                    current.number,
                    current.schema,
                    self.file_format,
                    key_cols,
                    folders,
                    patches,
                )
                folders = self._parts(
                    self._write(self._read_version(patched_version).hint("rebalance"))
                )
                patches = []
            else:
                latest_df = latest_per_key(
                    self._scan(to_compact, _patch_schema(schema), self.file_format),
                    key_cols,
                    ["_version"],
                )
                patches = [*patches[: -len(to_compact)], self._write(latest_df).name]
        self._commit(
            current, schema, notes, key=key_cols, folders=folders, patches=patches
        )
        written_df = self._scan([patch], _patch_schema(schema), self.file_format)
        return written_df.filter(~col(DELETED_COLUMN)).select(schema.names)

    def _current_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        step = 1
        while step:
            if self._versions.has_child(
                _version_file_name(candidate := self._last_seen + step)
            ):
                self._last_seen, step = candidate, 2 * step
            else:
                step //= 2
        return self._last_seen

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [HadoopPath(self.spark, path).size() for path in self._paths(folders)]

    def _worth_merging(self, folders: Sequence[str]) -> Sequence[str]:
        """Return the trailing directories to compact, starting at the first that is no larger than all later ones combined.

        The result is empty if fewer than ``COMPACTION_THRESHOLD`` directories qualify.
        """
        sizes = self._sizes(folders) if len(folders) >= COMPACTION_THRESHOLD else []
        start_indices = (
            i
            for i in range(len(sizes) - COMPACTION_THRESHOLD + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        )
        return folders[next(start_indices, len(folders)) :]

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema) if self.schema else df

    def _paths(self, folders: Sequence[str]) -> list[str]:
        """Resolve manifest entries to full paths. Owned entries are relative so the table can be moved; shared ones are absolute."""
        return [
            f"{self.path}/{name}" if name.startswith(_FOLDER_PREFIX) else name
            for name in folders
        ]

    def _scan(
        self, folders: Sequence[str], schema: StructType, file_format: str
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            self._paths(folders), file_format, schema, mode="FAILFAST"
        )

    def _read_version(self, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema) if version.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        base_df = self._scan(version.folders, schema, version.file_format)
        if not version.patches:
            return base_df
        key_cols = list(version.key)
        patches_df = self._scan(
            version.patches, _patch_schema(schema), version.file_format
        )
        latest_df = (
            latest_per_key(patches_df, key_cols, ["_version"])
            if len(version.patches) > 1
            else patches_df
        )
        unchanged_df = base_df.join(
            patches_df.select(key_cols), key_cols, "left_anti"
        ).select(schema.names)
        return unchanged_df.unionByName(
            latest_df.filter(~col(DELETED_COLUMN)).select(schema.names)
        )

    def _write(self, df: DataFrame) -> ManagedFolder:
        partition_cols = {"group": col(self.group_by)} if self.group_by else {}
        writer = (
            df.withColumns(partition_cols).write.partitionBy(*partition_cols)
            if partition_cols
            else df.write
        )
        folder = ManagedFolder(self.spark, self._root, _FOLDER_PREFIX)
        with folder.removed_on_error():
            writer.save(str(folder), self.file_format, ignoreNullFields=False)
        return folder

    def _parts(self, folder: ManagedFolder) -> list[str]:
        """Return the manifest entries for a written directory: one per partition, or the directory itself if unpartitioned."""
        if not self.group_by:
            return [folder.name]
        return list(
            filter(
                _parse_partition_value,
                (f"{folder.name}/{name}" for name in folder.children()),
            )
        )

    def _commit(
        self,
        current: TableVersion,
        schema: StructType,
        notes: CommitMetadata | None,
        **layout,
    ) -> None:
        self._publish(
            TableVersion(
                current.number + 1,
                schema.jsonValue(),
                self.file_format,
                notes=notes or {},
                **layout,
            )
        )

    def _publish(self, version: TableVersion) -> None:
        (self._versions / _version_file_name(version.number)).create_text(
            json.dumps(asdict(version))
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the ``Table`` at ``path``, falling back to plain Parquet if there is none."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(str(path))


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/group=")[2]


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _patch_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, *_PATCH_FIELDS])
