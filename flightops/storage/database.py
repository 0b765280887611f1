"""A directory of Parquet tables with atomic multi-table transactions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from flightops.airport import SCHEMA
from flightops.schema import Schema, schema_from_json, schema_to_json
from flightops.storage import files
from flightops.storage.layout import VERSION, WRITE, TableLayout
from flightops.storage.scratch import PARQUET_CODEC
from flightops.storage.versions import ConcurrentWriteError, VersionLog

Tables = Mapping[str, DataFrame]
Transform = Callable[[DataFrame], DataFrame]

SMALL_FILE_BYTES = 16 * 1024 * 1024
# Patches are merged into the base files once they reach this fraction of their size, which bounds write amplification.
COMPACTION_RATIO = 0.1

_SCHEMA_FILE = "_schema.json"


class Snapshot(Mapping[str, DataFrame]):
    """The tables at a given version, keyed by name. ``progress`` holds the metadata jobs committed with their writes."""

    def __init__(
        self,
        spark: SparkSession,
        schema: Schema,
        version: int,
        layouts: dict[str, TableLayout],
        progress: dict[str, Any],
    ):
        self.spark = spark
        self.schema = schema
        self.version = version
        self.layouts = layouts
        self.progress = progress
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        # Reuse the DataFrame: opening a table lists its files, which is slow for large tables.
        if table not in self._opened:
            self._opened[table] = self.layouts[table].read(self.spark)
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in self.layouts

    def __iter__(self) -> Iterator[str]:
        return iter(self.layouts)

    def __len__(self) -> int:
        return len(self.layouts)


class Transaction:
    """Staged writes that become visible when ``Database.transaction`` commits. ``before`` is the base snapshot."""

    def __init__(self, root: str, before: Snapshot):
        self.before = before
        self.layouts = dict(before.layouts)
        self.progress = dict(before.progress)
        self._root = root
        self._spark = before.spark
        self._version = before.version + 1

    @property
    def after(self) -> Snapshot:
        """A snapshot that includes the writes staged so far."""
        return Snapshot(
            self._spark,
            self.before.schema,
            self._version,
            dict(self.layouts),
            self.progress,
        )

    def append(
        self, table: str, df: DataFrame, partitioned_by: Sequence[str] = ()
    ) -> None:
        """Append rows without rewriting existing files. ``partitioned_by`` applies only when creating the table."""
        layout = self._layout(
            table, replace(TableLayout.like(df), partitioned_by=partitioned_by)
        )
        self.layouts[table] = replace(
            layout, paths=[*layout.paths, self._write(table, layout, df)]
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        layout = self._layout(table, TableLayout.like(df))
        self.layouts[table] = replace(
            layout, paths=[self._write(table, layout, df)], patches=()
        )

    def update(
        self,
        table: str,
        keys_df: DataFrame,
        transform: Transform,
        prefilter: Transform = lambda df: df,
    ) -> None:
        """Rewrite the files containing a key in ``keys_df``, applying ``transform`` to all their rows (copy-on-write).

        The file lookup scans only the key columns, so full rows are read only from matching files. ``prefilter``
        runs before that lookup and may drop rows that match none of the keys.
        """
        self._fold_patches(table)
        layout = self._layout(table)
        if not layout.paths:
            return
        matched_files = _find_files_with_keys(
            layout.scan(self._spark, "file_path"), keys_df, prefilter
        )
        if matched_files:
            updated_df = transform(
                replace(layout, paths=sorted(matched_files)).scan(self._spark)
            )
            self.layouts[table] = self._rewritten(
                table, layout, matched_files, updated_df
            )

    def delete(self, table: str, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in ``keys_df``."""
        self.update(
            table, keys_df, lambda df: df.join(keys_df, keys_df.columns, "left_anti")
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert ``df``, deleting existing rows with the same key or, if given, with a key in ``replacing`` instead."""
        self.layouts[table] = layout = self._layout(table, TableLayout.like(df))
        new_path = self._write(table, layout, df)
        if replacing is None:
            # Reading the rows back gives Spark accurate size statistics, so it broadcasts only a small key set.
            replacing = replace(layout, paths=[new_path]).scan(self._spark)
        self.delete(table, replacing.select(*key_columns))
        self.layouts[table] = replace(
            self.layouts[table], paths=[*self.layouts[table].paths, new_path]
        )

    def patch(self, table: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert with merge-on-read, for small, frequent changes: only ``df`` is written, and readers merge it in.

        A transaction may patch each table only once. ``compact`` merges patches into the base files.
        """
        layout = self._layout(table, TableLayout.like(df))
        patch_path = self._write(
            table, layout.patch_layout, df.withColumn(VERSION, lit(self._version))
        )
        self.layouts[table] = replace(
            layout, key=key_columns, patches=[*layout.patches, patch_path]
        )

    def compact(self, table: str, smaller_than: int = SMALL_FILE_BYTES) -> None:
        """Merge patches into the base files once they grow large, and compact small files left by frequent writes."""
        layout = self.layouts[table]
        if layout.patches and self._bytes(
            layout.patches
        ) >= COMPACTION_RATIO * self._bytes(layout.paths):
            self._fold_patches(table)
        layout = self._layout(table)
        if layout.patches:
            compacted_patches = self._without_small_files(
                table, layout.patch_layout, smaller_than
            )
            self.layouts[table] = replace(layout, patches=compacted_patches.paths)
        else:
            self.layouts[table] = self._without_small_files(table, layout, smaller_than)

    def written_tables(self) -> list[str]:
        """Return the names of the tables modified so far in this transaction."""
        return [
            table
            for table, layout in self.layouts.items()
            if layout != self.before.layouts.get(table)
        ]

    def _layout(self, table: str, default: TableLayout | None = None) -> TableLayout:
        """Return the table's layout, inferring a plain directory's partition columns on its first write."""
        layout = self.layouts.get(table, default)
        if len(layout.paths) == 1 and not layout.partitioned_by:
            return replace(
                layout,
                partitioned_by=files.partition_columns(self._spark, layout.paths[0]),
            )
        return layout

    def _fold_patches(self, table: str) -> None:
        layout = self.layouts[table]
        if layout.patches:
            self.layouts[table] = replace(layout, patches=())
            self.upsert(table, layout.latest_patches(self._spark), layout.key)

    def _without_small_files(
        self, table: str, layout: TableLayout, smaller_than: int
    ) -> TableLayout:
        small_files_df = layout.scan(self._spark, "file_path", "file_size").filter(
            col("file_size") < smaller_than
        )
        return self._rewritten(
            table,
            layout,
            _collect_file_paths(small_files_df),
            small_files_df.hint("rebalance"),
        )

    def _rewritten(
        self, table: str, layout: TableLayout, removed_files: set[str], df: DataFrame
    ) -> TableLayout:
        """Replace ``removed_files`` with ``df``. Only directories that lose a file are expanded into file paths."""
        parent_dirs = {
            parent for file in removed_files for parent in PurePosixPath(file).parents
        }
        expanded_dirs = {
            path for path in layout.paths if PurePosixPath(path) in parent_dirs
        }
        expanded_files = map(
            files.path_of,
            replace(layout, paths=sorted(expanded_dirs)).read(self._spark).inputFiles(),
        )
        retained_paths = sorted(
            {*layout.paths, *expanded_files} - expanded_dirs - removed_files
        )
        return replace(layout, paths=[*retained_paths, self._write(table, layout, df)])

    def _write(self, table: str, layout: TableLayout, df: DataFrame) -> str:
        dir_name = files.unique_name(f"v{self._version}")
        schema = StructType.fromDDL(layout.ddl)
        output_df = df.select(*schema.names).to(schema)
        if layout.partitioned_by:
            dir_name = f"{WRITE}={dir_name}"
            output_df = output_df.hint("rebalance", *map(col, layout.partitioned_by))
        output_dir = f"{self._root}/{table}/{dir_name}"
        output_df.write.option("compression", PARQUET_CODEC).partitionBy(
            *layout.partitioned_by
        ).parquet(output_dir)
        return output_dir

    def _bytes(self, paths: Sequence[str]) -> int:
        return sum(files.total_bytes(self._spark, path) for path in paths)


def _collect_file_paths(df: DataFrame) -> set[str]:
    """Collect the distinct ``file_path`` values. The result is no larger than the file listing Spark already holds."""
    return {
        files.path_of(uri) for (uri,) in df.select("file_path").distinct().collect()
    }


def _find_files_with_keys(
    df: DataFrame, keys_df: DataFrame, prefilter: Transform
) -> set[str]:
    """Return the files containing any of the keys. Paths are much longer than keys, so the join carries only their hash."""
    path_hash = xxhash64("file_path")
    matched_df = (
        prefilter(df)
        .select(*keys_df.columns, path_hash.alias("_file"))
        .join(keys_df, keys_df.columns, "left_semi")
    )
    paths_df = df.select("file_path").distinct().withColumn("_file", path_hash)
    return _collect_file_paths(
        paths_df.join(matched_df.select("_file").distinct(), "_file")
    )


class Database:
    """A versioned collection of tables under ``root``.

    A plain directory of ``<table>.parquet`` is version 0, and a declared table without a file is empty. Tables are
    declared in the directory's ``_schema.json``, defaulting to the airport schema. Each transaction writes new
    directories and commits the next version. Transactions may run concurrently if they write different tables, but a
    job that deletes rows should run alone: another job may have just validated a foreign key against one of them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: Schema | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._versions = VersionLog(spark, self.root)
        if not files.exists(spark, self.root):
            raise FileNotFoundError(f"no database at {root}")
        schema_path = f"{self.root}/{_SCHEMA_FILE}"
        if schema is None and files.exists(spark, schema_path):
            schema = schema_from_json(files.read_bytes(spark, schema_path))
        self.schema = schema or SCHEMA

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, schema: Schema = SCHEMA
    ) -> Database:
        """Open the database at ``root``, creating an empty one if the directory does not exist.

        A ``schema`` other than the default airport schema is persisted, unless the database already has a schema file.
        """
        files.make_folder(spark, root)
        if schema is not SCHEMA and not files.exists(spark, f"{root}/{_SCHEMA_FILE}"):
            files.write_bytes(
                spark, f"{root}/{_SCHEMA_FILE}", schema_to_json(schema).encode()
            )
        return cls(spark, root)

    def branch(self, root: str) -> Database:
        """Create a shallow clone at ``root`` that references this database's current files and never modifies them."""
        VersionLog(self.spark, root).add(
            1,
            _build_manifest(
                files.qualify_path(self.spark, root), self.snapshot().layouts, {}
            ),
        )
        return Database.create(self.spark, root, self.schema)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        version, manifest = self._versions.latest()
        layouts = {name: TableLayout(spec.ddl) for name, spec in self.schema.items()}
        if manifest:
            for name, entry in manifest["tables"].items():
                layouts[name] = TableLayout(**entry).with_paths(self._absolute)
        else:
            for name, path in self._plain_tables().items():
                if name in self.schema:
                    layouts[name] = TableLayout(self.schema[name].ddl, [path])
        return Snapshot(
            self.spark,
            self.schema,
            version,
            layouts,
            manifest["progress"] if manifest else {},
        )

    def discover(self) -> Snapshot:
        """Return the latest snapshot, including any undeclared ``<table>.parquet`` in the root directory."""
        snapshot = self.snapshot()
        for name, path in self._plain_tables().items():
            if name not in snapshot:
                snapshot.layouts[name] = TableLayout.like(
                    self.spark.read.parquet(path), [path]
                )
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically as one version. Nothing is committed if the block raises."""
        txn = Transaction(self.root, self.snapshot())
        yield txn
        base = latest = txn.before
        if not txn.written_tables() and txn.progress == base.progress:
            return
        while True:
            layouts = _rebase_changes(base.layouts, txn.layouts, latest.layouts)
            progress = _rebase_changes(base.progress, txn.progress, latest.progress)
            try:
                self._versions.add(
                    latest.version + 1, _build_manifest(self.root, layouts, progress)
                )
                return
            except ConcurrentWriteError:
                latest = self.snapshot()

    def unused_files(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of data files not referenced by the latest version.

        They belong to earlier versions, or to jobs that failed or are still running. No files are deleted.
        """
        snapshot = self.snapshot()
        names = (
            name
            for name in files.list_folder(self.spark, self.root)
            if name.removesuffix(".parquet") in snapshot
        )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        all_files_df = reader.load([f"{self.root}/{name}" for name in names])
        referenced_df = reader.load(
            [
                path
                for layout in snapshot.layouts.values()
                for path in (*layout.paths, *layout.patches)
            ]
        )
        return all_files_df.join(referenced_df, "path", "left_anti").select(
            "path", "length", "modificationTime"
        )

    def _absolute(self, path: str) -> str:
        return path if urlsplit(path).scheme else f"{self.root}/{path}"

    def _plain_tables(self) -> dict[str, str]:
        names = (
            name
            for name in files.list_folder(self.spark, self.root)
            if name.endswith(".parquet")
        )
        return {name.removesuffix(".parquet"): f"{self.root}/{name}" for name in names}


def _rebase_changes(before: dict, after: dict, latest: dict) -> dict:
    """Apply the changes from ``before`` to ``after`` onto ``latest``, raising if another job changed the same entries."""
    changes = {
        name: value for name, value in after.items() if value != before.get(name)
    }
    conflicts = [name for name in changes if latest.get(name) != before.get(name)]
    if conflicts:
        raise ConcurrentWriteError(
            f"changed by another job meanwhile: {', '.join(conflicts)}"
        )
    return latest | changes


def _build_manifest(
    root: str, layouts: Mapping[str, TableLayout], progress: Mapping[str, Any]
) -> dict:
    """Build a version manifest. Paths under ``root`` are stored relative to it, so the database can be moved or copied."""
    tables = {
        name: asdict(layout.with_paths(lambda path: path.removeprefix(f"{root}/")))
        for name, layout in layouts.items()
    }
    return {"tables": tables, "progress": progress}


def open_tables(spark: SparkSession, root: str) -> Snapshot:
    """Return a read-only snapshot of the current airport tables under ``root``."""
    return Database(spark, root).snapshot()
