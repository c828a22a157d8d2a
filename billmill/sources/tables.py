"""Parquet tables with atomic writes.

Spark's overwrite deletes the old rows before the new ones exist, and its append is not idempotent
on retry. Neither is safe for a ledger. Instead, each write is a regular Parquet write to a new
folder, committed by a small versioned manifest that lists the folders making up the table::

    ledger/data/_version=2/_attempt=5f3a.../part-00000-....parquet
    ledger/_manifests/0000000002.json

A read is a plain scan of those folders. A failed write leaves the table unchanged. This module never
deletes data; :meth:`Table.unused_folders` lists the folders that a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index
from pyspark.sql.types import StructType

from billmill.operators.joins import anti_join_history, join_lookup
from billmill.operators.places import (
    ROW_POSITION_COLUMNS,
    filter_by_position,
    with_places,
)
from billmill.schema import LONG, TEXT, create_empty_df, build_schema
from billmill.session import WIDE_ROW_SETTINGS, default_settings
from billmill.sources.files import Folder
from billmill.sources.layout import TableLayout

# A write that would exceed this many folders also compacts the smaller half of them.
MAX_FOLDERS = 16

# Internal columns hidden from readers: the partition columns in folder names, and each row's source file.
FOLDER_COLUMNS = build_schema(_version=LONG, _attempt=TEXT)
FILE_PATH_COLUMN = "_file_path"


class Batch(NamedTuple):
    """Idempotency key for a write. A table commits each batch number once per writer, in increasing order."""

    writer: str
    number: int


class StaleWriteError(RuntimeError):
    """The table changed after the rows being written were derived from it, so committing them would lose that update."""


@dataclass
class _Manifest:
    """A table snapshot: the data in ``adopted`` and ``folders``, excluding the files in ``rewritten``."""

    version: int = 0
    schema: dict | None = None
    layout: dict = field(default_factory=dict)
    adopted: str | None = None
    folders: list[str] = field(default_factory=list)
    rewritten: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    last_batch_folder: str | None = None
    notes: dict[str, int] = field(default_factory=dict)

    def start_over(self, *folders: str) -> None:
        self.adopted, self.folders, self.rewritten = None, list(folders), []

    def only(self, *folders: str) -> "_Manifest":
        return _Manifest(
            schema=self.schema, folders=list(folders), rewritten=self.rewritten
        )


class Table:
    """A versioned table at ``path``. If two writes run concurrently, the second to commit fails.

    With a ``schema``, written rows are conformed to it and a missing table reads as empty. Without
    one, the table uses the schema of the written data. Without a ``layout``, the existing layout is kept.
    A write can attach ``notes``, metadata about the table's rows that is valid until the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        layout: TableLayout | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self._declared = schema
        self._layout = layout
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._folder.exists(_get_manifest_path(1))

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.clear()

    def adopt(self, parquet_path: str) -> None:
        """Create the table over existing Parquet data if it does not exist. The data is never copied or modified."""
        if not self.exists():
            source_path = Folder(self.spark, str(parquet_path)).qualified_path()
            self._publish(
                _Manifest(
                    schema=self._schema(_Manifest()).jsonValue(), adopted=source_path
                )
            )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._rows(self._latest())

    def notes(self) -> dict[str, int]:
        """Return the metadata recorded by the latest write."""
        return self._latest().notes

    def append(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append rows and return them as stored.

        If ``batch`` is already committed, the write is skipped and the rows of the table's
        latest batch are returned, so that a job can resume that batch.
        """
        return self._stage(rows, batch, {})()

    def prepare_append(self, rows: DataFrame, **notes: int) -> Callable[[], DataFrame]:
        """Stage rows, invisible to readers. The returned function commits them and returns them as stored."""
        return self._stage(rows, None, notes)

    def append_missing(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Append the rows that match no existing row on ``key_columns`` and return them as stored."""
        return self.append(
            anti_join_history(rows, self.read(), key_columns) if self.exists() else rows
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the table with ``transform`` applied to its rows and return the result as stored."""
        manifest = self._latest()
        return self._replace(manifest, transform(self._rows(manifest)), {})

    def replace(self, rows: DataFrame, **notes: int) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored. They must not derive from a stale snapshot."""
        manifest = self._latest()
        if manifest.version:
            input_files = set(rows.inputFiles())
            current_files = set(self._rows(manifest).inputFiles())
            data_path = self._folder.uri().partition(":")[2] + "/data/"
            if (
                input_files & current_files
                or any(data_path in path for path in input_files)
            ) and not current_files <= input_files:
                raise StaleWriteError(
                    f"{self.path} was written to after these rows were read from it"
                )
        return self._replace(manifest, rows, notes)

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        manifest = self._latest()
        manifest.schema = self._schema(manifest).jsonValue()
        manifest.start_over()
        self._publish(manifest)

    def compact(self) -> None:
        """Rewrite the table as one folder of evenly sized files."""
        manifest = self._latest()
        self._replace(manifest, self._rows(manifest).hint("rebalance"), manifest.notes)

    def last_batch(self, writer: str) -> int:
        """Return the highest batch number committed by ``writer``, or -1 if there is none."""
        return self._latest().batches.get(writer, -1)

    def mark(self, batch: Batch) -> None:
        """Record an empty batch as committed."""
        self.create()
        self._publish(self._latest(), batch)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from overwrites and failed writes. Only readers of older snapshots may need them."""
        manifest = self._latest()
        written_folders = {
            f"{version}/{attempt}"
            for version in self._folder.names("data")
            if int(version.partition("=")[2]) <= manifest.version
            for attempt in self._folder.names(f"data/{version}")
        }
        referenced_folders = {*manifest.folders, manifest.last_batch_folder}
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(written_folders - referenced_folders)
        ]

    def _latest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_get_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            _Manifest(**json.loads(self._folder.read_text(_get_manifest_path(version))))
            if version
            else _Manifest()
        )

    def _schema(self, manifest: _Manifest) -> StructType:
        if self._declared is not None:
            return self._declared
        if manifest.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(manifest.schema)

    def _rows(self, manifest: _Manifest) -> DataFrame:
        return self._scan(manifest).drop(FILE_PATH_COLUMN)

    def _scan(self, manifest: _Manifest, placed: bool = False) -> DataFrame:
        """Read the rows with their source file path. Paths in the table's own folders start at the version number."""
        schema = self._schema(manifest)
        source_dfs = (
            [self.spark.read.schema(schema).parquet(manifest.adopted)]
            if manifest.adopted
            else []
        )
        if manifest.folders:
            reader = self.spark.read.schema(
                StructType(schema.fields + FOLDER_COLUMNS.fields)
            )
            folder_paths = (f"{self.path}/data/{folder}" for folder in manifest.folders)
            source_dfs.append(
                reader.option("basePath", f"{self.path}/data").parquet(*folder_paths)
            )
        columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
        file_path_expr = f"substring_index(_metadata.file_path, '/_version=', -1) AS {FILE_PATH_COLUMN}"
        if placed:
            source_dfs, columns = list(map(with_places, source_dfs)), [
                *columns,
                *ROW_POSITION_COLUMNS,
            ]
        source_dfs = [
            source_df.selectExpr(*columns, file_path_expr) for source_df in source_dfs
        ]
        df = (
            reduce(DataFrame.union, source_dfs)
            if source_dfs
            else create_empty_df(self.spark, schema).withColumn(
                FILE_PATH_COLUMN, lit("")
            )
        )
        return (
            df.filter(~col(FILE_PATH_COLUMN).isin(manifest.rewritten))
            if manifest.rewritten
            else df
        )

    def _stage(
        self,
        rows: DataFrame,
        batch: Batch | None,
        notes: dict[str, int],
        delete_existing: Callable[[_Manifest, DataFrame], None] | None = None,
    ) -> Callable[[], DataFrame]:
        manifest = self._latest()
        if batch is not None and batch.number <= manifest.batches.get(batch.writer, -1):
            return lambda: self._rows(manifest.only(manifest.last_batch_folder))
        folder = self._write(manifest, rows)
        staged_df = self._rows(manifest.only(folder))
        if delete_existing is not None and (manifest.adopted or manifest.folders):
            delete_existing(manifest, staged_df)
        if len(manifest.folders) >= MAX_FOLDERS:
            self._merge_small_folders(manifest)
        manifest.folders.append(folder)
        manifest.notes = notes
        if batch is not None:
            manifest.last_batch_folder = folder

        def commit() -> DataFrame:
            self._publish(manifest, batch)
            return staged_df

        return commit

    def _merge_small_folders(self, manifest: _Manifest) -> None:
        """Compact only the smaller folders, so a row is rewritten again only after the table has grown many times over."""
        folder_expr = concat(
            lit("_version="), substring_index(FILE_PATH_COLUMN, "/", 2)
        )
        row_counts = dict(
            self._scan(manifest.only(*manifest.folders))
            .groupBy(folder_expr)
            .count()
            .collect()
        )
        folders_by_size = sorted(
            manifest.folders, key=lambda name: -row_counts.get(name, 0)
        )
        large_folders = folders_by_size[: MAX_FOLDERS // 2]
        small_folders = folders_by_size[MAX_FOLDERS // 2 :]
        manifest.folders = [
            *large_folders,
            self._write(
                manifest, self._rows(manifest.only(*small_folders)).hint("rebalance")
            ),
        ]
        manifest.rewritten = [
            file
            for file in manifest.rewritten
            if not f"_version={file}".startswith(tuple(small_folders))
        ]

    def _replace(
        self, manifest: _Manifest, rows: DataFrame, notes: dict[str, int]
    ) -> DataFrame:
        manifest.start_over(self._write(manifest, rows))
        manifest.notes = notes
        self._publish(manifest)
        return self._rows(manifest)

    def _write(self, manifest: _Manifest, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder, record their schema and layout in the manifest, and return the folder."""
        if self._declared is not None:
            rows = rows.to(self._declared)
        layout = self._layout or TableLayout(**manifest.layout)
        folder = f"_version={manifest.version + 1}/_attempt={uuid.uuid4().hex}"
        with default_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
            layout.writer(rows).save(f"{self.path}/data/{folder}")
        column_types = {
            column.name: column.dataType for column in rows.schema.toNullable()
        }
        manifest.schema, manifest.layout = build_schema(
            **column_types
        ).jsonValue(), asdict(layout)
        return folder

    def _publish(self, manifest: _Manifest, batch: Batch | None = None) -> None:
        manifest.version += 1
        if batch is not None:
            manifest.batches[batch.writer] = batch.number
        try:
            self._folder.publish_text(
                _get_manifest_path(manifest.version), json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise StaleWriteError(
                f"another writer changed {self.path} during this write"
            ) from error


class KeyedTable(Table):
    """A table with upserts, which replace all existing rows for the incoming keys. Key matching is null-safe.

    An upsert scans the stored keys and rewrites only the files that contain a match (copy-on-write).
    The rows to retain are selected using only the key columns, so wide rows are not shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        layout: TableLayout | None = None,
    ):
        super().__init__(spark, path, schema, layout)
        self.keys = list(keys)

    def put(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        clearing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by key and return them as stored.

        Existing rows for the keys in ``clearing`` are deleted even if ``rows`` has no replacements for them.
        """

        def delete_matching_rows(manifest: _Manifest, staged_df: DataFrame) -> None:
            keys_df = staged_df.select(self.keys)
            keys_df = (
                keys_df
                if clearing is None
                else keys_df.union(clearing.select(self.keys))
            ).distinct()
            existing_df = self._scan(manifest, placed=True)
            matched_df = join_lookup(
                existing_df, keys_df, self.keys, "left_semi", null_is_key=True
            )
            if affected_files := [
                row[FILE_PATH_COLUMN]
                for row in matched_df.select(FILE_PATH_COLUMN).distinct().collect()
            ]:
                affected_df = existing_df.filter(
                    col(FILE_PATH_COLUMN).isin(affected_files)
                ).drop(FILE_PATH_COLUMN)
                retained_df = filter_by_position(
                    affected_df,
                    self.keys,
                    lambda df: join_lookup(
                        df, keys_df, self.keys, "left_anti", null_is_key=True
                    ),
                )
                manifest.folders.append(self._write(manifest, retained_df))
                manifest.rewritten = manifest.rewritten + affected_files

        return self._stage(rows, batch, {}, delete_matching_rows)()


def _get_manifest_path(version: int) -> str:
    return f"_manifests/{version:010d}.json"
