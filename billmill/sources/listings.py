"""Expose file system folders as DataFrames: the report share, the client archive and the workbook landing folder.

Spark's file listing skips empty files and names starting with ``_`` or a dot, but some clients have
such names. The folders are therefore distributed across tasks, which list and read them directly.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    nullif,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, StructType

from billmill.functions.paths import WORKBOOK_SUFFIX
from billmill.operators.numbering import number_lines
from billmill.operators.partitions import repartition_by_keys
from billmill.operators.sheets import ORDER_REPORT_SHEET, report_lines
from billmill.schema import LONG, TEXT, TIME, build_schema
from billmill.sources.files import Folder, get_executor_file_system
from billmill.sources.workbook_reader import read_workbooks
from billmill.workspace import (
    materialize,
    materialize_with_metrics,
    ship_code_to_executors,
)

LISTING_SCHEMA = build_schema(
    folder=TEXT,
    file_name=TEXT,
    is_folder=BooleanType(),
    size_bytes=LONG,
    changed_ms=LONG,
)

# Outdated files are not deleted but moved to this subfolder, with its name as their extension.
SUPERSEDED_FOLDER = "superseded"


def list_folders(root: str, folders_df: DataFrame) -> DataFrame:
    """List the files and subfolders of each ``folder``, relative to ``root``. Missing folders produce no rows."""

    def list_entries(fs: FileSystem, base_path: str, row: dict) -> Iterator[dict]:
        for entry in fs.get_file_info(
            FileSelector(posixpath.join(base_path, row["folder"]), allow_not_found=True)
        ):
            metadata = (
                entry.base_name,
                entry.type == FileType.Directory,
                entry.size,
                (entry.mtime_ns or 0) // 10**6,
            )
            yield dict(zip(LISTING_SCHEMA.names, (row["folder"], *metadata)))

    listing_df = _flat_map_with_file_system(
        root,
        repartition_by_keys(folders_df.select("folder"), "folder").distinct(),
        list_entries,
        LISTING_SCHEMA,
        4096,
    )
    return listing_df.withColumn(
        "modified_at", timestamp_millis("changed_ms").cast(TIME)
    )


def list_share(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` breadth-first as a ``share_files`` table, without opening them.

    File systems do not expose creation times, so ``created_at`` is set to the modification time.
    """
    relative_path = concat_ws("/", nullif("folder", lit("")), "file_name")
    level_dfs = []
    folders_df = _create_root_df(spark, root)
    has_subfolders = True
    while has_subfolders:
        level_df, metrics = materialize_with_metrics(
            list_folders(root, folders_df), "listing", folders=count_if("is_folder")
        )
        level_dfs.append(level_df.where("NOT is_folder"))
        folders_df = level_df.where("is_folder").select(relative_path.alias("folder"))
        has_subfolders = metrics["folders"]
    timestamp_columns = col("modified_at").alias("created_at"), "modified_at"
    files_df = reduce(DataFrame.union, level_dfs)
    return files_df.select(
        xxhash64(relative_path).alias("share_id"),
        "folder",
        "file_name",
        "size_bytes",
        *timestamp_columns,
    )


def list_client_folders(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the ``folder_name`` of each folder currently in the client archive."""
    folders_df = list_folders(archive_path, _create_root_df(spark, archive_path)).where(
        "is_folder"
    )
    return materialize(
        folders_df.select(col("file_name").alias("folder_name")), "client-folders"
    )


def read_report_lines(root: str, reports_df: DataFrame) -> DataFrame:
    """Read the files in ``reports_df``, a subset of :func:`list_share` rows, into a ``report_lines`` table.

    Columns are matched by header, and missing columns are null. Files that are unreadable or
    have no detail sheet produce no lines.
    """
    workbooks_df = reports_df.where(col("file_name").endswith(WORKBOOK_SUFFIX))
    files_df = _with_content(
        root,
        workbooks_df.select(
            col("share_id").alias("workbook_id"), "folder", "file_name"
        ),
    )
    return report_lines(
        read_workbooks(files_df, [ORDER_REPORT_SHEET.name]).rows, respell_numbers=True
    )


def read_new_workbooks(
    spark: SparkSession, folder: str, known_files_df: DataFrame
) -> DataFrame:
    """Read files not yet in ``known_files_df`` (an ``extract_files`` table) into a ``mailed_workbooks`` table.

    Files are matched on name and modification time. Only new ones are read, with ids in time order after the known ids.
    """
    files_df = list_folders(folder, _create_root_df(spark, folder)).where(
        "NOT is_folder"
    )
    files_df = files_df.withColumnRenamed("modified_at", "received_at").withColumn(
        "row_no", F.hash("file_name")
    )
    new_files_df = materialize(
        files_df.join(known_files_df, ["file_name", "received_at"], "left_anti"),
        "arrivals",
    )
    max_id = known_files_df.agg(F.max("file_id")).first()[0] or 0
    numbered_df = number_lines(new_files_df, "changed_ms", "arrival").select(
        (col("arrival") + max_id).alias("workbook_id"),
        "folder",
        "file_name",
        "received_at",
    )
    return _with_content(folder, materialize(numbered_df, "arrivals")).drop("folder")


def move_to_superseded(root: str, outdated_df: DataFrame) -> None:
    """Move each ``file_name`` to the ``superseded`` subfolder of its ``folder``, renaming it so that jobs ignore it."""

    def move_file(fs: FileSystem, base_path: str, row: dict) -> Iterator[dict]:
        folder = posixpath.join(base_path, row["folder"])
        # On a task retry, the file may already have been moved.
        if fs.get_file_info(f"{folder}/{row['file_name']}").is_file:
            target_name = f"{SUPERSEDED_FOLDER}/{row['file_name'][:50]}.{uuid.uuid4().hex[:8]}.{SUPERSEDED_FOLDER}"
            fs.create_dir(f"{folder}/{SUPERSEDED_FOLDER}")
            fs.move(f"{folder}/{row['file_name']}", f"{folder}/{target_name}")
            yield row

    files_df = repartition_by_keys(
        outdated_df.select("folder", "file_name"), "folder", "file_name"
    )
    materialize(
        _flat_map_with_file_system(root, files_df, move_file, files_df.schema, 4096),
        SUPERSEDED_FOLDER,
    )


def _create_root_df(spark: SparkSession, root: str) -> DataFrame:
    """Return a single ``folder`` row for the root. Fails if it is missing, so a mistyped path is not read as empty."""
    if not Folder(spark, root).exists("."):
        raise FileNotFoundError(f"no folder at {root}")
    return spark.range(1, numPartitions=1).select(lit("").alias("folder"))


def _with_content(root: str, files_df: DataFrame) -> DataFrame:
    """Add each file's ``content``, which is null if the file no longer exists or permission is denied."""

    def read_file(fs: FileSystem, base_path: str, row: dict) -> list[dict]:
        try:
            with fs.open_input_file(
                posixpath.join(base_path, row["folder"], row["file_name"])
            ) as stream:
                return [row | {"content": stream.read()}]
        except (FileNotFoundError, PermissionError):
            return [row]

    schema = StructType(
        files_df.schema.fields + build_schema(content=BinaryType()).fields
    )
    return _flat_map_with_file_system(
        root,
        repartition_by_keys(files_df, "folder", "file_name"),
        read_file,
        schema,
        16,
    )


def _flat_map_with_file_system(
    root: str,
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    schema: StructType,
    batch_size: int,
) -> DataFrame:
    """Flat-map ``func(fs, base_path, row)`` over ``df``, where ``base_path`` is the path of ``root`` on ``fs``."""
    uri = Folder(df.sparkSession, root).uri()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_executor_file_system(uri)
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(fs, base_path, row)
        )
        for chunk in batched(results, batch_size):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    ship_code_to_executors()
    return df.mapInArrow(map_batches, schema)
