"""Readers for the input tables in a data folder. Their schemas are declared in :mod:`billmill.schema`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billmill.operators.partitions import ensure_parallelism
from billmill.schema import INPUT_TABLES, REPORT_SOURCE_FIELDS, require_columns
from billmill.sources.files import Folder
from billmill.sources.tables import Table


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a Parquet file, a Parquet folder, or a :class:`Table` managed by jobs."""
    return f"{data_dir}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return Folder(spark, str(data_dir)).exists(get_input_path(".", name))


def read_input(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema.

    Declared columns missing from the files are silently read as null. To fail instead, list them
    in ``required``: the stored schema is then validated and all missing columns are reported.
    """
    path = get_input_path(data_dir, name)
    table = Table(spark, path, INPUT_TABLES[name])
    if table.exists():
        return table.read()
    if required:
        require_columns(spark.read.parquet(path, recursiveFileLookup=True), required)
    return spark.read.schema(INPUT_TABLES[name]).parquet(path, recursiveFileLookup=True)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, name) for name in names]


def read_full_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract lines for a job that rewrites all their columns, validating that the report fields exist.

    Wide rows cost far more to write than to read, so a small table is repartitioned to use all cores.
    """
    return ensure_parallelism(
        read_input(spark, data_dir, "extract_lines", REPORT_SOURCE_FIELDS),
        "file_id",
        "row_no",
    )


def read_full_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the inbox's files and their lines, using :func:`read_full_extract_lines` for the lines."""
    return read_input(spark, data_dir, "extract_files"), read_full_extract_lines(
        spark, data_dir
    )
