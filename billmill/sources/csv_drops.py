"""Read and write CSV extracts: UTF-8, one header row, and embedded quotes escaped by doubling.

An unquoted empty field is null, and a quoted empty field is an empty string.
"""

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    ltrim,
    when,
)
from pyspark.sql.types import StructType

from billmill.functions.paths import is_data_file
from billmill.operators.joins import join_lookup
from billmill.schema import EXTRACT_LINES, TEXT, build_schema
from billmill.workspace import materialize, materialize_with_metrics

DEFAULT_CSV_OPTIONS = {"encoding": "UTF-8", "escape": '"'}
CORRUPT_RECORD_COLUMN = "malformed_record"

log = logging.getLogger(__name__)


class CsvReadResult(NamedTuple):
    """The valid ``lines`` from a CSV folder, plus the file name, ``reason`` and text of each malformed record."""

    lines: DataFrame
    malformed: DataFrame
    malformed_count: int


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a CSV writer whose output round-trips losslessly through :func:`read_csv_drops`."""
    writer = df.write.format("csv").options(
        **DEFAULT_CSV_OPTIONS, header=True, lineSep="\n"
    )
    return writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_drops(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType = EXTRACT_LINES,
    required: Sequence[str] = (),
    **csv_options: str
) -> CsvReadResult:
    """Read the ``.csv`` files in ``inbox_dir``, skipping lock files; ``csv_options`` overrides options such as ``sep``.

    Supports LF and CRLF. A file whose header does not match the schema's column names and order is rejected entirely
    as ``wrong_captions``; a record that violates the schema or lacks a ``required`` value is a ``bad_record``.

    Files are parsed once with all columns, because column pruning would hide errors in the pruned
    columns. Values may contain line breaks, so files are not splittable and each is read by a single task.
    """
    records_df = (
        spark.read.schema(
            build_schema(**dict.fromkeys([*schema.names, CORRUPT_RECORD_COLUMN], TEXT))
        )
        .options(
            **(DEFAULT_CSV_OPTIONS | csv_options),
            multiLine=True,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
        # Use a null sentinel that appears in no file; otherwise Spark also reads quoted empty strings as null.
        .options(nullValue=uuid.uuid4().hex, pathGlobFilter="*.csv")
        .csv(inbox_dir)
        .filter(is_data_file("_metadata.file_name", ".csv"))
    )
    cast_cols = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in schema
        if field.dataType != TEXT
    }
    error_conditions = [
        isnotnull(name) & value.isNull() for name, value in cast_cols.items()
    ] + list(map(isnull, required))
    corrupt_record_exprs = (
        when(condition, concat_ws(",", *schema.names)) for condition in error_conditions
    )
    # Strip the byte order mark (BOM) that spreadsheet applications prepend to UTF-8 files.
    row_values = array(ltrim(col(schema.names[0]), lit("\ufeff")), *schema.names[1:])
    validation_cols = {
        CORRUPT_RECORD_COLUMN: coalesce(CORRUPT_RECORD_COLUMN, *corrupt_record_exprs),
        "_is_captions": (row_values == lit(schema.names))
        & isnull(CORRUPT_RECORD_COLUMN),
        "_drop": col("_metadata.file_name"),
    }
    records_df = materialize(
        records_df.withColumns(cast_cols | validation_cols), "drops"
    )

    is_bad_record = isnotnull(CORRUPT_RECORD_COLUMN) & ~col("_is_captions")
    file_stats_df = records_df.groupBy("_drop").agg(
        bool_or("_is_captions").alias("has_captions"),
        count("*").alias("records"),
        count_if(is_bad_record).alias("bad"),
    )
    malformed_count = F.sum(
        when(col("has_captions"), col("bad")).otherwise(col("records"))
    )
    file_stats_df, metrics = materialize_with_metrics(
        file_stats_df, "drop-files", malformed=malformed_count
    )
    if metrics["malformed"]:
        log.warning(
            "%s records of the drops in %s are malformed",
            metrics["malformed"],
            inbox_dir,
        )

    rejected_files_df = file_stats_df.filter("NOT has_captions").select(
        "_drop", lit("wrong_captions").alias("_reason")
    )
    records_df = join_lookup(
        records_df.filter("NOT _is_captions"), rejected_files_df, ["_drop"], "left"
    )
    reason = coalesce("_reason", when(is_bad_record, "bad_record"))
    record_text = coalesce(CORRUPT_RECORD_COLUMN, concat_ws(",", *schema.names))
    malformed_df = (
        records_df.filter(reason.isNotNull())
        .select("_drop", reason, record_text)
        .toDF("file_name", "reason", CORRUPT_RECORD_COLUMN)
    )
    return CsvReadResult(
        records_df.filter(reason.isNull()).select(*schema.names),
        malformed_df,
        metrics["malformed"] or 0,
    )
