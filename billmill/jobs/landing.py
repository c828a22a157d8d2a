"""Ingest raw sheets and Excel files as order lines. Invalid files are recorded with a reason and do not fail the job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    format_string,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    when,
)

from billmill.functions.paths import WORKBOOK_SUFFIX
from billmill.operators.joins import join_lookup
from billmill.operators.numbering import number_lines
from billmill.operators.orders import (
    LINE_KEY,
    filter_accepted_files,
    filter_valid_orders,
)
from billmill.operators.sheets import (
    ORDER_FIELD,
    filter_data_sheet,
    extract_headers,
    extract_text_fields,
    extract_typed_fields,
    validate_uploads,
)
from billmill.schema import (
    AMOUNT_TYPE,
    AMOUNT_FIELDS,
    EXTRACT_FIELDS,
    TEXT,
    TIME,
    build_schema,
    get_ledger_types,
)
from billmill.session import WHOLE_FILE_SETTINGS, default_settings
from billmill.sources.csv_drops import read_csv_drops
from billmill.sources.inbox import Inbox
from billmill.sources.listings import read_new_workbooks
from billmill.sources.tables import Table
from billmill.sources.workbook_reader import ParsedWorkbooks, read_workbooks
from billmill.workspace import materialize, materialize_with_metrics, run_concurrently

# Synthetic inbox file name for an upload or CSV drop. The slash prevents collisions with real file names.
SOURCE_NAME_PATTERN = r"\A(upload|drop)/(-?[0-9]+)\."


class LandingZone:
    """Manages the ``landed_lines`` and ``rejected_files`` tables in ``output``. Each run overwrites both."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.lines = Table(spark, f"{output}/landed_lines")
        self.rejected = Table(spark, f"{output}/rejected_files")

    def land_uploads(self, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Load ``fields`` from uploaded sheets as strings and return the written lines."""
        lines = extract_text_fields(rows, "upload_id", (ORDER_FIELD, *fields))
        rejected = _find_rejected_files(
            rows.select("upload_id").distinct(), rows, rows, "upload_id"
        )
        return self._write(lines, "upload_id", fields, rejected)

    def land_workbooks(self, files: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Load ``fields`` from the extracts in ``files`` as typed columns and return the written lines."""
        files = filter_accepted_files(files)
        workbooks = read_workbooks(files)
        amount_types = {
            field: AMOUNT_TYPE for field in fields if field in AMOUNT_FIELDS
        }
        lines = extract_typed_fields(
            workbooks.rows,
            "workbook_id",
            build_schema(**(get_ledger_types((ORDER_FIELD, *fields)) | amount_types)),
        )
        return self._write(
            lines, "workbook_id", fields, _find_rejected_workbooks(files, workbooks)
        )

    def _write(
        self,
        lines: DataFrame,
        id_column: str,
        fields: Sequence[str],
        rejected: DataFrame,
    ) -> DataFrame:
        lines = filter_valid_orders(lines).select(
            id_column, "row_no", "order_number", *fields
        )
        return run_concurrently(
            self.spark,
            lambda: self.lines.replace(lines),
            lambda: self.rejected.replace(rejected),
        )[0]


def ingest_folder(folder: str, inbox: Inbox) -> None:
    """Run :func:`ingest_workbooks` on the files in ``folder`` that were added or modified since the last run."""
    inbox.finish_drops()
    ingest_workbooks(read_new_workbooks(inbox.spark, folder, inbox.files()), inbox)


def ingest_workbooks(files: DataFrame, inbox: Inbox) -> None:
    """Add new Excel files to ``inbox``. Files that cannot be parsed are also recorded in its ``rejected_files``."""
    inbox.finish_drops()
    existing_ids = inbox.files().select(col("file_id").alias("workbook_id"))
    files = files.join(existing_ids, "workbook_id", "left_anti")
    if files.isEmpty():
        return
    workbooks = read_workbooks(filter_accepted_files(files))
    rejected = Table(inbox.spark, f"{inbox.path}/rejected_files")
    rejected.append_missing(
        _find_rejected_workbooks(filter_accepted_files(files), workbooks),
        ["workbook_id"],
    )
    lines = extract_typed_fields(
        workbooks.rows,
        "workbook_id",
        build_schema(**dict.fromkeys(EXTRACT_FIELDS, TEXT)),
    )
    inbox.add(
        _to_extract_files(files), lines.withColumnRenamed("workbook_id", "file_id")
    )


def ingest_uploads(rows: DataFrame, inbox: Inbox, received_at: datetime) -> None:
    """Add new, valid uploaded sheets to ``inbox``. Invalid uploads are recorded in its ``refused_uploads``."""
    validation_results = materialize(
        validate_uploads(rows, "upload_id"), "upload-verdicts"
    )
    Table(inbox.spark, f"{inbox.path}/refused_uploads").append_missing(
        validation_results.filter("verdict != 'ok'"), ["upload_id"]
    )
    lines = extract_text_fields(rows, "upload_id", EXTRACT_FIELDS)
    lines = join_lookup(
        lines, validation_results.filter("verdict = 'ok'"), ["upload_id"], "left_semi"
    )
    _ingest_sources(
        "upload", lines.withColumnRenamed("upload_id", "source_id"), inbox, received_at
    )


def ingest_drops(folder: str, inbox: Inbox, received_at: datetime) -> None:
    """Add new extracts from a CSV drop folder to ``inbox``. Malformed rows go to its ``malformed_records``."""
    drops = read_csv_drops(inbox.spark, folder, required=LINE_KEY)
    Table(inbox.spark, f"{inbox.path}/malformed_records").append_missing(
        drops.malformed, drops.malformed.columns
    )
    _ingest_sources(
        "drop",
        drops.lines.withColumnRenamed("file_id", "source_id"),
        inbox,
        received_at,
    )


def get_ingested_sources(files: DataFrame) -> DataFrame:
    """Return the ``channel`` and ``source_id`` of each inbox file. Both are null for files ingested as workbooks."""
    channel, source_id = (
        nullif(regexp_extract("file_name", SOURCE_NAME_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return files.select(
        "file_id",
        channel.alias("channel"),
        source_id.try_cast("bigint").alias("source_id"),
    )


def _ingest_sources(
    channel: str, lines: DataFrame, inbox: Inbox, received_at: datetime
) -> None:
    """Add each new ``source_id`` as a separate inbox file, assigning the next file ids in ``source_id`` order."""
    inbox.finish_drops()
    file_name = format_string(f"{channel}/%d{WORKBOOK_SUFFIX}", "source_id")
    sources = lines.select("source_id").distinct().withColumn("file_name", file_name)
    sources = sources.join(inbox.files(), "file_name", "left_anti")
    sources, metrics = materialize_with_metrics(
        sources.withColumn("row_no", lit(0)), "sources", sources=count("*")
    )
    if not metrics["sources"]:
        return
    last_id = inbox.files().agg(F.max("file_id")).first()[0] or 0
    metadata_columns = {
        "file_id": col("arrival") + last_id,
        "received_at": lit(received_at.isoformat()).cast(TIME),
    }
    files = number_lines(sources, "source_id", "arrival").withColumns(
        metadata_columns | {"size_bytes": lit(0)}
    )
    files = materialize(files, "sources")
    inbox.add(
        files, join_lookup(lines, files.select("source_id", "file_id"), ["source_id"])
    )


def _to_extract_files(files: DataFrame) -> DataFrame:
    """Convert workbook records to the ``extract_files`` schema."""
    size = coalesce(octet_length("content"), lit(0))
    listing = files.select(
        col("workbook_id").alias("file_id"),
        "file_name",
        "received_at",
        size.alias("size_bytes"),
    )
    with default_settings(files.sparkSession, WHOLE_FILE_SETTINGS):
        return materialize(listing, "workbook-listing")


def _find_rejected_files(
    files: DataFrame, sheets: DataFrame, rows: DataFrame, id_column: str
) -> DataFrame:
    """Return files that cannot be parsed, with a ``reason``: ``no_sheet``, ``no_header`` or ``no_order_column``."""
    data_sheets = filter_data_sheet(sheets).select(id_column, "sheet_name").distinct()
    reason = (
        when(col("sheet_name").isNull(), "no_sheet")
        .when(col("header_row").isNull(), "no_header")
        .when(array_position("names", ORDER_FIELD) == 0, "no_order_column")
    )
    joined = files.join(data_sheets, id_column, "left").join(
        extract_headers(rows, id_column), id_column, "left"
    )
    return joined.select(*files.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def _find_rejected_workbooks(files: DataFrame, workbooks: ParsedWorkbooks) -> DataFrame:
    rejected = _find_rejected_files(
        files.select("workbook_id", "file_name"),
        workbooks.sheets,
        workbooks.rows,
        "workbook_id",
    )
    reason = when(col("error").isNotNull(), "unreadable").otherwise(col("reason"))
    return rejected.join(
        workbooks.unreadable.drop("sheet_name"), "workbook_id", "left"
    ).withColumn("reason", reason)
