"""Plans for ingesting extracts from raw sheets and Excel workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billmill.jobs.cycle import BillingCycle
from billmill.jobs.landing import LandingZone, ingest_workbooks
from billmill.operators import sheets
from billmill.plans.ledger import working_ledger
from billmill.schema import REPORT_SOURCE_FIELDS
from billmill.sources.inbox import Inbox
from billmill.sources.inputs import read_input
from billmill.sources.tables import Table
from billmill.sources.workbook_reader import read_workbooks
from billmill.workspace import resolve_output_folder

UPLOAD_FIELDS = tuple(
    field for field in REPORT_SOURCE_FIELDS if field != sheets.ORDER_FIELD
)
WORKBOOK_FIELDS = (
    "codigo_cliente",
    "nome_do_cliente",
    "cnpj_do_cliente",
    "projeto",
    "obra",
    "contrato_legado",
    "id_equipamento",
    "vlr_total_pedido",
    "vlr_total_faturamento",
    "data_de_faturamento",
)


def header_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each uploaded sheet's header row and label the data cells with their column headers.

    Uses row 4 if it contains the order column header, otherwise row 2. Returns one row per non-null cell.
    """
    return sheets.get_captioned_cells(
        read_input(spark, data_dir, "upload_rows"), "upload_id"
    )


def normalize_name_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize sheet headers to ledger column names and flag name collisions.

    ``Vlr. Total Pedido`` becomes ``vlr_total_pedido``. On a collision, only the leftmost column is ingested.
    """
    return sheets.map_captions_to_fields(
        read_input(spark, data_dir, "upload_rows"), "upload_id"
    )


def normalize_name_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize sheet headers to database-safe column names and flag name collisions.

    All characters except ASCII letters and digits become ``_``, so ``Descrição`` yields ``descri__o``.
    """
    return sheets.map_captions_to_fields(
        read_input(spark, data_dir, "upload_rows"), "upload_id", strict=True
    )


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns required by the client report that are missing from each uploaded sheet.

    All are reported together so one re-export can fix them. Only a missing order column sets ``blocks_intake``.
    """
    missing_df = sheets.find_missing_fields(
        read_input(spark, data_dir, "upload_rows"), "upload_id", REPORT_SOURCE_FIELDS
    )
    return missing_df.withColumn(
        "blocks_intake", col("column_name") == sheets.ORDER_FIELD
    )


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each upload can be used as is to build a report.

    The ``verdict`` is the first that applies of ``no_sheet``, ``no_column`` (row 2 has no order
    column header), ``empty_orders`` and ``ok``.
    """
    return sheets.validate_uploads(
        read_input(spark, data_dir, "upload_rows"), "upload_id"
    )


def upload_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest uploaded sheets with varying headers and columns into a single table of order lines.

    Columns are matched by header, and missing columns are filled with nulls. Rows with a valid order
    number are written to ``landed_lines`` and returned. Invalid uploads are recorded in ``rejected_files``.
    """
    landing_zone = LandingZone(spark, resolve_output_folder(spark, output))
    return landing_zone.land_uploads(
        read_input(spark, data_dir, "upload_rows"), UPLOAD_FIELDS
    )


def workbook_cell_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the cells of every sheet in the emailed Excel files, skipping unreadable files.

    Returns each cell's address and raw value, with no cell formatting applied. Skipped files
    are recorded with their errors in ``unreadable_files``.
    """
    files_df = read_input(spark, data_dir, "mailed_workbooks")
    workbooks = read_workbooks(files_df)
    unreadable_df = files_df.select("workbook_id", "file_name").join(
        workbooks.unreadable, "workbook_id"
    )
    Table(spark, f"{resolve_output_folder(spark, output)}/unreadable_files").replace(
        unreadable_df
    )
    return workbooks.cells()


def workbook_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest Excel extracts as typed order lines.

    Amounts and dates may be text or numeric cells, and tax IDs in numeric cells have their leading zeros
    restored. Lines are written to ``landed_lines``. Invalid files are recorded in ``rejected_files``.
    """
    landing_zone = LandingZone(spark, resolve_output_folder(spark, output))
    return landing_zone.land_workbooks(
        read_input(spark, data_dir, "mailed_workbooks"), WORKBOOK_FIELDS
    )


def workbook_billing_cycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the billing cycle directly from the emailed Excel files.

    The files are ingested into an inbox under ``output``, which the cycle then processes. Returns the
    consolidated summaries per client and month.
    """
    output = resolve_output_folder(spark, output)
    inbox = Inbox(spark, f"{output}/inbox")
    ingest_workbooks(read_input(spark, data_dir, "mailed_workbooks"), inbox)
    cycle = BillingCycle(spark, working_ledger(spark, data_dir, output), output)
    cycle.run(inbox.files(), inbox.lines())
    return cycle.consolidations()
