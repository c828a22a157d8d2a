"""Manifest of processed inbox files, also used to resume interrupted passes."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from billmill.operators.orders import filter_accepted_files, get_archive_outcomes
from billmill.schema import LONG, TEXT, TIME, build_schema
from billmill.sources.tables import Batch, Table

MANIFEST_SCHEMA = build_schema(
    file_id=LONG, file_name=TEXT, received_at=TIME, size_bytes=LONG, pass_no=LONG
)
OPENED, CLOSED = "opened", "closed"

log = logging.getLogger(__name__)


class ExtractArchive:
    """Assigns each extract to exactly one numbered processing pass.

    A pass records its files in the manifest before processing starts and is closed on completion.
    An interrupted pass resumes with the same number and files, even if new files have since arrived.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, MANIFEST_SCHEMA)

    def processed(self) -> DataFrame:
        """Return the files from all completed passes."""
        return self._table.read().filter(
            col("pass_no") <= self._table.last_batch(CLOSED)
        )

    def pending(self, files_df: DataFrame) -> DataFrame:
        """Return the accepted extracts in ``files_df`` that are not yet assigned to a pass."""
        return filter_accepted_files(files_df).join(
            self._table.read(), "file_id", "left_anti"
        )

    def outcomes(self, files_df: DataFrame) -> DataFrame:
        """Return the processing outcome of each inbox file."""
        return get_archive_outcomes(files_df, self.processed())

    def process(
        self,
        files_df: DataFrame,
        process_batch: Callable[[DataFrame, Batch], None] | None = None,
    ) -> None:
        """Resume any interrupted pass, then process pending files. ``process_batch`` receives each pass's files and batch."""
        last_pass_no = self._table.last_batch(OPENED)
        if self._table.last_batch(CLOSED) < last_pass_no:
            log.warning("pass %s was stopped and is taken up again", last_pass_no)
            self._run(
                last_pass_no,
                self._table.read().filter(col("pass_no") == last_pass_no),
                process_batch,
            )
        pending_df = self.pending(files_df)
        if last_pass_no < 0 or not pending_df.isEmpty():
            assigned_df = self._table.append(
                pending_df.withColumn("pass_no", lit(last_pass_no + 1)),
                Batch(OPENED, last_pass_no + 1),
            )
            self._run(last_pass_no + 1, assigned_df, process_batch)

    def _run(
        self,
        pass_no: int,
        files_df: DataFrame,
        process_batch: Callable[[DataFrame, Batch], None] | None,
    ) -> None:
        if process_batch is not None:
            process_batch(files_df, Batch("pass", pass_no))
        self._table.mark(Batch(CLOSED, pass_no))
        log.info(
            "pass %s is done; its files are listed in %s", pass_no, self._table.path
        )
