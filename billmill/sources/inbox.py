"""The inbox: a data folder with the tables ``extract_files`` and ``extract_lines``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billmill.schema import INPUT_TABLES, REPORT_SOURCE_FIELDS, create_empty_df
from billmill.session import WIDE_ROW_SETTINGS, default_settings, parquet_writer
from billmill.sources.files import Folder
from billmill.sources.inputs import get_input_path, read_input

FILES, LINES = "extract_files", "extract_lines"


class Inbox:
    """The inbox at ``path``, which need not exist yet. Supports a single writer and concurrent readers.

    Each drop (a batch of new files) is staged and then committed in two moves: first its file listing,
    then its lines. :meth:`files` excludes partially committed drops, so a batch job never sees a listed
    file without its lines, and a stream never sees lines of an unlisted file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.lines_path = get_input_path(self.path, LINES)
        self._folder = Folder(spark, self.path)

    def files(self) -> DataFrame:
        """Return the files whose lines have been committed."""
        files_df = self._read(FILES)
        pending_drops = self._unfinished_drops()
        return (
            files_df.filter(~col("_metadata.file_path").rlike("|".join(pending_drops)))
            if pending_drops
            else files_df
        )

    def lines(self) -> DataFrame:
        """Return the lines of all files. Fails if the stored schema lacks fields that the report requires."""
        return self._read(LINES, REPORT_SOURCE_FIELDS)

    def extracts(self) -> tuple[DataFrame, DataFrame]:
        """Return the files and lines. Files are read first to guarantee that every file's lines are included."""
        return self.files(), self.lines()

    def add(self, files_df: DataFrame, lines_df: DataFrame) -> None:
        """Stage and commit new files and their lines as one drop."""
        drop_id = f"drop-{uuid.uuid4().hex}"
        with default_settings(self.spark, WIDE_ROW_SETTINGS):
            for table_name, df in ((LINES, lines_df), (FILES, files_df)):
                parquet_writer(df.to(INPUT_TABLES[table_name])).save(
                    f"{self.path}/_aside/{table_name}/{drop_id}"
                )
        self._move_in(FILES, drop_id)
        self.finish_drops()

    def finish_drops(self) -> None:
        """Commit the lines of all partially committed drops, including any left by an interrupted writer."""
        for drop_id in self._unfinished_drops():
            self._move_in(LINES, drop_id)

    def _unfinished_drops(self) -> list[str]:
        staged_drops = self._folder.names(f"_aside/{LINES}")
        return [
            drop_id
            for drop_id in staged_drops
            if self._folder.exists(f"{get_input_path('.', FILES)}/{drop_id}")
        ]

    def _move_in(self, table_name: str, drop_id: str) -> None:
        self._folder.move(
            f"_aside/{table_name}/{drop_id}",
            f"{get_input_path('.', table_name)}/{drop_id}",
        )

    def _read(self, table_name: str, required: Sequence[str] = ()) -> DataFrame:
        if not self._folder.is_empty(get_input_path(".", table_name)):
            return read_input(self.spark, self.path, table_name, required)
        return create_empty_df(self.spark, INPUT_TABLES[table_name])
