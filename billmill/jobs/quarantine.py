"""Validate extract lines and quarantine those with values that would be lost in a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, when

from billmill.operators.quality import with_validation_errors
from billmill.sources.layout import TableLayout
from billmill.sources.tables import Table


class Quarantine:
    """A table partitioned into ``verdict=clean`` and ``verdict=quarantined``, written in a single pass."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, layout=TableLayout(partition_by=["verdict"]))

    def sort_out(self, lines: DataFrame) -> None:
        """Validate the lines and overwrite both partitions. Each line is written to exactly one."""
        status = when(size("faults") > 0, "quarantined").otherwise("clean")
        self._table.replace(with_validation_errors(lines).withColumn("verdict", status))

    def clean(self) -> DataFrame:
        """Return the lines that passed validation."""
        return self._table.read().filter("verdict = 'clean'").drop("verdict", "faults")

    def quarantined(self) -> DataFrame:
        """Return the lines that failed validation, with their errors in ``faults``."""
        return self._table.read().filter("verdict = 'quarantined'").drop("verdict")
