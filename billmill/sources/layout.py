"""Physical table layout that enables data skipping on read."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, pmod, xxhash64

from billmill.session import parquet_writer, shuffle_width

# A table partition uses at most 1/PARTITIONS_PER_FILE of the shuffle partitions, unless Spark splits oversized ones.
PARTITIONS_PER_FILE = 4


@dataclass(frozen=True)
class TableLayout:
    """The partition columns, clustering and sort order of a table.

    Partitioning by client or order would create millions of small files, so ``partition_by`` is only
    for low-cardinality columns such as the month. Rows with equal ``cluster_by`` values are shuffled
    into the same files, and Spark splits skewed keys across several. Files are sorted by ``cluster_by``
    and ``sort_by`` and have a Bloom filter on the first of those columns, so a filter on it skips
    nearly all row groups. Min/max statistics in file footers are disabled for ``blobs`` columns.
    """

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    blobs: Sequence[str] = ()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer that writes ``df`` in this layout."""
        options = {
            f"parquet.column.statistics.enabled#{name}": False for name in self.blobs
        }
        if self.cluster_by:
            df = self._clustered(df)
        if sort_columns := [*self.cluster_by, *self.sort_by]:
            df = df.sortWithinPartitions(*self.partition_by, *sort_columns)
            options[f"parquet.bloom.filter.enabled#{sort_columns[0]}"] = True
            options["parquet.bloom.filter.adaptive.enabled"] = True
        return parquet_writer(df).partitionBy(*self.partition_by).options(**options)

    def _clustered(self, df: DataFrame) -> DataFrame:
        if not self.partition_by:
            return df.hint("rebalance", *self.cluster_by)
        # Limit the shuffle keys per table partition; otherwise every task would write a small file to each one.
        num_buckets = lit(max(1, shuffle_width(df.sparkSession) // PARTITIONS_PER_FILE))
        df = df.withColumn(
            "_file", pmod(xxhash64(*self.cluster_by, num_buckets), num_buckets)
        )
        return df.hint("rebalance", *self.partition_by, "_file").drop("_file")
