"""Per-client data marts derived from the ledger."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from billmill.operators.ledger import filter_by_client
from billmill.schema import LEDGER
from billmill.sources.layout import TableLayout
from billmill.sources.tables import Table

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
CLIENT_LAYOUT = TableLayout(partition_by=["bucket"], sort_by=["codigo_cliente", "id"])


def open_mart(spark: SparkSession, path: str) -> Table:
    """Open a client's data mart, creating it if it does not exist."""
    mart = Table(spark, path, LEDGER)
    mart.create()
    return mart


def load_mart(mart: Table, ledger: DataFrame, client_code: str) -> DataFrame:
    """Atomically append the client's ledger rows that are not yet in the mart, and return them."""
    return mart.append_missing(filter_by_client(ledger, client_code), ["id"])


class BucketedClientMart:
    """A single data mart for all clients, partitioned by a hash of the client code.

    Partitioning by client would create millions of small files. Instead, clients are hashed into buckets of
    about ``rows_per_bucket`` rows and each file is sorted by client, so reading one client scans a single
    partition regardless of ledger size. The bucket count is stored in the table metadata for readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, layout=CLIENT_LAYOUT)

    def replace(
        self, ledger: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> DataFrame:
        """Overwrite the mart for all clients and return the written rows."""
        client_code = col("codigo_cliente")
        num_buckets = max(math.ceil(ledger.count() / rows_per_bucket), MIN_BUCKETS)
        bucketed = ledger.filter(client_code.isNotNull()).withColumn(
            "bucket", _bucket(client_code, num_buckets)
        )
        return self._table.replace(
            bucketed.hint("rebalance", "bucket"), buckets=num_buckets
        ).drop("bucket")

    def read(self, client_code: str) -> DataFrame:
        """Read the rows for one client."""
        bucket = _bucket(lit(client_code), self._table.notes()["buckets"])
        return filter_by_client(
            self._table.read().filter(col("bucket") == bucket), client_code
        ).drop("bucket")


def _bucket(client_code: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(client_code), lit(num_buckets))
