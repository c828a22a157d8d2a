"""JDBC access to a table in an existing SQL database, for teams that store their ledger there."""

import uuid
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billmill.schema import FIELD_ALIASES, create_empty_df

ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class DatabaseTable:
    """The table ``name`` at a JDBC ``url``, accessed with at most ``connections`` concurrent connections.

    Each task of an append commits independently, so a failed append can leave a partial write. Jobs
    therefore work on a :class:`billmill.sources.tables.Table` and sync their changes with :meth:`put`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: StructType
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    id_column: str = "id"

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""
        self._write(create_empty_df(self.spark, self.schema), "ignore")

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by id range. A missing table is created and reads as empty."""
        self.create()
        bounds_query = f"(SELECT MIN({self.id_column}) AS lowest, MAX({self.id_column}) AS highest FROM {self.name}) ids"
        min_id, max_id = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        ).first()
        if min_id is None:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.jdbc(
            self.url,
            self.name,
            column=self.id_column,
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=self.connections,
            properties={"fetchsize": str(ROWS_PER_ROUND_TRIP), **self.properties},
        )
        return df.withColumnsRenamed(FIELD_ALIASES).to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Batch-insert ``df`` into the table, which must exist. Missing declared columns are written as null."""
        self._write(self._as_stored(df), "append")

    def put(self, df: DataFrame, clearing: DataFrame) -> None:
        """Delete the ids in ``clearing`` and insert ``df`` in a single transaction.

        Tasks write to two staging tables that are unique to this call and dropped afterwards.
        Readers see no changes until the transaction commits.
        """
        inserts_table, deletes_table = (
            f"{self.name}_{uuid.uuid4().hex[:12]}" for _ in range(2)
        )
        with ExitStack() as cleanup:
            for staging_table, columns in (
                (inserts_table, "*"),
                (deletes_table, self.id_column),
            ):
                self._transact(
                    f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {self.name} WHERE 1 = 0"
                )
                cleanup.callback(self._transact, f"DROP TABLE {staging_table}")
            replace(self, name=inserts_table)._write(self._as_stored(df), "append")
            replace(self, name=deletes_table)._write(
                clearing.select(self.id_column), "append"
            )
            self._transact(
                f"DELETE FROM {self.name} WHERE {self.id_column} IN (SELECT {self.id_column} FROM {deletes_table})",
                # Deduplicate, because a retried task may have staged its rows twice.
                f"INSERT INTO {self.name} SELECT DISTINCT * FROM {inserts_table}",
            )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        db_columns = self.spark.read.jdbc(
            self.url, self.name, properties=self.properties
        ).columns
        column_mapping = {
            FIELD_ALIASES[name]: name for name in db_columns if name in FIELD_ALIASES
        }
        return df.to(self.schema).withColumnsRenamed(column_mapping)

    def _transact(self, *statements: str) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _write(self, df: DataFrame, mode: str) -> None:
        write_options = {
            "batchsize": str(ROWS_PER_ROUND_TRIP),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, self.name, mode, write_options | self.properties)
