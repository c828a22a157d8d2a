"""Shared streaming utilities: a file source with an explicit schema and a micro-batch runner."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from billmill.session import (
    SHUFFLE_PARTITIONS,
    WIDE_ROW_SETTINGS,
    default_settings,
    shuffle_width,
)
from billmill.sources.files import Folder
from billmill.sources.tables import Batch
from billmill.workspace import passing_results

# State is unbounded without a watermark, so store it on disk in RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively, oldest first, creating the folder if needed."""
    Folder(spark, path).create()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval. Without ``every``, the query processes the available data and stops."""

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Batch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. After a failure, the last batch may be replayed with the same id."""
        spark = stream_df.sparkSession

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart at 0 with a new checkpoint, so identify the writer by query id, not checkpoint path.
            query_id = json.loads(Folder(spark, self.checkpoint).read_text("metadata"))[
                "id"
            ]
            with passing_results(spark):
                process_batch(batch_df, Batch(query_id, batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        # Adaptive query execution cannot coalesce state partitions, and every batch commits all of them.
        state_partition_settings = {SHUFFLE_PARTITIONS: str(shuffle_width(spark))}
        with default_settings(
            spark, WIDE_ROW_SETTINGS | STATE_STORE_SETTINGS | state_partition_settings
        ):
            return writer.trigger(**trigger).foreachBatch(run_batch).start()
