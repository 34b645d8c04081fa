"""Shared streaming helpers for file sources and exactly-once micro-batch processing.

Late data is never dropped, so there is no watermark and deduplication state is kept indefinitely.
The RocksDB state store is used so that state size is not limited by executor memory.

On restart, Spark replays the in-flight batch with the same rows and batch ID. Every write is
labelled with that ID, so writes that were already committed are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from songmart.session import apply_defaults
from songmart.sources.schemas import TABLES
from songmart.storage.files import file_stream_reader
from songmart.storage.scratch import Scratch
from songmart.storage.table import Table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Input size limit per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 4 * 2**30


@dataclass
class MicroBatch:
    """A micro-batch. `label` is its idempotency key, and `scratch` is deleted after processing."""

    label: str
    scratch: Scratch
    arrived: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        """The materialized batch, which can be reread without accessing the state store.

        Joins on it get accurate size statistics and skew handling, as in any batch job.
        """
        return self.scratch.keep(self.arrived)


def read_table_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land anywhere under `input_dir`, using the table's schema."""
    return (
        file_stream_reader(spark, max_batch_bytes)
        .schema(TABLES[table_name].schema)
        .parquet(input_dir)
    )


def deduplicate_stream(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate on `key_cols`, emitting one row per key in the first batch that contains it.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. Each batch has its own timestamp, so a key with only one is new.
    """
    value_aggs = (
        first(name).alias(name) for name in stream_df.columns if name not in key_cols
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    aggregated_df = timestamped_df.groupBy(*key_cols).agg(
        is_new.alias("_is_new"), *value_aggs
    )
    return aggregated_df.filter("_is_new").select(*stream_df.columns)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from `checkpoint_dir`.

    If `every` is a trigger interval such as "1 minute", the query keeps running. If it is None,
    the query processes all available data and stops.
    """
    spark = stream_df.sparkSession
    apply_defaults(spark, STATE_SETTINGS)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            process_batch(MicroBatch(f"batch-{batch_id}", scratch, batch_df))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def checkpoint_path(table: Table) -> str:
    """Return a checkpoint location inside the table directory, so the two always move together."""
    return f"{table.path}/_checkpoint"
