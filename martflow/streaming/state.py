"""Shared streaming helpers: state store configuration, log tables and new-key detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from martflow.sources.merge import store_batch
from martflow.sources.tables import scan_table
from martflow.streaming.inbox import Feed

IS_NEW = "_is_new"

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes. No-data
# micro-batches are disabled because no job emits output based on watermarks or timeouts.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def state_partitions(feeds: Sequence[Feed], requested: int | None = None) -> int:
    """Return the state partition count: `requested` if set, otherwise one per input split and at least one per core.

    The count is fixed by a checkpoint's first run, so request more partitions for a feed that is expected to grow.
    """
    if requested:
        return requested
    spark = feeds[0].spark
    num_splits = sum(
        scan_table(spark, feed.table).rdd.getNumPartitions() for feed in feeds
    )
    return max(num_splits, spark.sparkContext.defaultParallelism)


def state_settings(partitions: int) -> dict[str, object]:
    """Return the Spark session settings for starting a stateful streaming query."""
    return {**_STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": partitions}


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream for update mode, adding an `IS_NEW` flag for keys first seen in the current batch.

    Unlike `dropDuplicates`, this partially aggregates before the shuffle and sees every row for a key. In a
    stream, `current_timestamp` is the batch timestamp, which stays the same when the batch is replayed.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, is_new.alias(IS_NEW))
    )


def log_table(table: str) -> str:
    """Return the name of the log table for `table`, which stores rows that later batches may need."""
    return f"{table}_log"


def log_batch(
    spark: SparkSession,
    batch_df: DataFrame,
    table: str,
    batch_id: int,
    date_column: str,
) -> DataFrame:
    """Write a batch to the log table and return the full log. Callers should filter it by month or batch."""
    store_batch(batch_df, log_table(table), batch_id, date_column)
    return scan_table(spark, log_table(table))
