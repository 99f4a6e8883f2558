"""Checkpointed incremental loading from one table to another, with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martflow.sources import storage
from martflow.sources.loads import LoadTable
from martflow.sources.tables import (
    TableConflictError,
    process_available,
    has_progress,
    scan_table,
    stream_table,
)


class CheckpointProgress(dict):
    """A job's key-value state, persisted in a subfolder of its checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str, name: str = "progress"):
        self._spark = spark
        self._folder = f"{checkpoint}/{name}"
        super().__init__(json.loads(storage.read_metadata(spark, self._folder) or "{}"))

    def save(self, **updates: object) -> None:
        self.update(updates)
        storage.write_metadata(self._spark, self._folder, json.dumps(self))


def is_checkpoint_used(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether any job has started from this checkpoint."""
    return bool(CheckpointProgress(spark, checkpoint)) or has_progress(
        spark, checkpoint
    )


class LoadSink:
    """A target `LoadTable` and the checkpoint of the job that appends to it. Creates the table or evolves its schema.

    Rejects a new checkpoint for a non-empty table, which would duplicate rows, and a used checkpoint for a new table,
    which would never be backfilled. With `afresh`, a new checkpoint starts a full rebuild into a table that replaces
    the current one when published.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        checkpoint: str,
        schema: StructType,
        afresh: bool = False,
    ):
        self.checkpoint = checkpoint
        self.progress = CheckpointProgress(spark, checkpoint)
        table = None if afresh else LoadTable.find(spark, name)
        if self.progress or has_progress(spark, checkpoint):
            if not table or table.identity != self.progress.get("table"):
                raise TableConflictError(
                    f"Checkpoint {checkpoint} has progress, but the catalog has no table {name} that was written from "
                    "it. Use the catalog and checkpoint that belong together, or rebuild with a new checkpoint."
                )
        elif (
            not afresh
            and spark.catalog.tableExists(name)
            and not scan_table(spark, name).isEmpty()
        ):
            raise TableConflictError(
                f"{name} holds rows, but checkpoint {checkpoint} is new. Rebuild the table."
            )
        else:
            table = LoadTable.create(spark, name, schema, publish=not afresh)
            self.progress.save(table=table.identity)
        table.widen(schema)
        self.table = table


def read_source_rows(spark: SparkSession, source: str) -> DataFrame:
    """Read all rows of a table as `load_incrementally` does, including metadata columns for a `LoadTable`."""
    source_table = LoadTable.find(spark, source)
    return source_table.rows() if source_table else scan_table(spark, source)


def has_pending_load(table: LoadTable, checkpoint: str) -> bool:
    """Return whether `load_incrementally` has checkpointed a load that is not yet committed to the table."""
    return CheckpointProgress(table.spark, checkpoint).get("load", 0) > table.last_load


def load_incrementally(
    source: str,
    sink: LoadSink,
    transform: Callable[[DataFrame], DataFrame],
    batch_size: int,
) -> None:
    """Transform the rows added to `source` since the last call and append them to `sink` in batches.

    A `LoadTable` is read by load number, `batch_size` loads at a time, so older partitions are never listed and can
    safely be rewritten. Any other table must be append-only, and is streamed `batch_size` files at a time.
    """
    spark, progress = sink.table.spark, sink.progress
    source_table = LoadTable.find(spark, source)
    source_id = source_table.identity if source_table else None
    if progress.get("source", source_id) != source_id:
        raise TableConflictError(
            f"{source} was replaced since checkpoint {sink.checkpoint} began. Rebuild what follows it."
        )

    def write_batch(df: DataFrame, after: int, upto: int) -> None:
        # Checkpoint the batch before writing it, so that a retry uses the same rows and load number.
        if upto != progress.get("upto"):
            progress.save(
                source=source_id, after=after, upto=upto, load=sink.table.last_load + 1
            )
        if progress["load"] > sink.table.last_load:
            sink.table.append(transform(df), progress["load"])

    if not source_table:
        process_available(
            stream_table(spark, source, batch_size),
            sink.checkpoint,
            lambda writer: writer.foreachBatch(
                lambda df, batch_id: write_batch(df, batch_id, batch_id + 1)
            ).start(),
        )
        return
    load_ranges = (
        [(progress["after"], progress["upto"])]
        if progress.get("load", 0) > sink.table.last_load
        else []
    )
    for after in range(progress.get("upto", 0), source_table.last_load, batch_size):
        load_ranges.append((after, min(after + batch_size, source_table.last_load)))
    for load_range in load_ranges:
        write_batch(source_table.rows(*load_range), *load_range)
