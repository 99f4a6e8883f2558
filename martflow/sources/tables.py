"""Create Parquet tables in the Spark catalog, evolve their schemas, and read them in batch or streaming mode."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from martflow.functions.names import quote_identifier
from martflow.session import session_settings, clone_session
from martflow.sources import storage

VERSION_SEPARATOR = "__v"

_SINK_METADATA_FOLDER = "_martflow_sink"
_POLL_SECONDS = 0.02

# With this trigger interval, a stream runs its first batch immediately and is stopped long before the second.
_SINGLE_BATCH_INTERVAL = "36500 days"


class TableConflictError(RuntimeError):
    """Raised when writing to a table as configured would lose, duplicate or misread rows."""


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns_to_ddl(columns: Iterable[StructField]) -> str:
    """Format column names and types as a DDL column list."""
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in columns
    )


def namespace_of(table: str) -> str:
    """Return the part of a table name before the last dot, or an empty string if the name is unqualified."""
    return table.rpartition(".")[0]


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, at `location` or by default in the warehouse directory."""
    if namespace:
        location_clause = f" LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}{location_clause}")


def register_parquet(spark: SparkSession, table: str, path: str) -> None:
    """Register an existing Parquet file or folder as an external table. Dropping the table leaves the data in place."""
    create_namespace(spark, namespace_of(table))
    if storage.is_file(spark, path):
        # File streams can only monitor folders, so register the parent folder with a glob filter for the file.
        folder, _, name = path.rpartition("/")
        schema = spark.read.parquet(path).schema
        spark.catalog.createTable(table, folder, "parquet", schema, pathGlobFilter=name)
    else:
        spark.catalog.createTable(table, path, "parquet")


def version_number(table: str, candidate: str) -> int | None:
    """Parse the version number from the unqualified name `candidate`. Return None if it is not a version of `table`."""
    match = re.fullmatch(
        rf"{re.escape(table.rpartition('.')[2])}{VERSION_SEPARATOR}(\d+)",
        candidate,
        re.IGNORECASE,
    )
    return match and int(match[1])


def stored_versions(spark: SparkSession, table: str) -> list[int]:
    """Return the sorted version numbers in the catalog for a published table, including unused versions."""
    namespace, _, name = table.rpartition(".")
    tables_df = spark.sql(
        f"SHOW TABLES {namespace and 'IN'} {namespace} LIKE {literal(name + VERSION_SEPARATOR + '*')}"
    )
    return sorted(
        filter(
            None, (version_number(table, row.tableName) for row in tables_df.collect())
        )
    )


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that rows just written by other jobs are included."""
    for name in [
        f"{table}{VERSION_SEPARATOR}{number}"
        for number in stored_versions(spark, table)
    ] or [table]:
        spark.catalog.refreshTable(name)
    return spark.table(table)


def listing_settings(spark: SparkSession, path: str | None = None) -> dict[str, int]:
    """Return settings that limit the parallelism of Spark's file listing job, which defaults to one task per path.

    If `path` is on a mounted disk, list on the driver instead, since a lookup costs less than sending its result back.
    """
    if path and storage.mounted_path(spark, path):
        return {"spark.sql.sources.parallelPartitionDiscovery.threshold": 2**31 - 1}
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def file_stream(
    spark: SparkSession,
    max_files_per_trigger: int | None = None,
    settings: Mapping[str, object] | None = None,
) -> DataStreamReader:
    """Return a stream reader that processes every file once. By default Spark would skip files over a week old."""
    session = clone_session(spark, {**listing_settings(spark), **(settings or {})})
    reader = session.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def stream_table(
    spark: SparkSession, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a regular append-only table as a stream."""
    return file_stream(spark, max_files_per_trigger).table(table)


def merge_sink_schema(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create the table, or add any missing columns. New columns are null for existing rows."""
    if not spark.catalog.tableExists(table):
        create_namespace(spark, namespace_of(table))
        spark.sql(f"CREATE TABLE {table} ({columns_to_ddl(schema)}) USING parquet")
        return
    existing_types = {
        field.name.lower(): field.dataType.simpleString()
        for field in spark.table(table).schema
    }
    for field in schema:
        new_type = field.dataType.simpleString()
        if existing_types.get(field.name.lower(), new_type) != new_type:
            raise TableConflictError(
                f"{table} stores {field.name} as {existing_types[field.name.lower()]}, but it now arrives as {new_type}. "
                "Rebuild the table to change a column's type."
            )
    new_fields = [field for field in schema if field.name.lower() not in existing_types]
    if new_fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns_to_ddl(new_fields)})")


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a stream has ever started a batch from this checkpoint."""
    return storage.last_numbered_file(spark, f"{checkpoint}/offsets") is not None


def table_details(spark: SparkSession, table: str) -> dict[str, str]:
    """Return catalog metadata for a table or view, such as `Location` or `View Text`; empty if it does not exist."""
    if not spark.catalog.tableExists(table):
        return {}
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }


def bind_checkpoint(
    spark: SparkSession, checkpoint: str, table: str, *helper_tables: str
) -> None:
    """Validate a checkpoint against its sink table and helper tables, and bind it to the sink if it is new.

    Each batch overwrites the data stored under its batch ID, so a new checkpoint on a non-empty table would mix two
    histories, and an existing checkpoint would never backfill a new table.
    """
    tables = (table, *helper_tables)
    metadata_folder = f"{checkpoint}/{_SINK_METADATA_FOLDER}"
    missing = [name for name in tables if not spark.catalog.tableExists(name)]
    if not has_progress(spark, checkpoint):
        non_empty = [
            name
            for name in tables
            if name not in missing and not scan_table(spark, name).isEmpty()
        ]
        if non_empty:
            raise TableConflictError(
                f"{non_empty[0]} holds rows, but checkpoint {checkpoint} is new. Rebuild the table."
            )
        storage.write_metadata(spark, metadata_folder, table)
    elif storage.read_metadata(spark, metadata_folder) not in (None, table):
        raise TableConflictError(
            f"Checkpoint {checkpoint} has progress for another table than {table}."
        )
    elif (
        missing
        and storage.last_numbered_file(spark, f"{checkpoint}/commits") is not None
    ):
        raise TableConflictError(
            f"Checkpoint {checkpoint} has progress, but {missing[0]} is missing. Use a new checkpoint."
        )


def process_available(
    stream: DataFrame,
    checkpoint: str,
    start_query: Callable[[DataStreamWriter], StreamingQuery],
    settings: Mapping[str, object] | None = None,
    max_batches: int | None = None,
) -> None:
    """Run a stream from its checkpoint until it has processed all data available at startup.

    `start_query` sets the sink and starts the query, and `settings` apply to this stream only. `max_batches` limits
    the number of batches committed, leaving the remaining data for the next run.
    """

    def start_with_trigger(**trigger: object) -> StreamingQuery:
        with session_settings(stream.sparkSession, settings or {}):
            return start_query(
                stream.writeStream.option("checkpointLocation", checkpoint).trigger(
                    **trigger
                )
            )

    def is_idle(query: StreamingQuery) -> bool:
        status = query.status
        return status["message"].startswith("Waiting") and not status["isTriggerActive"]

    if max_batches is None:
        query = start_with_trigger(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return
    for _ in range(max_batches):
        query = start_with_trigger(processingTime=_SINGLE_BATCH_INTERVAL)
        try:
            while not query.awaitTermination(_POLL_SECONDS) and not is_idle(query):
                continue
            if not query.status["isDataAvailable"]:
                return
        finally:
            query.stop()
