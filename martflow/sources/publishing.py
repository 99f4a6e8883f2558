"""Replace tables atomically, so readers always see either the complete old data or the complete new data.

A published table is a view over a version, which is a regular managed table named `<name>__v<number>`. New data is
written as the next version, and `ALTER VIEW` then points the view at it. Data is only deleted by dropping its table
through the catalog.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martflow.functions.names import quote_identifier
from martflow.sources import storage
from martflow.sources.tables import (
    VERSION_SEPARATOR,
    columns_to_ddl,
    create_namespace,
    literal,
    namespace_of,
    stored_versions,
    table_details,
    version_number,
)

_METADATA_FOLDER = "_martflow_table"


@dataclass(frozen=True)
class TableVersion:
    """A versioned table backing the published view `name`.

    Metadata in its folder records the `schema`, the optional `partition` column and, once published, the view `query`.
    """

    spark: SparkSession
    name: str
    number: int

    @classmethod
    def current(cls, spark: SparkSession, name: str) -> TableVersion | None:
        """Return the version the view points to, or None if `name` is missing or was not published by this module."""
        match = re.search(
            r" FROM (?:\S+\.)?(\w+)(?: WHERE [^`]*)?$",
            table_details(spark, name).get("View Text", ""),
        )
        number = match and version_number(name, match[1])
        return cls(spark, name, number) if number else None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition: str | None = None,
    ) -> TableVersion:
        """Create an empty next version. Non-current versions are either superseded or failed, and are dropped first."""
        create_namespace(spark, namespace_of(name))
        current = drop_unused_versions(spark, name)
        version = cls(spark, name, current.number + 1 if current else 1)
        version.register(schema, partition)
        return version

    @property
    def table(self) -> str:
        return f"{self.name}{VERSION_SEPARATOR}{self.number}"

    @functools.cached_property
    def _notes(self) -> str:
        return f"{table_details(self.spark, self.table)['Location']}/{_METADATA_FOLDER}"

    def register(self, schema: StructType, partition: str | None) -> None:
        partition_clause = (
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({quote_identifier(partition)})"
            if partition
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.table} ({columns_to_ddl(schema)}) USING parquet {partition_clause}"
        )

    def note(self) -> dict:
        return json.loads(storage.read_metadata(self.spark, self._notes) or "{}")

    def save(self, metadata: dict) -> None:
        storage.write_metadata(self.spark, self._notes, json.dumps(metadata))

    def show(self, metadata: dict) -> None:
        """Publish the `query` in `metadata` as the view. This is atomic unless it replaces a regular table."""
        spark = self.spark
        table_type = table_details(self.spark, self.name).get("Type")
        if table_type == "VIEW":
            spark.sql(f"ALTER VIEW {self.name} AS {metadata['query']}")
            self.save(metadata)
            return
        self.save(metadata)
        if table_type:
            spark.sql(f"DROP TABLE {self.name}")
        spark.sql(f"CREATE VIEW {self.name} AS {metadata['query']}")


def drop_unused_versions(spark: SparkSession, name: str) -> TableVersion | None:
    """Drop all non-current versions, including their data, and return the current version."""
    current = TableVersion.current(spark, name)
    for number in stored_versions(spark, name):
        if not current or number != current.number:
            spark.sql(f"DROP TABLE IF EXISTS {TableVersion(spark, name, number).table}")
    return current


def overwrite_table(
    df: DataFrame, table: str, audit: Callable[[DataFrame], None] | None = None
) -> None:
    """Atomically replace a table's data and schema, creating the table and its namespace if needed.

    `audit` receives the written data before it is published and can reject it by raising an exception. On any
    failure, readers still see the old data. The previous version is retained for in-flight queries until the next
    overwrite starts, so at most two versions exist at a time.
    """
    spark = df.sparkSession
    version = TableVersion.create(spark, table, df.schema)
    try:
        df.write.insertInto(version.table)
        if audit:
            audit(spark.table(version.table))
    except BaseException:
        drop_unused_versions(spark, table)
        raise
    version.show(
        {"schema": df.schema.jsonValue(), "query": f"SELECT * FROM {version.table}"}
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a regular or published table if it exists. For managed tables, Spark also deletes the data."""
    is_view = table_details(spark, table).get("Type") == "VIEW"
    spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {table}")
    if not namespace_of(table) or spark.catalog.databaseExists(namespace_of(table)):
        drop_unused_versions(spark, table)


def _register_managed_table(
    version: TableVersion, namespace: str, namespace_uri: str, folder: str
) -> dict:
    """Re-register a version's folder as a managed table, so adding columns and dropping it work as before."""
    spark = version.spark
    metadata = json.loads(
        storage.read_metadata(spark, f"{folder}/{_METADATA_FOLDER}") or "{}"
    )
    schema = (
        StructType.fromJson(metadata["schema"])
        if metadata
        else StructType().add("unfinished", "string")
    )
    # Spark only creates managed tables in empty folders, so create it in scratch space and then change its location.
    spark.sql(
        f"ALTER SCHEMA {namespace} SET LOCATION {literal(storage.scratch_folder(spark))}"
    )
    try:
        version.register(schema, metadata.get("partition"))
    finally:
        spark.sql(f"ALTER SCHEMA {namespace} SET LOCATION {literal(namespace_uri)}")
    spark.sql(f"ALTER TABLE {version.table} SET LOCATION {literal(folder)}")
    if metadata.get("partition"):
        spark.catalog.recoverPartitions(version.table)
    return metadata


def reattach_table(spark: SparkSession, table: str) -> None:
    """Re-register a table written by an earlier process when the session has no persistent metastore.

    A plain Parquet folder named after the table, such as externally maintained bronze data, is registered for reading.
    """
    if spark.conf.get(
        "spark.sql.catalogImplementation"
    ) != "in-memory" or spark.catalog.tableExists(table):
        return
    namespace = namespace_of(table) or spark.catalog.currentDatabase()
    name = table.rpartition(".")[2].lower()
    create_namespace(spark, namespace)
    namespace_uri = spark.catalog.getDatabase(namespace).locationUri
    folders = storage.child_names(spark, namespace_uri)
    versions = sorted(
        (number, folder)
        for folder in folders
        if (number := version_number(table, folder))
    )
    registered = stored_versions(spark, table)
    version_metadata = [
        _register_managed_table(
            TableVersion(spark, table, n),
            namespace,
            namespace_uri,
            f"{namespace_uri}/{f}",
        )
        for n, f in versions
        if n not in registered
    ]
    if view_queries := [
        metadata["query"] for metadata in version_metadata if metadata.get("query")
    ]:
        spark.sql(f"CREATE VIEW {table} AS {view_queries[-1]}")
    elif name in folders and storage.child_names(spark, f"{namespace_uri}/{name}"):
        spark.catalog.createTable(table, f"{namespace_uri}/{name}", "parquet")
