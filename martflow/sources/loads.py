"""Tables appended to in numbered loads, whose rows can be rewritten without affecting incremental consumers.

A file stream tracks its input by file name, so it treats a compacted or corrected file as new data. Here every row
keeps its original load number, and a consumer only tracks the last number it processed.

Rows are stored in immutable partitions of a published Parquet table, initially one per load. When partitions are
replaced, the view hides the new ones while they are being written, then hides the old ones until they are dropped.
Readers therefore always see each row exactly once, and after a failure the next writer only has to drop the hidden
partitions. Concurrent writers are not supported.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from martflow.functions.names import column, quote_identifier
from martflow.operators.joins import skew_join
from martflow.sources import storage
from martflow.sources.publishing import TableVersion, drop_unused_versions
from martflow.sources.tables import TableConflictError, literal, merge_sink_schema

LOAD, PART = "_load", "_part"

# Lineage columns: a row's landing file and quarantine ID. The view hides them, along with `LOAD` and `PART`.
SOURCE_FILE = "_source_file"
QUARANTINE_ID = "_quarantine_id"
METADATA_COLUMNS = (LOAD, PART, SOURCE_FILE, QUARANTINE_ID)

# Maximum files per compacted partition. This bounds how much data is rewritten to correct a single row.
_FILES_PER_PART = 64


class LoadPartition(NamedTuple):
    """A partition, identified by its first and last load and the number of times they have been rewritten."""

    first: int
    last: int
    revision: int = 0

    @classmethod
    def named(cls, name: str) -> LoadPartition:
        return cls(*map(int, name.split("-")))

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


def _with_partition_values(
    df: DataFrame, parts: Iterable[LoadPartition], **column_values: Iterable
) -> DataFrame:
    """Add columns with one value per given partition. The broadcast lookup table is smaller than the file listing."""
    columns = {
        PART: [part.name for part in parts],
        **{name: list(values) for name, values in column_values.items()},
    }
    return df.join(broadcast(df.sparkSession.createDataFrame(pa.table(columns))), PART)


class LoadTable:
    """A published table of numbered loads, as accessed by its writer and incremental consumers."""

    def __init__(self, version: TableVersion, metadata: dict):
        self.spark = version.spark
        self.name = version.name
        self.identity = metadata["identity"]
        self._version, self._note = version, metadata

    @classmethod
    def find(cls, spark: SparkSession, name: str) -> LoadTable | None:
        """Return the named table, or None if it does not exist or is not a `LoadTable`."""
        version = TableVersion.current(spark, name)
        metadata = version.note() if version else {}
        return cls(version, metadata) if "identity" in metadata else None

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> LoadTable:
        """Return the named table, raising `TableConflictError` if it does not exist or is not a `LoadTable`."""
        if table := cls.find(spark, name):
            return table
        raise TableConflictError(
            f"{name} is missing, or was not written by the bronze or silver layer."
        )

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, schema: StructType, publish: bool = True
    ) -> LoadTable:
        """Create an empty table. If `publish` is false, the name keeps its current data until `publish()` is called."""
        table_schema = StructType(
            [field for field in schema if field.name not in (LOAD, PART)]
        ).add(LOAD, "long")
        version = TableVersion.create(
            spark, name, table_schema.add(PART, "string"), PART
        )
        metadata = {
            "identity": storage.unique_name(),
            "schema": table_schema.jsonValue(),
            "partition": PART,
            "hidden": [],
        }
        table = cls(version, metadata)
        table._update(publish)
        return table

    def _update(self, publish: bool = False, **updates: object) -> None:
        metadata = {**self._note, **updates}
        if publish or metadata.get("query"):
            names = sorted(
                (field["name"] for field in metadata["schema"]["fields"]),
                key=lambda name: name.startswith("_"),
            )
            columns = ", ".join(
                quote_identifier(name) for name in names if name not in METADATA_COLUMNS
            )
            where_clause = (
                f" WHERE {PART} NOT IN ({', '.join(map(literal, metadata['hidden']))})"
                if metadata["hidden"]
                else ""
            )
            metadata["query"] = (
                f"SELECT {columns} FROM {self._version.table}{where_clause}"
            )
            self._version.show(metadata)
        else:
            self._version.save(metadata)
        self._note = metadata

    def publish(self) -> None:
        """Atomically point the name at this table and drop the version it replaces."""
        self._update(publish=True)
        drop_unused_versions(self.spark, self.name)

    def widen(self, schema: StructType) -> None:
        """Add missing columns to the table schema. They are null for existing rows, and a type change is an error."""
        existing_fields = {
            (field.name, field.dataType)
            for field in StructType.fromJson(self._note["schema"])
        }
        if any((field.name, field.dataType) not in existing_fields for field in schema):
            self.spark.catalog.refreshTable(self._version.table)
            merge_sink_schema(self.spark, self._version.table, schema)
            self._update(
                schema=self.spark.table(self._version.table).schema.jsonValue()
            )

    @functools.cached_property
    def parts(self) -> list[LoadPartition]:
        """The table's visible partitions, oldest first."""
        names = (
            row[0].partition("=")[2]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._version.table}"
            ).collect()
        )
        return sorted(map(LoadPartition.named, set(names) - set(self._note["hidden"])))

    @property
    def last_load(self) -> int:
        """The latest load number, or 0 if there are no loads."""
        return self.parts[-1].last if self.parts else 0

    def _stored(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self._version.table)
        return spark.table(self._version.table)

    def _rows_in(self, parts: Sequence[LoadPartition]) -> DataFrame:
        names = ", ".join(literal(part.name) for part in parts)
        return self._stored(self.spark).filter(
            f"{PART} IN ({names})" if parts else "false"
        )

    def rows(self, after: int = 0, upto: int | None = None) -> DataFrame:
        """Read the loads in the range (`after`, `upto`], with metadata columns. Other partitions are not listed."""
        upto = self.last_load if upto is None else upto
        parts = [
            part for part in self.parts if part.last > after and part.first <= upto
        ]
        return self._rows_in(parts).filter(col(LOAD).between(after + 1, upto))

    def _alter(self, action: str, names: Sequence[str], separator: str) -> None:
        partition_specs = separator.join(
            f"PARTITION ({PART} = {literal(name)})" for name in names
        )
        self.spark.sql(f"ALTER TABLE {self._version.table} {action} {partition_specs}")

    def _drop_hidden(self) -> None:
        if self._note["hidden"]:
            self._update()
            self._alter("DROP IF EXISTS", self._note["hidden"], ", ")
            self._update(hidden=[])

    def _write(self, df: DataFrame, parts: Sequence[LoadPartition]) -> None:
        input_columns = {name.lower(): column(name) for name in df.columns}
        table_schema = self._stored(df.sparkSession).schema
        values = [
            input_columns.get(field.name.lower(), lit(None).cast(field.dataType))
            for field in table_schema
        ]
        df.select(values).write.insertInto(self._version.table, overwrite=True)
        # Register empty partitions too, since they mark their loads as committed.
        self._alter("ADD IF NOT EXISTS", [part.name for part in parts], " ")

    def append(self, df: DataFrame, load_number: int) -> None:
        """Atomically append rows as the given load, evolving the schema as needed. Skips an already committed load."""
        self._drop_hidden()
        if load_number > self.last_load:
            part = LoadPartition(load_number, load_number)
            df = df.withColumns(
                {LOAD: lit(load_number).cast("long"), PART: lit(part.name)}
            )
            self.widen(df.schema)
            self._write(df, [part])
            self.parts.append(part)

    def _replace(
        self,
        replacements: Mapping[LoadPartition, LoadPartition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Reassign each partition's rows to its replacement, apply `transform`, and swap in the new partitions."""
        self._drop_hidden()
        if not replacements:
            return
        new_parts = sorted(set(replacements.values()))
        target_names = [part.name for part in replacements.values()]
        df = _with_partition_values(
            self._rows_in(list(replacements)), replacements, _to=target_names
        )
        df = transform(df.drop(PART).withColumnRenamed("_to", PART))
        self._update(hidden=[part.name for part in new_parts])
        try:
            self._write(df, new_parts)
            self._update(hidden=[part.name for part in replacements])
            self.parts = sorted({*self.parts, *new_parts} - set(replacements))
        finally:
            self._drop_hidden()

    def rewrite(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Atomically apply `transform` to every partition containing a row selected by `row_filter`.

        `transform` may drop rows and update values, but must not modify metadata columns. Other partitions are untouched.
        """
        parts = (
            LoadPartition.named(row[0])
            for row in row_filter(self.rows()).select(PART).distinct().collect()
        )
        self._replace(
            {part: part._replace(revision=part.revision + 1) for part in parts},
            transform,
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows that match a row of `keys` on all of its columns."""
        join_on_keys = functools.partial(skew_join, right=keys, keys=keys.columns)
        self.rewrite(
            functools.partial(join_on_keys, how="left_semi"),
            functools.partial(join_on_keys, how="left_anti"),
        )

    def compact(self, rows_per_file: int) -> None:
        """Merge adjacent partitions whose files are less than half full. A second call is a no-op."""
        file_row_counts = (
            self._rows_in(self.parts).groupBy(PART, "_metadata.file_path").count()
        )
        sizes = {
            row[0]: row[1:]
            for row in file_row_counts.groupBy(PART)
            .agg(F.sum("count"), count("*"))
            .collect()
        }
        replacements, files_per_part = {}, {}
        for group in _find_compaction_groups(
            [(part, *sizes.get(part.name, (0, 0))) for part in self.parts],
            rows_per_file,
        ):
            parts, row_counts, file_counts = zip(*group)
            target_file_count = max(math.ceil(sum(row_counts) / rows_per_file), 1)
            if len(parts) > 1 or sum(file_counts) > target_file_count:
                merged_part = LoadPartition(
                    parts[0].first,
                    parts[-1].last,
                    max(part.revision for part in parts) + 1,
                )
                replacements.update(dict.fromkeys(parts, merged_part))
                files_per_part[merged_part] = target_file_count

        def repartition_for_write(df: DataFrame) -> DataFrame:
            df = _with_partition_values(
                df,
                files_per_part,
                _files=files_per_part.values(),
                _tasks=itertools.accumulate(files_per_part.values()),
            )
            task_id = (
                col("_tasks")
                - 1
                - (monotonically_increasing_id() + spark_partition_id()) % col("_files")
            )
            repartitioned_df = df.withColumn(
                "_task", task_id.cast("int")
            ).repartitionById(sum(files_per_part.values()), "_task")
            return repartitioned_df.sortWithinPartitions(PART, LOAD)

        self._replace(replacements, repartition_for_write)


def _find_compaction_groups(
    sizes: Sequence[tuple[LoadPartition, int, int]], rows_per_file: int
) -> Iterator[list[tuple]]:
    """Yield groups of adjacent (partition, row count, file count) entries whose files are less than half full."""
    group, group_row_count = [], 0
    for part, row_count, file_count in sizes:
        is_underfull = 2 * row_count < rows_per_file * max(file_count, 1)
        if is_underfull:
            group = [*group, (part, row_count, file_count)]
            group_row_count = group_row_count + row_count
        if group and (
            not is_underfull or group_row_count >= _FILES_PER_PART * rows_per_file
        ):
            yield group
            group, group_row_count = [], 0
    if group:
        yield group
