"""Incremental ingestion of CSV files from landing folders, processing each file once.

New files are detected by path, regardless of modification time. A flat folder is streamed, and all of its files are
listed and tracked: by a Spark job on mounted storage, otherwise on the driver. With one subfolder per day, only recent
days are scanned.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    lpad,
    regexp_extract,
    when,
)

from martflow.functions.names import column
from martflow.functions.times import to_utc_timestamp_ntz
from martflow.session import bind_to_session, clone_session, run_concurrently
from martflow.sources import storage
from martflow.sources.csv_files import (
    CsvFiles,
    get_split_bytes,
    whole_file_settings,
    with_small_contents,
    replace_split_contents_with_header,
)
from martflow.sources.discovery import DatedFolders, file_name
from martflow.sources.landing_schema import LandingSchema
from martflow.sources.mounted import MountedFolder
from martflow.sources.tables import (
    TableConflictError,
    process_available,
    file_stream,
    listing_settings,
)

INGEST_TIME = "_bronze_ingest_ts"

# Spark's default file open cost of 4 MB would limit each task to a few dozen small exports and fill the
# table with tiny Parquet files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 128 * 1024}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# The value Spark uses in a partition folder name for null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Added to each file ID so that paths sort in the same order as the numeric IDs.
_ID_OFFSET = "9223372036854775808BD"


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder and the checkpoint that stores its progress and schema.

    With `lookback_days`, the folder has one subfolder per day, and files may arrive that many days behind the latest.
    """

    spark: SparkSession
    path: str
    checkpoint: str
    lookback_days: int | None = None
    max_files: int = 100_000

    def drain(
        self,
        handler: Callable[[CsvFiles, LandingSchema, int], None],
        max_batches: int | None = None,
    ) -> None:
        """Pass new files to `handler` in numbered batches, with the stored schema evolved to include their headers.

        An incomplete batch is retried on the next run with the same files and batch ID.
        """

        def process_batch(files: DataFrame, batch_id: int) -> None:
            files.persist()
            try:
                csv_files = CsvFiles(files)
                schema = LandingSchema.load(self.spark, self.checkpoint)
                if batch_id + 1 < schema.batches:
                    raise TableConflictError(
                        f"Checkpoint {self.checkpoint} has lost track of its files. Rebuild the table."
                    )
                if batch_id == schema.batches:
                    schema.extend(csv_files.headers())
                    schema.save(self.spark, self.checkpoint)
                handler(csv_files, schema, batch_id)
            finally:
                files.unpersist()

        (self._drain_flat if self.lookback_days is None else self._drain_dated)(
            process_batch, max_batches
        )

    def _entry_settings(self) -> dict[str, int]:
        return {
            **listing_settings(self.spark, self.path),
            **_SMALL_FILE_SETTINGS,
            **whole_file_settings(self.spark),
        }

    def _drain_flat(
        self, process_batch: Callable[[DataFrame, int], None], max_batches: int | None
    ) -> None:
        def with_landed_at(files: DataFrame) -> DataFrame:
            return files.select(
                "file",
                "bytes",
                to_utc_timestamp_ntz(col("modified")).alias("landed_at"),
                "content",
                "header",
            )

        def process_mounted_batch(files: DataFrame, batch_id: int) -> None:
            process_batch(
                with_landed_at(
                    replace_split_contents_with_header(
                        files, get_split_bytes(self.spark)
                    )
                ),
                batch_id,
            )

        if mounted_folder := MountedFolder.find(self.spark, self.path, self.checkpoint):
            mounted_folder.drain(process_mounted_batch, self.max_files, max_batches)
            return
        reader = file_stream(self.spark, self.max_files, self._entry_settings()).format(
            "binaryFile"
        )
        entries = reader.schema(_BINARY_FILE_SCHEMA).load(
            self.path, recursiveFileLookup=True
        )
        process_available(
            with_landed_at(with_small_contents(entries, get_split_bytes(self.spark))),
            self.checkpoint,
            lambda writer: writer.foreachBatch(
                lambda df, batch_id: process_batch(
                    bind_to_session(df, self.spark), batch_id
                )
            ).start(),
            max_batches=max_batches,
        )

    def _drain_dated(
        self, process_batch: Callable[[DataFrame, int], None], max_batches: int | None
    ) -> None:
        spark = clone_session(self.spark, self._entry_settings())
        folders = DatedFolders(spark, self.path, self.checkpoint, self.lookback_days)
        for num_processed, (batch_id, listed_files) in enumerate(
            folders.batches(self.max_files)
        ):
            if num_processed == max_batches:
                return
            entries = folders.entries(listed_files)
            files = bind_to_session(
                with_small_contents(entries, get_split_bytes(self.spark)), self.spark
            ).drop("modified")
            if entries.count() < len(listed_files):
                files = files.unionByName(
                    _skipped_empty_files([uri for _, uri in listed_files], files)
                )
            process_batch(
                files.withColumn(
                    "landed_at", folders.day(col("file")).cast("timestamp_ntz")
                ),
                batch_id,
            )

    def infer_schema(self) -> LandingSchema:
        """Evolve the stored schema with the headers of new files and return it.

        Uses a separate checkpoint, so previewing a folder does not mark any file as ingested.
        """
        preview = replace(self, checkpoint=f"{self.checkpoint}/inference")
        preview.drain(lambda files, schema, batch_id: None)
        return LandingSchema.load(self.spark, preview.checkpoint)


def _skipped_empty_files(uris: Sequence[str], files: DataFrame) -> DataFrame:
    """Return rows for listed files missing from `files`, since Spark's file sources skip zero-byte files."""
    listed_files = files.sparkSession.createDataFrame(pa.table({"uri": uris})).select(
        file_name(col("uri")).alias("file")
    )
    empty_files = listed_files.join(
        files.select("file").hint("merge"), "file", "left_anti"
    )
    return empty_files.withColumns(
        {"bytes": lit(0), "content": lit(b""), "header": lit(None).cast("string")}
    )


def stamp_ingest_time(df: DataFrame) -> DataFrame:
    """Add the processing time as `INGEST_TIME`."""
    return df.withColumn(INGEST_TIME, current_timestamp())


def landed_on(df: DataFrame) -> Column:
    """Return the arrival date: the `landed_on` column if present, otherwise the UTC date of the ingest timestamp."""
    if "landed_on" in df.columns:
        return col("landed_on").try_cast("date")
    return to_utc_timestamp_ntz(column(INGEST_TIME)).cast("date")


def with_landed_on(df: DataFrame) -> DataFrame:
    """Add the arrival date as `landed_on` and drop the ingest timestamp."""
    return df.withColumn("landed_on", landed_on(df)).drop(INGEST_TIME)


def _write_mounted(files: DataFrame, stem_col: Column) -> None:
    """Write files directly to mounted storage, where Spark's text writer would spawn a `chmod` process per file.

    Each file is written atomically, and a retried task reuses the same file name.
    """
    write_id = storage.unique_name()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem_counts = Counter()
        created_folders = set()
        temp_name = f".{uuid.uuid4().hex}"
        for batch in batches:
            for stem, content in zip(batch["stem"].to_pylist(), batch["content"]):
                stem_counts[stem] += 1
                folder = stem.rpartition("/")[0]
                if folder not in created_folders:
                    os.makedirs(folder, exist_ok=True)
                    created_folders.add(folder)
                with open(f"{folder}/{temp_name}", "wb") as temp_file:
                    temp_file.write((content.as_py() or b"") + b"\n")
                os.rename(temp_file.name, f"{stem}-{stem_counts[stem]}-{write_id}.txt")
        yield pa.record_batch({"files": [stem_counts.total()]})

    output_df = files.select(stem_col.alias("stem"), col("content").cast("binary"))
    output_df.mapInArrow(write_partition, "files long").write.format("noop").mode(
        "append"
    ).save()


def _partition_columns(dated: bool, traceable: bool) -> list[str]:
    return ["landed_on"] * dated + ["file"] * traceable


def _output_path_stem(folder: str, partition_cols: Sequence[str]) -> Column:
    def build_segment(prefix: str, name: str) -> Column:
        return concat(
            lit(prefix), coalesce(col(name).cast("string"), lit(_NULL_PARTITION_VALUE))
        )

    return concat_ws(
        "/",
        lit(folder),
        *(build_segment(f"{name}=", name) for name in partition_cols),
        build_segment("part-", "file"),
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, files.rdd.getNumPartitions()
    )
    keyed_df = files.withColumn(
        "file", lpad(expr(f"file_id + {_ID_OFFSET}").cast("string"), 20, "0")
    )
    return keyed_df.repartition(num_partitions, "file_id")


def restore_files(
    files: DataFrame, folder: str, dated: bool = False, traceable: bool = False
) -> None:
    """Write each row's `content` to a separate file in a landing folder, from the executors.

    If `dated`, the output is partitioned by `landed_on`. If `traceable`, it is also partitioned by file ID, so that
    `restored_file_id` can map each path back to its row.
    """
    spark = files.sparkSession
    partition_cols = _partition_columns(dated, traceable)
    if mounted_path := storage.mounted_path(spark, folder):
        storage.make_folder(spark, folder)
        _write_mounted(
            _repartition_files(files), _output_path_stem(mounted_path, partition_cols)
        )
    else:
        writer = (
            _repartition_files(files)
            .select(*partition_cols, "content")
            .write.partitionBy(*partition_cols)
        )
        writer.mode("append").option("maxRecordsPerFile", 1).text(folder)


def restore_entities(
    files: DataFrame,
    folders: Mapping[str, str],
    dated: Collection[str] = (),
    traceable: bool = False,
) -> None:
    """Restore each row to its `entity`'s folder, if any, as in `restore_files`. `dated` lists date-partitioned entities.

    On mounted storage a single job writes all folders, so the contents are read once rather than once per entity.
    """
    spark = files.sparkSession
    entity = col("entity")

    def restore_entity(name: str) -> None:
        restore_files(
            files.filter(entity == name), folders[name], name in dated, traceable
        )

    mounted_paths = {
        name: storage.mounted_path(spark, folder) for name, folder in folders.items()
    }
    if not mounted_paths or not all(mounted_paths.values()):
        run_concurrently(
            spark, {name: partial(restore_entity, name) for name in folders}
        )
        return
    for folder in folders.values():
        storage.make_folder(spark, folder)
    stems = (
        when(
            entity == name,
            _output_path_stem(
                mounted_paths[name], _partition_columns(name in dated, traceable)
            ),
        )
        for name in folders
    )
    _write_mounted(
        _repartition_files(files.filter(entity.isin(*folders))), coalesce(*stems)
    )


def restored_file_id(path: Column) -> Column:
    """Extract the `file_id` from the path of a file restored with `traceable` enabled."""
    return (
        regexp_extract(path, r"/file=(\d+)/[^/]*$", 1).cast("decimal(20)")
        - expr(_ID_OFFSET)
    ).cast("long")
