"""Stream files from a flat landing folder on a mounted disk, avoiding driver overhead for each small file.

Spark's file source would list and stat every file sequentially, several times per run. Instead, a job writes the
new file paths to manifests, the stream reads those manifests, and each batch's tasks read the files themselves.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, timestamp_millis, when

from martflow.session import bind_to_session, clone_session
from martflow.sources import storage
from martflow.sources.csv_files import TASK_BYTES, is_large
from martflow.sources.discovery import exact_paths
from martflow.sources.tables import (
    TableConflictError,
    process_available,
    file_stream,
    has_progress,
    listing_settings,
)

_ENTRY_SCHEMA = "file string, bytes long, modified_ms long"
_SCHEME = "file:"

# Matches the characters Spark escapes in file URIs, plus the surrogate escapes for non-UTF-8 bytes in file names.
_URI_ESCAPE_PATTERN = re.compile(
    r"[^A-Za-z0-9_\-!.~'()*:@&=+$,;/\xa1-\U0000d7ff\U0000e000-\U0010ffff]|\s"
)

# Arrow batch sizes: the number of file names when listing, and the bytes of content when reading.
_CHUNK_NAMES, _CHUNK_BYTES = 10_000, 4 << 20

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 16 << 10

# Without this, Spark keeps the full shuffle partition count even for a small cached DataFrame.
_COALESCED_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def _path_to_uri(path: str) -> str:
    return _SCHEME + _URI_ESCAPE_PATTERN.sub(
        lambda match: quote(match[0], errors="surrogateescape"), path
    )


def _uri_to_path(uri: str) -> str:
    return unquote(uri.removeprefix(_SCHEME), errors="surrogateescape")


def _is_hidden(name: str) -> bool:
    """Return whether Spark's file sources ignore a file or folder with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _walk_files(folder: str) -> Iterator[tuple[str, int, int]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            if _is_hidden(entry.name):
                continue
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield from _walk_files(entry.path)
                else:
                    file_stat = entry.stat()
                    yield _path_to_uri(
                        entry.path
                    ), file_stat.st_size, file_stat.st_mtime_ns // 1_000_000


def _list_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for folder in batch["folder"].to_pylist()
        for entry in _walk_files(folder)
    )
    while chunk := list(islice(entries, _CHUNK_NAMES)):
        yield pa.record_batch(dict(zip(("file", "bytes", "modified_ms"), zip(*chunk))))


def _read_content_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read file contents into Arrow batches. Like Spark's file source, skip files deleted since they were listed."""
    for batch in batches:
        indices, contents, buffered_bytes = [], [], 0
        for index, (uri, skip_content) in enumerate(
            zip(batch["file"].to_pylist(), batch["is_large"].to_pylist())
        ):
            with suppress(FileNotFoundError):
                with open(_uri_to_path(uri), "rb", buffering=0) as file:
                    contents.append(None if skip_content else file.read())
                indices.append(index)
                buffered_bytes += len(contents[-1] or b"")
            if indices and (
                buffered_bytes >= _CHUNK_BYTES or index == batch.num_rows - 1
            ):
                entries = batch.take(indices).drop_columns("is_large")
                yield entries.append_column("content", pa.array(contents, pa.binary()))
                indices, contents, buffered_bytes = [], [], 0


def _with_contents(manifest_df: DataFrame) -> DataFrame:
    """Return `file`, `bytes`, `modified` and `content` for each non-empty file. `content` is null if it `is_large`."""
    num_files, read_bytes = manifest_df.agg(
        count("*"), F.sum(when(is_large(), 0).otherwise(col("bytes")))
    ).first()
    if not num_files:
        raise TableConflictError(
            "The checkpoint has lost the list of files of an unfinished batch. Rebuild the table."
        )
    cores = manifest_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(
            math.ceil((read_bytes + num_files * _OPEN_COST_BYTES) / _CHUNK_BYTES), cores
        ),
        math.ceil(read_bytes / TASK_BYTES),
    )
    repartitioned_df = (
        manifest_df.filter(col("bytes") > 0)
        .withColumn("is_large", is_large())
        .repartition(num_tasks)
    )
    contents_df = repartitioned_df.mapInArrow(
        _read_content_batches, f"{_ENTRY_SCHEMA}, content binary"
    )
    return contents_df.select(
        "file", "bytes", timestamp_millis("modified_ms").alias("modified"), "content"
    )


class MountedFolder:
    """A checkpointed streaming source for a folder tree that is mounted on every executor.

    Each file is recorded in exactly one manifest in the checkpoint's `lists` folder. A manifest is a single Parquet
    file and corresponds to one micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, checkpoint: str):
        self._spark = spark
        self._folder = folder
        self._checkpoint = checkpoint
        self._lists = f"{checkpoint}/lists"

    @classmethod
    def find(
        cls, spark: SparkSession, path: str, checkpoint: str
    ) -> MountedFolder | None:
        """Return the mounted folder at `path`, or None if Spark's own file listing is required.

        That applies to other file systems, glob patterns, file sink output, and streams that started with that listing.
        """
        folder = storage.mounted_path(spark, path)
        is_mounted_dir = (
            folder and exact_paths([path]) == [path] and os.path.isdir(folder)
        )
        if "lists" in storage.child_names(spark, checkpoint):
            if not is_mounted_dir:
                raise TableConflictError(
                    f"Checkpoint {checkpoint} follows a folder on a mounted disk, but {path} is none."
                )
        elif (
            not is_mounted_dir
            or os.path.exists(f"{folder}/_spark_metadata")
            or has_progress(spark, checkpoint)
        ):
            return None
        return cls(spark, folder, checkpoint)

    def _new_files(self) -> DataFrame:
        """Return files not yet in a manifest. Directory listing is sequential, so a single task streams the entries."""
        spark = clone_session(
            self._spark,
            {**listing_settings(self._spark, self._lists), **_COALESCED_CACHE_SETTINGS},
        )
        root_df = spark.range(1, numPartitions=1).select(
            lit(self._folder).alias("folder")
        )
        known_df = spark.read.schema(_ENTRY_SCHEMA).parquet(
            *exact_paths([self._lists]), recursiveFileLookup=True
        )
        return root_df.mapInArrow(_list_file_batches, _ENTRY_SCHEMA).join(
            known_df.select("file").hint("merge"), "file", "left_anti"
        )

    def _list_new_files(self, max_files: int) -> None:
        """Record new files, oldest first, in manifests of at most `max_files` entries. Each write is atomic."""

        def write_manifest(files_df: DataFrame) -> None:
            files_df.repartition(1).write.parquet(
                f"{self._lists}/{storage.unique_name()}"
            )

        new_df = self._new_files().persist()
        sort_key = struct("modified_ms", "file")
        try:
            pending_df, num_pending = new_df, new_df.count()
            while num_pending > max_files:
                modified_ms, file = (
                    pending_df.orderBy("modified_ms", "file")
                    .limit(max_files)
                    .agg(F.max(sort_key))
                    .first()[0]
                )
                cutoff = struct(
                    lit(modified_ms).cast("long").alias("modified_ms"),
                    lit(file).alias("file"),
                )
                write_manifest(pending_df.filter(sort_key <= cutoff))
                pending_df, num_pending = (
                    new_df.filter(sort_key > cutoff),
                    num_pending - max_files,
                )
            if num_pending:
                write_manifest(pending_df)
        finally:
            new_df.unpersist()

    def drain(
        self,
        handler: Callable[[DataFrame, int], None],
        max_files: int,
        max_batches: int | None = None,
    ) -> None:
        """Pass unprocessed files and their contents to `handler` in micro-batches."""

        def process_batch(manifest_df: DataFrame, batch_id: int) -> None:
            handler(_with_contents(bind_to_session(manifest_df, self._spark)), batch_id)

        storage.make_folder(self._spark, self._lists)
        self._list_new_files(max_files)
        reader = file_stream(
            self._spark, 1, listing_settings(self._spark, self._lists)
        ).option("fileNameOnly", True)
        manifest_stream = reader.schema(_ENTRY_SCHEMA).parquet(
            *exact_paths([self._lists]), recursiveFileLookup=True
        )
        process_available(
            manifest_stream,
            self._checkpoint,
            lambda writer: writer.foreachBatch(process_batch).start(),
            max_batches=max_batches,
        )
