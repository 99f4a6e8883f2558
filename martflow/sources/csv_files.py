"""Read a batch of CSV files of any size, handling schema drift (added, dropped and reordered columns).

A small file is read once as a single row, which provides its header, records and digest. Records of large, compressed
or multi-split files are read by split so that multiple tasks can share a file. Small splits are combined to limit task
overhead. For large or compressed files, only the first lines are read to get the header.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    nullif,
    raise_error,
    sequence,
    sha2,
    to_json,
    transform,
    when,
)

from martflow.functions import csv_text
from martflow.session import bind_to_session, clone_session
from martflow.sources.discovery import exact_paths, file_name
from martflow.sources.loads import SOURCE_FILE
from martflow.sources.tables import listing_settings

_LARGE_FILE_BYTES = 8 << 20
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 1 << 44,
    "spark.sql.files.openCostInBytes": 1 << 44,
}

# With these options, Spark's CSV reader drops each file's header and blank lines but does not split lines into fields.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\x1e\x1f\x1e\x1f",
    "quote": "",
    "escape": "",
}

# Headers of large files are broadcast up to this size. Above it, they are shuffle-joined to the lines. The join key is
# the file plus a chunk number (one per `_PART_BYTES`), so that a file is still spread across tasks.
_BROADCAST_BYTES = 64 << 20
_PART_BYTES = 32 << 20

# A task may read this many bytes, however small the split size is.
TASK_BYTES = 32 << 20


def _source_file_name() -> Column:
    return file_name(col("_metadata.file_path")).alias("file")


def get_split_bytes(spark: SparkSession) -> int:
    """Return the session's file split size in bytes."""
    return spark._jconf.filesMaxPartitionBytes()


def whole_file_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that avoid one task per file, since Spark only packs whole files up to the split size."""
    return {
        "spark.sql.files.maxPartitionBytes": max(get_split_bytes(spark), TASK_BYTES)
    }


def is_large() -> Column:
    """Return a predicate on `file` and `bytes` matching files that are compressed or too large to read as one value."""
    return (col("bytes") > _LARGE_FILE_BYTES) | col("file").rlike(
        _COMPRESSED_FILE_PATTERN
    )


def replace_split_contents_with_header(files: DataFrame, split_size: int) -> DataFrame:
    """Replace the `content` of each multi-split file with its `header` line, or an empty string if it has none."""
    is_split = col("content").isNotNull() & (col("bytes") > split_size)
    header = coalesce(csv_text.header_line(col("content").cast("string")), lit(""))
    return files.withColumns(
        {"header": when(is_split, header), "content": when(~is_split, col("content"))}
    )


def with_small_contents(entries: DataFrame, split_size: int) -> DataFrame:
    """Select `file`, `bytes` and `modified` from binary file entries, plus `content` for small single-split files.

    A small multi-split file gets its `header` line instead (empty if it has none). Large or compressed files get
    neither: they are identified from the file listing and are not opened here.
    """
    size = col("_metadata.file_size").alias("bytes")
    modified = col("modificationTime").alias("modified")
    files = entries.select(_source_file_name(), size, modified, "content")
    small_files = replace_split_contents_with_header(
        files.filter(~is_large()), split_size
    )
    return small_files.unionByName(
        files.filter(is_large()).drop("content"), allowMissingColumns=True
    )


def _read_text_lines(
    spark: SparkSession, files: Sequence[str], **options: str
) -> DataFrame:
    reader = clone_session(spark, _TASK_PER_FILE_SETTINGS).read.options(
        recursiveFileLookup=True, **options
    )
    return reader.text(exact_paths(map(unquote, files))).select(
        _source_file_name(), "value"
    )


def line_digests(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Compute a `digest` for each `file` too large to hash as one value by streaming its lines through one task."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, path = hashlib.sha256(), None
        for batch in batches:
            path = batch["file"][0].as_py()
            hasher.update(b"\n".join([*batch["value"].to_pylist(), b""]))
        if path:
            yield pa.record_batch({"file": [path], "digest": [hasher.hexdigest()]})

    lines = _read_text_lines(spark, files, lineSep="\n").withColumn(
        "value", col("value").cast("binary")
    )
    return bind_to_session(
        lines.mapInArrow(hash_partition, "file string, digest string"), spark
    )


class CsvFiles:
    """A batch of CSV files: cached rows with `file`, `bytes`, `landed_at`, and `content` or `header` if known."""

    def __init__(self, files: DataFrame):
        self._spark = files.sparkSession
        self._split = files.filter(col("content").isNull()).drop("content")
        self._small = files.filter(col("content").isNotNull()).withColumn(
            "text", col("content").cast("string")
        )
        split_files = self._split.select(
            "file", "bytes", col("header").isNull().alias("is_unread")
        ).collect()
        self._large = [row.file for row in split_files]
        self._large_bytes = sum(row.bytes for row in split_files)
        self._unread = [row.file for row in split_files if row.is_unread]

    def _first_lines(self) -> DataFrame:
        """Read missing headers. The limit stops each file's task at its first row; an observation collects them all."""
        lines = _read_text_lines(self._spark, self._unread)
        headers = lines.select(
            "file", csv_text.header_line(col("value")).alias("header")
        ).dropna()
        observation = Observation()
        observed_df = headers.observe(
            observation, to_json(collect_list(array("file", "header"))).alias("rows")
        )
        observed_df.limit(1).write.format("noop").mode("append").save()
        header_by_file = dict(reversed(json.loads(observation.get["rows"])))
        header = pa.array(map(header_by_file.get, self._unread), pa.string())
        return self._spark.createDataFrame(
            pa.table({"file": self._unread, "header": header})
        )

    @functools.cached_property
    def _large_headers(self) -> DataFrame:
        header = col("header")
        known_headers = self._split.filter(header.isNotNull()).withColumn(
            "header", nullif(header, lit(""))
        )
        if not self._unread:
            return known_headers
        unread_files = self._split.filter(header.isNull()).drop("header")
        return known_headers.unionByName(
            unread_files.join(self._first_lines(), "file", "left")
        )

    def headers(self) -> DataFrame:
        """Return each `file` with its `bytes`, `landed_at`, `header` (null if blank) and, for small files, `digest`."""
        header = csv_text.header_line(col("text")).alias("header")
        digest = sha2("content", 256).alias("digest")
        small_files = self._small.select("file", "bytes", "landed_at", header, digest)
        return (
            small_files.unionByName(self._large_headers, allowMissingColumns=True)
            if self._large
            else small_files
        )

    def _large_lines(self, positions_df: DataFrame, num_columns: int) -> DataFrame:
        chunk_ids = explode(sequence(lit(0), floor(col("bytes") / _PART_BYTES))).alias(
            "part"
        )
        positions_df = positions_df.select("file", chunk_ids, "positions")
        if positions_df.count() * (4 * num_columns + 200) <= _BROADCAST_BYTES:
            positions_df = broadcast(positions_df)
        max_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(self._large_bytes / TASK_BYTES),
        )
        listing_conf = listing_settings(self._spark, self._large[0])
        session = clone_session(
            self._spark, {**listing_conf, "spark.sql.files.maxPartitionNum": max_tasks}
        )
        reader = session.read.schema("line string").options(
            recursiveFileLookup=True, **_WHOLE_LINE_CSV_OPTIONS
        )
        chunk_id = floor(col("_metadata.file_block_start") / _PART_BYTES).alias("part")
        splits = reader.csv(exact_paths(map(unquote, self._large))).select(
            "line", _source_file_name(), chunk_id
        )
        lines = bind_to_session(splits, self._spark)
        positions = coalesce(
            "positions",
            raise_error(concat("file", lit(" has changed since it was listed"))),
        )
        return lines.join(positions_df, ["file", "part"], "left").select(
            "file", positions, "line"
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return `columns` as strings, resolved against each file's own header, with the file as `SOURCE_FILE`.

        Values are not trimmed. Empty and missing fields are null, and extra fields are dropped.
        """

        def with_positions(files: DataFrame, text_col: str) -> DataFrame:
            # The explode prevents Spark from re-parsing the header for every column.
            parsed_df = files.withColumn(
                "names", explode(array(csv_text.header_names(col(text_col))))
            )
            positions = transform(
                requested_columns,
                lambda name: (array_position("names", name) - 1).cast("int"),
            )
            return parsed_df.withColumn("positions", positions)

        requested_columns = lit(list(columns)).cast("array<string>")
        line = explode(csv_text.record_lines(col("text"))).alias("line")
        lines = with_positions(self._small, "text").select("file", "positions", line)
        if self._large:
            lines = lines.union(
                self._large_lines(
                    with_positions(self._large_headers, "header"), len(columns)
                )
            )
        values = [
            csv_text.field_value(col("fields"), col("positions")[index]).alias(name)
            for index, name in enumerate(columns)
        ]
        fields_df = lines.select(
            "file", "positions", csv_text.fields(col("line")).alias("fields")
        )
        return fields_df.select(*values, col("file").alias(SOURCE_FILE))
