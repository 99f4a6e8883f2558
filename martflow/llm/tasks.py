"""Helpers for running vectorized Arrow and NumPy code in Spark tasks on size-bounded blocks."""

from __future__ import annotations

import codecs
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    size,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import martflow
from martflow.functions.names import column
from martflow.llm.text import block_slices
from martflow.sources import storage

# The executor and its Python workers hold several copies of each batch, so Spark's 64 MB default is too large.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

_shipped_to: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and ship the library to the Python workers.

    Workers can then import the library even if it is not installed on the executors or passed in `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(martflow.__file__).parent
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = (
        f"{storage.application_temp_folder(spark)}/martflow-{storage.unique_name()}.zip"
    )
    storage.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_to.add(sc.applicationId)


def text_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(column(name).cast("string"))


def _cast_to_schema(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]


def _release_memory() -> None:
    """Release unused pool memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession, block_fn: Callable[..., Sequence], fields: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct with the DDL schema `fields`.

    `block_fn` receives one array per input column for a block of rows and returns one array per output field.
    """
    prepare_workers(spark)
    spark_schema = StructType.fromDDL(fields)
    schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            results = (
                block_fn(*(values[rows] for values in columns))
                for rows in block_slices(columns[0])
            )
            yield pa.concat_arrays(
                [
                    pa.StructArray.from_arrays(
                        _cast_to_schema(result, schema), fields=schema
                    )
                    for result in results
                ]
            )
        _release_memory()

    # The UDF is deterministic, but marking it otherwise stops the optimizer from re-evaluating it for every filter.
    return arrow_udf(process_batches, spark_schema).asNondeterministic()


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    fields: str | StructType,
) -> DataFrame:
    """Apply `work` to each partition's Arrow batches. It must yield columns matching `fields` for each output batch."""
    prepare_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays(
                _cast_to_schema(columns, schema), schema=schema
            )
        _release_memory()

    return rows.mapInArrow(process_batches, spark_schema)


def text_blocks(
    batches: Iterable[pa.RecordBatch], **slice_kwargs: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks bounded by the byte size of their `text` column."""
    for batch in batches:
        yield from (batch[rows] for rows in block_slices(batch["text"], **slice_kwargs))


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each `start`/`end` span in the text with `replacement`. Spans must be sorted and non-overlapping.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the beginning for every span.
    """
    segment_starts = concat(array(lit(0)), spans["end"].cast("array<int>"))
    segment_ends = concat(spans["start"].cast("array<int>"), array(length(text)))

    def join_segments(utf32_bytes: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment_bytes), "UTF-32")

        return array_join(
            zip_with(segment_starts, segment_ends, extract_segment), replacement
        )

    return when(
        size(spans) > 0, transform(array(encode(text, "UTF-32")), join_segments)[0]
    ).otherwise(text)
