"""Bronze layer: append records from new landing files to one table per entity, as strings with an ingest timestamp.

Each row records its source file, and each file has a row in the entity's file index, `<table>_files`.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from martflow.config import BronzeEntity, Config, ConfigError
from martflow.session import bind_to_session, clone_session, run_concurrently
from martflow.sources.csv_files import CsvFiles
from martflow.sources.following import LoadSink
from martflow.sources.landing import INGEST_TIME, LandingFolder, stamp_ingest_time
from martflow.sources.landing_schema import LandingSchema
from martflow.sources.loads import METADATA_COLUMNS, SOURCE_FILE, LoadTable
from martflow.sources.suppression import apply_suppression_list
from martflow.sources.tables import TableConflictError

log = logging.getLogger(__name__)

_INDEX_FIELDS = "file string, bytes long, landed_at timestamp_ntz, header string, digest string, run_no int, retracted boolean"

# File index compaction: the interval in batches, and the target number of rows per file.
_INDEX_BATCHES, _INDEX_ROWS = 16, 1_000_000

# Each load writes one partition. Spark cannot infer that after unioning whole and split files, and would otherwise
# sort every split.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": 2}


def file_index_table(table: str) -> str:
    """Return the name of a bronze table's file index, which tracks each file's landing time, header and `run_no`."""
    return f"{table}_files"


def _source_columns(*names: str) -> list[str]:
    return [
        name
        for name in dict.fromkeys(map(str.lower, names))
        if name not in (INGEST_TIME, *METADATA_COLUMNS)
    ]


def ingest_evolving(
    spark: SparkSession, entity: BronzeEntity, max_batches: int | None = None
) -> None:
    """Ingest an entity's new files, one load per batch, evolving the table schema to include any new columns."""
    required = StructType(
        [
            StructField(name, StringType())
            for name in _source_columns(*entity.required_columns)
        ]
    )
    table = entity.target_table
    is_date_partitioned = entity.lookback_days is not None
    sink = LoadSink(
        spark,
        table,
        entity.checkpoint,
        required.add(INGEST_TIME, "timestamp").add(SOURCE_FILE, "string"),
    )
    if sink.progress.get("dated", is_date_partitioned) != is_date_partitioned:
        raise TableConflictError(
            f"Checkpoint {entity.checkpoint} cannot change between a flat folder and dated ones."
        )
    run_no = sink.progress.get("runs", 0) + 1
    if run_no == 1:
        LoadTable.create(
            spark, file_index_table(table), StructType.fromDDL(_INDEX_FIELDS)
        )
    sink.progress.save(runs=run_no, dated=is_date_partitioned)

    def index_files(files: CsvFiles, load_id: int) -> None:
        file_index = LoadTable.open(spark, file_index_table(table))
        entries_df = files.headers().withColumns(
            {"run_no": lit(run_no), "retracted": lit(False)}
        )
        file_index.append(entries_df.hint("rebalance"), load_id)
        if load_id % _INDEX_BATCHES == 0:
            file_index.compact(_INDEX_ROWS)

    def write_batch(files: CsvFiles, schema: LandingSchema, batch_id: int) -> None:
        def append_records() -> None:
            records_df = files.records(
                _source_columns(*entity.required_columns, *schema.columns)
            )
            records_df = bind_to_session(
                records_df, clone_session(spark, _UNSORTED_WRITES)
            )
            sink.table.append(
                stamp_ingest_time(apply_suppression_list(records_df, table)),
                batch_id + 1,
            )

        run_concurrently(
            spark,
            {
                "records": append_records,
                "file index": partial(index_files, files, batch_id + 1),
            },
        )

    landing_args = (
        entity.source_path,
        entity.checkpoint,
        entity.lookback_days,
        entity.max_files_per_trigger,
    )
    LandingFolder(spark, *landing_args).drain(write_batch, max_batches)


def append_rows(rows: DataFrame, table: str) -> None:
    """Add an ingest timestamp to `rows` and append them as one load to a bronze table with no landing directory."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(file_index_table(table)):
        raise TableConflictError(
            f"{table} is filled from a landing folder, whose batches number its loads."
        )
    rows = stamp_ingest_time(apply_suppression_list(rows, table))
    table_exists = spark.catalog.tableExists(table)
    bronze_table = (
        LoadTable.open(spark, table)
        if table_exists
        else LoadTable.create(spark, table, rows.schema)
    )
    bronze_table.append(rows, bronze_table.last_load + 1)


def run_bronze(
    spark: SparkSession, config: Config | None, max_batches: int | None = None
) -> None:
    """Ingest all configured entities concurrently, blocking until all pending files are processed.

    `max_batches` stops the run early, so a large backlog can be processed over several runs. If some entities
    fail, the others still finish, and then a single error lists the failed ones.
    """
    if not config or not config.bronze:
        raise ConfigError(
            "The bronze layer needs a configuration with at least one bronze entity."
        )
    jobs = {
        name: partial(ingest_evolving, spark, entity, max_batches)
        for name, entity in config.bronze.items()
    }
    run_concurrently(spark, jobs)
    log.info("Bronze is stored for %s", ", ".join(jobs))
