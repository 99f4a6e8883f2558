"""Queries that replay archived landing files through the bronze, silver and gold layers."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    lit,
    size,
    struct,
    unix_millis,
    when,
)

from martflow.config import ENTITIES
from martflow.functions.names import column
from martflow.layers.bronze import run_bronze
from martflow.layers.refresh import ingest_and_validate, refresh_pipeline
from martflow.queries.archive import (
    Workspace,
    split_deliveries,
    read_table,
    create_summary_df,
)
from martflow.session import clone_session, run_concurrently
from martflow.sources.landing import (
    INGEST_TIME,
    LandingFolder,
    restore_files,
    restored_file_id,
)
from martflow.sources.loads import METADATA_COLUMNS, SOURCE_FILE

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_note",
    "sales_channel",
)
_ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "price",
    "freight_value",
    "coupon_code",
)
_BACKLOG_BATCHES = 3
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def _now_millis() -> int:
    return time.time_ns() // 1_000_000


def _text_columns(bronze: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the named columns, substituting a null string column for any missing from the bronze schema."""
    return [
        col(name) if name in bronze.columns else lit(None).cast("string").alias(name)
        for name in names
    ]


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files for the four entities, rerun the job, and return each bronze record as name=value pairs."""
    workspace = Workspace.create(spark)
    config = workspace.config()
    workspace.land(read_table(spark, data_dir, "landing_files"), config)
    start_ms = _now_millis()
    run_bronze(spark, config)
    ingested_in_first_run = unix_millis(INGEST_TIME).between(start_ms, _now_millis())
    run_bronze(spark, config)

    def serialize_records(entity: str) -> DataFrame:
        bronze = workspace.read(f"bronze_{entity}")
        pairs = (
            concat(lit(f"{name}="), column(name))
            for name in sorted(bronze.columns)
            if name != INGEST_TIME
        )
        return bronze.select(
            lit(entity).alias("entity"),
            concat_ws("|", *pairs).alias("record"),
            ingested_in_first_run.alias("stamped"),
        )

    return reduce(DataFrame.union, map(serialize_records, ENTITIES))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2023 order files, then later files with added columns, and return the rows with their `run_no`."""
    workspace = Workspace.create(spark)
    config = workspace.config().only("orders")
    for files in split_deliveries(
        read_table(spark, data_dir, "landing_files"), "2024-01-01"
    ):
        workspace.land(files, config)
        last_run_start_ms = _now_millis()
        run_bronze(spark, config)
    bronze = workspace.read("bronze_orders")
    run_no = when(unix_millis(INGEST_TIME) < last_run_start_ms, 1).otherwise(2)
    return bronze.select(*_text_columns(bronze, _ORDER_COLUMNS), run_no.alias("run_no"))


def bronze_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingesting the item files after the first batch, resume, rerun the job, and return the rows."""
    workspace = Workspace.create(spark)
    files = read_table(spark, data_dir, "landing_files").filter(
        col("entity") == "order_items"
    )
    config = workspace.config().only("order_items")
    batch_size = min(
        math.ceil(files.count() / _BACKLOG_BATCHES),
        config.bronze["order_items"].max_files_per_trigger,
    )
    config = config.amend(
        "bronze", "order_items", max_files_per_trigger=max(batch_size, 1)
    )
    workspace.land(files, config)
    run_bronze(spark, config, max_batches=1)
    run_bronze(spark, config)
    run_bronze(spark, config)
    bronze = workspace.read("bronze_order_items")
    return bronze.select(*_text_columns(bronze, _ITEM_COLUMNS))


def bronze_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2023 item files and then the rest, using 4 KB input splits, and return the rows."""
    workspace = Workspace.create(spark)
    config = workspace.config().only("order_items")
    for files in split_deliveries(
        read_table(spark, data_dir, "landing_files"), "2024-01-01"
    ):
        workspace.land(files, config)
        run_bronze(clone_session(spark, _SMALL_SPLIT_SETTINGS), config)
    bronze = workspace.read("bronze_order_items")
    return bronze.select(*_text_columns(bronze, _ITEM_COLUMNS))


def daily_ingest_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job after each of three deliveries and once with no new files, and return row counts per run."""
    workspace = Workspace.create(spark)
    config = workspace.config()
    tables = [
        f"{layer}_{entity}" for layer in ("bronze", "silver") for entity in ENTITIES
    ]
    prev_counts = dict.fromkeys(tables, 0)
    summary_rows = []
    deliveries = split_deliveries(
        read_table(spark, data_dir, "landing_files"), "2024-01-01", "2024-07-01"
    )
    for run_no, files in enumerate([*deliveries, None], start=1):
        if files is not None:
            workspace.land(files, config)
        ingest_and_validate(spark, config)
        counts = run_concurrently(
            spark, {table: workspace.read(table).count for table in tables}
        )
        for entity in ENTITIES:
            bronze = f"bronze_{entity}"
            silver = f"silver_{entity}"
            summary_rows.append(
                (
                    run_no,
                    entity,
                    counts[bronze] - prev_counts[bronze],
                    counts[silver] - prev_counts[silver],
                    counts[silver],
                )
            )
        prev_counts = counts
    return create_summary_df(
        spark,
        summary_rows,
        "run_no int, entity string, bronze_added bigint, silver_added bigint, silver_total bigint",
    )


def landing_to_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers with the 2023 files, then with the rest, and return the sales mart."""
    workspace = Workspace.create(spark)
    config = workspace.config()
    for files in split_deliveries(
        read_table(spark, data_dir, "landing_files"), "2024-01-01"
    ):
        workspace.land(files, config)
        refresh_pipeline(spark, config)
    return workspace.read("gold_sales_summary")


def ingest_dated_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily subfolders in four runs and return row and non-null field counts per file.

    In each delivery, the latest file for each entity is delayed by one run to simulate late-arriving data.
    """
    workspace = Workspace.create(spark)
    config = workspace.config("dated_folders")
    late_files = None
    for files in split_deliveries(
        read_table(spark, data_dir, "landing_files"), "2024-01-01", "2024-12-01"
    ):
        latest_file_id = F.max(struct("landed_on", "file_id"))["file_id"]
        latest_files = (
            files.filter(col("entity").isin(*ENTITIES))
            .groupBy("entity")
            .agg(latest_file_id)
            .collect()
        )
        is_late = col("file_id").isin([file_id for _, file_id in latest_files])
        on_time_files = files.filter(~is_late)
        workspace.land(
            on_time_files if late_files is None else on_time_files.union(late_files),
            config,
            traceable=True,
        )
        run_bronze(spark, config)
        late_files = files.filter(is_late)
    workspace.land(late_files, config, traceable=True)
    run_bronze(spark, config)

    def count_non_null_fields(entity: str) -> DataFrame:
        bronze = workspace.read_with_origins(f"bronze_{entity}")
        values = array(
            *map(column, bronze.drop(INGEST_TIME, *METADATA_COLUMNS).columns)
        )
        return bronze.select(
            col(SOURCE_FILE).alias("file"), size(array_compact(values)).alias("filled")
        )

    records = reduce(DataFrame.union, map(count_non_null_fields, ENTITIES))
    counts = records.groupBy("file").agg(
        count("*").alias("bronze_rows"), F.sum("filled").alias("filled_fields")
    )
    ingested_files = (
        workspace.read_file_indexes()
        .join(counts, "file", "left")
        .fillna(0, counts.columns[1:])
    )
    file_id = restored_file_id(col("file")).alias("file_id")
    landed_on = col("landed_at").cast("date").alias("landed_on")
    return ingested_files.select(
        file_id, "entity", landed_on, "run_no", "bronze_rows", "filled_fields"
    )


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's stored schema from the 2023 headers, evolve it with later files, and list its columns."""
    workspace = Workspace.create(spark)
    files = read_table(spark, data_dir, "landing_files")

    def infer_columns(entity: str, index: int) -> list[tuple]:
        folder = LandingFolder(
            spark,
            f"{workspace.folder}/landing/{index}",
            workspace.checkpoint(str(index)),
            0,
        )
        for delivery in split_deliveries(
            files.filter(col("entity") == entity), "2024-01-01"
        ):
            restore_files(delivery, folder.path, dated=True)
            schema = folder.infer_schema()
        return [
            (
                entity,
                name,
                "string",
                stats.files,
                stats.first_landed,
                stats.last_landed,
                stats.files == schema.headers.files,
            )
            for name, stats in schema.columns.items()
        ]

    entities = [row.entity for row in files.select("entity").distinct().collect()]
    results = run_concurrently(
        spark,
        {
            entity: partial(infer_columns, entity, index)
            for index, entity in enumerate(entities)
        },
    )
    return create_summary_df(
        spark,
        [row for rows in results.values() for row in rows],
        "entity string, column_name string, data_type string, file_count bigint, "
        "first_landed_on date, last_landed_on date, in_every_file boolean",
    )
