"""Tests for partition pruning in incremental loads and stream checkpoint validation. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martflow.layers.current import merge_address_history, upsert_orders
from martflow.layers.incremental import SalesTables, refresh_sales
from martflow.queries.archive import Workspace
from martflow.sources.merge import MONTH
from martflow.sources.publishing import drop_table
from martflow.sources.tables import TableConflictError
from martflow.streaming import items, matching, orders
from martflow.streaming.inbox import Feed
from tests.helpers import create_df, collect_sorted_rows

ORDERS_SCHEMA = "order_id string, customer_id string, order_purchase_timestamp string, sales_channel string, landed_on date"
HISTORY_DATES = [
    str(date(year, month, 15)) for year in (2023, 2024) for month in range(1, 13)
]
RECENT_PARTITIONS = tuple(f"{MONTH}={2024 * 12 + month}" for month in (11, 12))


def create_orders_df(spark, dates: list[str], minute: int = 0) -> DataFrame:
    """Create two orders per date, one minute apart, for a single customer."""
    rows = [
        (f"{day} {minute + n}", "c", f"{day} 12:{minute + n:02}:00", "web", day)
        for day in dates
        for n in (0, 1)
    ]
    return create_df(spark, ORDERS_SCHEMA, rows)


def create_order_items_df(orders_df: DataFrame) -> DataFrame:
    item_columns = {
        "order_item_id": lit("1"),
        "product_id": lit("p"),
        "price": lit("2.50"),
    }
    return orders_df.select("order_id", "landed_on").withColumns(item_columns)


def list_old_partition_files(workspace: Workspace, table: str) -> set[str]:
    """Return the table's files, excluding the two most recent monthly partitions."""
    return {
        path
        for path in workspace.read(table).inputFiles()
        if not any(month in path for month in RECENT_PARTITIONS)
    }


def corrupt_files(file_uris: set[str]) -> None:
    """Overwrite the files with invalid bytes so that any read fails."""
    for uri in file_uris:
        Path(urlparse(uri).path).write_bytes(b"deliberately corrupted for the test")


def test_single_day_merge_does_not_rewrite_old_partitions(spark, workspace):
    sales_tables = SalesTables(
        *map(workspace.table, ("silver_orders", "silver_items", "sales"))
    )

    def merge_batch(orders_df: DataFrame, run_no: int) -> list[set[str]]:
        upsert_orders(orders_df, workspace.table("orders"))
        profile = dict.fromkeys(
            ("customer_unique_id", "customer_city", "customer_state"),
            lit(f"run {run_no}"),
        )
        accounts_df = orders_df.select(
            col("order_id").alias("customer_id"), "landed_on"
        ).withColumns(profile)
        merge_address_history(accounts_df, workspace.table("accounts"))
        refresh_sales(orders_df, create_order_items_df(orders_df), sales_tables, run_no)
        return [
            list_old_partition_files(workspace, table)
            for table in ("orders", "accounts", "sales")
        ]

    files_before = merge_batch(create_orders_df(spark, HISTORY_DATES), 1)
    assert all(len(files) >= 22 for files in files_before)
    corrupt_files(
        {
            *workspace.read("silver_orders").inputFiles(),
            *workspace.read("silver_items").inputFiles(),
        }
    )
    assert (
        merge_batch(create_orders_df(spark, HISTORY_DATES[-1:], minute=1), 2)
        == files_before
    )
    assert workspace.read("orders").count() == 49
    assert collect_sorted_rows(workspace.read("sales"), "order_date", "total_revenue")[
        -1
    ] == (date(2024, 12, 15), 15.0)


def build_stream_jobs(workspace: Workspace) -> dict[str, Callable[[str, str], None]]:
    spark = workspace.spark
    orders_feed, items_feed = (
        Feed(spark, workspace.table(f"bronze_{entity}"))
        for entity in ("orders", "order_items")
    )
    products_df = create_df(
        spark,
        "product_id string, product_category_name string, landed_on date",
        [("p", "a", HISTORY_DATES[0])],
    )
    customers_df = create_df(
        spark, "customer_id string, customer_unique_id string", [("c", "u")]
    )
    return {
        "lines": lambda *sink: matching.join_order_lines(
            orders_feed, items_feed, *sink
        ),
        "hourly": lambda *sink: orders.hourly_orders(orders_feed, *sink),
        "sessions": lambda *sink: orders.order_sessions(orders_feed, *sink),
        "alerts": lambda *sink: matching.alert_missing_items(
            orders_feed, items_feed, *sink, partitions=1
        ),
        "distinct": lambda *sink: items.deduplicate(items_feed, *sink, partitions=1),
        "categories": lambda *sink: items.category_totals(
            items_feed, products_df, *sink, partitions=1
        ),
        "loyalty": lambda *sink: orders.customer_loyalty(
            orders_feed, customers_df, *sink, partitions=1
        ),
    }


def append_bronze_orders(workspace: Workspace, orders_df: DataFrame) -> None:
    workspace.append_bronze(
        {"orders": orders_df, "order_items": create_order_items_df(orders_df)}
    )


@pytest.mark.parametrize("job", ["lines", "hourly", "sessions"])
def test_single_day_batch_does_not_read_old_partitions(spark, workspace, job):
    run_stream = build_stream_jobs(workspace)[job]
    sink = (workspace.table("result"), workspace.checkpoint("result"))
    append_bronze_orders(workspace, create_orders_df(spark, HISTORY_DATES))
    run_stream(*sink)
    old_files = list_old_partition_files(workspace, "result")
    corrupt_files(old_files | list_old_partition_files(workspace, "result_log"))
    append_bronze_orders(
        workspace, create_orders_df(spark, HISTORY_DATES[-1:], minute=10)
    )
    run_stream(*sink)
    assert old_files <= set(workspace.read("result").inputFiles())


def test_late_order_merges_sessions_across_month_boundary(spark, workspace):
    timestamp_batches = [
        ["01-31 23:30", "01-31 23:40", "02-01 00:30", "02-01 00:40"],
        ["02-01 00:05"],
        ["02-01 01:05"],
    ]
    for batch in timestamp_batches:
        rows = [
            (timestamp, "c", f"2024-{timestamp}:00", "web", "2024-02-02")
            for timestamp in batch
        ]
        append_bronze_orders(workspace, create_df(spark, ORDERS_SCHEMA, rows))
        build_stream_jobs(workspace)["sessions"](
            workspace.table("result"), workspace.checkpoint("result")
        )
    ((start, end, count),) = collect_sorted_rows(
        workspace.read("result"), "session_start", "session_end", "total_orders"
    )
    assert (str(start), str(end), count) == (
        "2024-01-31 23:30:00",
        "2024-02-01 01:05:00",
        6,
    )


@pytest.mark.parametrize(
    "job",
    ["lines", "hourly", "sessions", "alerts", "distinct", "categories", "loyalty"],
)
def test_stream_rejects_mismatched_checkpoint_and_table(spark, workspace, job):
    run_stream = build_stream_jobs(workspace)[job]
    table = workspace.table("result")
    checkpoint = workspace.checkpoint("result")
    orders_df = create_orders_df(spark, HISTORY_DATES[:2])
    workspace.append_bronze(
        {
            "orders": orders_df,
            "order_items": create_order_items_df(
                orders_df.filter(F.month("landed_on") == 2)
            ),
        }
    )
    run_stream(table, checkpoint)
    with pytest.raises(TableConflictError, match="is new"):
        run_stream(table, workspace.checkpoint("renamed"))
    with pytest.raises(TableConflictError, match="another table"):
        run_stream(workspace.table("other"), checkpoint)
    drop_table(spark, table)
    with pytest.raises(TableConflictError, match="is missing"):
        run_stream(table, checkpoint)
