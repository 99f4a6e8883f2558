"""Tests that incremental jobs are idempotent and produce the same tables regardless of how rows are batched."""

from __future__ import annotations

import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martflow.config import BronzeEntity
from martflow.layers.bronze import ingest_evolving
from martflow.layers.compaction import compact_layers
from martflow.layers.current import merge_address_history, upsert_orders
from martflow.layers.incremental import SalesTables, refresh_sales
from martflow.queries import sql, streams
from martflow.queries.archive import (
    Workspace,
    read_bronze_deliveries,
    split_deliveries,
    read_silver,
    read_table,
)
from martflow.queries.catalogue import all_queries
from martflow.sources import storage
from martflow.sources.merge import BATCH, read_stored_rows
from martflow.streaming import inbox, items
from martflow.streaming.inbox import Feed
from martflow.streaming.items import deduplicate
from martflow.streaming.matching import join_order_lines
from tests import compare
from tests.helpers import list_files, interrupted_at, land, collect_sorted_rows

STREAMING_QUERY_NAMES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == streams.__name__
]


def assert_table_matches_query(
    spark, table: str, query_name: str, data_dir: str, without: tuple[str, ...] = ()
) -> None:
    expected = (
        compare.connect(data_dir)
        .sql(sql.load_query_sql(query_name))
        .to_arrow_table()
        .drop_columns(list(without))
    )
    compare.assert_same_table(
        read_stored_rows(spark, table).select(expected.column_names).toArrow(), expected
    )


def delete_last_commit(spark, checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    batch_id = storage.last_numbered_file(spark, f"{checkpoint}/commits")
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink(missing_ok=True)


def test_joined_streams_stay_synchronized_through_backlog(spark, workspace, odd_data):
    for batch in read_bronze_deliveries(
        spark, odd_data, "2023-07-01", "2024-01-01", only=["orders", "order_items"]
    ):
        workspace.append_bronze(batch)
    entities = [workspace.config().silver[name] for name in ("orders", "order_items")]
    feeds = [
        Feed(
            spark,
            entity.source_table,
            entity,
            spark.table(entity.source_table).count() // 2,
        )
        for entity in entities
    ]
    join_order_lines(*feeds, workspace.table("lines"), workspace.checkpoint("lines"))
    assert_table_matches_query(
        spark, workspace.table("lines"), "stream_order_lines", odd_data
    )
    assert workspace.read("lines").select(BATCH).distinct().count() > 2


@pytest.mark.parametrize("deliver", [Workspace.append_bronze, Workspace.load_bronze])
def test_backlog_with_mixed_dates_is_committed_in_multiple_batches(
    spark, workspace, odd_data, deliver
):
    early_df, late_df = split_deliveries(
        read_table(spark, odd_data, "raw_order_items"), "2024-11-01"
    )
    feed = Feed(
        spark, workspace.table("bronze_order_items"), batch_rows=early_df.count() // 3
    )
    table = workspace.table("distinct")
    checkpoint = workspace.checkpoint("distinct")
    deliver(workspace, {"order_items": early_df.repartition(3)})
    with interrupted_at(items, "store_batch", call=2):
        deduplicate(feed, table, checkpoint, partitions=2)
    deliver(workspace, {"order_items": late_df})
    compact_layers(spark, workspace.config().only("order_items"))
    deduplicate(feed, table, checkpoint)

    assert_table_matches_query(spark, table, "stream_item_dedup", odd_data)
    date_ranges = collect_sorted_rows(
        workspace.read("distinct")
        .groupBy(BATCH)
        .agg(F.min("first_landed_on"), F.max("first_landed_on"))
    )
    assert len(date_ranges) > 3 and all(
        previous[2] < current[1]
        for previous, current in itertools.pairwise(date_ranges)
    )
    # Only the slice staged by the interrupted run remains, because later runs clean up only the slices they create.
    assert {
        path.parent.name.partition("-")[0] for path in list_files(f"{checkpoint}/inbox")
    } == {"1"}


def test_deduplication_resumes_after_source_adds_column(spark, workspace):
    bronze = BronzeEntity(
        f"{workspace.folder}/in",
        workspace.table("bronze"),
        workspace.checkpoint("bronze"),
    )
    # Synthetic files. The second repeats both distinct rows of the first, plus a copy with the new column populated.
    for content in ("a,b\n1,x\n,\n1,x\n", "c,a,b\n,1,x\n,,\nnew,1,x\n,x,1\n"):
        land(bronze.source_path, content)
        ingest_evolving(spark, bronze)
        deduplicate(
            Feed(spark, bronze.target_table),
            workspace.table("distinct"),
            workspace.checkpoint("distinct"),
        )
    expected = [
        (None, None, None),
        ("1", "x", None),
        ("1", "x", "new"),
        ("x", "1", None),
    ]
    assert collect_sorted_rows(workspace.read("distinct"), "a", "b", "c") == expected


def test_order_upsert_handles_batches_in_reverse_order(spark, workspace, odd_data):
    for batch_df in reversed(
        split_deliveries(
            read_table(spark, odd_data, "raw_orders"), "2023-06-01", "2024-02-01"
        )
    ):
        upsert_orders(batch_df, workspace.table("orders"))
    assert_table_matches_query(
        spark, workspace.table("orders"), "orders_upsert", odd_data
    )


def test_late_arriving_batch_splits_address_version(spark, workspace, odd_data):
    first_df, middle_df, last_df = split_deliveries(
        *read_silver(spark, odd_data, "customers"), "2023-02-01", "2024-01-01"
    )
    for batch_df in (last_df, first_df, middle_df, first_df):
        merge_address_history(batch_df, workspace.table("history"))
    assert_table_matches_query(
        spark, workspace.table("history"), "customer_address_history", odd_data
    )


def test_repeated_sales_refreshes_match_full_rebuild(spark, workspace, odd_data):
    tables = SalesTables(*map(workspace.table, ("orders", "items", "mart")))
    orders_df, items_df = read_silver(spark, odd_data, "orders", "order_items")
    early_items_df, late_items_df = split_deliveries(items_df, "2024-06-01")
    run_inputs = [
        (orders_df.limit(0), early_items_df),
        (orders_df, items_df.limit(0)),
        (orders_df.limit(0), late_items_df),
    ]
    for run_id in (0, 1, 1, 2, 2):
        refresh_sales(*run_inputs[run_id], tables, run_id)
    assert_table_matches_query(
        spark,
        tables.mart,
        "incremental_sales_refresh",
        odd_data,
        without=("last_changed_run",),
    )
