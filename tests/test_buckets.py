"""Bucket pruning: updating a few keys reads and rewrites only their buckets. All test data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterator
from contextlib import contextmanager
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
from martflow.sources.buckets import BUCKET, ROWS_SETTING, prune_buckets
from martflow.sources.merge import (
    MONTH,
    merge_into,
    store_batch,
    store_bucketed_batch,
    read_stored_rows,
)
from martflow.sources.tables import TableConflictError
from martflow.streaming.inbox import Feed
from martflow.streaming.orders import customer_loyalty
from tests.helpers import create_df, collect_sorted_rows

KEYS, SCATTERED = range(900), (7, 410, 861)
STATE_SCHEMA = "key string, value int, day date"


@pytest.fixture(autouse=True)
def small_buckets(spark) -> Iterator[None]:
    spark.conf.set(ROWS_SETTING, "20")
    yield
    spark.conf.unset(ROWS_SETTING)


def create_orders_df(
    spark, key_ids, landed_on: str | None = None, prefix: str = "o"
) -> DataFrame:
    """Create one order per customer, spread over three months. `landed_on` defaults to the purchase date."""
    purchase_dates = {key_id: f"2024-0{key_id % 3 + 1}-15" for key_id in key_ids}
    rows = [
        (f"{prefix}{key_id}", f"c{key_id}", day, landed_on or day)
        for key_id, day in purchase_dates.items()
    ]
    return create_df(
        spark,
        "order_id string, customer_id string, order_purchase_timestamp string, landed_on date",
        rows,
    )


@contextmanager
def most_files_spoilt(
    workspace: Workspace, table: str, key: str, prefix: str
) -> Iterator[None]:
    """Corrupt the files of every bucket without a SCATTERED key. On exit, assert they still exist and restore them."""
    table_df = workspace.read(table)
    keys_df = create_df(
        workspace.spark,
        f"{key} string",
        [(f"{prefix}{key_id}",) for key_id in SCATTERED],
    )
    target_buckets = {
        f"{BUCKET}={row[BUCKET]}"
        for row in prune_buckets(table_df, keys_df, [key]).collect()
    }
    files = [Path(urlparse(uri).path) for uri in table_df.inputFiles()]
    backups = {
        path: path.read_bytes()
        for path in files
        if path.parent.name not in target_buckets
    }
    assert len(backups) > 0.8 * len(files)
    for path in backups:
        path.write_bytes(b"deliberately corrupted for the test")
    yield
    for path, content in backups.items():
        assert path.exists()
        path.write_bytes(content)


def test_sparse_upsert_rewrites_one_file_per_key(spark, workspace):
    upsert_orders(create_orders_df(spark, KEYS), workspace.table("orders"))
    files_before = set(workspace.read("orders").inputFiles())
    with most_files_spoilt(workspace, "orders", "order_id", "o"):
        upsert_orders(
            create_orders_df(spark, SCATTERED, "2024-06-01"), workspace.table("orders")
        )
    orders_df = workspace.read("orders")
    assert len(files_before - set(orders_df.inputFiles())) == len(
        SCATTERED
    ) and orders_df.count() == len(KEYS)
    assert collect_sorted_rows(
        orders_df.filter(F.month("landed_on") == 6), "order_id"
    ) == [("o410",), ("o7",), ("o861",)]


def test_address_history_merge_skips_unaffected_buckets(spark, workspace):
    def merge_addresses(orders_df: DataFrame, city: str) -> None:
        profile = dict.fromkeys(
            ("customer_unique_id", "customer_city", "customer_state"), lit(city)
        )
        merge_address_history(
            orders_df.select("customer_id", "landed_on").withColumns(profile),
            workspace.table("homes"),
        )

    merge_addresses(create_orders_df(spark, KEYS), "old")
    with most_files_spoilt(workspace, "homes", "customer_id", "c"):
        merge_addresses(create_orders_df(spark, SCATTERED, "2024-06-01"), "new")
    version_counts_df = (
        workspace.read("homes").groupBy("customer_city", "is_current").count()
    )
    assert collect_sorted_rows(version_counts_df) == [
        ("new", True, 3),
        ("old", False, 3),
        ("old", True, 897),
    ]


def test_customer_loyalty_skips_unaffected_buckets(spark, workspace):
    customers_df = create_orders_df(spark, KEYS).select(
        "customer_id", col("customer_id").alias("customer_unique_id")
    )

    def run_stream(orders_df: DataFrame) -> None:
        workspace.append_bronze({"orders": orders_df})
        feed = Feed(spark, workspace.table("bronze_orders"))
        customer_loyalty(
            feed,
            customers_df,
            workspace.table("buyers"),
            workspace.checkpoint("buyers"),
            partitions=1,
        )

    run_stream(create_orders_df(spark, KEYS))
    with most_files_spoilt(workspace, "buyers", "customer_unique_id", "c"):
        run_stream(create_orders_df(spark, SCATTERED, "2024-06-01", prefix="again"))
    assert collect_sorted_rows(
        workspace.read("buyers").groupBy("total_orders").count()
    ) == [(1, 897), (2, 3)]


def test_sales_refresh_with_late_items_skips_unaffected_buckets(spark, workspace):
    tables = SalesTables(*map(workspace.table, ("orders", "items", "sales")))

    def create_items_df(key_ids) -> DataFrame:
        return create_orders_df(spark, key_ids).select(
            "order_id", lit(2.5).alias("price")
        )

    refresh_sales(create_orders_df(spark, KEYS), create_items_df(KEYS), tables, 1)
    with most_files_spoilt(workspace, "sales_orders", "order_id", "o"):
        refresh_sales(
            create_orders_df(spark, KEYS).limit(0),
            create_items_df(SCATTERED),
            tables,
            2,
        )
    expected = [(date(2024, month, 15), 752.5, 300) for month in (1, 2, 3)]
    assert (
        collect_sorted_rows(
            workspace.read("sales"), "order_date", "total_revenue", "total_orders"
        )
        == expected
    )


def test_growing_table_keeps_buckets_small_and_preserves_all_keys(spark, workspace):
    rng = random.Random(3)
    table = workspace.table("state")
    expected = {}
    for run, batch_size in enumerate([0, 12, 12, 40, 0, 40, 200]):
        keys = rng.sample([None, *map(str, range(2 * batch_size))], batch_size)
        merge_into(
            table,
            create_df(spark, STATE_SCHEMA, [(key, run, "2024-01-01") for key in keys]),
            ["key"],
            "day",
        )
        expected.update(dict.fromkeys(keys, run))
    rows = collect_sorted_rows(read_stored_rows(spark, table), "key", "value")
    assert dict(rows) == expected and len(rows) == len(expected)
    bucket_sizes = dict(workspace.read("state").groupBy(BUCKET).count().collect())
    assert (
        max(bucket_sizes.values()) <= 30
        and len({bucket.bit_length() for bucket in bucket_sizes}) >= 3
    )


def test_rebucketed_batch_overwrites_all_previous_buckets(spark, workspace):
    for batch_id, batch_size in [(1, 5), (2, 100), (2, 30)]:
        store_bucketed_batch(
            spark.range(batch_size), workspace.table("log"), batch_id, ["id"]
        )
    assert read_stored_rows(spark, workspace.table("log")).count() == 35


def test_rejects_unbucketed_table(spark, workspace):
    df = create_df(spark, STATE_SCHEMA, [("a", 1, "2024-01-01")])
    table = workspace.table("old")
    store_batch(df, table, 1, dated_by="day")
    with pytest.raises(TableConflictError, match="key buckets"):
        merge_into(table, df, ["key"], "day")
    with pytest.raises(TableConflictError, match="key buckets"):
        store_bucketed_batch(df, table, 1, ["key"])
    assert workspace.read("old").select(MONTH).count() == 1
