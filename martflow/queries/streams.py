"""Queries that replay the archived bronze tables through the streaming jobs.

Rows are split into two deliveries in landing order. The job runs and stops after each delivery, so the
second run resumes from the first run's checkpoint and state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from martflow.queries.archive import (
    Workspace,
    read_bronze_deliveries,
    read_bronze,
    read_silver,
)
from martflow.sources.merge import read_stored_rows
from martflow.streaming import items, matching, orders
from martflow.streaming.inbox import Feed

RESTART_DATES = ("2024-04-01",)
_BACKLOG_BATCH_FRACTION = 0.4


class StreamReplay:
    """A workspace for replaying a stream, with one output table and its checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str, result: str):
        self.spark, self.data_dir = spark, data_dir
        self.workspace = Workspace.create(spark)
        self.table, self.checkpoint = self.workspace.table(
            result
        ), self.workspace.checkpoint(result)

    def feeds(self, *entities: str, validated: bool = True) -> Iterator[list[Feed]]:
        """Append the next delivery to the bronze tables, then yield the entities' feeds."""
        silver_configs = self.workspace.config().silver
        feeds = [
            Feed(
                self.spark,
                silver_configs[name].source_table,
                silver_configs[name] if validated else None,
            )
            for name in entities
        ]
        for delivery in read_bronze_deliveries(
            self.spark, self.data_dir, *RESTART_DATES, only=entities
        ):
            self.workspace.append_bronze(delivery)
            yield feeds

    def result(self) -> DataFrame:
        return read_stored_rows(self.spark, self.table)


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders and items that landed within 30 days of each other."""
    replay = StreamReplay(spark, data_dir, "order_lines")
    for feeds in replay.feeds("orders", "order_items"):
        matching.join_order_lines(*feeds, replay.table, replay.checkpoint, wait_days=30)
    return replay.result()


def stream_orders_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders that had no valid item seven days after landing."""
    replay = StreamReplay(spark, data_dir, "missing_item_alerts")
    for feeds in replay.feeds("orders", "order_items"):
        matching.alert_missing_items(
            *feeds, replay.table, replay.checkpoint, grace_days=7
        )
    matching.flush_pending_alerts(spark, replay.table, replay.checkpoint)
    return replay.result()


def backlog_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing-item alerts from the full history, in batches of at most 40% of each feed."""
    replay = StreamReplay(spark, data_dir, "missing_item_alerts")
    bronze_dfs = read_bronze(spark, data_dir, "orders", "order_items")
    silver_configs = replay.workspace.config().silver
    replay.workspace.load_bronze(bronze_dfs)
    feeds = [
        Feed(
            spark,
            silver_configs[name].source_table,
            silver_configs[name],
            math.ceil(_BACKLOG_BATCH_FRACTION * df.count()),
        )
        for name, df in bronze_dfs.items()
    ]
    matching.alert_missing_items(*feeds, replay.table, replay.checkpoint, grace_days=7)
    matching.flush_pending_alerts(spark, replay.table, replay.checkpoint)
    return replay.result()


def stream_item_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw item rows and return each with its first landing date."""
    replay = StreamReplay(spark, data_dir, "distinct_items")
    for feeds in replay.feeds("order_items", validated=False):
        items.deduplicate(*feeds, replay.table, replay.checkpoint)
    return replay.result()


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running unit and revenue totals per category after all items are processed."""
    replay = StreamReplay(spark, data_dir, "category_totals")
    (products,) = read_silver(spark, data_dir, "products")
    for feeds in replay.feeds("order_items"):
        items.category_totals(*feeds, products, replay.table, replay.checkpoint)
    return replay.result()


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per purchase hour and sales channel, excluding rows that landed more than seven days late."""
    replay = StreamReplay(spark, data_dir, "hourly_orders")
    for feeds in replay.feeds("orders"):
        orders.hourly_orders(*feeds, replay.table, replay.checkpoint, max_late_days=7)
    return replay.result()


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions in which an account placed multiple orders with gaps of at most 30 minutes."""
    replay = StreamReplay(spark, data_dir, "order_sessions")
    for feeds in replay.feeds("orders"):
        orders.order_sessions(*feeds, replay.table, replay.checkpoint)
    return replay.result()


def stream_customer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's order count and segment, with the dates they entered the repeat and loyal segments."""
    replay = StreamReplay(spark, data_dir, "customer_loyalty")
    (customers,) = read_silver(spark, data_dir, "customers")
    for feeds in replay.feeds("orders"):
        orders.customer_loyalty(*feeds, customers, replay.table, replay.checkpoint)
    return replay.result().drop("first_arrived_on", "first_arrivals", "last_batch")
