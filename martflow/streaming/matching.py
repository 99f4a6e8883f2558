"""Streaming jobs that join orders to their items and alert on orders with missing items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    lit,
)

from martflow.functions.money import number
from martflow.functions.times import utc_date
from martflow.operators.joins import find_hot_keys, salted_join
from martflow.sources import storage
from martflow.sources.merge import BATCH, MONTH, month_partition, store_batch
from martflow.sources.tables import scan_table
from martflow.streaming.inbox import Feed, FeedBacklog
from martflow.streaming.state import (
    log_batch,
    log_table,
    state_partitions,
    state_settings,
)

_ALERT_COLUMNS = ["order_id", "first_landed_on", "due_on"]


def _join_within_window(
    orders_df: DataFrame, items_df: DataFrame, hot_order_ids: list[str], wait_days: int
) -> DataFrame:
    headers_df = orders_df.select(
        "order_id",
        "customer_id",
        "order_date",
        col("landed_on").alias("order_landed_on"),
    )
    lines_df = items_df.select(
        "order_id", "order_item_id", "product_id", "price", "landed_on"
    )
    return (
        salted_join(lines_df, headers_df, "order_id", hot_order_ids)
        .filter(F.abs(datediff("landed_on", "order_landed_on")) <= wait_days)
        .select(
            "order_id",
            "order_item_id",
            "customer_id",
            "product_id",
            "order_date",
            "price",
            greatest("landed_on", "order_landed_on").alias("completed_on"),
        )
    )


def join_order_lines(
    orders: Feed, items: Feed, table: str, checkpoint: str, wait_days: int = 30
) -> None:
    """Join order and item rows that share an `order_id` and land at most `wait_days` apart, and append the result.

    Either side may arrive first. Rows are buffered in `<table>_log` rather than in the state of a stream-stream
    join, which is several times slower on a backlog and cannot split an order that becomes a hot key. Each batch
    is joined only with the logged dates within its join window, and the log's other month partitions are pruned.
    """
    backlog = FeedBacklog([orders, items], checkpoint, [table, log_table(table)])
    order_date = utc_date(col("order_purchase_timestamp")).alias("order_date")
    headers_df = backlog.stream(0).select(
        "order_id", "customer_id", order_date, "landed_on", lit(True).alias("is_order")
    )
    lines_df = backlog.stream(1).select(
        "order_id",
        "order_item_id",
        "product_id",
        number(col("price")).alias("price"),
        "landed_on",
        lit(False).alias("is_order"),
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_df = log_batch(orders.spark, batch_df, table, batch_id, "landed_on")
        is_new = col(BATCH) == batch_id
        is_order = col("is_order")
        window_start = lit(
            log_df.filter(is_new)
            .agg(date_sub(F.min("landed_on"), wait_days))
            .first()[0]
        ).cast("date")
        log_df = log_df.filter(
            (col(MONTH) >= month_partition(window_start))
            & (col("landed_on") >= window_start)
        )
        hot_order_ids = find_hot_keys(log_df.filter(~is_order), "order_id")["order_id"]
        new_item_matches_df = _join_within_window(
            log_df.filter(is_order),
            log_df.filter(~is_order & is_new),
            hot_order_ids,
            wait_days,
        )
        buffered_item_matches_df = _join_within_window(
            log_df.filter(is_order & is_new),
            log_df.filter(~is_order & ~is_new),
            hot_order_ids,
            wait_days,
        )
        store_batch(
            new_item_matches_df.union(buffered_item_matches_df), table, batch_id
        )

    backlog.drain(
        headers_df.unionByName(lines_df, allowMissingColumns=True), join_batch
    )


def _read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    return scan_table(spark, table).filter(col(BATCH) == batch_id).drop(BATCH)


def _append_alerts(alerts_df: DataFrame, table: str, batch_id: int) -> None:
    """Write alerts, skipping orders that another batch has already reported."""
    spark = alerts_df.sparkSession
    if spark.catalog.tableExists(table):
        alerts_df = alerts_df.join(
            scan_table(spark, table).filter(col(BATCH) != batch_id),
            "order_id",
            "left_anti",
        )
    store_batch(alerts_df.select(*_ALERT_COLUMNS), table, batch_id)


def alert_missing_items(
    orders: Feed,
    items: Feed,
    table: str,
    checkpoint: str,
    grace_days: int = 7,
    partitions: int | None = None,
) -> None:
    """Append one alert for each order that has no items `grace_days` after it first landed.

    An item counts no matter how early it arrived, so the state retains a few dates for every order ID. An order
    is overdue once the item feed has advanced past its `due_on`; until then it is tracked in `<table>_waiting`.
    """
    spark = orders.spark
    waiting_table = f"{table}_waiting"
    backlog = FeedBacklog([orders, items], checkpoint, [table, waiting_table])
    order_events_df = backlog.stream(0).select(
        "order_id", col("landed_on").alias("order_on")
    )
    item_events_df = backlog.stream(1).select(
        "order_id", col("landed_on").alias("item_on")
    )
    events_df = order_events_df.unionByName(item_events_df, allowMissingColumns=True)
    order_state_df = events_df.groupBy("order_id").agg(
        F.min("order_on").alias("first_landed_on"),
        date_add(F.min("order_on"), grace_days).alias("due_on"),
        F.min("item_on").alias("first_item_on"),
        F.max("item_on").alias("last_item_on"),
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = storage.materialize(batch_df, spark)
        due_on = col("due_on")
        unmatched_df = changed_df.filter(
            due_on.isNotNull() & coalesce(col("first_item_on") > due_on, lit(True))
        )
        unmatched_df = unmatched_df.select(*_ALERT_COLUMNS)
        if spark.catalog.tableExists(waiting_table):
            unchanged_df = _read_batch(spark, waiting_table, batch_id - 1).join(
                changed_df, "order_id", "left_anti"
            )
            unmatched_df = storage.materialize(unmatched_df.unionByName(unchanged_df))
        latest_item_date = lit(changed_df.agg(F.max("last_item_on")).first()[0]).cast(
            "date"
        )
        is_overdue = coalesce(due_on < latest_item_date, lit(False))
        _append_alerts(unmatched_df.filter(is_overdue), table, batch_id)
        store_batch(unmatched_df.filter(~is_overdue), waiting_table, batch_id)

    backlog.drain(
        order_state_df,
        update_alerts,
        "update",
        state_settings(state_partitions([orders, items], partitions)),
    )


def flush_pending_alerts(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Append alerts for the orders still pending in `alert_missing_items`. Call this after the feeds have ended."""
    last_batch_id = storage.last_numbered_file(spark, f"{checkpoint}/commits")
    if last_batch_id is not None:
        # Use a negative batch ID so that no streaming batch can overwrite these alerts.
        _append_alerts(
            _read_batch(spark, f"{table}_waiting", last_batch_id),
            table,
            -1 - last_batch_id,
        )
