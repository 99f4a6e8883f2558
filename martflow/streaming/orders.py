"""Streaming jobs for orders: hourly counts, sessionization and customer loyalty."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    explode,
    flatten,
    get,
    hour,
    least,
    lit,
    sequence,
)

from martflow.functions.loyalty import LOYAL_FROM, REPEAT_FROM, customer_segment
from martflow.operators.joins import find_hot_keys, salted_join, skew_join
from martflow.operators.sessions import with_session_start
from martflow.plans.lines import dated_orders, with_purchase_date
from martflow.sources.merge import (
    BATCH,
    MONTH,
    merge_into,
    month_partition,
    collect_month_partitions,
    overwrite_months,
)
from martflow.sources.storage import materialize
from martflow.sources.tables import scan_table
from martflow.streaming.inbox import Feed, FeedBacklog
from martflow.streaming.state import (
    IS_NEW,
    log_batch,
    log_table,
    state_partitions,
    state_settings,
    aggregate_with_new_key_flag,
)

BUYER = "customer_unique_id"


def hourly_orders(
    orders: Feed, table: str, checkpoint: str, max_late_days: int = 7
) -> None:
    """Maintain a table of row counts and distinct order counts per purchase date, UTC hour and sales channel.

    Rows that land more than `max_late_days` after their purchase date are dropped. Lateness is checked per row
    rather than with a watermark, which a single bad future date would advance past valid rows. Each batch logs
    its orders in `<table>_log`, and only the affected dates are recomputed.
    """
    backlog = FeedBacklog([orders], checkpoint, [table, log_table(table)])
    group_keys = ["order_date", "order_hour", "sales_channel"]
    on_time_df = (
        dated_orders(backlog.stream())
        .filter(datediff("landed_on", "order_date") <= max_late_days)
        .withColumn("order_hour", hour("purchased_at"))
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        log_df = log_batch(
            orders.spark,
            batch_df.groupBy(*group_keys, "order_id").count(),
            table,
            batch_id,
            "order_date",
        )
        affected_dates_df = materialize(
            log_df.filter(col(BATCH) == batch_id).select(MONTH, "order_date").distinct()
        )
        counts_df = (
            log_df.filter(col(MONTH).isin(collect_month_partitions(affected_dates_df)))
            .join(affected_dates_df.drop(MONTH), "order_date", "left_semi")
            .groupBy(*group_keys)
            .agg(
                F.sum("count").alias("order_rows"),
                count_distinct("order_id").alias("total_orders"),
            )
        )
        merge_into(table, counts_df, group_keys, "order_date")

    backlog.drain(on_time_df, upsert_counts)


def _read_affected_session_events(
    log_df: DataFrame, batch_id: int, gap: timedelta
) -> tuple[DataFrame, list[int]]:
    """Return the logged events, with `session_start`, of the sessions this batch affects, and the months scanned.

    The scan starts with the batch's own month partitions and expands to an adjacent month only if an affected
    session comes within `gap` of it.
    """
    is_new = col(BATCH) == batch_id
    event_time = col("purchased_at")
    session_keys = ["customer_id", "session_start"]

    def collect_months_within_gap(df: DataFrame) -> set[int]:
        month_range = sequence(
            month_partition(event_time - lit(gap)),
            month_partition(event_time + lit(gap)),
        )
        return set(
            collect_month_partitions(df.select(explode(month_range).alias(MONTH)))
        )

    accounts_df = log_df.filter(is_new).select("customer_id").distinct()
    months = collect_months_within_gap(log_df.filter(is_new))
    while True:
        events_df = skew_join(
            log_df.filter(col(MONTH).isin(list(months))),
            accounts_df,
            "customer_id",
            "left_semi",
        )
        events_df = materialize(
            with_session_start(events_df, "customer_id", "purchased_at", gap)
        )
        affected_df = materialize(
            skew_join(
                events_df,
                events_df.filter(is_new).select(*session_keys).distinct(),
                session_keys,
                "left_semi",
            )
        )
        missing_months = collect_months_within_gap(affected_df) - months
        if not missing_months:
            return affected_df, sorted(months)
        months |= missing_months


def order_sessions(
    orders: Feed, table: str, checkpoint: str, gap: timedelta = timedelta(minutes=30)
) -> None:
    """Maintain a table of multi-order sessions per account, where each order is within `gap` of the previous one.

    Late orders are always included and may merge two sessions, so no session is ever final. Each batch logs its
    orders in `<table>_log` and replaces only the affected sessions.
    """
    spark = orders.spark
    session_keys = ["customer_id", "session_start"]
    backlog = FeedBacklog([orders], checkpoint, [table, log_table(table)])
    orders_df = dated_orders(backlog.stream()).select(
        "customer_id", "order_id", "purchased_at"
    )

    def recompute_sessions(batch_df: DataFrame, batch_id: int) -> None:
        events_df, months = _read_affected_session_events(
            log_batch(spark, batch_df.distinct(), table, batch_id, "purchased_at"),
            batch_id,
            gap,
        )
        sessions_df = (
            events_df.groupBy(*session_keys)
            .agg(
                F.max("purchased_at").alias("session_end"),
                count_distinct("order_id").alias("total_orders"),
            )
            .filter(col("total_orders") > 1)
            .withColumn(MONTH, month_partition("session_start"))
        )
        if spark.catalog.tableExists(table):
            # An existing session is stale if it starts at one of these events.
            stale_keys_df = events_df.select(
                "customer_id", col("purchased_at").alias("session_start")
            )
            existing_df = scan_table(spark, table).filter(col(MONTH).isin(months))
            sessions_df = sessions_df.unionByName(
                existing_df.join(stale_keys_df, session_keys, "left_anti")
            )
        overwrite_months(sessions_df, table, months)

    backlog.drain(orders_df, recompute_sessions)


def _aggregate_loyalty(rows: DataFrame, group: list[str]) -> DataFrame:
    """Merge each buyer's partial aggregates. `first_arrivals` retains only the dates needed for loyalty milestones."""

    def get_nth_arrival(n: int) -> Column:
        return get("first_arrivals", n - 1)

    first_arrivals = F.slice(
        array_sort(flatten(collect_list("first_arrivals"))), 1, LOYAL_FROM
    )
    buyers_df = rows.groupBy(*group).agg(
        F.sum("total_orders").alias("total_orders"),
        F.max("last_order_date").alias("last_order_date"),
        first_arrivals.alias("first_arrivals"),
        F.max("last_batch").alias("last_batch"),
    )
    return buyers_df.select(
        *group,
        "total_orders",
        customer_segment(col("total_orders")).alias("customer_segment"),
        get_nth_arrival(REPEAT_FROM).alias("repeat_on"),
        get_nth_arrival(LOYAL_FROM).alias("loyal_on"),
        "last_order_date",
        get_nth_arrival(1).alias("first_arrived_on"),
        "first_arrivals",
        "last_batch",
    )


def customer_loyalty(
    orders: Feed,
    customers_df: DataFrame,
    table: str,
    checkpoint: str,
    partitions: int | None = None,
) -> None:
    """Maintain a table of each buyer's distinct order count, segment, and the dates they became repeat and loyal.

    The state stores one small row per buyer and order rather than a set of orders per buyer, so the skewed guest
    account is distributed across all tasks. `customers_df` is re-read for each batch.
    """
    backlog = FeedBacklog([orders], checkpoint, [table])
    orders_df = with_purchase_date(backlog.stream()).select(
        "customer_id", "order_id", "order_date", "landed_on"
    )
    accounts_df = customers_df.select("customer_id", BUYER).distinct()
    hot_customer_ids = find_hot_keys(backlog.waiting(), "customer_id")["customer_id"]
    buyer_orders_df = aggregate_with_new_key_flag(
        salted_join(orders_df, accounts_df, "customer_id", hot_customer_ids),
        [BUYER, "order_id"],
        F.min("landed_on").alias("arrived_on"),
        F.max("order_date").alias("last_order_date"),
    )

    def upsert_loyalty(batch_df: DataFrame, batch_id: int) -> None:
        new_order_count = count_if(IS_NEW)
        capped_order_count = least(new_order_count, lit(LOYAL_FROM)).cast("int")
        daily_df = (
            materialize(batch_df, orders.spark)
            .groupBy(BUYER, "arrived_on")
            .agg(
                new_order_count.alias("total_orders"),
                F.max("last_order_date").alias("last_order_date"),
                array_repeat("arrived_on", capped_order_count).alias("first_arrivals"),
                lit(batch_id).cast("long").alias("last_batch"),
            )
        )
        merge_into(
            table,
            _aggregate_loyalty(daily_df, [BUYER]),
            [BUYER],
            "first_arrived_on",
            _aggregate_loyalty,
            once_per="last_batch",
        )

    backlog.drain(
        buyer_orders_df,
        upsert_loyalty,
        "update",
        state_settings(state_partitions([orders], partitions)),
    )
