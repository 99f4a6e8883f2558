"""Buyer retention analytics: segments, cohorts, RFM scores and repurchase intervals.

The guest-checkout account heavily skews the buyer key. Orders are therefore always pre-aggregated per buyer and
day or month, so that a window partitioned by buyer holds at most one row per calendar period.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lit,
    median,
    min_by,
    row_number,
    struct,
    when,
)

from martflow.functions.loyalty import customer_segment
from martflow.functions.money import round_to_cents, round_money, safe_ratio, share
from martflow.functions.times import month_label, month_number, month_start
from martflow.operators.ranking import with_running_totals
from martflow.plans.lines import (
    BUYER_LOCATION_COLUMNS,
    join_customers,
    dated_orders,
    order_lines,
    purchases,
)
from martflow.sources.storage import materialize

BUYER = "customer_unique_id"
_NUM_SCORE_BINS = 5


def merged_buyer_spellings(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return orders, revenue, segment and the number of merged ID variants per normalized buyer ID and location.

    `customers` must hold each raw, unnormalized ID in `id_spelling`.
    """
    lines = order_lines(
        orders, items, by_order=["customer_id", "order_purchase_timestamp"]
    )
    buyer_lines = join_customers(
        lines, customers, [*BUYER_LOCATION_COLUMNS, "id_spelling"]
    )
    # Each line contributes to both the order count and the ID variant count, so explode it into one row for each.
    grouping_structs = array(
        struct(
            col("order_id"),
            col("order_purchase_timestamp").alias("detail"),
            col("revenue"),
        ),
        struct(
            lit(None).alias("order_id"),
            col("id_spelling").alias("detail"),
            lit(None).alias("revenue"),
        ),
    )
    return (
        buyer_lines.select(*BUYER_LOCATION_COLUMNS, inline(grouping_structs))
        .groupBy(*BUYER_LOCATION_COLUMNS, "order_id", "detail")
        .agg(round_to_cents(F.sum("revenue")).alias("revenue"))
        .groupBy(*BUYER_LOCATION_COLUMNS)
        .agg(
            count_if(col("order_id").isNull()).alias("id_spellings"),
            count_distinct("order_id").alias("total_orders"),
            round_money(F.sum("revenue")).alias("total_revenue"),
        )
        .withColumn("customer_segment", customer_segment(col("total_orders")))
    )


def customer_segment_moves(
    orders: DataFrame, customers: DataFrame, year: int
) -> DataFrame:
    """Count buyers per loyalty segment transition during `year`. New buyers start as 'None'."""
    purchase_year = F.year("order_date")
    order_counts = (
        purchases(orders, customers)
        .filter(purchase_year <= year)
        .groupBy(BUYER)
        .agg(count_if(purchase_year < year).alias("before"), count("*").alias("after"))
    )
    transitions = order_counts.groupBy(
        customer_segment(col("before")).alias("segment_before"),
        customer_segment(col("after")).alias("segment_after"),
    ).agg(
        count("*").alias("buyers"),
        F.sum(col("after") - col("before")).alias("orders_in_year"),
    )
    initial_segment_size = F.sum("buyers").over(Window.partitionBy("segment_before"))
    return transitions.withColumn(
        "share_of_before", share(col("buyers"), initial_segment_size)
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of buyers, defined by their first purchase month."""
    monthly = (
        purchases(orders, customers)
        .groupBy(BUYER, month_start(col("order_date")).alias("month"))
        .count()
    )
    activity = (
        monthly.withColumn("cohort", F.min("month").over(Window.partitionBy(BUYER)))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_buyers"), F.sum("count").alias("total_orders"))
    )
    # Every buyer in a cohort is active in its first month, so the cohort size is the maximum active count.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort"))
    return activity.select(
        month_label(col("cohort")).alias("cohort_month"),
        (month_number(col("month")) - month_number(col("cohort"))).alias(
            "months_since"
        ),
        cohort_size.alias("cohort_size"),
        "active_buyers",
        "total_orders",
        share(col("active_buyers"), cohort_size).alias("retention"),
    )


def new_vs_returning_revenue(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Split monthly orders and revenue into buyers' first orders ('new') and all others ('returning')."""
    lines = order_lines(
        dated_orders(orders), items, by_order=["customer_id", "purchased_at"]
    )
    monthly = (
        join_customers(lines, customers, [BUYER])
        .groupBy(BUYER, "order_id")
        .agg(
            F.min("purchased_at").alias("purchased_at"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy(BUYER, month_start(col("purchased_at").cast("date")).alias("month"))
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.min(struct("purchased_at", "order_id", "revenue"))["revenue"].alias(
                "first_revenue"
            ),
        )
        .withColumn(
            "new_orders",
            (row_number().over(Window.partitionBy(BUYER).orderBy("month")) == 1).cast(
                "long"
            ),
        )
    )

    def build_kind_struct(
        order_kind: str, order_count: Column, revenue: Column
    ) -> Column:
        return struct(
            lit(order_kind).alias("order_kind"),
            order_count.alias("orders"),
            revenue.alias("revenue"),
        )

    new_orders = col("new_orders")
    new_revenue = when(new_orders == 1, col("first_revenue")).otherwise(0)
    kind_structs = array(
        build_kind_struct("new", new_orders, new_revenue),
        build_kind_struct(
            "returning", col("orders") - new_orders, col("revenue") - new_revenue
        ),
    )
    return (
        monthly.select("month", inline(kind_structs))
        .filter(col("orders") > 0)
        .groupBy(month_label(col("month")).alias("order_month"), "order_kind")
        .agg(
            F.sum("orders").alias("total_orders"),
            count("*").alias("total_buyers"),
            round_money(F.sum("revenue")).alias("total_revenue"),
            safe_ratio(round_to_cents(F.sum("revenue")), F.sum("orders")).alias(
                "avg_order_value"
            ),
        )
    )


def buyer_activity(
    orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: str
) -> DataFrame:
    """Return `recency_days`, `total_orders` and `total_revenue` per buyer for purchases before the ISO date `as_of`."""
    lines = order_lines(
        dated_orders(orders, before=as_of),
        items,
        by_order=["customer_id", "order_date"],
    )
    return (
        join_customers(lines, customers, [BUYER])
        .groupBy(BUYER)
        .agg(
            datediff(lit(as_of).cast("date"), F.max("order_date")).alias(
                "recency_days"
            ),
            count_distinct("order_id").alias("total_orders"),
            round_money(F.sum("revenue")).alias("total_revenue"),
        )
    )


def _quintile_scores(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Build a quintile score expression, from 1 to 5, for each measure.

    A score is 1 plus the number of exact quintile boundaries strictly below the row's value. Only the
    boundaries are collected to the driver, so scoring needs neither a rank nor a join.
    """
    values = df.select(
        *(measure.cast("double").alias(name) for name, measure in measures.items())
    )
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    running_totals = with_running_totals(
        histogram, {"rows": col("count")}, [col("value")], ["measure"]
    )
    scaled_running_count = col("rows") * _NUM_SCORE_BINS
    threshold = col("fifth") * col("rows_total")
    boundaries = (
        running_totals.withColumn(
            "fifth", explode(lit(list(range(1, _NUM_SCORE_BINS))))
        )
        .filter(
            (scaled_running_count - col("count") * _NUM_SCORE_BINS < threshold)
            & (threshold <= scaled_running_count)
        )
        .collect()
    )
    return {
        name: sum(
            (
                (measure > row.value).cast("int")
                for row in boundaries
                if row.measure == name
            ),
            lit(1),
        )
        for name, measure in measures.items()
    }


def customer_rfm_scores(
    orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: str
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5. Ties get the same score."""
    buyers = materialize(buyer_activity(orders, items, customers, as_of))
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_revenue"),
    }
    return buyers.withColumns(_quintile_scores(buyers, measures))


def repurchase_intervals(
    orders: DataFrame, customers: DataFrame, as_of: str
) -> DataFrame:
    """Summarize the gaps between each repeat buyer's purchase dates before the ISO date `as_of`.

    A buyer is `overdue` once the time since the last purchase exceeds twice their median gap.
    """
    as_of_date = lit(as_of).cast("date")
    order_date = col("order_date")
    purchase_dates = (
        purchases(orders, customers)
        .filter(order_date < as_of_date)
        .select(BUYER, order_date)
        .distinct()
    )
    gap_days = datediff(
        order_date, lag(order_date).over(Window.partitionBy(BUYER).orderBy(order_date))
    )
    return (
        purchase_dates.withColumn("gap", gap_days)
        .filter(col("gap").isNotNull())
        .groupBy(BUYER)
        .agg(
            (count("*") + 1).alias("purchase_days"),
            min_by("gap", order_date).alias("first_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            datediff(as_of_date, F.max(order_date)).alias("days_since_last"),
        )
        .withColumn("overdue", col("days_since_last") > 2 * col("median_gap_days"))
    )
