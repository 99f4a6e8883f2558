"""Sales over time, by channel and by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    last_day,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from martflow.functions.money import (
    round_to_cents,
    gross_value,
    number,
    round_money,
    safe_ratio,
    share,
)
from martflow.functions.times import calendar_parts, month_label, month_start
from martflow.operators.joins import find_hot_keys, salted_join
from martflow.operators.versions import latest_rows
from martflow.plans.lines import (
    BUYER_LOCATION_COLUMNS,
    join_customers,
    dated_orders,
    order_lines,
    with_purchase_date,
)
from martflow.plans.marts import PRODUCT, period_totals


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the daily mart's measures per calendar month, from the lines rather than from rounded daily totals."""
    monthly = period_totals(orders, items, "month")
    return monthly.select(*calendar_parts(col("month")), *monthly.columns[1:])


def channel_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return monthly orders, revenue and coupon usage per sales channel.

    `sales_channel` and `coupon_code` were added to the export schema later, so earlier months have a null channel
    and no coupons. Unparseable purchase timestamps form a null month, as in `monthly_sales`.
    """
    flagged_items = items.withColumn("has_coupon", col("coupon_code").isNotNull())
    lines = order_lines(
        with_purchase_date(orders),
        flagged_items,
        ["month", "sales_channel"],
        by_item=["has_coupon"],
    )
    revenue = col("revenue")
    has_coupon = col("has_coupon")
    per_order = lines.groupBy("month", "sales_channel", "order_id").agg(
        F.sum(revenue).alias("revenue"),
        F.sum(when(has_coupon, revenue).otherwise(0)).alias("coupon_revenue"),
        F.max(has_coupon).alias("has_coupon"),
    )
    return per_order.groupBy(
        month_label(col("month")).alias("order_month"), "sales_channel"
    ).agg(
        count("*").alias("total_orders"),
        round_money(F.sum(revenue)).alias("total_revenue"),
        safe_ratio(round_to_cents(F.sum(revenue)), count("*")).alias("avg_order_value"),
        count_if(has_coupon).alias("coupon_orders"),
        share(F.sum("coupon_revenue"), F.sum(revenue)).alias("coupon_revenue_share"),
    )


def latest_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the latest record for each order. Validate afterwards, so that a later cancellation removes the order."""
    return latest_rows(raw_orders.filter(col("order_id").isNotNull()), ["order_id"])


def latest_items(raw_items: DataFrame) -> DataFrame:
    """Return the latest record for each order line."""
    key_cols = ["order_id", "order_item_id"]
    return latest_rows(raw_items.dropna(subset=key_cols), key_cols)


def order_line_facts(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Denormalize each order line with its order, product and buyer. Lines missing any of them are dropped."""
    order_headers = with_purchase_date(orders).select(
        "order_id", "customer_id", "order_date"
    )
    hot_keys = {
        **find_hot_keys(items, "product_id", "order_id"),
        **find_hot_keys(order_headers, "customer_id"),
    }
    enriched_orders = salted_join(
        order_headers,
        customers.select("customer_id", *BUYER_LOCATION_COLUMNS),
        "customer_id",
        hot_keys["customer_id"],
    )
    enriched_items = salted_join(
        items, products.select(*PRODUCT), "product_id", hot_keys["product_id"]
    )
    lines = salted_join(
        enriched_items, enriched_orders, "order_id", hot_keys["order_id"]
    )
    price = number(col("price"))
    freight = number(col("freight_value"))
    return lines.select(
        "order_id",
        "order_item_id",
        "order_date",
        month_label(col("order_date")).alias("order_month"),
        *PRODUCT,
        *BUYER_LOCATION_COLUMNS,
        price.alias("price"),
        freight.alias("freight_value"),
        gross_value(price, freight).alias("gross_value"),
    )


def _fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Return `order_date` and `revenue` for every day of each month in the input, filling missing days with 0."""
    month = col("month")
    order_date = col("order_date")
    return (
        daily.groupBy(month_start(order_date).alias("month"))
        .agg(
            map_from_entries(collect_list(struct(order_date, "revenue"))).alias(
                "by_day"
            )
        )
        .select("by_day", explode(sequence(month, last_day(month))).alias("order_date"))
        .select(
            order_date,
            coalesce(try_element_at("by_day", order_date), lit(0)).alias("revenue"),
        )
    )


def daily_sales_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return daily revenue with moving averages, the year-to-date total, and the same weekday a year earlier.

    Days without sales count as 0. No metric looks back more than a year, so the window is partitioned by year,
    with the previous year's rows replicated into each partition.
    """
    lines = order_lines(dated_orders(orders), items, by_order=["order_date"])
    daily = _fill_missing_dates(
        lines.groupBy("order_date").agg(
            round_to_cents(F.sum("revenue")).alias("revenue")
        )
    )
    year = F.year("order_date")
    in_window_year = year == col("window_year")
    year_window = Window.partitionBy("window_year").orderBy(unix_date("order_date"))

    def rolling_sum(revenue: Column, start: int, end: int = 0) -> Column:
        return coalesce(
            F.sum(revenue).over(year_window.rangeBetween(start, end)).cast("double"),
            lit(0.0),
        )

    revenue = col("revenue")
    trend_cols = {
        "total_revenue": revenue.cast("double"),
        "avg_7_days": rolling_sum(revenue, -6) / 7,
        "avg_28_days": rolling_sum(revenue, -27) / 28,
        "year_to_date": rolling_sum(
            when(in_window_year, revenue), Window.unboundedPreceding
        ),
        "revenue_364_days_ago": rolling_sum(revenue, -364, -364),
    }
    with_prior_year = daily.withColumn("window_year", explode(array(year, year + 1)))
    return (
        with_prior_year.withColumns(trend_cols)
        .filter(in_window_year)
        .select("order_date", *trend_cols)
    )


def regional_sales_rollup(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up revenue, orders and buyers per city, per state and in total.

    A buyer may be listed in several locations, so order and buyer counts are not additive. Each is deduplicated to
    one row per location: its first row in a state counts for that state, and its first row overall for the total.
    """
    state = col("customer_state")
    city = col("customer_city")
    is_order = col("is_order")
    lines = join_customers(
        order_lines(orders, items, by_order=["customer_id"]), customers
    )
    exploded_ids = lines.select(
        state, city, "revenue", posexplode(array("order_id", "customer_unique_id"))
    )
    ids_by_location = exploded_ids.groupBy(
        (col("pos") == 0).alias("is_order"), col("col").alias("member"), state, city
    )
    id_window = Window.partitionBy("is_order", "member").orderBy(state, city)
    is_first = row_number().over(id_window) == 1
    level_flags = array(
        lit(True), is_first | ~state.eqNullSafe(lag(state).over(id_window)), is_first
    )
    level = col("level")
    is_counted = col("counts")
    totals = (
        ids_by_location.agg(
            F.sum(when(col("pos") == 0, col("revenue"))).alias("revenue")
        )
        .withColumn(
            "levels", map_from_arrays(lit(["city", "state", "total"]), level_flags)
        )
        .select("*", explode("levels").alias("level", "counts"))
        .withColumn("customer_state", when(level != "total", state))
        .withColumn("customer_city", when(level == "city", city))
        .groupBy(level, state, city)
        .agg(
            round_to_cents(F.sum("revenue")).alias("revenue"),
            count_if(is_counted & is_order).alias("total_orders"),
            count(when(is_counted & ~is_order, col("member"))).alias("total_buyers"),
        )
    )
    return totals.select(
        "level",
        "customer_state",
        "customer_city",
        round_money(col("revenue")).alias("total_revenue"),
        "total_orders",
        "total_buyers",
        safe_ratio(col("revenue"), col("total_orders")).alias("avg_order_value"),
    )
