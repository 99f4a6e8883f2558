"""The three marts: sales per day, performance per product, and value and loyalty per buyer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, lit

from martflow.functions.loyalty import customer_segment, repeat_flag
from martflow.functions.money import round_to_cents, round_money, safe_ratio
from martflow.functions.times import calendar_parts, lifespan_days, utc_date
from martflow.operators.ranking import with_ranks
from martflow.plans.lines import (
    BUYER_LOCATION_COLUMNS,
    join_customers,
    join_products_to_totals,
    join_customers_to_stored_lines,
    summed_measures,
)
from martflow.plans.mart_lines import MartLines, SeparateLines, is_first

PRODUCT = ("product_id", "product_category_name")


def _period_totals(lines: DataFrame, period: str) -> DataFrame:
    return lines.groupBy(period).agg(
        round_money(F.sum("revenue")).alias("total_revenue"),
        round_money(F.sum("freight")).alias("total_freight"),
        round_money(F.sum("gross")).alias("gross_revenue"),
        F.sum("orders").alias("total_orders"),
        F.sum("units").alias("total_items_sold"),
        safe_ratio(round_to_cents(F.sum("revenue")), F.sum("orders")).alias(
            "avg_order_value"
        ),
    )


def period_totals(orders: DataFrame, items: DataFrame, period: str) -> DataFrame:
    """Aggregate the sales measures by 'order_date' or 'month'. Unparseable purchase timestamps form one null period."""
    return _period_totals(SeparateLines(orders, items).by_period(period), period)


def sales_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return revenue, freight, orders, items and average order value per purchase date, oldest first.

    Gross revenue covers only the lines with a parseable freight value, so it can be below revenue.
    """
    return sales_summary_from_lines(SeparateLines(orders, items))


def sales_summary_from_lines(lines: MartLines) -> DataFrame:
    """Build `sales_summary` from lines that other marts may share."""
    daily = _period_totals(lines.by_day(), "order_date")
    summary = daily.select(
        "order_date", *calendar_parts(col("order_date")), *daily.columns[1:]
    )
    return summary.orderBy("order_date")


def product_measures() -> list[Column]:
    """Return the product mart's measure expressions, for rows with the line measures and an `orders` count."""
    return [
        col("units").alias("total_units_sold"),
        col("orders").alias("total_orders"),
        round_money(col("revenue")).alias("total_revenue"),
        round_money(col("freight")).alias("total_freight_revenue"),
        round_money(col("gross")).alias("gross_revenue"),
        safe_ratio(col("revenue"), col("priced_units")).alias("avg_unit_price"),
    ]


def _product_totals(lines: MartLines, products: DataFrame) -> DataFrame:
    totals = (
        lines.by_product()
        .groupBy("product_id")
        .agg(F.sum("orders").alias("orders"), *summed_measures())
    )
    return join_products_to_totals(totals, products)


def product_totals(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate the line measures and distinct `orders` per product and category.

    Lines are pre-aggregated per product before the catalogue join, so a best seller cannot skew it.
    """
    return _product_totals(SeparateLines(orders, items), products)


def product_performance(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return units, orders, revenue and average price per sold product, ranked within its category and overall.

    Ranks are based on rounded revenue. A product listed under two categories has a row in each.
    """
    return product_performance_from_lines(SeparateLines(orders, items), products)


def product_performance_from_lines(lines: MartLines, products: DataFrame) -> DataFrame:
    """Build `product_performance` from lines that other marts may share."""
    totals = _product_totals(lines, products).select(*PRODUCT, *product_measures())
    rank_partitions = {
        "revenue_rank_in_category": ["product_category_name"],
        "overall_revenue_rank": [],
    }
    return with_ranks(totals, "total_revenue", rank_partitions).orderBy(
        desc("total_revenue")
    )


def order_amounts(
    lines: MartLines,
    customers: DataFrame,
    customer_cols: Sequence[str] = BUYER_LOCATION_COLUMNS,
) -> DataFrame:
    """Sum exact revenue, freight and gross value per buyer, order and raw purchase timestamp, rounded to cents."""
    return _order_amounts(
        join_customers(lines.by_order(), customers, customer_cols), customer_cols
    )


def _order_amounts(
    buyer_lines: DataFrame, customer_cols: Sequence[str] = BUYER_LOCATION_COLUMNS
) -> DataFrame:
    return buyer_lines.groupBy(
        *customer_cols, "order_id", "order_purchase_timestamp"
    ).agg(
        round_to_cents(F.sum("revenue")).alias("order_revenue"),
        round_to_cents(F.sum("freight")).alias("order_freight"),
        round_to_cents(F.sum("gross")).alias("order_gross_value"),
    )


def order_totals(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return revenue, freight and gross value per order and buyer, the intermediate step of the customer mart."""
    amount_cols = ("order_revenue", "order_freight", "order_gross_value")
    totals = order_amounts(SeparateLines(orders, items), customers)
    return totals.withColumns({name: col(name).cast("double") for name in amount_cols})


def _single_line_order_amounts(buyer_lines: DataFrame) -> DataFrame:
    revenue = round_to_cents(col("revenue")).alias("order_revenue")
    gross = round_to_cents(col("gross")).alias("order_gross_value")
    return buyer_lines.select(*BUYER_LOCATION_COLUMNS, "order_date", revenue, gross)


def customer_totals(
    amounts: DataFrame, single_line_amounts: DataFrame | None = None
) -> DataFrame:
    """Aggregate `order_amounts` to order count, value, and first and last purchase date per buyer and location.

    Each row of `single_line_amounts` is one additional order, with its `order_date`, revenue and gross value.
    """

    def safe_mean(amount_col: str) -> Column:
        return safe_ratio(F.sum(amount_col), count(amount_col))

    dated_amounts = amounts.withColumn(
        "order_date", utc_date(col("order_purchase_timestamp"))
    )
    order_count = count_distinct("order_id")
    if single_line_amounts is not None:
        flagged_amounts = dated_amounts.withColumn(
            "orders", is_first(*BUYER_LOCATION_COLUMNS, "order_id")
        ).select(*single_line_amounts.columns, "orders")
        dated_amounts = flagged_amounts.union(
            single_line_amounts.withColumn("orders", lit(1))
        )
        order_count = coalesce(F.sum("orders"), lit(0))
    return dated_amounts.groupBy(*BUYER_LOCATION_COLUMNS).agg(
        order_count.alias("total_orders"),
        round_money(F.sum("order_revenue")).alias("total_revenue"),
        round_money(F.sum("order_gross_value")).alias("total_gross_value"),
        safe_mean("order_revenue").alias("avg_order_value"),
        safe_mean("order_gross_value").alias("avg_gross_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def repeat_customers(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return value, lifespan and loyalty segment per buyer, including one-time buyers, by descending order count.

    A buyer listed in two locations has a row for each.
    """
    return repeat_customers_from_lines(SeparateLines(orders, items), customers)


def repeat_customers_from_lines(lines: MartLines, customers: DataFrame) -> DataFrame:
    """Build `repeat_customers` from lines that other marts may share."""
    order_count = col("total_orders")
    loyalty_cols = {
        "is_repeat_customer": repeat_flag(order_count),
        "customer_segment": customer_segment(order_count),
        "customer_lifespan_days": lifespan_days(
            col("first_order_date"), col("last_order_date")
        ),
    }
    multi_line, single_line = lines.by_order_and_sole()
    if single_line is None:
        buyers = customer_totals(_order_amounts(join_customers(multi_line, customers)))
    else:
        multi_line, single_line = join_customers_to_stored_lines(
            customers, multi_line, single_line
        )
        buyers = customer_totals(
            _order_amounts(multi_line), _single_line_order_amounts(single_line)
        )
    return buyers.orderBy(order_count.desc(), desc("total_revenue")).withColumns(
        loyalty_cols
    )
