"""Order lines: items joined to their order, and then to their product or buyer.

No key is unique in silver, so every duplicate order, item, product or account fans out the lines. That fan-out
is never materialized. Each side is first pre-aggregated to one row per key with its row count (`copies`),
and the `MEASURES` are multiplied by that count. This gives the same totals, shuffles less, and keeps a heavily
duplicated row from exploding a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martflow.config import EXCLUDED_STATUSES
from martflow.functions.money import exact, gross_value
from martflow.functions.times import month_start, utc_date, utc_time
from martflow.operators.joins import find_hot_keys, skew_join
from martflow.session import shuffle_partitions

# Additive line measures: the line count, the count of lines with a price, and three exact amounts.
MEASURES = ("units", "priced_units", "revenue", "freight", "gross")

BUYER_LOCATION_COLUMNS = ("customer_unique_id", "customer_city", "customer_state")

# Date keys have bounded cardinality, so no order can have many rows after grouping by them.
_CALENDAR_KEYS = {"order_date", "month", "year", "landed_on", "item_landed_on"}

# A key is hot once it reaches this fraction of one task's rows. The second value caps the number of hot keys.
_LARGE_SHARE_OF_TASK = 0.25
_MOST_LARGE_IDS = 10_000


def hot_key_threshold(df: DataFrame, min_tasks: int = 1) -> float:
    """Return the fraction of all rows at which one key would overload its task, given at least `min_tasks` tasks."""
    return max(
        _LARGE_SHARE_OF_TASK / max(shuffle_partitions(df.sparkSession), min_tasks),
        1 / _MOST_LARGE_IDS,
    )


def valid_orders(
    orders: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Return the orders the marts count: those with a purchase timestamp, parseable or not, and a non-excluded status."""
    status = col("order_status")
    return orders.filter(
        status.isNotNull()
        & ~status.isin(list(excluded))
        & col("order_purchase_timestamp").isNotNull()
    )


def with_purchase_date(orders: DataFrame) -> DataFrame:
    """Add the UTC `purchased_at`, `order_date` and `month` (its first day); null if the timestamp is unparseable."""
    raw_ts = col("order_purchase_timestamp")
    return orders.withColumns(
        {
            "purchased_at": utc_time(raw_ts),
            "order_date": utc_date(raw_ts),
            "month": month_start(utc_date(raw_ts)),
        }
    )


def dated_orders(orders: DataFrame, before: str | None = None) -> DataFrame:
    """Return the orders with a parseable purchase timestamp, optionally only those before an ISO date."""
    order_date = col("order_date")
    return with_purchase_date(orders).filter(
        order_date < lit(before).cast("date") if before else order_date.isNotNull()
    )


def item_measures(price: Column, freight: Column) -> list[Column]:
    """Return aggregate expressions that compute the `MEASURES` from the exact amounts of item rows."""
    return [
        count("order_item_id").alias("units"),
        count(price).alias("priced_units"),
        F.sum(price).alias("revenue"),
        F.sum(freight).alias("freight"),
        F.sum(gross_value(price, freight)).alias("gross"),
    ]


def summed_measures() -> list[Column]:
    """Return aggregate expressions that sum the `MEASURES`, preserving their column names."""
    return [F.sum(name).alias(name) for name in MEASURES]


def _count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("copies"))


def scale_measures_by_copies(lines: DataFrame) -> DataFrame:
    """Multiply the `MEASURES` by the `copies` column, then drop it."""
    return lines.withColumns(
        {name: col(name) * col("copies") for name in MEASURES}
    ).drop("copies")


def _product_lookup(products: DataFrame) -> DataFrame:
    return _count_by_keys(products, ["product_id", "product_category_name"])


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    by_order: Sequence[str] = (),
    by_item: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the `MEASURES` by `order_id`, the orders' `by_order` columns and the items' `by_item` columns.

    Orders without items and items without an order are dropped.
    """
    price = exact(col("price"))
    freight = exact(col("freight_value"))
    item_totals = items.groupBy("order_id", *by_item).agg(
        *item_measures(price, freight)
    )
    order_headers = _count_by_keys(orders, ["order_id", *by_order])
    if not by_item or _CALENDAR_KEYS.issuperset([*by_order, *by_item]):
        return scale_measures_by_copies(item_totals.join(order_headers, "order_id"))
    return scale_measures_by_copies(skew_join(item_totals, order_headers, "order_id"))


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with each `product_category_name` of their `product_id`. Lines of unknown products drop out."""
    return scale_measures_by_copies(
        skew_join(lines, _product_lookup(products), "product_id")
    )


def join_products_to_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Like `join_products`, for lines already aggregated per product, which need no skew handling or extra shuffle."""
    return scale_measures_by_copies(
        totals.join(_product_lookup(products), "product_id")
    )


def join_customers(
    lines: DataFrame,
    customers: DataFrame,
    customer_cols: Sequence[str] = BUYER_LOCATION_COLUMNS,
) -> DataFrame:
    """Add `customer_cols` to the lines by joining on `customer_id`. Unmatched lines are dropped."""
    return scale_measures_by_copies(
        skew_join(
            lines,
            _count_by_keys(customers, ["customer_id", *customer_cols]),
            "customer_id",
        )
    )


def join_customers_to_stored_lines(
    customers: DataFrame, *line_dfs: DataFrame
) -> list[DataFrame]:
    """Join customers to each DataFrame of stored lines, shuffling the accounts once instead of twice.

    Duplicates are counted in the task that joins them. Hot keys that would overload a task are detected up front
    with a sketch and routed through `join_customers`.
    """
    customer_ids = reduce(
        DataFrame.union, (df.select("customer_id") for df in (customers, *line_dfs))
    )
    hot_keys = find_hot_keys(
        customer_ids, "customer_id", share=hot_key_threshold(customer_ids)
    )["customer_id"]
    is_hot_key = col("customer_id").isin(hot_keys)
    customer_cols = ["customer_id", *BUYER_LOCATION_COLUMNS]
    accounts = _count_by_keys(
        customers.filter(~is_hot_key).select(customer_cols).repartition("customer_id"),
        customer_cols,
    )

    def join_accounts(lines: DataFrame) -> DataFrame:
        non_skewed = scale_measures_by_copies(
            lines.filter(~is_hot_key).join(accounts, "customer_id")
        )
        # A union keeps its first input's aliases. Re-alias here, or a view's aliases would prevent shuffle reuse.
        non_skewed = non_skewed.toDF(*non_skewed.columns)
        if not hot_keys:
            return non_skewed
        return non_skewed.unionByName(
            join_customers(lines.filter(is_hot_key), customers.filter(is_hot_key))
        )

    return [join_accounts(lines) for lines in line_dfs]


def with_buyers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each row to every distinct `customer_unique_id` associated with its `customer_id`."""
    return skew_join(
        df,
        customers.select("customer_id", "customer_unique_id").distinct(),
        "customer_id",
    )


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per buyer and order, with the earliest parseable purchase date as `order_date`."""
    earliest_date = F.min("order_date").alias("order_date")
    account_orders = (
        dated_orders(orders).groupBy("customer_id", "order_id").agg(earliest_date)
    )
    return (
        with_buyers(account_orders, customers)
        .groupBy("customer_unique_id", "order_id")
        .agg(earliest_date)
    )
